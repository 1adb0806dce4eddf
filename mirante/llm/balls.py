"""Metric trees of balls over many small sets of points, built from the middle out.

For every set of n points, about the square root of n anchors are chosen, each
the point furthest from its own anchor so far, and every point joins the
nearest one. These balls are merged in pairs up to one root, and those with many
points are split again in the same way. Each ball keeps the number and the sum
of its points.

To find the nearest entry of a codebook for all points, the tree is searched
from the root with a list of the entries that may still be nearest to a point in
the ball. Lists only shrink on the way down. A ball left with one entry belongs
to it as a whole, and its sum and number are added without looking at its points.
Everything is done for all sets and balls of a level at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Balls with more points than this are split again, unless all their points are equal.
LEAF_POINTS = 256
#: Points compared with their entries at once: bounds the memory of a task.
SLICE = 8_192


class Balls(NamedTuple):
    """One row per ball; the first ones are the roots of the sets, in their order."""

    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    last: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    sums: np.ndarray
    #: Numbers of points; those of a ball without children are ``members[first:last]``.
    members: np.ndarray


def anchored(points: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, int]:
    """The anchor (from 0) of each member of each group, and how many anchors a group may have.

    ``groups`` holds numbers of points, filled up with -1.
    """
    rows, n = np.arange(len(groups)), int(np.ceil(np.sqrt(groups.shape[1])))
    own = points[groups].astype(np.float64)
    gap = np.where(groups >= 0, np.inf, -1.0)
    anchor = np.zeros(groups.shape, np.int32)
    for k in range(n):
        distance = ((own - own[rows, gap.argmax(1)][:, None]) ** 2).sum(2)
        nearer = distance < gap
        anchor[nearer] = k
        gap = np.where(nearer, distance, gap)
        if gap.max() <= 0:
            break
    return anchor, n


def merged(base: int, centre: np.ndarray, radius: np.ndarray, count: np.ndarray, sums: np.ndarray, node: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Merge each group's balls in pairs, those that give the smallest ball first, until one is left.

    The arrays have a row for each group and a column for each ball; columns with a ``count`` of 0 are empty.
    Returns the new balls, numbered from ``base``, and each group's root.
    """
    groups, n = count.shape
    rows = np.arange(n)

    def cost(g: np.ndarray, i: np.ndarray) -> np.ndarray:
        apart = np.sqrt(((centre[g] - centre[g, i][:, None]) ** 2).sum(2))
        both = np.maximum((apart + radius[g] + radius[g, i][:, None]) / 2, np.maximum(radius[g], radius[g, i][:, None]))
        return np.where((count[g] > 0) & (rows != i[:, None]), both, np.inf)

    costs = np.stack([np.where(count[:, i, None] > 0, cost(np.arange(groups), np.full(groups, i)), np.inf) for i in range(n)], 1)
    new, root = [], node[np.arange(groups), (count > 0).argmax(1)]
    for _ in range(n - 1):
        best = costs.reshape(groups, -1).argmin(1)
        g = np.flatnonzero(np.isfinite(costs.reshape(groups, -1)[np.arange(groups), best]))
        if not len(g):
            break
        i, j = np.divmod(best[g], n)
        total, points = sums[g, i] + sums[g, j], count[g, i] + count[g, j]
        middle = total / points[:, None]
        reach = np.maximum(*(np.sqrt(((centre[g, k] - middle) ** 2).sum(1)) + radius[g, k] for k in (i, j)))
        new.append((node[g, i], node[g, j], points, reach, total))
        root[g] = node[g, i] = base + np.arange(len(g))
        base += len(g)
        centre[g, i], radius[g, i], count[g, i], sums[g, i], count[g, j] = middle, reach, points, total, 0
        costs[g, j], costs[g, :, j] = np.inf, np.inf
        costs[g, i] = costs[g, :, i] = cost(g, i)
    return new, root


def grow(points: np.ndarray, sets: int) -> Balls:
    """The trees over ``sets`` equal consecutive parts of ``points`` (whole numbers, one row per point)."""
    groups = np.arange(len(points)).reshape(sets, -1)
    above = np.arange(sets)
    none = np.full(sets, -1)
    blank = np.zeros(sets, np.int64)
    parts = [(none.copy(), none.copy(), blank, blank, blank.copy(), np.zeros(sets), np.zeros((sets, points.shape[1]), np.int64))]
    members, size, placed = [], sets, 0
    top = True
    while len(groups):
        anchor, n = anchored(points, groups)
        inside = groups >= 0
        slot = (np.arange(len(groups))[:, None] * n + anchor)[inside]
        order = np.argsort(slot, kind="stable")
        slot, own = slot[order], groups[inside][order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        last = np.append(first[1:], len(slot))
        held, count = slot[first], last - first
        sums = np.add.reduceat(points[own], first)
        centre = sums / count[:, None]
        radius = np.sqrt(np.maximum.reduceat(((points[own] - np.repeat(centre, count, axis=0)) ** 2).sum(1), first))
        leaf = np.full(len(first), -1)
        parts.append((leaf, leaf.copy(), first + placed, last + placed, count, radius, sums))

        grid = lambda values: np.zeros((len(groups) * n, *values.shape[1:]), values.dtype)
        filled = [grid(values) for values in (centre, radius, count, sums, first)]
        for whole, values in zip(filled, (centre, radius, count, sums, size + np.arange(len(first)))):
            whole[held] = values
        new, root = merged(size + len(first), *(whole.reshape(len(groups), n, *whole.shape[1:]) for whole in filled))
        for left, right, total, reach, added in new:
            parts.append((left, right, np.zeros_like(left), np.zeros_like(left), total, reach, added))
        joined = [np.concatenate(columns) for columns in zip(*parts)]
        joined[0][above] = root
        if top:
            for column in joined[4:]:
                column[above] = column[root]
        parts, top = [tuple(joined)], False
        members.append(own)

        large = np.flatnonzero((count > LEAF_POINTS) & (radius > 0))
        above = size + large
        size, placed = len(joined[0]), placed + len(own)
        groups = np.full((len(large), count[large].max(initial=0)), -1)
        for row, ball in enumerate(large):
            groups[row, : count[ball]] = own[first[ball] : last[ball]]
    return Balls(*parts[0], np.concatenate(members))


def narrowed(balls: Balls, books: np.ndarray, whole: bool):
    """Search the trees for owners of their points among ``books`` (one codebook of whole numbers for each set).

    Returns the balls that one entry owns as (set, entry, ball), and for the balls that have to be looked into
    (set, ball, the entries that may own a point). With ``whole`` all points are in the latter.
    """
    same = (books[:, :, None] == books[:, None]).all(3)
    # Of equal entries only the first can own a point.
    live = same.argmax(2) == np.arange(books.shape[1])
    ball = place = np.arange(len(books))
    owned, mixed = [], []
    while len(ball):
        entries = books[place].astype(np.float64)
        rows = np.arange(len(ball))
        centre = balls.sums[ball] / balls.count[ball][:, None]
        distance = np.where(live, ((entries - centre[:, None]) ** 2).sum(2), np.inf)
        best = distance.argmin(1)
        least = distance[rows, best][:, None]
        apart = np.sqrt(((entries - entries[rows, best][:, None]) ** 2).sum(2))
        # An entry further off than this is further from every point in the ball than the best one.
        live = live & (distance - least <= 2 * balls.radius[ball][:, None] * apart + 1e-9 * (least + apart**2) + 1e-6)
        done = (live.sum(1) == 1) & (not whole)
        owned.append((place[done], best[done], ball[done]))
        leaf = ~done & (balls.left[ball] < 0)
        mixed.append((place[leaf], ball[leaf], live[leaf]))
        inner = ~done & ~leaf
        children = np.concatenate([balls.left[ball[inner]], balls.right[ball[inner]]])
        there = children >= 0
        ball, place, live = children[there], np.tile(place[inner], 2)[there], np.tile(live[inner], (2, 1))[there]
    return tuple(map(np.concatenate, zip(*owned))), tuple(map(np.concatenate, zip(*mixed)))


def compared(points: np.ndarray, balls: Balls, books: np.ndarray, place: np.ndarray, ball: np.ndarray, live: np.ndarray):
    """For each point in the given balls its set, its number, its nearest entry among the live ones (of several the first) and the squared distance."""
    count = balls.count[ball]
    row = np.repeat(np.arange(len(ball)), count)
    point = balls.members[np.arange(len(row)) - np.repeat(np.cumsum(count) - count - balls.first[ball], count)]
    keys = [np.zeros(0, np.int64)]
    for start in range(0, len(row), SLICE):
        part, own = row[start : start + SLICE], points[point[start : start + SLICE]]
        pair, entry = np.nonzero(live[part])
        key = ((own[pair] - books[place[part[pair]], entry]) ** 2).sum(1) * books.shape[1] + entry
        keys.append(np.minimum.reduceat(key, np.flatnonzero(np.diff(pair, prepend=-1))))
    distance, entry = np.divmod(np.concatenate(keys), books.shape[1])
    return place[row], point, entry, distance


def totals(points: np.ndarray, balls: Balls, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the sum of the points nearest to each entry of each codebook."""
    count, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    (place, entry, ball), mixed = narrowed(balls, books, whole=False)
    np.add.at(count, (place, entry), balls.count[ball])
    np.add.at(sums, (place, entry), balls.sums[ball])
    place, point, entry, _ = compared(points, balls, books, *mixed)
    np.add.at(count, (place, entry), 1)
    np.add.at(sums, (place, entry), points[point])
    return count, sums


def owners(points: np.ndarray, balls: Balls, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry and the squared distance, in the order of ``points``."""
    _, point, entry, distance = compared(points, balls, books, *narrowed(balls, books, whole=True)[1])
    code, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    code[point], error[point] = entry, distance
    return code, error
