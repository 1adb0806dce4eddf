"""Located pattern matches in a text column, with built-in column functions only.

A span is a struct of kind, start, end (code points, end exclusive) and the
matched text. A null text counts as empty and has no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a page of text.
PAGE = 1_024
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,match:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it. Doubling the reach each time takes n log n steps for n elements."""
    doublings = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")

    def further(done: Column, k: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(done, lambda x, i: F.when(i >= reach, combine(x, F.get(done, i - reach))).otherwise(x))

    return F.aggregate(F.slice(F.sequence(F.lit(0), doublings), 1, doublings), values, further)


def find_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Every leftmost non-overlapping match of ``pattern``, the same for all rows or a column, in text order.

    The text between matches and the matches themselves alternate, so running
    lengths give each match's position.
    """
    pieces = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")
    )

    def place(p: Column) -> Column:
        lengths = F.transform(p["hits"], lambda hit, i: (F.length(F.get(p["gaps"], i)) + F.length(hit)).cast("bigint"))
        return let(
            running(lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                p["hits"],
                lambda hit, i: F.struct(F.lit(kind).alias("kind"), (F.get(ends, i) - F.length(hit)).alias("start"), F.get(ends, i).alias("end"), hit.alias("match")),
            ),
        )

    return F.when(F.rlike(text, F.lit(pattern)), let(pieces, place)).otherwise(no_spans())


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, by start."""
    tagged = lambda list_, other: F.transform(list_, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s.alias("span")))
    far = F.lit(1 << 62)

    def free(merged: Column) -> Column:
        ended = running(F.transform(merged, lambda m: F.when(m["other"], m["span"]["end"]).otherwise(0)), F.greatest)
        begun = F.reverse(running(F.reverse(F.transform(merged, lambda m: F.when(m["other"], m["start"]).otherwise(far))), F.least))
        bounds = F.struct(ended.alias("ended"), begun.alias("begun"))
        clear = lambda b: F.filter(merged, lambda m, i: ~m["other"] & (F.get(b["ended"], i) <= m["start"]) & (F.get(b["begun"], i) >= m["span"]["end"]))
        return F.transform(let(bounds, clear), lambda m: m["span"])

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(
        let(F.array_sort(F.concat(tagged(spans, False), tagged(others, True))), free)
    )


def describe(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def between(pages: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text cut into pages, without a walk through the text before them."""
    first, last = (F.floor(at / PAGE).cast("int") for at in (start, end))
    offset, rest = (start % PAGE).cast("int") + 1, (end % PAGE).cast("int")
    page = lambda i: F.coalesce(F.get(pages, i), F.lit(""))
    return F.when(first == last, F.substring(page(first), offset, (end - start).cast("int"))).otherwise(
        F.concat(F.substring(page(first), offset, F.lit(PAGE)), F.array_join(F.slice(pages, first + 2, last - first - 1), ""), F.substring(page(last), F.lit(1), rest))
    )


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``label(span)``.

    Where spans overlap, the one that starts first wins and the others only
    extend the part that is taken out.
    """
    def ordered(given: Column) -> Column:
        order, pages, reach = given["order"], given["pages"], given["reach"]
        done = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        piece = lambda span, i: F.when(span["start"] >= done(i), F.concat(between(pages, done(i), span["start"]), label(span))).otherwise(F.lit(""))
        return F.concat(F.array_join(F.transform(order, piece), ""), between(pages, F.element_at(reach, -1), F.length(text).cast("bigint")))

    by_start = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["match"].alias("match")))
    parts = lambda order: F.struct(
        order.alias("order"),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)).alias("pages"),
        running(F.transform(order, lambda s: s["end"]), F.greatest).alias("reach"),
    )
    return F.when(F.size(spans) == 0, text).otherwise(let(let(F.array_sort(by_start), parts), ordered))
