"""Revisit records of a web archive ("not modified"), resolved to the responses they stand for.

A revisit says that a page had not changed since an earlier capture. It refers
to the latest earlier full response with the same canonical URL. The validators
of both are compared: entity tags if both have one (weak and strong alike),
else modification times. The resolved record has the response's body, and its
headers updated by those of the revisit that a 304 response may change.

The search for the latest response first looks within slices of time, and then
takes what earlier slices of the URL end with, so that the captures of one
busy URL are sorted in many tasks. Only keys and validators take part in it.

Outcomes: ``resolved``; ``changed`` if validators differ; ``unverified`` if
there are none to compare; ``missing`` without an earlier response, or if the
URL or time is null. Of several responses at one time, the one with the largest
id counts. Capture ids are unique; repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "day"
#: Headers of a 304 response that describe the transfer or the absent body.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path, and sorted query; no scheme, fragment or final slash."""
    address = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.array_remove(F.split(F.regexp_extract(address, r"\?(.*)$", 1), "&"), "")), "&")
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == name)), 0)


def merged_headers(response: Column, revisit: Column) -> Column:
    """Headers of ``response`` by lower-case name, with those of ``revisit`` that may change put over them."""
    named = lambda headers: F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    new = F.filter(named(revisit), lambda e: ~e["key"].isin(*KEPT_HEADERS))
    old = F.filter(named(response), lambda e: ~F.exists(new, lambda n: n["key"] == e["key"]))
    all_of = F.concat(old, new)
    first = F.filter(all_of, lambda e, i: ~F.exists(F.slice(all_of, 1, i), lambda n: n["key"] == e["key"]))
    return F.map_from_entries(F.array_sort(first))


def latest_responses(captures: DataFrame) -> DataFrame:
    """For each revisit (``id``) the latest earlier response of its ``key``, as ``response_id``, or null."""
    light = captures.select("id", "key", "at", "is_revisit", F.date_trunc(SLICE, "at").alias("slice")).where("key is not null and at is not null")
    response = F.when(~F.col("is_revisit"), F.struct("at", "id"))
    before = Window.partitionBy("key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_slice = light.withColumn("near", F.max(response).over(before)).where("is_revisit")
    ends = light.groupBy("key", "slice").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("far", F.max("last").over(earlier)).where("far is not null").select("key", "slice", "far")
    return in_slice.join(carried, ["key", "slice"], "left").select("id", F.coalesce("near", "far")["id"].alias("response_id"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures`` (``capture_id``, ``url``, ``captured_at``, ``status``, ``headers``, ``body``).

    Captures with status 304 are revisits, those with status 200 full responses. Returns ``capture_id``,
    ``response_id``, ``outcome``, ``headers`` and ``body``; the last two are null unless resolved or unverified.
    """
    known = captures.where(F.col("status").isin(200, 304)).select(
        F.col("capture_id").alias("id"), canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"), (F.col("status") == 304).alias("is_revisit"), "headers", "body"
    )
    revisits = known.where("is_revisit").select("id", "headers").join(latest_responses(known).distinct(), "id", "left")
    responses = known.where("not is_revisit").select(F.col("id").alias("response_id"), F.col("headers").alias("old"), "body")
    tags = [F.regexp_replace(header(F.col(c), "etag"), "^W/", "") for c in ("headers", "old")]
    times = [header(F.col(c), "last-modified") for c in ("headers", "old")]
    same = F.coalesce(tags[0] == tags[1], times[0] == times[1])
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    usable = F.col("outcome").isin("resolved", "unverified")
    return revisits.join(responses, "response_id", "left").withColumn("outcome", outcome).select(
        F.col("id").alias("capture_id"),
        "response_id",
        "outcome",
        F.when(usable, merged_headers(F.col("old"), F.col("headers"))).alias("headers"),
        F.when(usable, F.col("body")).alias("body"),
    )
