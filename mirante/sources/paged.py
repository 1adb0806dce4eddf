"""Paged remote sources as Spark Python Data Sources.

A search index is scrolled per date slice and a paged API is followed per
period; each slice or period is one input partition, so slices are fetched
in parallel by executors and never pass through the driver. The network
client is a *transport* object handed in by the caller (an HTTP client in
production, a file-backed one in tests); it is shipped to the executors with
the reader, and its calls must be safe to repeat because Spark may re-run a
partition.

Transport protocols:

* search: ``search(start, end, size, scroll_id) -> dict`` with ``_scroll_id``,
  ``_shards`` (``failed``, ``skipped``), ``hits.total.value`` and
  ``hits.hits[]._source``.
* paged API: ``page(period, url) -> dict`` with ``resultado`` either a list of
  items or ``{"items": [...], "next": url or None}``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

MAX_PAGE = 10_000

SEARCH_SCHEMA = "slice_start string, slice_end string, reported bigint, hit string"
API_SCHEMA = "period string, page int, item string, failed boolean, error string"


class ShardFailure(RuntimeError):
    """The index reported failed or skipped shards for a slice."""


def _search_reader(transport, slices, page_size):
    size = max(1, min(MAX_PAGE, int(page_size)))

    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition((s, e)) for s, e in slices]

        def read(self, partition) -> Iterator[tuple]:
            start, end = partition.value
            scroll, found = None, False
            while True:
                page = transport.search(start, end, size, scroll)
                shards = page.get("_shards") or {}
                if shards.get("failed") or shards.get("skipped"):
                    raise ShardFailure(f"slice {start}..{end}: shards failed or skipped")
                hits = (page.get("hits") or {}).get("hits") or []
                reported = ((page.get("hits") or {}).get("total") or {}).get("value")
                for h in hits:
                    body = h.get("_source")
                    if body is not None:
                        found = True
                        yield (start, end, reported, json.dumps(body, ensure_ascii=False, sort_keys=True))
                scroll = page.get("_scroll_id")
                if not hits or scroll is None:
                    break
            if not found:
                # The slice's reported count matters even without a hit.
                yield (start, end, reported, None)

    return Reader()


def read_search_slices(spark: SparkSession, transport, slices: Sequence[tuple[str, str]], page_size: int = 5000) -> DataFrame:
    """Hits of every closed date slice as JSON text, with the count the index reported; a slice without hits has one row with a null hit."""
    slices = [(str(s), str(e)) for s, e in slices]

    class SearchSource(DataSource):
        @classmethod
        def name(cls):
            return "search_slices"

        def schema(self):
            return SEARCH_SCHEMA

        def reader(self, schema):
            return _search_reader(transport, slices, page_size)

    spark.dataSource.register(SearchSource)
    return spark.read.format("search_slices").load()


def _api_reader(transport, periods):
    class Reader(DataSourceReader):
        def partitions(self):
            return [InputPartition(p) for p in periods]

        def read(self, partition) -> Iterator[tuple]:
            period = partition.value
            url, n = None, 0
            try:
                items_out = []
                while True:
                    body = transport.page(period, url)
                    result = body.get("resultado")
                    if isinstance(result, list):
                        items, url = result, None
                    else:
                        items, url = (result or {}).get("items") or [], (result or {}).get("next")
                    items_out.extend((period, n, json.dumps(i, ensure_ascii=False, sort_keys=True), False, None)
                                     for i in items)
                    n += 1
                    if not url:
                        break
            except Exception as e:
                yield (period, n, None, True, str(e))
                return
            yield from items_out

    return Reader()


def read_paged_api(spark: SparkSession, transport, periods: Sequence[str]) -> DataFrame:
    """Items of every period, following ``next`` links; a period whose fetch fails gives one failed row."""
    periods = [str(p) for p in periods]

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return "paged_api"

        def schema(self):
            return API_SCHEMA

        def reader(self, schema):
            return _api_reader(transport, periods)

    spark.dataSource.register(PagedSource)
    return spark.read.format("paged_api").load()
