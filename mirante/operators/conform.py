"""Conforming operators: safe column names, text staging, JSON packing and lineage.

All are projections: they add no shuffle and stay inside whole-stage code
generation. Name cleaning runs on the driver over the schema only (a list of
strings), never over data.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ColumnNameError(ValueError):
    """A header field cleans down to nothing, or names clash where clashes are not allowed."""


def sanitize_name(name: str, lowercase: bool = True) -> str | None:
    """Warehouse-safe name; None when nothing is left.

    In order: trim; NFKD; drop non-ASCII; every character outside
    ``[A-Za-z0-9_]`` becomes ``_``; optionally lower-case; runs of three or more
    ``_`` shrink to two; strip ``_`` from both ends; an all-digit name gets a
    leading ``_``.
    """
    text = unicodedata.normalize("NFKD", name.strip())
    text = text.encode("ascii", "ignore").decode("ascii")
    text = re.sub(r"[^A-Za-z0-9_]", "_", text)
    if lowercase:
        text = text.lower()
    text = re.sub(r"_{3,}", "__", text)
    text = text.strip("_")
    if not text:
        return None
    if text.isdigit():
        text = "_" + text
    return text


def unique_names(names: Iterable[str]) -> list[str]:
    """Make names unique in order: a repeat takes ``_1``, ``_2``, ... until free."""
    taken: set[str] = set()
    out = []
    for name in names:
        candidate, k = name, 0
        while candidate in taken:
            k += 1
            candidate = f"{name}_{k}"
        taken.add(candidate)
        out.append(candidate)
    return out


def sanitize_names(names: Sequence[str], lowercase: bool = True, on_repeat: str = "suffix") -> list[str]:
    cleaned = []
    for n in names:
        s = sanitize_name(n, lowercase)
        if s is None:
            raise ColumnNameError(f"column {n!r} has no usable characters")
        cleaned.append(s)
    if on_repeat == "error" and len(set(cleaned)) != len(cleaned):
        raise ColumnNameError("column names clash after cleaning")
    return unique_names(cleaned)


def sanitize_columns(df: DataFrame, lowercase: bool = True, on_repeat: str = "suffix") -> DataFrame:
    """Rename every column to a safe, unique name (positional, so clashing inputs are fine)."""
    return df.toDF(*sanitize_names(df.columns, lowercase, on_repeat))


def text_of(field: T.StructField, ts_format: str) -> F.Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.TimestampNTZType | T.TimestampType):
        v = F.date_format(c, ts_format)
    elif isinstance(dt, T.DateType):
        v = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dt, T.ArrayType | T.MapType | T.StructType):
        v = F.to_json(c)
    else:
        v = c.cast("string")
    return F.coalesce(v, F.lit("")).alias(field.name)


def stringify(df: DataFrame, ts_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Every column to text, null to the empty string; nested values as JSON."""
    return df.select(*[text_of(f, ts_format) for f in df.schema.fields])


def pack_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fold every column except ``keep`` into a leading ``json`` column (``{}`` when none is left)."""
    rest = [c for c in df.columns if c not in keep]
    if rest:
        payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rest]), {"ignoreNullFields": "false"})
    else:
        payload = F.lit("{}")
    return df.select(payload.alias("json"), *[F.col(f"`{c}`") for c in keep])


def stamp_lineage(df: DataFrame, source: str | None = None, run_id: str | None = None, loaded_at=None,
                  site: str | None = None) -> DataFrame:
    """Add provenance columns: ``_source_file`` (from the scan), site, run id and load time."""
    cols = {}
    if source is not None:
        cols["_source_table"] = F.lit(source)
    if site is not None:
        cols["_cnes"] = F.lit(site)
    if run_id is not None:
        cols["_run_id"] = F.lit(run_id)
    if loaded_at is not None:
        cols["_loaded_at"] = loaded_at
    return df.withColumns(cols)
