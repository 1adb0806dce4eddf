"""Human-readable report labels: byte sizes, durations and short local times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations as the reports write them, January to December.
PT_MONTHS = ["jan", "fev", "mar", "abr", "maio", "jun", "jul", "ago", "set", "out", "nov", "dec"]

SIZE_UNITS = ["KiB", "MiB", "GiB", "TiB"]


def size_label(length: Column) -> Column:
    """Binary size label: ``10 B``, ``488.3 KiB``, ``4.8 MiB``.

    Candidates are the byte count with thousands separators, then the size in
    each binary unit with one decimal; the label is the last candidate that
    does not start with ``0.`` or ``0 ``. ``format_number`` rounds half to even
    on the exact binary value.
    """
    candidates = [F.concat(F.format_number(length, 0), F.lit(" B"))]
    for k, unit in enumerate(SIZE_UNITS, start=1):
        scaled = length.cast("double") / F.lit(float(1024**k))
        candidates.append(F.concat(F.format_number(scaled, 1), F.lit(" " + unit)))
    kept = F.filter(F.array(*candidates), lambda c: ~(c.startswith("0.") | c.startswith("0 ")))
    return F.when(length <= 0, F.lit("0 B")).otherwise(F.element_at(kept, -1))


def duration_label(ms: Column) -> Column:
    """``1d 8h 28min 43s 10ms``: the non-zero parts in order; ``0ms`` for zero."""
    day, hour, minute, second = 86_400_000, 3_600_000, 60_000, 1000
    parts = [
        (F.floor(ms / day), "d"),
        (F.floor(F.pmod(ms, F.lit(day)) / hour), "h"),
        (F.floor(F.pmod(ms, F.lit(hour)) / minute), "min"),
        (F.floor(F.pmod(ms, F.lit(minute)) / second), "s"),
        (F.pmod(ms, F.lit(second)), "ms"),
    ]
    pieces = [F.when(v > 0, F.concat(v.cast("string"), F.lit(unit))) for v, unit in parts]
    joined = F.concat_ws(" ", *pieces)
    return F.when(ms.isNull(), None).when(joined == "", F.lit("0ms")).otherwise(joined)


def short_local_time(local_ts: Column) -> Column:
    """``dd/mon HH:mm`` of a local time, or ``dd/mon`` when it is exactly midnight."""
    months = F.array(*[F.lit(m) for m in PT_MONTHS])
    day_month = F.concat(F.date_format(local_ts, "dd"), F.lit("/"), F.element_at(months, F.month(local_ts)))
    midnight = (F.hour(local_ts) == 0) & (F.minute(local_ts) == 0) & (F.second(local_ts) == 0)
    return F.when(midnight, day_month).otherwise(F.concat(day_month, F.lit(" "), F.date_format(local_ts, "HH:mm")))
