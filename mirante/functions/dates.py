"""Date and time column expressions.

Every function returns a Column and reads no wall clock: the report time is
always passed in (``as_of``), so a re-run gives the same answer. Local times
are wall-clock times in the lake's zone (America/Sao_Paulo) held as
``timestamp_ntz``; instants are ``timestamp`` values.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirante.session import LOCAL_TZ

_DAY_MICROS = 86_400_000_000


def ntz(text: str) -> Column:
    """A local wall-clock literal (``timestamp_ntz``), independent of the session zone."""
    return F.lit(text).cast("timestamp_ntz")


def instant(text: str) -> Column:
    """An instant literal; ``text`` should carry its offset, as in ``2024-06-28T13:00:00Z``."""
    return F.to_timestamp(F.lit(text))


def local_wall_clock(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time of an instant in ``tz``, as ``timestamp_ntz``.

    Works from epoch microseconds, so the session time zone never enters.
    """
    micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    day = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros - day.cast("long") * F.lit(_DAY_MICROS), midnight)


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in ``tz``."""
    micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_MICROS)).cast("int"))


_RELATIVE = re.compile(r"^([DMY])-(\d+)$")


def resolve_relative_date(spec: Column, as_of_date: Column) -> Column:
    """Resolve ``D-N`` / ``M-N`` / ``Y-N`` / ISO date text against ``as_of_date``.

    ``D-N`` is N days back; ``M-N`` the first day of the month N months back;
    ``Y-N`` January 1 of the year N back; other text is read as an ISO date.
    """
    kind = F.regexp_extract(spec, r"^([DMY])-(\d+)$", 1)
    n = F.regexp_extract(spec, r"^([DMY])-(\d+)$", 2)
    n_int = F.when(kind != "", n.cast("int"))
    return (
        F.when(kind == "D", F.date_sub(as_of_date, n_int))
        .when(kind == "M", F.add_months(F.trunc(as_of_date, "month"), -n_int))
        .when(kind == "Y", F.make_date(F.year(as_of_date) - n_int, F.lit(1), F.lit(1)))
        .otherwise(F.to_date(spec))
    )


def completed_years(birth: Column, on: Column) -> Column:
    """Completed years of age on date ``on``; null when either is null or birth is later.

    The year difference, less one when ``on``'s (month, day) comes before the
    birth's. Someone born on 29 February is a year older on 1 March.
    """
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    years = F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    return F.when(birth <= on, years.cast("int"))


_ISO = r"^\d{4}-\d{2}-\d{2}$"
_SLASH = r"^\d{2}/\d{2}/\d{4}$"
_DASH = r"^\d{2}-\d{2}-\d{4}$"


def parse_flexible_date(text: Column) -> tuple[Column, Column]:
    """Parse ISO first (ISO always wins), then ``DD/MM/YYYY``, then ``DD-MM-YYYY``.

    Returns ``(date, form)`` where form is ``iso``, ``day_first`` or ``invalid``;
    impossible dates such as 31/02 are invalid. Blank handling is the caller's.
    """
    t = F.trim(text)
    iso = F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd"))
    slash = F.when(t.rlike(_SLASH), F.try_to_date(t, "dd/MM/yyyy"))
    dash = F.when(t.rlike(_DASH), F.try_to_date(t, "dd-MM-yyyy"))
    parsed = F.coalesce(iso, slash, dash)
    form = F.when(iso.isNotNull(), "iso").when(parsed.isNotNull(), "day_first").otherwise("invalid")
    return parsed, form


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def closing_period_start(run_date: Column, grace_days: int) -> Column:
    """First day of the month to extract: the previous month during the first ``grace_days`` days."""
    own = F.trunc(run_date, "month")
    return F.when(F.dayofmonth(run_date) <= grace_days, F.add_months(own, -1)).otherwise(own)


def month_year_text(d: Column) -> Column:
    """``MM/YYYY`` text of a date."""
    return F.date_format(d, "MM/yyyy")


def day_first_date(text: Column) -> Column:
    """``DD/MM/YYYY`` text (exactly) to a date; null when blank or impossible."""
    t = F.trim(text)
    return F.when(t.rlike(_SLASH), F.try_to_date(t, "dd/MM/yyyy"))


def sql_time(as_of: str, tz: bool = False) -> str:
    """SQL text for a report time: a literal, or an SQL expression passed through when parenthesised."""
    if as_of.startswith("("):
        return as_of
    return f"TIMESTAMPTZ '{as_of}'" if tz else f"TIMESTAMP '{as_of}'"


def sql_date(day: str) -> str:
    return day if day.startswith("(") else f"DATE '{day}'"
