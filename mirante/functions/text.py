"""Text column expressions: cleaning, accent folding, identifiers and markup escapes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every Unicode white-space character (Java's (?U)\s) plus the space separators.
WHITESPACE_CLASS = r"[\s\p{Z}]"
# Control (Cc) and invisible format (Cf) characters, e.g. zero-width space.
INVISIBLE_CLASS = r"[\p{Cc}\p{Cf}]"


def clean_text(col: Column) -> Column:
    """Unify white space to plain spaces, drop control and format characters,
    collapse runs of spaces, trim; blank becomes null.

    White space is unified first, so a tab between two words becomes a space
    rather than disappearing with the other control characters.
    """
    spaced = F.regexp_replace(col, r"(?U)" + WHITESPACE_CLASS, " ")
    visible = F.regexp_replace(spaced, INVISIBLE_CLASS, "")
    collapsed = F.trim(F.regexp_replace(visible, " {2,}", " "))
    return F.nullif(collapsed, F.lit(""))


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """NFKD then drop combining marks (Spark has no Unicode normaliser built in)."""
    return s.map(_fold, na_action="ignore")


def blank_to_null(col: Column) -> Column:
    """Null when the value is null or only white space after trimming."""
    return F.when(F.length(F.trim(col)) > 0, col)


def normalize_case_id(text: Column) -> Column:
    """First ``digits/digits/4 digits`` in the text, first part left-padded to 3 digits."""
    pattern = r"(\d+)/(\d+/\d{4})"
    first = F.regexp_extract(text, pattern, 1)
    rest = F.regexp_extract(text, pattern, 2)
    padded = F.lpad(first, F.greatest(F.lit(3), F.length(first)), "0")
    return F.when(first != "", F.concat(padded, F.lit("/"), rest))


def strip_tags(html: Column) -> Column:
    """Markup with tags removed (text between tags kept as is)."""
    return F.regexp_replace(html, r"<[^>]*>", "")


def escape_markup(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for safe inclusion in HTML."""
    amp = F.replace(text, F.lit("&"), F.lit("&amp;"))
    lt = F.replace(amp, F.lit("<"), F.lit("&lt;"))
    return F.replace(lt, F.lit(">"), F.lit("&gt;"))


def format_cpf(cpf: Column) -> Column:
    """``xxx.xxx.xxx-xx`` for an 11-character id, else the id unchanged."""
    return F.when(
        F.length(cpf) == 11,
        F.concat(
            F.substring(cpf, 1, 3), F.lit("."), F.substring(cpf, 4, 3), F.lit("."),
            F.substring(cpf, 7, 3), F.lit("-"), F.substring(cpf, 10, 2),
        ),
    ).otherwise(cpf)


def title_case_runs(text: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Spark's ``initcap`` only starts words after spaces; this also starts them
    after hyphens, digits and punctuation.
    """
    lowered = F.lower(text)
    runs = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))).otherwise(r),
        ),
        "",
    )
