"""Text helpers for codebook labels, dictionary descriptions and sheet names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in exported codebooks, after trimming.
MISSING_TEXT = ("", "N/A")

# Spark's own cast also takes "12d", "5f" and "0x1p3".
DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def clean_text(col: Column | str, missing: tuple[str, ...] = MISSING_TEXT) -> Column:
    """Trim surrounding spaces; empty text and the missing markers become NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(~c.isin(*missing), c)


def replace_first(col: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (which has no groups)."""
    return F.regexp_replace(col, f"(?s)^(.*?){pattern}", f"$1{replacement}")


def snake_case(col: Column) -> Column:
    """Lower-case, turn each run of non-alphanumeric characters into one ``_``,
    and strip leading and trailing ``_``.  Empty results become NULL."""
    s = F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(s != "", s)


def first_run(col: Column, pattern: str) -> Column:
    """The first match of ``pattern``, or NULL when there is none."""
    return F.regexp_substr(col, F.lit(pattern))


def text_after(col: Column, marker: str) -> Column:
    """Everything after the first occurrence of ``marker``; NULL without it."""
    pos = F.instr(col, marker)
    return F.when(pos > 0, F.substring(col, pos + F.lit(len(marker)), F.lit(1 << 30)))


def whole_number(col: Column) -> Column:
    """Text to integer: a decimal part truncates; all that is not a decimal
    number, and numbers out of range, become NULL."""
    return F.when(col.rlike(DECIMAL_NUMBER), col).try_cast("double").try_cast("int")
