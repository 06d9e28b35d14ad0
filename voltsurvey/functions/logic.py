"""Aggregates with explicit NULL rules and report formatting.

Survey reports use two NULL rules.  The *strict* rule follows three-valued
logic to the end: one missing input makes the whole mean or sum missing.
The *skip* rule averages only the values present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_strict(x: Column) -> Column:
    """Mean of a boolean or number; NULL if any input row is NULL."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.avg(x.cast("double")))


def sum_strict(x: Column) -> Column:
    """Sum of a boolean (as 0/1) or number; NULL if any input row is NULL."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x.cast("long")))


def mean_skip_nulls(x: Column) -> Column:
    """Mean over the rows where ``x`` is present; booleans count as 1 and 0."""
    return F.avg(x.cast("double"))


def share_true(x: Column) -> Column:
    """Share of rows where ``x`` is true; NULL and false both count as not true."""
    return F.avg(F.coalesce(x, F.lit(False)).cast("double"))


def format_percent(x: Column, decimals: int = 1) -> Column:
    """A share as percent text with fixed decimals, such as ``33.3%``."""
    return F.when(x.isNotNull(), F.concat(F.format_number(x * 100.0, decimals), F.lit("%")))
