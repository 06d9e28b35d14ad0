"""Row selection by key: the latest version, or the earliest and the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, keys: list[str], order_col: str, whole: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Written as ``max_by`` aggregates rather than a window so that every map
    task keeps only its best row per key before the shuffle; a key holding a
    large share of all rows then costs one row per task, not one sorted
    partition.  Each column has its own aggregate, so Spark drops those that
    a query does not use, down to the scan.  Rows that tie on (key, order)
    must be copies of each other.

    Each of these aggregates shuffles an order value of its own.  Where all
    columns are used, ``whole`` keeps them together as one value with one order.
    """
    others = [c for c in df.columns if c not in keys]
    if whole:
        rows = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order_col).alias("_row"))
        return rows.select([F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
    best = {c: F.max_by(c, order_col) for c in others}
    return df.groupBy(*keys).agg(*(b.alias(c) for c, b in best.items())).select(*df.columns)


def earliest_and_latest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key, the rows with the least and greatest ``order_col`` as structs
    ``_first`` and ``_last``, plus ``_versions``, the number of distinct
    orders.  Pre-aggregated per (key, order) so repeats never reach the final
    stage."""
    others = [c for c in df.columns if c not in keys]
    per_version = df.groupBy(*keys, order_col).agg(F.first(F.struct(*others)).alias("_row"))
    return per_version.groupBy(*keys).agg(
        F.min_by("_row", F.col(order_col)).alias("_first"),
        F.max_by("_row", F.col(order_col)).alias("_last"),
        F.count(F.lit(1)).alias("_versions"),
    )
