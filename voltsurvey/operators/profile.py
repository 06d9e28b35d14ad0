"""Column profiles of wide tables: exact and approximate distinct counts and
constant-column detection.

Wide tables are profiled in chunks of ``CHUNK_COLUMNS`` columns.  Each chunk
is its own small aggregate over a scan of just its columns (Parquet reads
only those), so the generated code stays compact, and the chunks run as
independent stages: the work spreads over the cluster even when the file
arrives in few splits.  The results are stacked with ``unionByName``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsurvey.operators.decode import sql_ident, sql_literal

CHUNK_COLUMNS = 20
# Columns whose estimated distinct count is at most this are recounted exactly.
EXACT_RECOUNT_LIMIT = 1000
# Sketches of 2**14 buckets: standard error below 1 %, and exact for small counts.
SKETCH_BITS = 14


def column_chunks(columns: list[str], size: int = CHUNK_COLUMNS) -> list[list[str]]:
    return [columns[i:i + size] for i in range(0, len(columns), size)]


def _stack(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def long_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(name, value-as-text) rows, one per input row and column.

    Written as one SQL expression: with a hundred columns, building the same
    projection from Column objects costs hundreds of calls on the driver.
    """
    pairs = ", ".join(f"named_struct('name', {sql_literal(c)}, 'value', CAST({sql_ident(c)} AS STRING))"
                      for c in columns)
    return df.selectExpr(f"inline(array({pairs}))")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value.

    Values compare as text, so ``01`` and ``1`` differ.  Distinct (column,
    value) pairs are combined in each map task before the shuffle, so a column
    with few values costs few shuffled rows however long the table is.
    """
    columns = columns or df.columns
    pairs = _stack([long_text(df, chunk).distinct() for chunk in column_chunks(columns)])
    return pairs.groupBy(F.col("name").alias("pums_variable")).agg(F.count(F.lit(1)).alias("uniques"))


def constant_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Columns holding one value over a non-empty table, all-NULL included,
    with that value as text (NULL for an all-NULL column).

    Count, min and max per column, with no distinct counting.
    """
    columns = columns or df.columns
    parts = []
    for chunk in column_chunks(columns):
        stats = df.selectExpr("count(1) AS _rows", *[
            f"named_struct('pums_variable', {sql_literal(c)}, 'n', count({sql_ident(c)}), "
            f"'lo', CAST(min({sql_ident(c)}) AS STRING), 'hi', CAST(max({sql_ident(c)}) AS STRING)) AS _s{i}"
            for i, c in enumerate(chunk)])
        parts.append(stats.selectExpr(
            "_rows", f"inline(array({', '.join(f'_s{i}' for i in range(len(chunk)))}))"))
    rows = _stack(parts)
    const = (F.col("_rows") > 0) & ((F.col("n") == 0) | ((F.col("n") == F.col("_rows")) & (F.col("lo") == F.col("hi"))))
    return rows.where(const).select("pums_variable", F.col("lo").alias("value_text"))


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01,
                           exact_limit: int = EXACT_RECOUNT_LIMIT) -> DataFrame:
    """Estimated distinct non-NULL values per column, exact for small counts.

    One HyperLogLog++ sketch (relative standard deviation ``rsd``) per column
    name, merged across tasks.  Columns whose estimate is at most
    ``exact_limit`` are then counted exactly over just those columns, whose
    (column, value) pairs are few.
    """
    columns = columns or df.columns
    sketch = _stack([long_text(df, chunk).where(F.col("value").isNotNull())
                     .groupBy("name").agg(F.approx_count_distinct("value", rsd).alias("_est"))
                     for chunk in column_chunks(columns)])
    estimates = {r["name"]: r["_est"] for r in sketch.collect()}
    small = [c for c in columns if estimates.get(c, 0) <= exact_limit]
    est = df.sparkSession.createDataFrame([(c, int(estimates.get(c, 0))) for c in columns],
                                          "pums_variable string, _est bigint")
    if small:
        exact = _stack([long_text(df, chunk).where(F.col("value").isNotNull()).distinct()
                        for chunk in column_chunks(small)])
        exact = exact.groupBy(F.col("name").alias("pums_variable")).agg(F.count(F.lit(1)).alias("_exact"))
        est = est.join(exact, "pums_variable", "left")
    else:
        est = est.withColumn("_exact", F.lit(None).cast("bigint"))
    value = F.when(F.col("pums_variable").isin(small), F.coalesce("_exact", F.lit(0))).otherwise(F.col("_est"))
    return est.select("pums_variable", value.cast("bigint").alias("approx_uniques"),
                      (value <= 1).alias("constant_flag"))


def group_profiles(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per value of ``group`` and column: rows, NULLs, and a sketch of the
    different values that can be merged with those of other rows."""
    parts = []
    for chunk in column_chunks(columns):
        pairs = ", ".join(f"named_struct('name', {sql_literal(c)}, 'value', CAST({sql_ident(c)} AS STRING))" for c in chunk)
        parts.append(df.selectExpr(sql_ident(group) + " AS _group", f"inline(array({pairs}))").groupBy("_group", "name").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("value").isNull()).alias("missing"),
            F.hll_sketch_agg(F.concat(F.lit("="), "value"), SKETCH_BITS).alias("sketch")))  # sketches skip empty texts
    return _stack(parts).withColumnRenamed("_group", group)


def merged_profiles(profiles: DataFrame, group: str) -> DataFrame:
    """Profiles of the same group and column as one, with the number of
    different values in the group, and in it and all groups before it."""
    own = profiles.groupBy(group, "name").agg(F.sum("records").alias("records"), F.sum("missing").alias("missing"), F.hll_union_agg("sketch").alias("sketch"))
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("name").orderBy(group))
    return own.select(group, "name", "records", "missing", F.hll_sketch_estimate("sketch").alias("distinct_values"), F.hll_sketch_estimate(so_far).alias("distinct_so_far"))
