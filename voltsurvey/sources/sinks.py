"""Table sinks: staged Parquet tables, CSV copies and tab-separated reports.

Each writer overwrites only the path it is given and returns it, so callers
can reload what was written and cut the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, compression: str = "snappy",
                partition_by: list[str] | None = None) -> str:
    """Save ``df`` as a typed Parquet table."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, sep: str = ",", null_value: str = "NA") -> str:
    """Save ``df`` as CSV with a header; text with quotes or separators is quoted."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("nullValue", null_value).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_tsv_report(df: DataFrame, path: str) -> str:
    """Save a small, already ordered report as one tab-separated file.

    Reports are aggregates whose size is bounded by the codebook, so they
    are written by a single task to keep their row order in one file.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", "\t")
     .option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
