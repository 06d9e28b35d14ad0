"""Tables that the text operators read, and results they save on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltsurvey.session import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later jobs then start from the written table: it is computed once, and a
    lost executor never sends them back to the raw texts.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
