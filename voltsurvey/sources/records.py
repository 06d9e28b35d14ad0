"""Numbered records of CSV files, read in parallel.

Spark cuts large text files into splits, and a quoted field may hold line
breaks, so neither a record's number nor where it begins can be told from one
split alone.  Here every line is read once and saved with running totals of
its task; each split then reports how many lines and quotation marks it holds,
and running totals over the splits of a file tell what comes before each of
them.  A line that an odd number of quotation marks precedes continues the
record before it.  What the splits report is saved too; it also tells whether
any record has line breaks, and so whether lines must be put together.  Lines
are counted in the order they are read, so that none are sorted and a task
holds one batch of them, however large its split.
"""

from __future__ import annotations

import csv
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsurvey.session import run_folder
from voltsurvey.sources.sinks import write_table

PARSING = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}


COUNTED = "file string, split bigint, text string, quotes bigint, line bigint, quotes_before bigint, even_before bigint"


def _before(column: str) -> F.Column:
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what comes before each line in its task: lines, quotation marks, and
    lines that an even number of quotation marks precedes."""
    lines = marks = even = 0
    for batch in batches:
        quotes = pc.count_substring(batch.column("text"), '"').to_numpy(zero_copy_only=False).astype("int64")
        before = marks + np.cumsum(quotes) - quotes
        is_even = before % 2 == 0
        totals = [quotes, lines + np.arange(len(quotes)), before, even + np.cumsum(is_even) - is_even]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, totals)], [*batch.schema.names, "quotes", "line", "quotes_before", "even_before"])
        lines, marks, even = lines + len(quotes), marks + int(quotes.sum()), even + int(is_even.sum())


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record, text) of every CSV file at or below ``path``.

    Records are numbered from 0 within their file, the header included, in the
    order of the file and however it is split.  Line breaks inside quotation
    marks are kept as they are.
    """
    read = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("text")))
    folder = run_folder(spark, "lines")
    lines = spark.read.schema(COUNTED).parquet(write_table(read.mapInArrow(_counted, COUNTED), f"{folder}/lines"))

    # One row per split.  "odd" says that its records begin at lines which an odd number of its task's quotation marks precedes.
    is_even = F.col("quotes_before") % 2 == 0
    closed = F.col("quotes") % 2 == 0
    reports = lines.groupBy("file", "split").agg(
        F.sum("quotes").alias("quotes"), F.count_if(is_even).alias("even"), F.count_if(~is_even).alias("uneven"),
        F.count_if(is_even & closed).alias("whole_even"), F.count_if(~is_even & closed).alias("whole_uneven"),
        *[F.min(c).alias(f"first_{c}") for c in ("line", "quotes_before", "even_before")])
    splits = (spark.read.schema(reports.schema).parquet(write_table(reports, f"{folder}/splits"))
              .withColumn("odd", (_before("quotes") + F.col("first_quotes_before")) % 2 == 1)
              .withColumn("begins", F.when(F.col("odd"), F.col("uneven")).otherwise(F.col("even")))
              .withColumn("broken", F.col("even") + F.col("uneven") > F.when(F.col("odd"), F.col("whole_uneven")).otherwise(F.col("whole_even")))
              .select("file", "split", "odd", "first_line", "first_even_before", _before("begins").alias("records_before"), "broken"))
    even_before = F.col("even_before") - F.col("first_even_before")
    begun = F.when(F.col("odd"), F.col("line") - F.col("first_line") - even_before).otherwise(even_before)
    numbered = (lines.join(F.broadcast(splits), ["file", "split"]).withColumn("begins", (is_even != F.col("odd")).cast("int"))
                .withColumn("record", F.col("records_before") + begun + F.col("begins") - 1))

    whole = (F.col("begins") == 1) & closed
    records = numbered.where(whole).select("file", "record", "text")
    if not splits.where("broken").isEmpty():
        records = records.unionByName(numbered.where(~whole).groupBy("file", "record").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "line", "text"))), lambda p: p.text), "\n").alias("text")))
    return records.select("file", "record", F.regexp_replace("text", "^\ufeff|\r$", "").alias("text"))


def text_fields(text: F.Column, names: list[str]) -> F.Column:
    """A record's fields as a struct of texts; missing ones are null."""
    return F.from_csv(text, T.StructType([T.StructField(n, T.StringType()) for n in names]).simpleString(), PARSING)


def typed_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One table's CSV files with a header, as the columns and types of ``schema``.

    Columns are matched by name.  Surrounding spaces are dropped, a blank field
    is null, and a time without a zone is UTC.  Free text may hold line breaks,
    yet a large file is read by many tasks.
    """
    records = numbered_records(spark, path)
    headers = {r.file: tuple(c.strip() for c in next(csv.reader([r.text]), ())) for r in records.where("record = 0").collect()}
    rows = [spark.createDataFrame([], schema)]
    for names in set(headers.values()):
        files = [f for f, own in headers.items() if own == names]
        fields = records.where((F.col("record") > 0) & F.col("file").isin(files)).select(text_fields(F.col("text"), list(names)).alias("_f")).select("_f.*")
        rows.append(fields.select([(_typed(F.col(f"`{f.name}`"), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]))
    return functools.reduce(DataFrame.union, rows)


def _typed(text: F.Column, dtype: T.DataType) -> F.Column:
    value = F.nullif(F.trim(text), F.lit(""))
    if dtype == T.TimestampType():
        value = F.when(value.rlike(r"(Z|[+-]\d\d:?\d\d)$"), value).otherwise(F.concat(value, F.lit("+00:00")))
    return value.try_cast(dtype)
