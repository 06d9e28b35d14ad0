"""CSV readers for the dictionary and survey export dialects, and a
recursive catalog of survey data files.

* The census dictionary file has no header and records of two widths: name
  records carry five fields and value records seven.  An explicit seven-field
  schema pads short records with NULL and keeps every code as text.
* Census record files have a header, whose columns change in order and number
  from year to year; they are matched by name, and codes such as ``01`` stay text.
* Survey exports have a header, pad fields with spaces, write missing values
  as blanks or ``NA``, and quote text with commas, quotes or line breaks.
  Types are inferred from every row, since odd values appear late in files.
"""

from __future__ import annotations

import csv
import functools
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsurvey.sources.records import numbered_records
from voltsurvey.sources.tables import CENSUS_DICTIONARY, CENSUS_HOUSEHOLDS


LARGE_FILE = 128 << 20  # bytes that one task may read of a file with line breaks


def read_census_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless dictionary file with its seven named fields."""
    return (spark.read.schema(CENSUS_DICTIONARY).option("header", False).option("quote", '"')
            .option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names of one CSV file, in upper case; only its first line is read."""
    first = spark.read.option("lineSep", "\n").text(file).first()
    line = first["value"].lstrip("\ufeff").rstrip("\r") if first else ""
    return tuple(name.strip().upper() for name in next(csv.reader([line], skipinitialspace=True), ()))


def read_csv_by_name(spark: SparkSession, files: list[str], schema: T.StructType | str) -> DataFrame:
    """Files whose columns differ in order and number, as one table.

    Columns are matched by name, whatever its case.  The table has the columns
    and types of ``schema``: one that a file lacks is null there, and columns
    that ``schema`` doesn't name are left out.  Files with the same header are
    read together, in as many tasks as their size asks for.
    """
    declared = spark.createDataFrame([], schema).schema
    types = {f.name.upper(): f.dataType for f in declared}
    by_header = defaultdict(list)
    for file in files:
        by_header[header_of(spark, file)].append(file)
    parts = [spark.createDataFrame([], declared)]
    for header, own in by_header.items():
        if header:
            columns = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
            rows = (spark.read.schema(columns).option("header", True).option("enforceSchema", True).option("escape", '"')
                    .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(own))
            parts.append(rows.select([(F.col(f.name.upper()) if f.name.upper() in header else F.lit(None).cast(f.dataType)).alias(f.name) for f in declared]))
    return functools.reduce(DataFrame.union, parts)


def read_census_csv(spark: SparkSession, root: str, pattern: str = r"^psam_h.*\.csv$") -> DataFrame:
    """All census dwelling record files below ``root``."""
    return read_csv_by_name(spark, find_files(spark, root, pattern), CENSUS_HOUSEHOLDS)


def read_survey_csv(spark: SparkSession, path: str, multiline: bool = False,
                    conform_to: T.StructType | None = None) -> DataFrame:
    """A survey export with types inferred from all rows.

    ``multiline`` allows quoted line breaks.  Such files are read whole, one task
    per file, up to LARGE_FILE bytes; larger ones are cut into records by many
    tasks, which takes longer.  ``conform_to`` then casts the columns it names to their declared types
    (inference picks the narrowest type that fits, such as int for identifiers
    that a table keeps as bigint).
    """
    source = path
    if multiline and _largest_file(spark, path) > LARGE_FILE:  # the reader takes the first record as the header, and leaves out those like it
        records = numbered_records(spark, path)
        source = records.where("record = 0").union(records.where("record > 0")).rdd.map(lambda r: r.text)
    df = (spark.read.option("header", True).option("inferSchema", True).option("samplingRatio", 1.0)
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .option("nullValue", "NA").option("emptyValue", None).option("escape", '"')
            .option("multiLine", multiline).csv(source))
    if conform_to is not None:
        declared = {f.name: f.dataType for f in conform_to.fields}
        df = df.select([F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in df.columns])
    return df


def _largest_file(spark: SparkSession, path: str) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.max("length")).first()[0] or 0


def find_files(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths of files below ``root`` (recursively) whose name matches ``pattern``.

    A table that Spark wrote in parts, ``main.csv/part-...``, counts as one file
    of the folder's name.
    Only the ``path`` column of the binary-file source is read, so file
    contents are never loaded; the list itself is metadata.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(F.regexp_replace("path", r"(\.csv)/part-[^/]*$", "$1").alias("path")).distinct()
             .where(F.regexp_extract(F.col("path"), r"([^/]*)$", 1).rlike(pattern)))
    return sorted(r["path"] for r in files.collect())


def table_name_of(path: str) -> str | None:
    """The lower-case letters directly before ``.csv`` in a file name."""
    m = re.search(r"([a-z]+)(?=\.csv)", path.rsplit("/", 1)[-1])
    return m.group(1) if m else None


def survey_table_catalog(spark: SparkSession, root: str, pattern: str = "survey_res",
                         multiline: bool = True) -> dict[str, DataFrame]:
    """Load every matching survey file under its short table name.

    Raises when two files give the same name, rather than silently keeping
    one of them.  Free-text answers may hold line breaks (``multiline``).
    """
    tables: dict[str, str] = {}
    for path in find_files(spark, root, pattern):
        name = table_name_of(path)
        if name is None:
            continue
        if name in tables:
            raise ValueError(f"files {tables[name]} and {path} both give table name {name!r}")
        tables[name] = path
    return {name: read_survey_csv(spark, path, multiline=multiline) for name, path in tables.items()}


def catalog_summary(spark: SparkSession, catalog: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) for each loaded table."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in sorted(catalog.items())]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, columns int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
