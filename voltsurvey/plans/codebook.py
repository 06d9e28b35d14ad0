"""The survey codebook: from exported workbook lines to one clean table.

The workbook export has one line per code.  A variable's name and question
text appear only on its first line; non-coded variables (identifiers,
measured quantities) carry a unit word instead of a code.  The clean
codebook keeps residential sheets, turns codes into integers, drops lines
without a code and copies each variable's name and question down to its
codes, never across sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltsurvey.functions.text import clean_text, replace_first, whole_number
from voltsurvey.sources.records import numbered_records, text_fields
from voltsurvey.sources.sinks import write_csv, write_table
from voltsurvey.sources.tables import read_table
from voltsurvey.sql import clean_text_sql, whole_number_sql, with_ctes

CLEAN_COLUMNS = ["source", "row_no", "var_name", "var_label", "value", "value_label"]

# Sheet names carry this word for the residential survey component.
RESIDENTIAL_MARKER = "res"


def table_name_from_sheet(sheet: "F.Column") -> "F.Column":
    """Sheet name to data-table name: first ``CVS`` becomes ``survey``, a
    final ``Veh`` becomes ``vehicle``, then lower case."""
    return F.lower(F.regexp_replace(replace_first(F.trim(sheet), "CVS", "survey"), "Veh$", "vehicle"))


def codebook_lines(rows: DataFrame) -> DataFrame:
    """Trim every text field, mark missing text as NULL and add ``source``."""
    return rows.select(
        F.col("sheet_name"),
        table_name_from_sheet(F.col("sheet_name")).alias("source"),
        F.col("row_no"),
        clean_text("var_name").alias("var_name"),
        clean_text("var_label").alias("var_label"),
        clean_text("value").alias("value_text"),
        clean_text("value_label").alias("value_label"),
    )


def clean_codebook(rows: DataFrame) -> DataFrame:
    """One row per coded line of a residential sheet, with the variable's
    name and question filled down from the nearest named line above it.

    Lines without an integer code are dropped *before* the fill-down, so a
    code under a non-coded header attaches to the variable above it.  The
    window runs per sheet; the codebook's size is fixed by the questionnaire.
    """
    lines = codebook_lines(rows).where(F.col("source").contains(RESIDENTIAL_MARKER))
    kept = lines.withColumn("value", whole_number(F.col("value_text"))).where(F.col("value").isNotNull())
    down = Window.partitionBy("sheet_name").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    head = F.last(F.when(F.col("var_name").isNotNull(), F.struct("var_name", "var_label")),
                  ignorenulls=True).over(down)
    return kept.withColumn("_head", head).select(
        "source", "row_no", F.col("_head.var_name").alias("var_name"),
        F.col("_head.var_label").alias("var_label"), "value", "value_label")


def read_definition_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Codebook lines of a workbook exported as one CSV file per sheet.

    Gives the columns of the codebook lines table: the sheet's name is the
    file's, and a line's number counts from 1 below the header, blank lines
    included.  A line break inside a quoted field doesn't end a line.
    """
    records = numbered_records(spark, folder).where(F.col("record") > 0)
    sheet = F.regexp_extract(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), r"([^/]*)\.csv$", 1)
    return (records.select(sheet.alias("sheet_name"), F.col("record").cast("int").alias("row_no"),
                           text_fields(F.col("text"), ["var_name", "var_label", "value", "value_label"]).alias("_f"))
            .select("sheet_name", "row_no", "_f.*"))


def definition_lines(rows: DataFrame) -> DataFrame:
    """All lines of the residential sheets as cleaned text, spacers included."""
    return codebook_lines(rows).where(F.col("source").contains(RESIDENTIAL_MARKER)).select(
        "source", "row_no", "var_name", "var_label", F.col("value_text").alias("value"), "value_label")


def survey_codebook_build(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Build the clean codebook, save it as a typed table and as CSV, and
    return the typed table as reloaded from disk."""
    rows = read_table(spark, tables, "codebook_rows")
    text_rows = rows.select([F.col(c).cast("string").alias(c) if c != "row_no" else F.col(c)
                             for c in rows.columns])
    clean = clean_codebook(text_rows)
    typed = write_table(clean, f"{out_dir}/codebook", compression="gzip")
    write_csv(spark.read.parquet(typed), f"{out_dir}/codebook_csv")
    return spark.read.parquet(typed).select(*CLEAN_COLUMNS)


def codebook_collapse(clean: DataFrame) -> DataFrame:
    """Distinct (var_name, value, value_label) over all sheets."""
    return clean.select("var_name", "value", "value_label").distinct()


def codebook_conflicts(clean: DataFrame) -> DataFrame:
    """Triples whose (var_name, value) carries more than one label across
    sheets; empty when the codebook is consistent."""
    triples = codebook_collapse(clean)
    per_pair = Window.partitionBy("var_name", "value")
    return triples.withColumn("_n", F.count(F.lit(1)).over(per_pair)).where("_n > 1").drop("_n")


def non_coded_variables(rows: DataFrame) -> DataFrame:
    """Residential variables none of whose lines holds an integer code, with
    the unit word written on the variable's first line."""
    lines = codebook_lines(rows).where(F.col("source").contains(RESIDENTIAL_MARKER))
    down = Window.partitionBy("sheet_name").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_block", F.count("var_name").over(down)).where("_block > 0")
    blocks = lines.groupBy("sheet_name", "_block").agg(
        F.first("source").alias("source"),
        F.min_by("var_name", "row_no").alias("var_name"),
        F.min_by("value_text", "row_no").alias("unit"),
        F.min("row_no").alias("_first_row"),
        F.bool_or(whole_number(F.col("value_text")).isNotNull()).alias("_coded"))
    return blocks.groupBy("source", "var_name").agg(
        F.bool_or("_coded").alias("_coded"),
        F.min_by("unit", "_first_row").alias("unit")).where(~F.col("_coded")).drop("_coded")


def variable_dictionary(clean: DataFrame) -> DataFrame:
    """One row per residential variable: its question text and the number of
    distinct codes and labels."""
    return clean.where(F.col("var_name").isNotNull()).groupBy("source", "var_name").agg(
        F.min_by("var_label", "row_no").alias("var_label"),
        F.countDistinct("value").alias("codes"),
        F.countDistinct("value_label").alias("labels"))


# ---------------------------------------------------------------- reference SQL

CODEBOOK_LINES_CTE = f"""
codebook_lines AS (
  SELECT sheet_name, row_no,
         lower(regexp_replace(regexp_replace(trim(sheet_name), 'CVS', 'survey'), 'Veh$', 'vehicle')) AS source,
         {clean_text_sql('var_name')} AS var_name,
         {clean_text_sql('var_label')} AS var_label,
         {clean_text_sql('value')} AS value_text,
         {clean_text_sql('value_label')} AS value_label
  FROM codebook_rows)"""

CLEAN_CODEBOOK_CTE = CODEBOOK_LINES_CTE + f""",
codebook_kept AS (
  SELECT *, {whole_number_sql('value_text')} AS value
  FROM codebook_lines
  WHERE source LIKE '%res%' AND {whole_number_sql('value_text')} IS NOT NULL),
codebook_heads AS (
  SELECT *, max(CASE WHEN var_name IS NOT NULL THEN row_no END) OVER (
           PARTITION BY sheet_name ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head_row
  FROM codebook_kept),
codebook AS (
  SELECT k.source, k.row_no, h.var_name, h.var_label, k.value, k.value_label
  FROM codebook_heads k
  LEFT JOIN codebook_heads h ON h.sheet_name = k.sheet_name AND h.row_no = k.head_row)"""

CLEAN_CODEBOOK_SQL = with_ctes(
    CLEAN_CODEBOOK_CTE, "SELECT source, row_no, var_name, var_label, value, value_label FROM codebook")

CODEBOOK_COLLAPSE_SQL = with_ctes(CLEAN_CODEBOOK_CTE, "SELECT DISTINCT var_name, value, value_label FROM codebook")

CODEBOOK_CONFLICTS_SQL = with_ctes(
    CLEAN_CODEBOOK_CTE,
    "triples AS (SELECT DISTINCT var_name, value, value_label FROM codebook)",
    """SELECT var_name, value, value_label FROM (
         SELECT *, count(*) OVER (PARTITION BY var_name, value) AS n FROM triples) WHERE n > 1""")

DEFINITION_LINES_SQL = with_ctes(CODEBOOK_LINES_CTE, """
SELECT source, row_no, var_name, var_label, value_text AS value, value_label
FROM codebook_lines WHERE source LIKE '%res%'""")

NON_CODED_VARIABLES_SQL = with_ctes(
    CODEBOOK_LINES_CTE,
    """blocks AS (
      SELECT *, count(var_name) OVER (PARTITION BY sheet_name ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
      FROM codebook_lines WHERE source LIKE '%res%')""",
    f"""per_block AS (
      SELECT sheet_name, blk, any_value(source) AS source, arg_min_null(var_name, row_no) AS var_name,
             arg_min_null(value_text, row_no) AS unit, min(row_no) AS first_row,
             bool_or({whole_number_sql('value_text')} IS NOT NULL) AS coded
      FROM blocks WHERE blk > 0 GROUP BY sheet_name, blk)""",
    """SELECT source, var_name, arg_min_null(unit, first_row) AS unit
       FROM per_block GROUP BY source, var_name HAVING NOT bool_or(coded)""")

VARIABLE_DICTIONARY_SQL = with_ctes(
    CLEAN_CODEBOOK_CTE,
    """SELECT source, var_name, arg_min_null(var_label, row_no) AS var_label,
              count(DISTINCT value) AS codes, count(DISTINCT value_label) AS labels
       FROM codebook WHERE var_name IS NOT NULL GROUP BY source, var_name""")
