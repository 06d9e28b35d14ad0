"""Check census records against their dictionary, value by value.

Each column's values are counted once.  The counts then meet the dictionary's
entries: single codes by equality, code ranges by an interval join within the
column, where only ranges are compared.  So the work after the first count
grows with the number of different values, not of dwellings.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsurvey.operators.decode import sql_ident, sql_literal
from voltsurvey.operators.profile import column_chunks
from voltsurvey.session import run_folder
from voltsurvey.sources.sinks import write_table
from voltsurvey.sources.tables import CENSUS_HOUSEHOLDS

UNCODED = ("SERIALNO",)  # identifiers, which no dictionary lists
ENTRY = ["pums_variable", "variable_type", "starting_value", "ending_value", "description"]
WHOLE = r"^-?[0-9]+$"
NUMBER = "decimal(38,0)"


def value_counts(census: DataFrame, columns: list[str]) -> DataFrame:
    """(pums_variable, value, dwellings, households): how many rows of each
    column hold a value, null included, and the sum of their weights."""
    parts = []
    for chunk in column_chunks(columns):
        cells = ", ".join(f"named_struct('pums_variable', {sql_literal(c)}, 'value', CAST({sql_ident(c)} AS STRING), 'weight', CAST(WGTP AS BIGINT))" for c in chunk)
        parts.append(census.selectExpr(f"inline(array({cells}))").groupBy("pums_variable", "value")
                     .agg(F.count(F.lit(1)).alias("dwellings"), F.sum("weight").alias("households")))
    return functools.reduce(DataFrame.union, parts)


def codebook_frequencies(census: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dwellings and households behind every dictionary entry, and every value without one.

    An entry whose bounds are equal covers that text, or nulls if it is
    written as letters ``b`` only.  Other entries cover what lies between their
    bounds, both included: by number for type ``N``, else in text order.  Where
    entries overlap, each counts.  Undocumented values have ``documented`` false.
    """
    columns = [c for c in census.columns if c not in UNCODED]
    entries = dictionary.where((F.col("identifying_flag") == "VAL") & F.col("pums_variable").isin(columns)).select(ENTRY).distinct()
    values = census.sparkSession.read.parquet(write_table(value_counts(census, columns), f"{run_folder(census.sparkSession, 'values')}/values"))

    start, end, value = F.col("starting_value"), F.col("ending_value"), F.col("value")
    codes = entries.where(start == end).withColumn("_code", F.when(~start.rlike("^b+$"), start))
    ranges = entries.where(start != end)
    seen = values.withColumnRenamed("pums_variable", "_column")
    here = F.col("_column") == F.col("pums_variable")
    numeric = F.col("variable_type").eqNullSafe("N")
    by_number = start.rlike(WHOLE) & end.rlike(WHOLE) & value.try_cast(NUMBER).between(start.try_cast(NUMBER), end.try_cast(NUMBER))
    covered = (seen.join(codes, here & value.eqNullSafe(F.col("_code"))).drop("_code")
               .unionByName(seen.join(ranges, here & F.when(numeric, by_number).otherwise(value.between(start, end)))))

    same_entry = functools.reduce(lambda a, b: a & b, [entries[c].eqNullSafe(F.col(f"_{c}")) for c in ENTRY])
    sums = covered.groupBy([F.col(c).alias(f"_{c}") for c in ENTRY]).agg(F.sum("dwellings").alias("dwellings"), F.sum("households").alias("households"))
    listed = entries.join(sums, same_entry, "left").select(*ENTRY, F.lit(True).alias("documented"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("dwellings", "households")])
    known = covered.select(F.col("_column").alias("_known"), value.alias("_value"))
    missing = values.join(known, (F.col("pums_variable") == F.col("_known")) & value.eqNullSafe(F.col("_value")), "left_anti")
    none = F.lit(None).cast("string")
    return listed.union(missing.select("pums_variable", none, "value", none, none, F.lit(False), "dwellings", "households"))


# ---------------------------------------------------------------- reference SQL

_COLUMNS = [c for c in CENSUS_HOUSEHOLDS.fieldNames() if c not in UNCODED]
_ENTRY = ", ".join(f"e.{c}" for c in ENTRY)
CODEBOOK_FREQUENCIES_SQL = f"""
WITH texts AS (SELECT WGTP AS weight, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _COLUMNS)} FROM census_households),
cells AS (SELECT * FROM texts UNPIVOT INCLUDE NULLS (value FOR pums_variable IN ({", ".join(_COLUMNS)}))),
counts AS (SELECT pums_variable, value, count(*) AS dwellings, sum(weight) AS households FROM cells GROUP BY ALL),
entries AS (
  SELECT DISTINCT {", ".join(ENTRY)} FROM census_dictionary
  WHERE identifying_flag = 'VAL' AND pums_variable IN ({", ".join(f"'{c}'" for c in _COLUMNS)})),
covered AS (
  SELECT {_ENTRY}, v.value, v.dwellings, v.households FROM entries e JOIN counts v ON v.pums_variable = e.pums_variable AND CASE
    WHEN e.ending_value IS NULL OR e.starting_value IS NULL THEN false
    WHEN e.starting_value = e.ending_value AND regexp_full_match(e.starting_value, 'b+') THEN v.value IS NULL
    WHEN v.value IS NULL THEN false
    WHEN e.starting_value = e.ending_value THEN v.value = e.starting_value
    WHEN e.variable_type = 'N' THEN regexp_full_match(e.starting_value, '-?[0-9]+') AND regexp_full_match(e.ending_value, '-?[0-9]+')
      AND TRY_CAST(v.value AS HUGEINT) BETWEEN TRY_CAST(e.starting_value AS HUGEINT) AND TRY_CAST(e.ending_value AS HUGEINT)
    ELSE v.value BETWEEN e.starting_value AND e.ending_value END)
SELECT {_ENTRY}, true AS documented, CAST(coalesce(sum(c.dwellings), 0) AS BIGINT) AS dwellings, CAST(coalesce(sum(c.households), 0) AS BIGINT) AS households
FROM entries e LEFT JOIN covered c ON {" AND ".join(f"c.{c} IS NOT DISTINCT FROM e.{c}" for c in ENTRY)} GROUP BY ALL
UNION ALL
SELECT pums_variable, NULL, value, NULL, NULL, false, dwellings, CAST(households AS BIGINT) FROM counts v
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.pums_variable = v.pums_variable AND c.value IS NOT DISTINCT FROM v.value)"""
