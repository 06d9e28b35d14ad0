"""Census dwelling records: profile, prune the dictionary, decode and rename.

The dictionary has ``NAME`` records (a variable and its description, held in
``starting_value``) and ``VAL`` records (a code or an inclusive code range
with its label).  Only single codes (start equal to end) become labels; a
value without one becomes NULL, or keeps its text with ``unmatched='keep'``.
Dictionary order matters where a code is listed twice: the first wins.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.functions.text import first_run, snake_case
from voltsurvey.operators.decode import INLINE_ENTRY_LIMIT, Lookup, build_lookup, decode_columns, unlabelled_codes
from voltsurvey.operators.profile import constant_columns, group_profiles, merged_profiles
from voltsurvey.sql import snake_case_sql

# The housing columns kept in the extract, identifiers first.
EXTRACT_COLUMNS = ["SERIALNO", "PUMA", "WGTP", "NP", "TYPE", "ACR", "BLD", "RMSP", "TEN", "VACS", "VALP",
                   "VEH", "YBL", "FES", "HUPAC", "SRNT", "SVAL", "FACRP", "FBLDP", "FMVP", "FRMSP",
                   "FTENP", "FVACSP", "FVALP", "FVEHP"]
# Kept columns that keep their code names, and the weight that is never decoded.
KEEP_NAMES = ("SERIALNO", "PUMA")
UNDECODED = ("WGTP",)
# Description text that becomes a column name.
NAME_RUN = "[A-Za-z /]+"
REPLICATE_COLUMN = r"^WGTP([0-9]+)$"


def dict_order() -> Column:
    """Order of dictionary records as stored."""
    return F.struct("_file", "_row")


def constant_names(census: DataFrame) -> list[str]:
    """Names of the constant columns; bounded by the table's width."""
    return [r["pums_variable"] for r in constant_columns(census).collect()]


def variable_list(census: DataFrame, dictionary: DataFrame, constants: list[str] | None = None) -> DataFrame:
    """Dictionary variables present in the dwelling records and not constant."""
    constants = constants if constants is not None else constant_names(census)
    varying = [c for c in census.columns if c not in constants]
    names = dictionary.where((F.col("identifying_flag") == "NAME") & F.col("pums_variable").isin(varying))
    return (names.select("pums_variable", "variable_type", "length",
                    F.col("starting_value").alias("description"), "_file", "_row"))


def column_names(variables: DataFrame) -> DataFrame:
    """Readable snake-case names from descriptions: the first run of letters,
    spaces and slashes.  One row per variable, first in dictionary order."""
    first = variables.groupBy("pums_variable").agg(F.min_by("description", dict_order()).alias("description"))
    return first.select("pums_variable", snake_case(first_run(F.col("description"), NAME_RUN)).alias("name_use"))


def value_maps(census: DataFrame, dictionary: DataFrame, constants: list[str] | None = None,
               columns: list[str] = EXTRACT_COLUMNS) -> DataFrame:
    """(pums_variable, value, text): single-code labels of the kept, varying
    columns, first label in dictionary order."""
    constants = constants if constants is not None else constant_names(census.select(*columns))
    decoded = [c for c in columns if c not in constants and c not in UNDECODED]
    vals = dictionary.where((F.col("identifying_flag") == "VAL") & F.col("pums_variable").isin(decoded)
                            & (F.col("starting_value") == F.col("ending_value")))
    return vals.groupBy("pums_variable", F.col("starting_value").alias("value")).agg(
        F.min_by("description", dict_order()).alias("text"))


def code_text(col: str) -> Column:
    """A value as the text the dictionary uses: decimal for numbers."""
    return F.col(col).cast("string")


def value_lookup(census: DataFrame, dictionary: DataFrame, constants: list[str] | None = None,
                 limit: int = INLINE_ENTRY_LIMIT) -> Lookup:
    """Labels of the kept columns that have any."""
    lookup = build_lookup(value_maps(census, dictionary, constants).toDF("column", "code", "label"), EXTRACT_COLUMNS, limit, empty_labels=True)
    return replace(lookup, columns=tuple(lookup.named))


def new_names(columns: list[str], names: dict[str, str | None]) -> list[str]:
    """Rename columns from ``names``; identifiers and columns without a name
    keep theirs; repeated names get ``_2``, ``_3`` suffixes."""
    seen: dict[str, int] = {}
    out = []
    for c in columns:
        n = c if c in KEEP_NAMES or not names.get(c) else names[c]
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out


def household_extract(census: DataFrame, dictionary: DataFrame, unmatched: str = "null",
                      limit: int = INLINE_ENTRY_LIMIT) -> DataFrame:
    """Kept columns, decoded and renamed; ``unmatched='keep'`` keeps the text
    of values without a label instead of NULL."""
    kept = census.select(*EXTRACT_COLUMNS)
    constants = constant_names(kept)
    names = {r["pums_variable"]: r["name_use"] for r in column_names(variable_list(kept, dictionary, constants)).collect()}
    decoded = decode_columns(kept, value_lookup(kept, dictionary, constants, limit), None, code_text, keep=unmatched == "keep")
    return decoded.toDF(*new_names(EXTRACT_COLUMNS, names))


def unmapped_values(census: DataFrame, dictionary: DataFrame, limit: int = INLINE_ENTRY_LIMIT) -> DataFrame:
    """Per decoded column, the values without a single-code label, with counts."""
    kept = census.select(*EXTRACT_COLUMNS)
    return unlabelled_codes(kept, value_lookup(kept, dictionary, limit=limit), code_text).toDF("pums_variable", "value", "rows")


def replicate_weights(census: DataFrame) -> DataFrame:
    """One row per dwelling and replicate weight (columns WGTP<n>)."""
    reps = [(c, int(re.match(REPLICATE_COLUMN, c).group(1))) for c in census.columns if re.match(REPLICATE_COLUMN, c)]
    return census.select("SERIALNO", F.explode(F.array(*[
        F.struct(F.lit(n).alias("replicate"), F.col(c).cast("int").alias("weight")) for c, n in reps
    ])).alias("_w")).select("SERIALNO", "_w.replicate", "_w.weight")


def add_year_profiles(records: DataFrame, path: str) -> None:
    """Profile newly arrived dwelling records by survey year and store that
    beside the profiles at ``path``; no earlier record is read."""
    group_profiles(records.withColumn("year", F.substring("SERIALNO", 1, 4)), "year", records.columns).write.mode("append").parquet(path)


def profile_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The stored profiles per year and column, each with a running count of
    different values over the years so far."""
    return merged_profiles(spark.read.parquet(path), "year").withColumnRenamed("name", "pums_variable")


# ---------------------------------------------------------------- reference SQL

def _census_columns() -> list[str]:
    from voltsurvey.sources.tables import CENSUS_HOUSEHOLDS

    return CENSUS_HOUSEHOLDS.fieldNames()


COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS pums_variable, CAST(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END"
    f" AS BIGINT) AS uniques FROM census_households" for c in _census_columns())

CONSTANT_STATS_CTE = "constant_stats AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS pums_variable, count(*) AS n_rows, count({c}) AS n, CAST(min({c}) AS VARCHAR) AS lo, "
    f"CAST(max({c}) AS VARCHAR) AS hi FROM census_households" for c in _census_columns()) + """),
constants AS (
  SELECT pums_variable, lo AS value_text FROM constant_stats
  WHERE n_rows > 0 AND (n = 0 OR (n = n_rows AND lo = hi)))"""

CONSTANT_COLUMNS_SQL = "WITH " + CONSTANT_STATS_CTE + "\nSELECT * FROM constants"

_IN_CENSUS = ", ".join(f"'{c}'" for c in _census_columns())
DICTIONARY_CTE = CONSTANT_STATS_CTE + f""",
dictionary AS (SELECT *, row_number() OVER () AS dict_row FROM census_dictionary),
variables AS (
  SELECT pums_variable, variable_type, length, starting_value AS description, dict_row FROM dictionary
  WHERE identifying_flag = 'NAME' AND pums_variable IN ({_IN_CENSUS})
    AND pums_variable NOT IN (SELECT pums_variable FROM constants)),
value_maps AS (
  SELECT pums_variable, starting_value AS value, arg_min_null(description, dict_row) AS text FROM dictionary
  WHERE identifying_flag = 'VAL' AND pums_variable IN ({", ".join(f"'{c}'" for c in EXTRACT_COLUMNS)})
    AND pums_variable NOT IN ({", ".join(f"'{c}'" for c in UNDECODED)})
    AND starting_value = ending_value AND pums_variable NOT IN (SELECT pums_variable FROM constants)
  GROUP BY pums_variable, starting_value),
column_names AS (
  SELECT pums_variable,
         {snake_case_sql("regexp_extract(arg_min_null(description, dict_row), '" + NAME_RUN + "')")} AS name_use
  FROM variables GROUP BY pums_variable)"""

CENSUS_VARIABLE_LIST_SQL = "WITH " + DICTIONARY_CTE + \
    "\nSELECT pums_variable, variable_type, length, description FROM variables"
CENSUS_VALUE_MAPS_SQL = "WITH " + DICTIONARY_CTE + "\nSELECT pums_variable, value, text FROM value_maps"
CENSUS_COLUMN_NAMES_SQL = "WITH " + DICTIONARY_CTE + "\nSELECT pums_variable, name_use FROM column_names"

# Column names of the extract as the dictionary descriptions give them.
EXTRACT_NAMES = ["SERIALNO", "PUMA", "dwelling_weight", "number_of_persons_associated_with_this_record",
                 "kind_of_living_quarters", "lot_area", "dwelling_units_in_the_building", "number_of_rooms",
                 "tenure_of_the_unit", "vacancy_reason", "property_value", "vehicles",
                 "period_when_structure_was_built", "family_and_work_arrangement",
                 "presence_and_age_of_own_children", "specified_rent_unit", "specified_value_unit",
                 "lot_size_imputation_flag", "units_in_building_imputation_flag", "move",
                 "rooms_imputation_flag", "tenure_imputation_flag", "vacancy_imputation_flag",
                 "property_value_imputation_flag", "vehicles_imputation_flag"]
DECODED_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in KEEP_NAMES and c not in UNDECODED]


def _extract_sql(keep: bool) -> str:
    cols, joins = [], []
    for i, (c, n) in enumerate(zip(EXTRACT_COLUMNS, EXTRACT_NAMES)):
        if c in DECODED_COLUMNS:
            miss = f"CAST(t.{c} AS VARCHAR)" if keep else "NULL"
            cols.append(f"CASE WHEN t.{c} IS NULL THEN NULL ELSE coalesce(m{i}.text, {miss}) END AS {n}")
            joins.append(f"LEFT JOIN value_maps m{i} ON m{i}.pums_variable = '{c}' AND m{i}.value = CAST(t.{c} AS VARCHAR)")
        else:
            cols.append(f"t.{c} AS {n}")
    return "WITH " + DICTIONARY_CTE + f"\nSELECT {', '.join(cols)} FROM census_households t {' '.join(joins)}"


CENSUS_HOUSEHOLD_EXTRACT_SQL = _extract_sql(keep=False)
CENSUS_HOUSEHOLD_EXTRACT_KEEP_VALUES_SQL = _extract_sql(keep=True)

CENSUS_UNMAPPED_VALUES_SQL = "WITH " + DICTIONARY_CTE + f""",
long AS (
  UNPIVOT (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in DECODED_COLUMNS)} FROM census_households)
  ON {", ".join(DECODED_COLUMNS)} INTO NAME pums_variable VALUE value)
SELECT pums_variable, value, count(*) AS rows FROM long l
WHERE NOT EXISTS (SELECT 1 FROM value_maps m WHERE m.pums_variable = l.pums_variable AND m.value = l.value)
GROUP BY pums_variable, value"""

CENSUS_REPLICATE_WEIGHTS_SQL = """
SELECT SERIALNO, CAST(substr(name, 5) AS INTEGER) AS replicate, CAST(weight AS INTEGER) AS weight
FROM (UNPIVOT (SELECT SERIALNO, COLUMNS('^WGTP[0-9]+$') FROM census_households)
      ON COLUMNS('^WGTP[0-9]+$') INTO NAME name VALUE weight)"""
