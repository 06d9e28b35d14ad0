"""Decode survey answers through the clean codebook.

Each table has a fixed list of coded columns, which come out as text.  A NULL
answer stays NULL, a labelled code becomes its label and any other code
becomes ``unspecified``.  A column that the codebook does not name keeps its
codes, as text.  Other columns keep their values and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsurvey.operators.decode import INLINE_ENTRY_LIMIT, Lookup, build_lookup, decode_columns, unlabelled_codes
from voltsurvey.plans.codebook import CLEAN_CODEBOOK_CTE
from voltsurvey.plans.inputs import HOUSEHOLD_SOURCE, PERSON_SOURCE, VEHICLE_SOURCE
from voltsurvey.sql import with_ctes

UNKNOWN_LABEL = "unspecified"

# Coded columns of each questionnaire table.
HOUSEHOLD_CODED = ["source", "county", "region", "housing", *[f"home_parking_{k}" for k in range(1, 11)],
                   "home_electricity_access", "hh_income"]
PERSON_CODED = ["age_group", "gender", "employment", "work_mode", "licensed"]
VEHICLE_CODED = ["make_clean", "fuel_clean", "veh_type_clean", "current_primary_driver",
                 "flag_hev", "flag_phev", "flag_fcev", "flag_bev"]
CODED = {HOUSEHOLD_SOURCE: HOUSEHOLD_CODED, PERSON_SOURCE: PERSON_CODED, VEHICLE_SOURCE: VEHICLE_CODED}


def survey_lookup(codebook: DataFrame, source: str, columns: list[str],
                  limit: int = INLINE_ENTRY_LIMIT) -> Lookup:
    """Code labels of one sheet for the coded ``columns`` of its table: per
    (column, code), the label on the lowest labelled ``row_no``."""
    coded = [c for c in columns if c in CODED[source]]
    labelled = F.col("value_label").isNotNull()
    entries = (codebook.where((F.col("source") == source) & F.col("var_name").isin(coded))
               .groupBy(F.col("var_name").alias("column"), F.col("value").alias("code"))
               .agg(F.min_by("value_label", F.when(labelled, F.col("row_no"))).alias("label")))
    return build_lookup(entries, coded, limit)


def decode_survey(df: DataFrame, codebook: DataFrame, source: str,
                  default: str = UNKNOWN_LABEL, limit: int = INLINE_ENTRY_LIMIT) -> DataFrame:
    """Every coded answer of ``df`` replaced by its label from sheet ``source``."""
    return decode_columns(df, survey_lookup(codebook, source, df.columns, limit), default)


def unknown_codes(df: DataFrame, codebook: DataFrame, source: str, table_name: str,
                  limit: int = INLINE_ENTRY_LIMIT) -> DataFrame:
    """Rows per (column, code) whose non-NULL code has no label in the sheet."""
    found = unlabelled_codes(df, survey_lookup(codebook, source, df.columns, limit))
    return found.select(F.lit(table_name).alias("table_name"), F.col("column").alias("column_name"), F.col("code").cast("int").alias("code"), "rows")


# ---------------------------------------------------------------- reference SQL

CODE_LABELS_CTE = """
code_labels AS (
  SELECT source, var_name, value, arg_min(value_label, row_no) AS label
  FROM codebook WHERE var_name IS NOT NULL AND value_label IS NOT NULL
  GROUP BY source, var_name, value)"""


def decoded_table_cte(name: str, table: str, source: str, coded: list[str], from_name: str | None = None) -> str:
    """A CTE ``name`` holding ``table`` (read from ``from_name``, by default
    the table itself) with its ``coded`` columns decoded."""
    from voltsurvey.sources.tables import SCHEMAS

    cols, joins = [], []
    for i, c in enumerate(SCHEMAS[table].fieldNames()):
        if c in coded:
            named = f"EXISTS (SELECT 1 FROM codebook b WHERE b.source = '{source}' AND b.var_name = '{c}')"
            cols.append(f"CASE WHEN t.{c} IS NULL THEN NULL WHEN {named} THEN coalesce(l{i}.label, '{UNKNOWN_LABEL}') "
                        f"ELSE CAST(t.{c} AS VARCHAR) END AS {c}")
            joins.append(f"LEFT JOIN code_labels l{i} ON l{i}.source = '{source}' "
                         f"AND l{i}.var_name = '{c}' AND l{i}.value = t.{c}")
        else:
            cols.append(f"t.{c}")
    return f"{name} AS (SELECT {', '.join(cols)} FROM {from_name or table} t {' '.join(joins)})"


HOUSEHOLDS_DECODED_CTE = decoded_table_cte("households_decoded", "survey_households", "survey_res_main",
                                           HOUSEHOLD_CODED)
PERSONS_DECODED_CTE = decoded_table_cte("persons_decoded", "survey_persons", "survey_res_person", PERSON_CODED)
VEHICLES_DECODED_CTE = decoded_table_cte("vehicles_decoded", "survey_vehicles", "survey_res_vehicle",
                                         VEHICLE_CODED)


def _unknown_part(table: str, source: str, coded: list[str]) -> str:
    cols = ", ".join(coded)
    return f"""SELECT '{table}' AS table_name, column_name, code, count(*) AS rows
      FROM (UNPIVOT (SELECT {cols} FROM {table}) ON {cols} INTO NAME column_name VALUE code) u
      WHERE NOT EXISTS (SELECT 1 FROM code_labels l WHERE l.source = '{source}'
                        AND l.var_name = u.column_name AND l.value = u.code)
      GROUP BY column_name, code"""


SURVEY_HOUSEHOLDS_DECODED_SQL = with_ctes(CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, HOUSEHOLDS_DECODED_CTE,
                                          "SELECT * FROM households_decoded")
SURVEY_PERSONS_DECODED_SQL = with_ctes(CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, PERSONS_DECODED_CTE,
                                       "SELECT * FROM persons_decoded")
SURVEY_VEHICLES_DECODED_SQL = with_ctes(CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, VEHICLES_DECODED_CTE,
                                        "SELECT * FROM vehicles_decoded")
UNKNOWN_CODES_SQL = with_ctes(CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, "\nUNION ALL\n".join([
    _unknown_part("survey_households", "survey_res_main", HOUSEHOLD_CODED),
    _unknown_part("survey_persons", "survey_res_person", PERSON_CODED),
    _unknown_part("survey_vehicles", "survey_res_vehicle", VEHICLE_CODED)]))
