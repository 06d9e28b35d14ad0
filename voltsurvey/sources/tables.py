"""Typed readers for the survey and census tables.

Every table is read with an explicit schema: codes that are matched as text
(census codes such as ``01``) stay strings, survey answers stay integer codes,
and ``submitted_at`` is read as a UTC instant whatever the session time zone.
A table named ``t`` is stored as ``<folder>/t.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Number of replicate dwelling weights in a census household record.
REPLICATE_WEIGHTS = 80

CENSUS_HOUSEHOLDS = _schema(
    ("RT", S), ("SERIALNO", S), ("DIVISION", S), ("PUMA", S), ("REGION", S), ("ST", S),
    ("ADJHSG", I), ("ADJINC", I), ("WGTP", I), ("NP", I), ("TYPE", S), ("ACR", S),
    ("BLD", S), ("RMSP", I), ("TEN", S), ("VACS", S), ("VALP", I), ("VEH", S), ("YBL", S),
    ("FES", S), ("HUPAC", S), ("SRNT", S), ("SVAL", S), ("FACRP", S), ("FBLDP", S),
    ("FMVP", S), ("FRMSP", S), ("FTENP", S), ("FVACSP", S), ("FVALP", S), ("FVEHP", S),
    ("HINCP", L), ("ELEP", L),
    *[(f"WGTP{r}", I) for r in range(1, REPLICATE_WEIGHTS + 1)],
)

CENSUS_DICTIONARY = _schema(
    ("identifying_flag", S), ("pums_variable", S), ("variable_type", S), ("length", I),
    ("starting_value", S), ("ending_value", S), ("description", S),
)

CODEBOOK_ROWS = _schema(
    ("sheet_name", S), ("row_no", I), ("var_name", S), ("var_label", S), ("value", S),
    ("value_label", S),
)

SURVEY_HOUSEHOLDS = _schema(
    ("sampno", L), ("submitted_at", TS), ("source", I), ("county", I), ("region", I),
    ("housing", I), *[(f"home_parking_{k}", I) for k in range(1, 9)],
    ("home_parking_8_x", S), ("home_parking_9", I), ("home_parking_10", I),
    ("home_electricity_access", I), ("hh_size", I), ("hh_income", I), ("comments", S),
)

SURVEY_PERSONS = _schema(
    ("sampno", L), ("perno", I), ("age_group", I), ("gender", I), ("employment", I),
    ("work_mode", I), ("work_distance", D), ("licensed", I),
)

SURVEY_VEHICLES = _schema(
    ("sampno", L), ("vehno", I), ("vehicle_num", L), ("year", I), ("make_clean", I),
    ("fuel_clean", I), ("veh_type_clean", I), ("current_primary_driver", I),
    ("flag_hev", I), ("flag_phev", I), ("flag_fcev", I), ("flag_bev", I),
    ("annual_mileage", D), ("mpg", D), ("primary_driver_id", I),
)

VEHICLE_MAKE_CODES = _schema(("id", I), ("description", S))

SCHEMAS: dict[str, T.StructType] = {
    "census_households": CENSUS_HOUSEHOLDS,
    "census_dictionary": CENSUS_DICTIONARY,
    "codebook_rows": CODEBOOK_ROWS,
    "survey_households": SURVEY_HOUSEHOLDS,
    "survey_persons": SURVEY_PERSONS,
    "survey_vehicles": SURVEY_VEHICLES,
    "vehicle_make_codes": VEHICLE_MAKE_CODES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    ``with_order`` adds ``_file`` and ``_row`` (the file path and row index
    within it), which give the stored order for tables whose meaning depends
    on it, such as the census dictionary.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if with_order:
        df = df.select("*", df["_metadata.file_path"].alias("_file"),
                       df["_metadata.row_index"].alias("_row"))
    return df
