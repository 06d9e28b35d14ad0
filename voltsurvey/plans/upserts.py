"""Keep survey tables and the fact table current as answers arrive.

Vehicle and person records merge into tables keyed by their identifiers, so
reloading the same or overlapping files never duplicates them.  Households
merge by ``sampno`` with the latest ``submitted_at`` winning.  After each
household batch, the fact rows of the households in it are rebuilt from
their latest answers and swapped in as a group.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltsurvey.operators.keys import latest_per_key
from voltsurvey.operators.merge import KeyedTable
from voltsurvey.plans import facts, parking
from voltsurvey.operators.decode import decode_columns
from voltsurvey.plans.decoding import UNKNOWN_LABEL, decode_survey, survey_lookup
from voltsurvey.plans.inputs import HOUSEHOLD_SOURCE, VEHICLE_SOURCE
from voltsurvey.sources.tables import SURVEY_HOUSEHOLDS, SURVEY_VEHICLES

VEHICLE_KEY = ["vehicle_num"]
PERSON_KEY = ["sampno", "perno"]
HOUSEHOLD_KEY = ["sampno"]


def merge_vehicles(spark: SparkSession, path: str, vehicles: DataFrame) -> DataFrame:
    return KeyedTable(spark, path, vehicles.schema, VEHICLE_KEY).merge(vehicles).read()


def merge_persons(spark: SparkSession, path: str, persons: DataFrame) -> DataFrame:
    return KeyedTable(spark, path, persons.schema, PERSON_KEY).merge(persons).read()


def household_versions(spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
    """Every questionnaire once, in whatever delivery it came."""
    return KeyedTable(spark, path, schema, ["sampno", "submitted_at"])


def household_history(versions: DataFrame) -> DataFrame:
    """The versions of each household's answers with the time that each held.

    One that repeats the answers before it is left out.  ``valid_to`` is null
    for the answers that still hold.
    """
    answers = [c for c in versions.columns if c not in ("sampno", "submitted_at")]
    in_time = Window.partitionBy("sampno").orderBy("submitted_at")
    said = F.struct(*answers)
    changed = versions.withColumn("_new", F.row_number().over(in_time) == 1).withColumn(
        "_new", F.col("_new") | ~said.eqNullSafe(F.lag(said).over(in_time))).where("_new")
    return changed.select("sampno", F.row_number().over(in_time).alias("version"), F.col("submitted_at").alias("valid_from"),
                          F.lead("submitted_at").over(in_time).alias("valid_to"), *answers)


def facts_of_pairs(pairs: DataFrame, codebook: DataFrame) -> DataFrame:
    """Fact rows of vehicles that are stored with their household's latest answers.

    The answers and the parking options of a household are read and shuffled together.
    """
    used = [c for c in SURVEY_HOUSEHOLDS.fieldNames()
            if c in (*facts.HOUSEHOLD_FACT_COLUMNS, "submitted_at") or re.match(parking.PARKING_COLUMN, c)]
    latest = latest_per_key(pairs.select(*used), HOUSEHOLD_KEY, "submitted_at", whole=True)
    cars = pairs.select(*SURVEY_VEHICLES.fieldNames())
    return facts.household_vehicle_facts(
        decode_survey(latest, codebook, HOUSEHOLD_SOURCE), parking.best_parking(latest, parking.parking_options(codebook, latest.columns)),
        facts.classify_powertrain(decode_survey(cars, codebook, VEHICLE_SOURCE)))


class FactRebuilder:
    """Rebuilds fact rows for batches of households.

    The codebook lookups and parking options are metadata, built once for
    all batches; each batch then costs two keyed merges.
    """

    def __init__(self, spark: SparkSession, state_dir: str, households: DataFrame, vehicles: DataFrame,
                 codebook: DataFrame):
        self.vehicles = vehicles
        self.households = KeyedTable(spark, f"{state_dir}/households", households.schema, HOUSEHOLD_KEY, order="submitted_at")
        self.household_lookup = survey_lookup(codebook, HOUSEHOLD_SOURCE, households.columns)
        self.vehicle_lookup = survey_lookup(codebook, VEHICLE_SOURCE, vehicles.columns)
        self.options = parking.parking_options(codebook, households.columns)
        self.facts = KeyedTable(spark, f"{state_dir}/facts", self.fact_rows(households, vehicles).schema, HOUSEHOLD_KEY, groups=True)

    def fact_rows(self, latest: DataFrame, cars: DataFrame) -> DataFrame:
        return facts.household_vehicle_facts(
            decode_columns(latest, self.household_lookup, UNKNOWN_LABEL), parking.best_parking(latest, self.options),
            facts.classify_powertrain(decode_columns(cars, self.vehicle_lookup, UNKNOWN_LABEL)))

    def upsert(self, household_batch: DataFrame) -> None:
        """Merge a batch of household answers, then rebuild the fact rows of
        the households in it from their latest answers and the stored vehicles."""
        self.households.merge(household_batch).tidy()
        changed = household_batch.select(*HOUSEHOLD_KEY).distinct()
        latest = self.households.read().join(changed, HOUSEHOLD_KEY, "left_semi")
        cars = self.vehicles.join(changed, HOUSEHOLD_KEY, "left_semi")
        new_facts = self.fact_rows(latest, cars)
        self.facts.merge(new_facts, replaced=changed).tidy()

    def fact_table(self) -> DataFrame:
        return self.facts.read()


# ---------------------------------------------------------------- reference SQL

def _fact_table_sql() -> str:
    from voltsurvey.plans.codebook import CLEAN_CODEBOOK_CTE
    from voltsurvey.plans.decoding import CODE_LABELS_CTE, HOUSEHOLD_CODED, VEHICLE_CODED, decoded_table_cte
    from voltsurvey.plans.facts import FACTS_CTE, POWERTRAIN_CTE
    from voltsurvey.plans.households import LATEST_CTE
    from voltsurvey.sql import with_ctes

    return with_ctes(
        CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, LATEST_CTE,
        "distinct_vehicles AS (SELECT DISTINCT * FROM survey_vehicles)",
        decoded_table_cte("households_decoded", "survey_households", "survey_res_main", HOUSEHOLD_CODED,
                          from_name="latest"),
        decoded_table_cte("vehicles_decoded", "survey_vehicles", "survey_res_vehicle", VEHICLE_CODED,
                          from_name="distinct_vehicles"),
        parking.best_parking_cte("latest"), POWERTRAIN_CTE, FACTS_CTE, "SELECT * FROM facts")


FACT_TABLE_UPSERT_SQL = _fact_table_sql()
VEHICLE_MERGE_SQL = "SELECT DISTINCT * FROM survey_vehicles"
PERSON_MERGE_SQL = "SELECT DISTINCT * FROM survey_persons"
_ANSWERS = ", ".join(c for c in SURVEY_HOUSEHOLDS.fieldNames() if c not in ("sampno", "submitted_at"))
HOUSEHOLD_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM survey_households QUALIFY row_number() OVER (PARTITION BY sampno, submitted_at) = 1),
compared AS (
  SELECT *, row({_ANSWERS}) AS said, lag(row({_ANSWERS})) OVER in_time AS before, row_number() OVER in_time AS n
  FROM versions WINDOW in_time AS (PARTITION BY sampno ORDER BY submitted_at))
SELECT sampno, CAST(row_number() OVER in_time AS INTEGER) AS version, submitted_at AS valid_from,
       lead(submitted_at) OVER in_time AS valid_to, {_ANSWERS}
FROM compared WHERE n = 1 OR said IS DISTINCT FROM before WINDOW in_time AS (PARTITION BY sampno ORDER BY submitted_at)"""
