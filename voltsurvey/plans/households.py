"""Household-level audits and reports.

Households can submit the questionnaire more than once.  ``latest_answers``
keeps each household's most recent row; rows that tie on (sampno,
submitted_at) are copies, so any of them will do.  Household-level reports
(unlike the vehicle-row reports of ``charging``) count each household once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsurvey.operators.keys import earliest_and_latest, latest_per_key
from voltsurvey.plans import parking
from voltsurvey.plans.charging import ACCESS_LEVELS
from voltsurvey.plans.facts import any_charging, any_charging_sql, powertrain_sql
from voltsurvey.sql import with_ctes

KEY, ORDER = "sampno", "submitted_at"
LONG_COMMUTE_MILES = 30
PLUG_INS = ("PHEV", "BEV")


def latest_answers(households: DataFrame) -> DataFrame:
    """Each household's most recent questionnaire row."""
    return latest_per_key(households, [KEY], ORDER)


def household_charging(latest: DataFrame, latest_decoded: DataFrame,
                       options: list[parking.ParkingOption]) -> DataFrame:
    """Per household (latest answers): decoded answers, best parking ranking
    from that row (NULL without one) and ``any_charging``."""
    best = parking.best_ranking(parking.best_parking(latest, options))
    return (latest_decoded.join(best, KEY, "left")
            .withColumn("any_charging", any_charging(F.col("home_electricity_access"))))


def duplicate_submissions(households: DataFrame) -> DataFrame:
    """Households with more than one row: exact repeats versus revisions.

    Aggregated first per (sampno, submitted_at), then per sampno, so every
    step is combined in the map tasks.
    """
    versions = households.groupBy(KEY, ORDER).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy(KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min(ORDER).alias("first_submitted"), F.max(ORDER).alias("last_submitted"))
    return per.where(F.col("rows") > 1).select(
        KEY, "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_repeats"),
        "first_submitted", "last_submitted")


def _as_text(col, dtype: str):
    return col if dtype == "string" else col.cast("string")


def resubmission_changes(households: DataFrame) -> DataFrame:
    """Per resubmitting household, each answer that differs between its first
    and latest rows (NULL versus a value counts as a change), as text."""
    compare = [(c, t) for c, t in households.dtypes if c not in (KEY, ORDER)]
    ends = earliest_and_latest(households, [KEY], ORDER).where(F.col("_versions") >= 2)
    diffs = F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.struct(
        F.lit(c).alias("column_name"), _as_text(F.col(f"_first.{c}"), t).alias("old_value"),
        _as_text(F.col(f"_last.{c}"), t).alias("new_value"))) for c, t in compare])
    return (ends.select(KEY, F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("_d"))
            .select(KEY, "_d.column_name", "_d.old_value", "_d.new_value"))


def households_without_vehicles(households: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Households with no vehicle row, with their number of answer rows."""
    rows = households.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(vehicles.select(KEY), KEY, "left_anti")


def orphan_vehicles(households: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicle records whose household never answered the questionnaire."""
    return (vehicles.join(households.select(KEY), KEY, "left_anti")
            .dropDuplicates(["vehicle_num"]).select("vehicle_num", KEY, "vehno"))


def vehicle_count_distribution(households: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Households by number of distinct vehicles reported (0 included)."""
    counts = vehicles.select(KEY, "vehicle_num").distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("_v"))
    per = households.select(KEY).distinct().join(counts, KEY, "left")
    return per.groupBy(F.coalesce("_v", F.lit(0)).cast("int").alias("vehicles")).agg(
        F.count(F.lit(1)).alias("households"))


def sample_source_mix(latest_decoded: DataFrame) -> DataFrame:
    """Households by sample source and region, with each cell's share.

    The total is a window over the aggregated cells, whose number is bounded
    by the codebook's sources times regions.
    """
    cells = latest_decoded.groupBy("source", "region").agg(F.count(F.lit(1)).alias("households"))
    total = F.sum("households").over(Window.partitionBy())
    return cells.withColumn("share", F.col("households") / total)


def electricity_access_by_housing(latest_decoded: DataFrame) -> DataFrame:
    """Households by housing type and electricity access, with the share
    within each housing type."""
    cells = latest_decoded.groupBy("housing", "home_electricity_access").agg(
        F.count(F.lit(1)).alias("households"))
    return cells.withColumn("share", F.col("households") / F.sum("households").over(Window.partitionBy("housing")))


def household_level_charging_shares(charging_households: DataFrame, vehicles: DataFrame,
                                    by: str = "region") -> DataFrame:
    """Per value of ``by`` (the decoded region by default), shares of
    general-sample households with at least one vehicle that could charge at
    home by parking quality.  Grouping by the decoded ``hh_income`` shows
    whether home charging is within reach of lower-income households."""
    rows = (charging_households.where(F.col("source").isNotNull() & ~F.col("source").contains("ZEV"))
            .join(vehicles.select(KEY), KEY, "left_semi"))
    ok = lambda limit: F.coalesce(F.col("any_charging") & (F.col("parking_ranking") <= limit), F.lit(False))
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("households"),
        *[F.avg(ok(limit).cast("double")).alias(name) for name, limit in ACCESS_LEVELS])


def household_analysis_file(charging_households: DataFrame, persons: DataFrame, powertrains: DataFrame) -> DataFrame:
    """One row per household: latest answers, home parking, members and vehicles.

    Repeated person and vehicle rows count once.  Members and vehicles are
    added up per household before they are joined.
    """
    yes = lambda condition: F.max(F.coalesce(condition, F.lit(False)).cast("int"))
    commutes_far = (F.col("work_mode") == 1) & (F.col("work_distance") >= LONG_COMMUTE_MILES)
    members = (persons.groupBy(KEY, "perno").agg(yes(F.col("licensed") == 1).alias("drives"), yes(commutes_far).alias("far"))
               .groupBy(KEY).agg(F.count("*").alias("persons"), F.sum("drives").alias("drivers"), F.sum("far").alias("long_commuters")))
    owned = (powertrains.groupBy(KEY, "vehicle_num").agg(yes(F.col("ev_cat").isin(*PLUG_INS)).alias("plug_in"), F.max("annual_mileage").alias("miles"))
             .groupBy(KEY).agg(F.count("*").alias("vehicles"), F.sum("plug_in").alias("plug_ins"), F.sum(F.col("miles").cast("double")).alias("annual_mileage")))
    counts = ["persons", "drivers", "long_commuters", "vehicles", "plug_ins"]
    return (charging_households.join(members, KEY, "left").join(owned, KEY, "left")
            .select(KEY, "source", "region", "housing", "hh_income", F.col("stored_size").alias("hh_size"), "parking_ranking", "any_charging",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "annual_mileage"))


def approx_households_per_county(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct households per county (HyperLogLog++), exact rows."""
    return decoded.groupBy("county").agg(
        F.approx_count_distinct(KEY, rsd).alias("households"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- reference SQL


LATEST_CTE = """
latest AS (
  SELECT * FROM survey_households
  QUALIFY row_number() OVER (PARTITION BY sampno ORDER BY submitted_at DESC) = 1)"""


def charging_households_ctes() -> list[str]:
    """CTEs ending in ``charging_households``: latest answers per household,
    decoded, with the raw housing code, best ranking and ``any_charging``."""
    from voltsurvey.plans.codebook import CLEAN_CODEBOOK_CTE
    from voltsurvey.plans.decoding import CODE_LABELS_CTE, HOUSEHOLD_CODED, decoded_table_cte

    decoded = decoded_table_cte("latest_decoded", "survey_households", "survey_res_main", HOUSEHOLD_CODED,
                                from_name="latest")
    return [CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, LATEST_CTE, decoded, parking.best_parking_cte("latest"),
            f"""charging_households AS (
  SELECT d.*, l.housing AS housing_code,
         (SELECT min(b.parking_ranking) FROM best_parking b WHERE b.sampno = d.sampno) AS parking_ranking,
         {any_charging_sql("d.home_electricity_access")} AS any_charging
  FROM latest_decoded d JOIN latest l ON l.sampno = d.sampno)"""]


DUPLICATE_SUBMISSIONS_SQL = """
SELECT sampno, count(*) AS rows, count(DISTINCT submitted_at) AS versions,
       count(*) - count(DISTINCT submitted_at) AS exact_repeats,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM survey_households GROUP BY sampno HAVING count(*) > 1"""


def _resubmission_sql() -> str:
    from voltsurvey.sources.tables import SURVEY_HOUSEHOLDS

    cols = [c for c in SURVEY_HOUSEHOLDS.fieldNames() if c not in (KEY, ORDER)]
    parts = [f"""SELECT f.sampno, '{c}' AS column_name, CAST(f.{c} AS VARCHAR) AS old_value,
                       CAST(l.{c} AS VARCHAR) AS new_value
                FROM firsts f JOIN lasts l ON l.sampno = f.sampno
                WHERE f.{c} IS DISTINCT FROM l.{c}""" for c in cols]
    return with_ctes(
        """versions AS (SELECT sampno FROM survey_households GROUP BY sampno
                       HAVING count(DISTINCT submitted_at) >= 2)""",
        """firsts AS (SELECT * FROM survey_households WHERE sampno IN (SELECT sampno FROM versions)
                     QUALIFY row_number() OVER (PARTITION BY sampno ORDER BY submitted_at) = 1)""",
        """lasts AS (SELECT * FROM survey_households WHERE sampno IN (SELECT sampno FROM versions)
                    QUALIFY row_number() OVER (PARTITION BY sampno ORDER BY submitted_at DESC) = 1)""",
        "\nUNION ALL\n".join(parts))


RESUBMISSION_CHANGES_SQL = _resubmission_sql()

HOUSEHOLDS_WITHOUT_VEHICLES_SQL = """
SELECT sampno, count(*) AS rows FROM survey_households h
WHERE NOT EXISTS (SELECT 1 FROM survey_vehicles v WHERE v.sampno = h.sampno) GROUP BY sampno"""

ORPHAN_VEHICLES_SQL = """
SELECT DISTINCT vehicle_num, sampno, vehno FROM survey_vehicles v
WHERE NOT EXISTS (SELECT 1 FROM survey_households h WHERE h.sampno = v.sampno)"""

VEHICLE_COUNT_DISTRIBUTION_SQL = """
SELECT CAST(coalesce(n, 0) AS INTEGER) AS vehicles, count(*) AS households
FROM (SELECT DISTINCT sampno FROM survey_households) h
LEFT JOIN (SELECT sampno, count(DISTINCT vehicle_num) AS n FROM survey_vehicles GROUP BY sampno) v
  ON v.sampno = h.sampno
GROUP BY 1"""

SAMPLE_SOURCE_MIX_SQL = with_ctes(*charging_households_ctes(), """
SELECT source, region, count(*) AS households, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM latest_decoded GROUP BY source, region""")

ELECTRICITY_ACCESS_BY_HOUSING_SQL = with_ctes(*charging_households_ctes(), """
SELECT housing, home_electricity_access, count(*) AS households,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY housing) AS share
FROM latest_decoded GROUP BY housing, home_electricity_access""")

def _household_shares_sql(by: str) -> str:
    return with_ctes(*charging_households_ctes(), f"SELECT {by}, count(*) AS households, "
        + ", ".join(f"avg(CAST(coalesce(any_charging AND parking_ranking <= {limit}, false) AS INTEGER)) AS {name}"
                    for name, limit in ACCESS_LEVELS)
        + f""" FROM charging_households c
      WHERE source IS NOT NULL AND NOT contains(source, 'ZEV')
        AND EXISTS (SELECT 1 FROM survey_vehicles v WHERE v.sampno = c.sampno)
      GROUP BY {by}""")


HOUSEHOLD_LEVEL_CHARGING_SHARES_SQL = _household_shares_sql("region")
CHARGING_ACCESS_BY_INCOME_SQL = _household_shares_sql("hh_income")

HOUSEHOLD_ANALYSIS_FILE_SQL = with_ctes(*charging_households_ctes(), f"""members AS (
  SELECT sampno, count(*) AS persons, count(*) FILTER (licensed = 1) AS drivers,
         count(*) FILTER (work_mode = 1 AND work_distance >= {LONG_COMMUTE_MILES}) AS long_commuters
  FROM (SELECT DISTINCT ON (sampno, perno) * FROM survey_persons) GROUP BY sampno)""", f"""owned AS (
  SELECT sampno, count(*) AS vehicles, count(*) FILTER ({powertrain_sql("1")} IN {PLUG_INS}) AS plug_ins,
         CAST(sum(annual_mileage) AS DOUBLE) AS annual_mileage
  FROM (SELECT DISTINCT ON (sampno, vehicle_num) * FROM survey_vehicles) GROUP BY sampno)""", """
SELECT c.sampno, c.source, c.region, c.housing, c.hh_income, l.hh_size, c.parking_ranking, c.any_charging,
       coalesce(persons, 0) AS persons, coalesce(drivers, 0) AS drivers, coalesce(long_commuters, 0) AS long_commuters,
       coalesce(vehicles, 0) AS vehicles, coalesce(plug_ins, 0) AS plug_ins, annual_mileage
FROM charging_households c JOIN latest l ON l.sampno = c.sampno
LEFT JOIN members m ON m.sampno = c.sampno LEFT JOIN owned o ON o.sampno = c.sampno""")
