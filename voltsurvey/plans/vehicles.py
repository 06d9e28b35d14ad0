"""Vehicle- and person-level reports.

Vehicle records can repeat; rows sharing ``vehicle_num`` are copies, so the
reports count distinct vehicles.  Person rows sharing (sampno, perno) are
copies too.  A vehicle's household context comes from that household's
latest answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsurvey.functions.logic import sum_strict

KEY = "sampno"
DRIVE_ALONE_CODE = 1
DRIVE_ALONE_LABEL = "Drive alone using household vehicle"
LONG_COMMUTE_MILES = 30
PLUG_IN = ("BEV", "PHEV")
TOP_MAKES = 10


def distinct_vehicles(powertrains: DataFrame) -> DataFrame:
    return powertrains.dropDuplicates(["vehicle_num"])


def distinct_persons(persons: DataFrame) -> DataFrame:
    return persons.dropDuplicates([KEY, "perno"])


def mileage_by_powertrain(powertrains: DataFrame) -> DataFrame:
    """Distinct vehicles, mean annual mileage and fuel economy per powertrain."""
    return distinct_vehicles(powertrains).groupBy("ev_cat").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("annual_mileage").alias("mean_annual_mileage"),
        F.avg("mpg").alias("mean_mpg"))


def top_vehicle_makes(vehicles: DataFrame, make_codes: DataFrame, top: int = TOP_MAKES) -> DataFrame:
    """The most common makes among distinct vehicles, named by the lookup.

    The ranking window runs over per-make counts (one row per make code), and
    the rank filter lets Spark keep only the top rows of each task.
    """
    counts = (vehicles.dropDuplicates(["vehicle_num"]).where(F.col("make_clean").isNotNull())
              .groupBy("make_clean").agg(F.count(F.lit(1)).alias("vehicles")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("vehicles"), F.asc("make_clean")))).where(F.col("rank") <= top)
    names = make_codes.select(F.col("id").alias("make_clean"), F.trim("description").alias("make"))
    return ranked.join(names, "make_clean", "left").select(
        F.col("rank").cast("int").alias("rank"), "make_clean", "make", "vehicles")


def with_household(vehicles: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct vehicles joined to their household's latest answers (inner)."""
    return distinct_vehicles(vehicles).join(households, KEY, "inner")


def powertrain_mix_by_region(vehicle_households: DataFrame) -> DataFrame:
    """Vehicles per home region and powertrain, with the share of the region."""
    cells = vehicle_households.groupBy("region", "ev_cat").agg(F.count(F.lit(1)).alias("vehicles"))
    return cells.withColumn("share", F.col("vehicles") / F.sum("vehicles").over(Window.partitionBy("region")))


def ev_adoption_by_housing(vehicle_households: DataFrame) -> DataFrame:
    """Vehicles and plug-in share by housing type and home-charging answer."""
    return vehicle_households.groupBy("housing", "any_charging").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg(F.col("ev_cat").isin(*PLUG_IN).cast("double")).alias("plug_in_share"))


def ev_switch_candidates(vehicle_households: DataFrame, persons: DataFrame) -> DataFrame:
    """Conventional vehicles of households that could charge at home whose
    primary driver commutes alone at least ``LONG_COMMUTE_MILES`` one way."""
    drivers = distinct_persons(persons).where(
        (F.col("work_mode") == DRIVE_ALONE_CODE) & (F.col("work_distance") >= LONG_COMMUTE_MILES)
    ).select(KEY, F.col("perno").alias("primary_driver_id"), "work_distance")
    cars = vehicle_households.where((F.col("ev_cat") == "ICEV") & F.col("any_charging")
                                    & (F.col("parking_ranking") <= 4))
    return cars.join(drivers, [KEY, "primary_driver_id"], "inner").select(
        "vehicle_num", KEY, F.col("parking_ranking").alias("best_ranking"), "work_distance", "annual_mileage")


def vehicle_primary_driver_commute(powertrains: DataFrame, persons_decoded: DataFrame) -> DataFrame:
    """Each distinct vehicle with its primary driver's age group and commute."""
    drivers = distinct_persons(persons_decoded).select(
        KEY, F.col("perno").alias("driver_perno"), F.col("age_group").alias("driver_age_group"),
        F.col("work_mode").alias("driver_work_mode"), F.col("work_distance").alias("driver_work_distance"))
    cars = distinct_vehicles(powertrains)
    joined = cars.join(drivers, (cars[KEY] == drivers[KEY]) & (cars["primary_driver_id"] == drivers["driver_perno"]),
                       "left")
    return joined.select("vehicle_num", cars[KEY], "ev_cat", "annual_mileage", "driver_perno",
                         "driver_age_group", "driver_work_mode", "driver_work_distance")


def commute_distance_by_mode(persons_decoded: DataFrame) -> DataFrame:
    """Workers and mean one-way commute per travel mode (distinct persons)."""
    return distinct_persons(persons_decoded).where(F.col("work_mode").isNotNull()).groupBy("work_mode").agg(
        F.count(F.lit(1)).alias("persons"), F.count("work_distance").alias("with_distance"),
        F.avg("work_distance").alias("mean_distance"))


def long_commute_households(persons_decoded: DataFrame) -> DataFrame:
    """Households with a drive-alone commuter, by whether two or more of those
    rows commute 30+ miles; an unknown distance makes the household unknown."""
    per = persons_decoded.where(F.col("work_mode") == DRIVE_ALONE_LABEL).groupBy(KEY).agg(
        sum_strict(F.col("work_distance") >= LONG_COMMUTE_MILES).alias("_long"))
    return per.groupBy((F.col("_long") > 1).alias("two_long_commutes")).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- reference SQL

def _vehicle_sql(final: str, with_households: bool = True) -> str:
    from voltsurvey.plans.decoding import PERSONS_DECODED_CTE
    from voltsurvey.plans.facts import POWERTRAIN_CTE
    from voltsurvey.plans.households import charging_households_ctes
    from voltsurvey.sql import with_ctes
    from voltsurvey.plans.decoding import VEHICLES_DECODED_CTE

    ctes = charging_households_ctes() + [VEHICLES_DECODED_CTE, PERSONS_DECODED_CTE, POWERTRAIN_CTE,
        """vehicle_households AS (
  SELECT v.*, c.region, c.housing, c.any_charging, c.parking_ranking
  FROM (SELECT DISTINCT * FROM powertrains) v JOIN charging_households c ON c.sampno = v.sampno)"""]
    return with_ctes(*ctes, final)


MILEAGE_BY_POWERTRAIN_SQL = _vehicle_sql("""
SELECT ev_cat, count(*) AS vehicles, avg(annual_mileage) AS mean_annual_mileage, avg(mpg) AS mean_mpg
FROM (SELECT DISTINCT * FROM powertrains) GROUP BY ev_cat""")

TOP_VEHICLE_MAKES_SQL = f"""
SELECT CAST(t.rank AS INTEGER) AS rank, t.make_clean, trim(m.description) AS make, t.vehicles
FROM (SELECT make_clean, count(*) AS vehicles, row_number() OVER (ORDER BY count(*) DESC, make_clean) AS rank
      FROM (SELECT DISTINCT vehicle_num, make_clean FROM survey_vehicles WHERE make_clean IS NOT NULL)
      GROUP BY make_clean) t
LEFT JOIN vehicle_make_codes m ON m.id = t.make_clean
WHERE t.rank <= {TOP_MAKES}"""

POWERTRAIN_MIX_BY_REGION_SQL = _vehicle_sql("""
SELECT region, ev_cat, count(*) AS vehicles,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM vehicle_households GROUP BY region, ev_cat""")

EV_ADOPTION_BY_HOUSING_SQL = _vehicle_sql(f"""
SELECT housing, any_charging, count(*) AS vehicles,
       avg(CASE WHEN ev_cat IN ({", ".join(f"'{p}'" for p in PLUG_IN)}) THEN 1.0 ELSE 0.0 END) AS plug_in_share
FROM vehicle_households GROUP BY housing, any_charging""")

EV_SWITCH_CANDIDATES_SQL = _vehicle_sql(f"""
SELECT v.vehicle_num, v.sampno, v.parking_ranking AS best_ranking, p.work_distance, v.annual_mileage
FROM vehicle_households v
JOIN (SELECT DISTINCT * FROM survey_persons) p ON p.sampno = v.sampno AND p.perno = v.primary_driver_id
WHERE v.ev_cat = 'ICEV' AND v.any_charging AND v.parking_ranking <= 4
  AND p.work_mode = {DRIVE_ALONE_CODE} AND p.work_distance >= {LONG_COMMUTE_MILES}""")

VEHICLE_PRIMARY_DRIVER_COMMUTE_SQL = _vehicle_sql("""
SELECT v.vehicle_num, v.sampno, v.ev_cat, v.annual_mileage, p.perno AS driver_perno,
       p.age_group AS driver_age_group, p.work_mode AS driver_work_mode, p.work_distance AS driver_work_distance
FROM (SELECT DISTINCT * FROM powertrains) v
LEFT JOIN (SELECT DISTINCT * FROM persons_decoded) p ON p.sampno = v.sampno AND p.perno = v.primary_driver_id""")

COMMUTE_DISTANCE_BY_MODE_SQL = _vehicle_sql("""
SELECT work_mode, count(*) AS persons, count(work_distance) AS with_distance, avg(work_distance) AS mean_distance
FROM (SELECT DISTINCT * FROM persons_decoded) WHERE work_mode IS NOT NULL GROUP BY work_mode""")

LONG_COMMUTE_HOUSEHOLDS_SQL = _vehicle_sql(f"""
SELECT two_long_commutes, count(*) AS n FROM (
  SELECT sampno,
         CASE WHEN count(work_distance) = count(*)
              THEN sum(CAST(work_distance >= {LONG_COMMUTE_MILES} AS INTEGER)) END > 1 AS two_long_commutes
  FROM persons_decoded WHERE work_mode = '{DRIVE_ALONE_LABEL}' GROUP BY sampno)
GROUP BY two_long_commutes""")
