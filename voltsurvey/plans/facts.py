"""Vehicles, powertrains and the vehicle-level fact table.

The fact table pairs every household answer row with each of its best
parking levels (or once with NULL parking) and then with each of its
vehicles.  Its grain is vehicle x tied best parking level, not household.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SELECTED_LABEL = "Selected"

# Technology flags in priority order and the powertrain each one gives.
POWERTRAIN_FLAGS = [("flag_hev", "Hybrid"), ("flag_phev", "PHEV"), ("flag_fcev", "FCEV"), ("flag_bev", "BEV")]
CONVENTIONAL = "ICEV"

# Electricity-access answers that mean the household cannot charge at home.
NO_CHARGING_ANSWERS = ("On the street", "None of them has reasonable access.")

POWERTRAIN_COLUMNS = ["sampno", "vehno", "vehicle_num", "year", "make_clean", "fuel_clean",
                      "veh_type_clean", "ev_cat", "annual_mileage", "mpg",
                      "current_primary_driver", "primary_driver_id"]

HOUSEHOLD_FACT_COLUMNS = ["sampno", "source", "county", "region", "housing", "home_electricity_access"]

FACT_COLUMNS = HOUSEHOLD_FACT_COLUMNS + ["parking_level", "parking_ranking"] + \
    [c for c in POWERTRAIN_COLUMNS if c != "sampno"] + ["any_charging"]


def powertrain(selected_flag) -> Column:
    """First selected flag wins, in the order of ``POWERTRAIN_FLAGS``."""
    expr = None
    for flag, label in POWERTRAIN_FLAGS:
        cond = selected_flag(flag)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(CONVENTIONAL)


def classify_powertrain(vehicles_decoded: DataFrame) -> DataFrame:
    """One powertrain category per vehicle row from decoded flags."""
    ev = powertrain(lambda c: F.col(c) == SELECTED_LABEL)
    return vehicles_decoded.withColumn("ev_cat", ev).select(*POWERTRAIN_COLUMNS)


def powertrain_from_codes(vehicles: DataFrame, selected_code: int = 1) -> Column:
    """The same category from raw flag codes (1 is selected)."""
    return powertrain(lambda c: F.col(c) == selected_code)


def any_charging(access: Column) -> Column:
    """True unless the answer is missing or says charging at home is not possible."""
    return F.coalesce(~access.isin(*NO_CHARGING_ANSWERS), F.lit(False))


def household_vehicle_facts(households_decoded: DataFrame, best: DataFrame,
                            powertrains: DataFrame) -> DataFrame:
    """Households x best parking (left) x vehicles (inner) on ``sampno``.

    All three inputs are partitioned on ``sampno`` by the joins, and the
    best-parking side already is after its aggregate, so the plan shuffles
    each input once.  A household holding many rows is split by adaptive
    skew-join handling rather than kept in one task.
    """
    h = households_decoded.select(*HOUSEHOLD_FACT_COLUMNS)
    facts = h.join(best, "sampno", "left").join(powertrains, "sampno", "inner")
    return facts.withColumn("any_charging", any_charging(F.col("home_electricity_access"))).select(*FACT_COLUMNS)


def eligible_rows(facts: DataFrame) -> DataFrame:
    """Rows from the general sample: ``source`` present and not a ZEV-owner
    oversample."""
    return facts.where(F.col("source").isNotNull() & ~F.col("source").contains("ZEV"))


# ---------------------------------------------------------------- reference SQL

def powertrain_sql(flag_value: str) -> str:
    whens = " ".join(f"WHEN {flag} = {flag_value} THEN '{label}'" for flag, label in POWERTRAIN_FLAGS)
    return f"CASE {whens} ELSE '{CONVENTIONAL}' END"


NO_CHARGING_SQL = ", ".join("'" + a.replace("'", "''") + "'" for a in NO_CHARGING_ANSWERS)


def any_charging_sql(col: str) -> str:
    return f"coalesce({col} NOT IN ({NO_CHARGING_SQL}), false)"


POWERTRAIN_CTE = f"""
powertrains AS (
  SELECT sampno, vehno, vehicle_num, year, make_clean, fuel_clean, veh_type_clean,
         {powertrain_sql("'Selected'")} AS ev_cat, annual_mileage, mpg,
         current_primary_driver, primary_driver_id
  FROM vehicles_decoded)"""

FACTS_CTE = """
facts AS (
  SELECT h.sampno, h.source, h.county, h.region, h.housing, h.home_electricity_access,
         b.parking_level, b.parking_ranking, v.vehno, v.vehicle_num, v.year, v.make_clean,
         v.fuel_clean, v.veh_type_clean, v.ev_cat, v.annual_mileage, v.mpg,
         v.current_primary_driver, v.primary_driver_id,
         """ + any_charging_sql("h.home_electricity_access") + """ AS any_charging
  FROM households_decoded h
  LEFT JOIN best_parking b ON b.sampno = h.sampno
  JOIN powertrains v ON v.sampno = h.sampno)"""


def facts_ctes() -> list[str]:
    from voltsurvey.plans.codebook import CLEAN_CODEBOOK_CTE
    from voltsurvey.plans.decoding import CODE_LABELS_CTE, HOUSEHOLDS_DECODED_CTE, VEHICLES_DECODED_CTE
    from voltsurvey.plans.parking import best_parking_cte

    return [CLEAN_CODEBOOK_CTE, CODE_LABELS_CTE, HOUSEHOLDS_DECODED_CTE, VEHICLES_DECODED_CTE,
            best_parking_cte(), POWERTRAIN_CTE, FACTS_CTE]


def facts_sql(final: str) -> str:
    from voltsurvey.sql import with_ctes

    return with_ctes(*facts_ctes(), final)


CLASSIFY_POWERTRAIN_SQL = facts_sql("SELECT * FROM powertrains")
HOUSEHOLD_VEHICLE_FACTS_SQL = facts_sql("SELECT * FROM facts")
ELIGIBLE_SQL = "source IS NOT NULL AND NOT contains(source, 'ZEV')"
