"""Charging-access reports over the vehicle-level fact table.

Every share here is a mean over *vehicle* rows of the fact table (a
household with two tied parking levels counts twice per vehicle), restricted
to the general sample by ``eligible_rows``.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsurvey.functions.logic import format_percent, mean_skip_nulls, mean_strict
from voltsurvey.operators.decode import literal_map
from voltsurvey.plans.facts import ELIGIBLE_SQL, facts_sql, eligible_rows, facts_ctes
from voltsurvey.plans.parking import parking_levels
from voltsurvey.sql import with_ctes

# Share columns and the worst parking ranking each one accepts.
ACCESS_LEVELS = [("garage", 2), ("carport", 3), ("lot_driveway", 4)]
REGIONAL_POWERTRAINS = ("ICEV", "Hybrid")
MISSING_PARKING = "NA_parking"

# Home-charging study: households by class, with level 1 and level 2 access,
# as bar lengths measured off a figure (224 units stand for 80%).
STUDY_BARS = [
    ("house_ak", "detached", 201, 164, 84),
    ("house_ak", "attached", 42, 23, 9),
    ("house_ak", "apartment", 25, 6, 2),
    ("house_ak", "mobile", 9, 7, 2),
    ("parki_ak", "garage", 126, 107, 56),
    ("parki_ak", "driveway", 91, 68, 28),
    ("parki_ak", "carport", 20, 11, 4),
    ("parki_ak", "street", 27, 13, 6),
    ("parki_ak", "lot", 15, 3, 2),
]
BAR_UNITS, BAR_SHARE = 224, 0.8

# Housing labels by prefix and the study's housing class.
HOUSING_CLASSES = [("Single family house not", "detached"), ("Single family house att", "attached")]
FALLBACK_HOUSING = "mobile"


def can_charge(ranking_limit: int) -> Column:
    """``any_charging AND parking_ranking <= limit`` in three-valued logic."""
    return F.col("any_charging") & (F.col("parking_ranking") <= ranking_limit)


def charging_access_by_region(facts: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Per region, shares of conventional and hybrid vehicle rows that could
    charge with garage, carport-or-better, or any off-street parking.

    With ``skip_nulls`` False one row with an unknown ranking (and a
    charging answer) makes the region's share NULL; with True such rows are
    left out of that share only.
    """
    rows = eligible_rows(facts).where(F.col("ev_cat").isin(*REGIONAL_POWERTRAINS))
    mean = mean_skip_nulls if skip_nulls else mean_strict
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        *[mean(can_charge(limit)).alias(name) for name, limit in ACCESS_LEVELS])


def _parking_or_missing() -> Column:
    return F.coalesce(F.col("parking_level"), F.lit(MISSING_PARKING))


def housing_parking_crosstab(facts: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Housing x best parking level counts with row totals and a total row.

    One rollup aggregate: each level is a conditional count, so the result
    needs no pivot discovery pass, and the grand total comes from the same
    partial aggregates.
    """
    levels = (levels or parking_levels()) + [MISSING_PARKING]
    level = _parking_or_missing()
    agg = eligible_rows(facts).rollup("housing").agg(
        F.grouping("housing").alias("_g"),
        *[F.count_if(level == lv).alias(lv) for lv in levels])
    total = functools.reduce(operator.add, [F.col(lv) for lv in levels])
    return agg.select("housing", (F.col("_g") == 1).alias("is_total"), *levels, total.alias("tot"))


def parking_level_frequency(facts: DataFrame) -> DataFrame:
    """Rows per (housing, best parking level), largest first."""
    return (eligible_rows(facts).groupBy("housing", _parking_or_missing().alias("parking_level"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("housing"), F.asc_nulls_last("parking_level")))


def study_rates(bars=STUDY_BARS) -> list[tuple[str, str, float, float]]:
    """(variable, value, l1_t, l2_t): level 1 and level 2 rates of each class,
    from bar lengths rescaled to shares as the figure draws them."""
    out = []
    for variable, value, total, l1, l2 in bars:
        t, a, b = (x / BAR_UNITS * BAR_SHARE for x in (total, l1, l2))
        out.append((variable, value, a / t, b / t))
    return out


def _rate(rates, variable: str, index: int, key: Column) -> Column:
    mapping = {value: r[index] for r in rates if r[0] == variable for value in [r[1]]}
    return F.try_element_at(literal_map(mapping), key)


def housing_class(housing: Column, fallback: str = FALLBACK_HOUSING) -> Column:
    expr = None
    for prefix, cls in HOUSING_CLASSES:
        cond = housing.startswith(prefix)
        expr = F.when(cond, cls) if expr is None else expr.when(cond, cls)
    return expr.otherwise(fallback)


def impute_charging_rates(facts: DataFrame, fallback_housing: str = FALLBACK_HOUSING,
                          bars=STUDY_BARS) -> DataFrame:
    """Attach study charging rates by parking class and housing class.

    The rate table has nine fixed rows, so it is inlined as literal maps
    rather than joined.  Housing that matches no prefix, including missing
    housing, takes ``fallback_housing``.
    """
    rates = study_rates(bars)
    parki = F.when(F.col("parking_level").startswith("garage"), "garage").otherwise(F.col("parking_level"))
    parts = F.split(F.col("veh_type_clean"), " ", 2)
    rows = eligible_rows(facts).select(
        "housing", "parking_level",
        F.get(parts, 0).alias("veh_size"), F.get(parts, 1).alias("veh_body"),
        "any_charging", "parking_ranking",
        parki.alias("parki_ak"), housing_class(F.col("housing"), fallback_housing).alias("house_ak"))
    rows = rows.withColumns({
        "l1_parking": _rate(rates, "parki_ak", 2, F.col("parki_ak")),
        "l2_parking": _rate(rates, "parki_ak", 3, F.col("parki_ak")),
        "l1_housing": _rate(rates, "house_ak", 2, F.col("house_ak")),
        "l2_housing": _rate(rates, "house_ak", 3, F.col("house_ak")),
    })
    return rows.withColumns({
        "l1_avg": (F.col("l1_parking") + F.col("l1_housing")) / 2,
        "l2_avg": (F.col("l2_parking") + F.col("l2_housing")) / 2,
        "lX_gar": can_charge(2),
        "lX_lot": can_charge(4),
    })


SUMMARY_COLUMNS = ["l1_parking", "l2_parking", "l1_housing", "l2_housing", "l1_avg", "l2_avg", "lX_gar", "lX_lot"]


def charging_summary(imputed: DataFrame) -> DataFrame:
    """Means of the study rates and survey flags, each over its present rows."""
    return imputed.agg(*[mean_skip_nulls(F.col(c)).alias(c) for c in SUMMARY_COLUMNS])


def charging_by_vehicle_type(imputed: DataFrame) -> DataFrame:
    """Survey charging shares by vehicle size and body, as percent text,
    ordered by the garage share (largest first, missing last)."""
    agg = imputed.groupBy("veh_size", "veh_body").agg(
        F.count(F.lit(1)).alias("n"),
        mean_skip_nulls(F.col("lX_gar")).alias("_gar"),
        mean_skip_nulls(F.col("lX_lot")).alias("_lot"))
    return (agg.orderBy(F.desc_nulls_last("_gar"), F.asc_nulls_last("veh_size"), F.asc_nulls_last("veh_body"))
            .select("veh_size", "veh_body", "n",
                    format_percent(F.col("_gar")).alias("lX_gar"), format_percent(F.col("_lot")).alias("lX_lot")))


# ---------------------------------------------------------------- reference SQL

def _strict_mean_sql(x: str) -> str:
    return f"CASE WHEN count({x}) = count(*) THEN avg(CAST({x} AS INTEGER)) END"


def _access_sql(mean) -> str:
    shares = ", ".join(f"{mean(f'(any_charging AND parking_ranking <= {limit})')} AS {name}"
                       for name, limit in ACCESS_LEVELS)
    kinds = ", ".join(f"'{k}'" for k in REGIONAL_POWERTRAINS)
    return facts_sql(f"""SELECT region, count(*) AS n, {shares}
        FROM facts WHERE {ELIGIBLE_SQL} AND ev_cat IN ({kinds}) GROUP BY region""")


CHARGING_ACCESS_BY_REGION_SQL = _access_sql(_strict_mean_sql)
CHARGING_ACCESS_BY_REGION_KNOWN_SQL = _access_sql(lambda x: f"avg(CAST({x} AS INTEGER))")

_LEVELS = parking_levels() + [MISSING_PARKING]
HOUSING_PARKING_CROSSTAB_SQL = facts_sql(
    "SELECT housing, grouping(housing) = 1 AS is_total, "
    + ", ".join(f"CAST(count_if(lvl = '{lv}') AS BIGINT) AS {lv}" for lv in _LEVELS) + ", "
    + "CAST(count(*) AS BIGINT) AS tot "
    + f"FROM (SELECT housing, coalesce(parking_level, '{MISSING_PARKING}') AS lvl FROM facts WHERE {ELIGIBLE_SQL}) "
    + "GROUP BY ROLLUP (housing)")

PARKING_LEVEL_FREQUENCY_SQL = facts_sql(
    f"""SELECT housing, coalesce(parking_level, '{MISSING_PARKING}') AS parking_level, count(*) AS n
        FROM facts WHERE {ELIGIBLE_SQL} GROUP BY ALL
        ORDER BY n DESC, housing ASC NULLS LAST, parking_level ASC NULLS LAST""")

_BARS = ", ".join(f"('{v}', '{k}', {t}, {a}, {b})" for v, k, t, a, b in STUDY_BARS)
_HOUSE = " ".join(f"WHEN starts_with(housing, '{p}') THEN '{c}'" for p, c in HOUSING_CLASSES)

IMPUTED_CTE = f"""
study AS (
  SELECT variable, value,
         (CAST(l1 AS DOUBLE) / {BAR_UNITS} * {BAR_SHARE}) / (CAST(total AS DOUBLE) / {BAR_UNITS} * {BAR_SHARE}) AS l1_t,
         (CAST(l2 AS DOUBLE) / {BAR_UNITS} * {BAR_SHARE}) / (CAST(total AS DOUBLE) / {BAR_UNITS} * {BAR_SHARE}) AS l2_t
  FROM (VALUES {_BARS}) s(variable, value, total, l1, l2)),
classed AS (
  SELECT housing, parking_level,
         CASE WHEN instr(veh_type_clean, ' ') > 0 THEN substr(veh_type_clean, 1, instr(veh_type_clean, ' ') - 1)
              ELSE veh_type_clean END AS veh_size,
         CASE WHEN instr(veh_type_clean, ' ') > 0 THEN substr(veh_type_clean, instr(veh_type_clean, ' ') + 1) END
           AS veh_body,
         any_charging, parking_ranking,
         CASE WHEN starts_with(parking_level, 'garage') THEN 'garage' ELSE parking_level END AS parki_ak,
         CASE {_HOUSE} ELSE '{FALLBACK_HOUSING}' END AS house_ak
  FROM facts WHERE {ELIGIBLE_SQL}),
imputed AS (
  SELECT c.*, p.l1_t AS l1_parking, p.l2_t AS l2_parking, h.l1_t AS l1_housing, h.l2_t AS l2_housing,
         (p.l1_t + h.l1_t) / 2 AS l1_avg, (p.l2_t + h.l2_t) / 2 AS l2_avg,
         any_charging AND parking_ranking <= 2 AS lX_gar, any_charging AND parking_ranking <= 4 AS lX_lot
  FROM classed c
  LEFT JOIN study p ON p.variable = 'parki_ak' AND p.value = c.parki_ak
  LEFT JOIN study h ON h.variable = 'house_ak' AND h.value = c.house_ak)"""


def _imputed_sql(final: str) -> str:
    return with_ctes(*facts_ctes(), IMPUTED_CTE, final)


IMPUTE_CHARGING_RATES_SQL = _imputed_sql("SELECT * FROM imputed")
CHARGING_SUMMARY_SQL = _imputed_sql(
    "SELECT " + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" if not c.startswith("lX")
                          else f"avg(CAST({c} AS INTEGER)) AS {c}" for c in SUMMARY_COLUMNS) + " FROM imputed")
CHARGING_BY_VEHICLE_TYPE_SQL = _imputed_sql(
    """SELECT veh_size, veh_body, n,
              CASE WHEN gar IS NOT NULL THEN printf('%.1f%%', gar * 100) END AS lX_gar,
              CASE WHEN lot IS NOT NULL THEN printf('%.1f%%', lot * 100) END AS lX_lot
       FROM (SELECT veh_size, veh_body, count(*) AS n, avg(CAST(lX_gar AS INTEGER)) AS gar,
                    avg(CAST(lX_lot AS INTEGER)) AS lot FROM imputed GROUP BY veh_size, veh_body)
       ORDER BY gar DESC NULLS LAST, veh_size ASC NULLS LAST, veh_body ASC NULLS LAST""")
