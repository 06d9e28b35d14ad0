"""Weighted household estimates from census dwelling records.

Occupied dwellings are housing units (``TYPE`` 1) with a tenure.  Counts are
sums of the dwelling weight ``WGTP``; standard errors use the 80 replicate
weights with the successive-difference formula
``se = sqrt(4/80 * sum_r (est_r - est)^2)``.  Every estimate is a single
grouped aggregate, combined in each map task before the shuffle, so an area
holding a large share of the records costs no more than any other.
"""

from __future__ import annotations

import functools
import operator
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsurvey.operators.decode import sql_ident
from voltsurvey.plans.census import DICTIONARY_CTE, code_text, constant_names, value_maps


HOUSING_UNIT = "1"
# Census units-in-building codes and the broad housing class of each.
BLD_CLASSES = [("01", "mobile"), ("02", "detached"), ("03", "attached"), ("04", "apartment"),
               ("05", "apartment"), ("06", "apartment"), ("07", "apartment"), ("08", "apartment"),
               ("09", "apartment"), ("10", "other")]
# Tenure codes and their crosstab columns.
TENURES = [("1", "owned_loan"), ("2", "owned_free"), ("3", "rented"), ("4", "no_rent")]
MOE90_FACTOR = 1.645
# Coded housing variables that the area summaries cover.
SUMMARY_VARIABLES = ["ACR", "BLD", "TEN", "VEH", "YBL", "FES", "HUPAC", "SRNT", "SVAL"]
# Vehicle-count codes at or above this fold into one top class.
VEHICLE_TOP = 3


def occupied(census: DataFrame, *required: str) -> DataFrame:
    """Housing units with a tenure, and non-NULL ``required`` columns."""
    cond = (F.col("TYPE") == HOUSING_UNIT) & F.col("TEN").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return census.where(cond)


def housing_class_of_bld(bld: Column) -> Column:
    expr = None
    for code, cls in BLD_CLASSES:
        expr = F.when(bld == code, cls) if expr is None else expr.when(bld == code, cls)
    return expr


def vehicle_class(count: Column, top: int = VEHICLE_TOP) -> Column:
    """'0', '1', ... with counts at or above ``top`` as e.g. '3+'."""
    return F.when(count >= top, F.lit(f"{top}+")).otherwise(count.cast("string"))


def replicate_columns(df: DataFrame) -> list[str]:
    return sorted((c for c in df.columns if re.match(r"^WGTP[0-9]+$", c)), key=lambda c: int(c[4:]))


def successive_difference_se(estimate: str, replicates: list[str]) -> Column:
    """``sqrt(4 / R * sum((replicate - estimate)^2))`` over R replicate
    estimates, from SQL expressions for the estimate and each replicate.
    Built as one expression: eighty replicates would otherwise cost hundreds
    of Column calls on the driver."""
    terms = " + ".join(f"pow(CAST({r} AS DOUBLE) - CAST({estimate} AS DOUBLE), 2)" for r in replicates)
    return F.expr(f"sqrt(CAST({4.0 / len(replicates)!r} AS DOUBLE) * ({terms}))")


def _weight_sum(column: str, alias: str) -> Column:
    return F.expr(f"sum(CAST({sql_ident(column)} AS BIGINT)) AS {sql_ident(alias)}")


def puma_weighted_household_counts(census: DataFrame) -> DataFrame:
    """Occupied households, persons and weighted mean vehicles per area."""
    veh = F.col("VEH").cast("int")
    w = F.col("WGTP").cast("long")
    return occupied(census).groupBy("PUMA").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(w).alias("households"),
        F.sum(w * F.col("NP")).alias("persons"),
        F.try_divide(F.sum(F.when(veh.isNotNull(), w * veh)),
                     F.sum(F.when(veh.isNotNull(), w)).cast("double")).alias("mean_vehicles"))


def replicate_weight_standard_errors(census: DataFrame) -> DataFrame:
    """Weighted occupied households per area with replicate standard errors."""
    reps = replicate_columns(census)
    agg = occupied(census).groupBy("PUMA").agg(
        F.sum(F.col("WGTP").cast("long")).alias("estimate"),
        *[_weight_sum(c, f"_r{i}") for i, c in enumerate(reps)])
    se = successive_difference_se("estimate", [f"_r{i}" for i in range(len(reps))])
    return agg.select("PUMA", "estimate", se.alias("se"), (se * MOE90_FACTOR).alias("moe90"))


def housing_class_weighted_counts(census: DataFrame) -> DataFrame:
    """Occupied dwellings and weighted households per broad housing class."""
    return occupied(census, "BLD").groupBy(housing_class_of_bld(F.col("BLD")).alias("housing_class")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("WGTP").cast("long")).alias("households"))


def vehicles_available_distribution(census: DataFrame) -> DataFrame:
    """Weighted households per area by vehicles kept at home, with shares.

    The share's denominator is a window over the aggregated rows of one area
    (at most one row per vehicle code), not over the records.
    """
    agg = occupied(census, "VEH").groupBy("PUMA", "VEH").agg(
        F.sum(F.col("WGTP").cast("long")).alias("households"))
    total = F.sum("households").over(Window.partitionBy("PUMA"))
    return agg.withColumn("share", F.try_divide(F.col("households").cast("double"), total.cast("double")))


def census_tenure_by_housing_class(census: DataFrame) -> DataFrame:
    """Weighted households by housing class and tenure, with total column and row."""
    w = F.col("WGTP").cast("long")
    agg = occupied(census, "BLD").withColumn("housing_class", housing_class_of_bld(F.col("BLD"))) \
        .rollup("housing_class").agg(
            F.grouping("housing_class").alias("_g"),
            *[F.coalesce(F.sum(F.when(F.col("TEN") == code, w)), F.lit(0)).cast("long").alias(name)
              for code, name in TENURES])
    total = functools.reduce(operator.add, [F.col(name) for _, name in TENURES])
    return agg.select("housing_class", (F.col("_g") == 1).alias("is_total"),
                      *[name for _, name in TENURES], total.alias("total"))


def puma_property_value_quantiles(census: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate unweighted quartiles of owner property value per area.

    ``percentile_approx`` keeps a bounded sketch per area and task (rank error
    about 1/``accuracy`` of the count), so no area is ever sorted whole.
    """
    q = F.percentile_approx("VALP", [0.25, 0.5, 0.75], accuracy)
    agg = census.where((F.col("TYPE") == HOUSING_UNIT) & F.col("VALP").isNotNull()).groupBy("PUMA").agg(
        F.count(F.lit(1)).alias("owners"), q.alias("_q"))
    return agg.select("PUMA", "owners", *[F.col("_q")[i].cast("int").alias(n)
                                          for i, n in enumerate(["p25", "p50", "p75"])])


def replicate_census_counts(census: DataFrame, *required: str, classes: Column | None = None) -> DataFrame:
    """Per housing class of occupied dwellings: the ``WGTP`` sum and one sum per
    replicate weight (``_r1`` .. ``_r80``)."""
    reps = replicate_columns(census)
    cls = classes if classes is not None else housing_class_of_bld(F.col("BLD"))
    return occupied(census, "BLD", *required).groupBy(cls.alias("housing_class")).agg(
        F.sum(F.col("WGTP").cast("long")).alias("households"),
        *[_weight_sum(c, f"_r{int(c[4:])}") for c in reps])


def puma_housing_summaries(census: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per area, housing variable and category: dwellings, weighted households,
    their share of the area, and the standard error.

    Dwellings are counted by code first, so labels are joined to one row per
    area and code.  Codes without a label, and missing ones, are the NULL
    category.  A variable that is constant, or has no labels, keeps its codes.
    """
    coded = census.select(*SUMMARY_VARIABLES)
    labels = value_maps(coded, dictionary, constant_names(coded), SUMMARY_VARIABLES).toDF("variable", "code", "label")
    labelled = labels.select("variable").distinct().withColumn("labelled", F.lit(True))
    reps = [sql_ident(c) for c in replicate_columns(census)]
    answers = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), code_text(c).alias("code")) for c in SUMMARY_VARIABLES]))
    by_code = (occupied(census).select("PUMA", F.expr("WGTP AS households"), *reps, answers.alias("answer"))
               .groupBy("PUMA", "answer.variable", "answer.code")
               .agg(F.count(F.lit(1)).alias("records"), *[F.expr(f"sum(bigint({c})) AS {c}") for c in ["households", *reps]]))
    category = F.when(F.col("labelled"), F.col("label")).otherwise(F.col("code"))
    cells = (by_code.join(labels, ["variable", "code"], "left").join(labelled, "variable", "left")
             .groupBy("PUMA", "variable", category.alias("category"))
             .agg(*[F.expr(f"sum({c}) AS {c}") for c in ["records", "households", *reps]]))
    total = F.sum("households").over(Window.partitionBy("PUMA", "variable"))
    return cells.select("PUMA", "variable", "category", "records", "households",
                        F.try_divide(F.col("households").cast("double"), total.cast("double")).alias("share"),
                        successive_difference_se("households", reps).alias("se"))


# ---------------------------------------------------------------- reference SQL

OCCUPIED_SQL = f"TYPE = '{HOUSING_UNIT}' AND TEN IS NOT NULL"
BLD_CLASS_SQL = "CASE " + " ".join(f"WHEN BLD = '{code}' THEN '{cls}'" for code, cls in BLD_CLASSES) + " END"
_REPS = [f"WGTP{r}" for r in range(1, 81)]

PUMA_WEIGHTED_HOUSEHOLD_COUNTS_SQL = f"""
SELECT PUMA, count(*) AS records, CAST(sum(WGTP) AS BIGINT) AS households,
       CAST(sum(CAST(WGTP AS BIGINT) * NP) AS BIGINT) AS persons,
       sum(CASE WHEN VEH IS NOT NULL THEN CAST(WGTP AS BIGINT) * CAST(VEH AS INTEGER) END)
         / nullif(CAST(sum(CASE WHEN VEH IS NOT NULL THEN WGTP END) AS DOUBLE), 0) AS mean_vehicles
FROM census_households WHERE {OCCUPIED_SQL} GROUP BY PUMA"""

REPLICATE_WEIGHT_STANDARD_ERRORS_SQL = f"""
SELECT PUMA, estimate, se, {MOE90_FACTOR} * se AS moe90 FROM (
  SELECT PUMA, CAST(sum(WGTP) AS BIGINT) AS estimate,
         sqrt(4.0 / 80 * ({" + ".join(f"pow(CAST(sum({r}) AS DOUBLE) - sum(WGTP), 2)" for r in _REPS)})) AS se
  FROM census_households WHERE {OCCUPIED_SQL} GROUP BY PUMA)"""

HOUSING_CLASS_WEIGHTED_COUNTS_SQL = f"""
SELECT {BLD_CLASS_SQL} AS housing_class, count(*) AS records, CAST(sum(WGTP) AS BIGINT) AS households
FROM census_households WHERE {OCCUPIED_SQL} AND BLD IS NOT NULL GROUP BY 1"""

VEHICLES_AVAILABLE_DISTRIBUTION_SQL = f"""
SELECT PUMA, VEH, households,
       CAST(households AS DOUBLE) / nullif(sum(households) OVER (PARTITION BY PUMA), 0) AS share
FROM (SELECT PUMA, VEH, CAST(sum(WGTP) AS BIGINT) AS households FROM census_households
      WHERE {OCCUPIED_SQL} AND VEH IS NOT NULL GROUP BY PUMA, VEH)"""

CENSUS_TENURE_BY_HOUSING_CLASS_SQL = f"""
SELECT housing_class, grouping(housing_class) = 1 AS is_total,
       {", ".join(f"CAST(coalesce(sum(CASE WHEN TEN = '{code}' THEN WGTP END), 0) AS BIGINT) AS {name}" for code, name in TENURES)},
       CAST({" + ".join(f"coalesce(sum(CASE WHEN TEN = '{code}' THEN WGTP END), 0)" for code, _ in TENURES)} AS BIGINT) AS total
FROM (SELECT *, {BLD_CLASS_SQL} AS housing_class FROM census_households WHERE {OCCUPIED_SQL} AND BLD IS NOT NULL)
GROUP BY ROLLUP (housing_class)"""

PUMA_HOUSING_SUMMARIES_SQL = "WITH " + DICTIONARY_CTE + ",\nanswers AS (" + " UNION ALL ".join(f"""
  SELECT t.*, '{c}' AS variable,
         CASE WHEN EXISTS (SELECT 1 FROM value_maps WHERE pums_variable = '{c}') THEN m.text ELSE t.{c} END AS category
  FROM census_households t LEFT JOIN value_maps m ON m.pums_variable = '{c}' AND m.value = t.{c}
  WHERE {OCCUPIED_SQL}""" for c in SUMMARY_VARIABLES) + f""")
SELECT PUMA, variable, category, count(*) AS records, CAST(sum(WGTP) AS BIGINT) AS households,
       CAST(sum(WGTP) AS DOUBLE) / nullif(sum(sum(WGTP)) OVER (PARTITION BY PUMA, variable), 0) AS share,
       sqrt(4.0 / 80 * ({" + ".join(f"pow(CAST(sum({r}) AS DOUBLE) - sum(WGTP), 2)" for r in _REPS)})) AS se
FROM answers GROUP BY PUMA, variable, category"""
