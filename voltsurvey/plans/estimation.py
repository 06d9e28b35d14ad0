"""Population estimates: scale survey charging shares to census households.

The survey says which share of households in each housing class could
charge at home; the census says how many occupied households each class
holds.  Their product, summed over classes, is the statewide estimate, and
its replicate-weight standard error treats the survey shares as fixed.

Raking adjusts survey household weights so that weighted housing-class and
vehicle-count totals match census totals.  All households of one
(housing class, vehicle class) cell share a weight, so iterative
proportional fitting runs on the cell table (at most classes x classes rows,
counted by Spark) and the weights are attached back to households with a
literal lookup: the per-household work is one aggregate and one projection.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsurvey.operators.decode import literal_map, sql_ident
from voltsurvey.plans.census_estimates import (
    housing_class_of_bld, occupied, replicate_census_counts, replicate_columns, successive_difference_se, vehicle_class,
)

# Survey housing codes and the census housing class each one matches.
SURVEY_HOUSING_CLASSES = [(1, "detached"), (2, "attached"), (3, "apartment"), (4, "mobile"), (5, "other")]
CHARGING_RANKING_LIMIT = 4
# The study's homes by housing class: all, with level 1 and with level 2 access.
STUDY_HOMES = [("detached", 201, 164, 84), ("attached", 42, 23, 9), ("apartment", 25, 6, 2), ("mobile", 9, 7, 2), ("other", 9, 7, 2)]
RAKE_TOLERANCE = 1e-9
RAKE_MAX_ROUNDS = 1000


def survey_housing_class(code: Column) -> Column:
    expr = None
    for c, cls in SURVEY_HOUSING_CLASSES:
        expr = F.when(code == c, cls) if expr is None else expr.when(code == c, cls)
    return expr


def can_charge(ranking_limit: int = CHARGING_RANKING_LIMIT) -> Column:
    """Charging answer allows it and best parking ranks at most the limit;
    an unknown ranking does not qualify."""
    return F.coalesce(F.col("any_charging") & (F.col("parking_ranking") <= ranking_limit), F.lit(False))


def general_sample(households: DataFrame) -> DataFrame:
    """Households with a known source that isn't the oversample of ZEV owners."""
    return households.where(F.col("source").isNotNull() & ~F.col("source").contains("ZEV"))


def vehicle_classes(households: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``households`` with ``vehicle_class``, from their number of distinct vehicles."""
    counts = vehicles.select("sampno", "vehicle_num").distinct().groupBy("sampno").agg(F.count(F.lit(1)).alias("_v"))
    return (households.join(counts, "sampno", "left")
            .withColumn("vehicle_class", vehicle_class(F.coalesce("_v", F.lit(0)))).drop("_v"))


def survey_class_shares(charging_households: DataFrame) -> DataFrame:
    """Per housing class of general-sample households: households and the
    share that could charge at home."""
    rows = general_sample(charging_households) \
        .withColumn("housing_class", survey_housing_class(F.col("housing_code"))) \
        .where(F.col("housing_class").isNotNull())
    return rows.groupBy("housing_class").agg(
        F.count(F.lit(1)).alias("survey_households"),
        F.avg(can_charge().cast("double")).alias("share"))


def statewide_home_charging_estimate(census_counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Census households per class times the survey share of the class."""
    joined = census_counts.select("housing_class", F.col("households").alias("census_households")) \
        .join(shares, "housing_class", "full")
    return joined.select(
        "housing_class", "census_households",
        F.coalesce("survey_households", F.lit(0)).cast("long").alias("survey_households"),
        "share", (F.col("census_households") * F.col("share")).alias("estimate"))


def statewide_estimate_standard_error(replicate_counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Statewide estimate and its successive-difference standard error."""
    reps = sorted((c for c in replicate_counts.columns if c.startswith("_r")), key=lambda c: int(c[2:]))
    both = replicate_counts.join(shares.where(F.col("share").isNotNull()), "housing_class", "inner")
    totals = both.agg(F.sum(F.col("households") * F.col("share")).alias("estimate"),
                      *[F.expr(f"sum({r} * share) AS {r}") for r in reps])
    total = "coalesce(estimate, 0.0D)"
    return totals.select(F.expr(total).alias("estimate"),
                         successive_difference_se(total, [f"coalesce({r}, 0.0D)" for r in reps]).alias("se"))


def home_charging_by_area(census: DataFrame, shares: DataFrame) -> DataFrame:
    """Per census area and basis: occupied households, how many could charge at
    home, their share, and the estimate's successive-difference standard error.

    A basis gives each housing class a rate: the survey's share, or the share
    of the study's homes with level 1 or level 2 access.  Dwellings of a class
    without a rate are left out.
    """
    study = [(f"study_{level}", c, access / homes) for c, homes, *counts in STUDY_HOMES for level, access in zip(("l1", "l2"), counts)]
    rates = (shares.where(F.col("share").isNotNull()).select(F.lit("survey").alias("basis"), "housing_class", F.col("share").alias("rate"))
             .union(census.sparkSession.createDataFrame(study, "basis string, housing_class string, rate double")))
    reps = [sql_ident(c) for c in replicate_columns(census)]
    per_class = (occupied(census, "BLD").groupBy("PUMA", housing_class_of_bld(F.col("BLD")).alias("housing_class"))
                 .agg(F.expr("sum(bigint(WGTP)) AS households"), *[F.expr(f"sum(bigint({r})) AS {r}") for r in reps]))
    totals = per_class.join(rates, "housing_class").groupBy("PUMA", "basis").agg(
        F.expr("sum(households) AS households"), F.expr("sum(households * rate) AS estimate"),
        *[F.expr(f"sum({r} * rate) AS {r}") for r in reps])
    return totals.select("PUMA", "basis", "households", "estimate", F.try_divide("estimate", "households").alias("share"),
                         successive_difference_se("estimate", reps).alias("se"))


def rake_cells(cells: list[tuple[str, str, int]], housing_targets: dict[str, float],
               vehicle_targets: dict[str, float], tol: float = RAKE_TOLERANCE,
               max_rounds: int = RAKE_MAX_ROUNDS) -> tuple[dict[tuple[str, str], float], bool]:
    """Iterative proportional fitting on (housing, vehicle, households) cells.

    Each round rescales weights within housing classes to their targets, then
    within vehicle classes.  Returns the cell weights and whether both margins
    matched within ``tol`` (relative) before ``max_rounds`` rounds.
    """
    w = {(h, v): 1.0 for h, v, _ in cells}
    n = {(h, v): k for h, v, k in cells}

    def margin(axis: int, key: str) -> float:
        return sum(n[c] * w[c] for c in w if c[axis] == key)

    def matched() -> bool:
        for axis, targets in ((0, housing_targets), (1, vehicle_targets)):
            for key in {c[axis] for c in w}:
                t = targets.get(key, 0.0)
                if abs(margin(axis, key) - t) > tol * abs(t):
                    return False
        return True

    for _ in range(max_rounds):
        for axis, targets in ((0, housing_targets), (1, vehicle_targets)):
            sums = {key: margin(axis, key) for key in {c[axis] for c in w}}
            for c in w:
                s = sums[c[axis]]
                if s > 0:
                    w[c] *= targets.get(c[axis], 0.0) / s
        if matched():
            return w, True
    return w, False


def rake_survey_weights(latest: DataFrame, vehicles: DataFrame, census: DataFrame) -> DataFrame:
    """Raked weights of each household's latest answers (housing known)."""
    hh = vehicle_classes(latest.select("sampno", survey_housing_class(F.col("housing")).alias("housing_class"))
                         .where(F.col("housing_class").isNotNull()), vehicles)
    cells = [(r["housing_class"], r["vehicle_class"], r["n"])
             for r in hh.groupBy("housing_class", "vehicle_class").agg(F.count(F.lit(1)).alias("n")).collect()]
    h_classes = sorted({c[0] for c in cells})
    v_classes = sorted({c[1] for c in cells})
    dwellings = occupied(census, "BLD", "VEH").select(
        housing_class_of_bld(F.col("BLD")).alias("h"), vehicle_class(F.col("VEH").cast("int")).alias("v"),
        F.col("WGTP").cast("long").alias("w")).where(F.col("h").isin(h_classes) & F.col("v").isin(v_classes))
    margins = dwellings.groupBy("h", "v").agg(F.sum("w").alias("w")).collect()
    housing_targets = {h: float(sum(r["w"] for r in margins if r["h"] == h)) for h in h_classes}
    vehicle_targets = {v: float(sum(r["w"] for r in margins if r["v"] == v)) for v in v_classes}
    weights, converged = rake_cells(cells, housing_targets, vehicle_targets)
    lookup = literal_map({f"{h}|{v}": float(x) for (h, v), x in weights.items()}) if weights else None
    key = F.concat_ws("|", "housing_class", "vehicle_class")
    weight = F.try_element_at(lookup, key) if lookup is not None else F.lit(None).cast("double")
    return hh.select("sampno", "housing_class", "vehicle_class", weight.alias("weight"),
                     F.lit(converged).alias("converged"))


def weighted_charging_shares_by_region(raked: DataFrame, charging_households: DataFrame) -> DataFrame:
    """Raked household charging shares per decoded region."""
    rows = raked.select("sampno", "weight").join(
        charging_households.select("sampno", "region", can_charge().alias("_ok")), "sampno", "inner")
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("households"), F.sum("weight").alias("weighted_households"),
        F.try_divide(F.sum(F.when(F.col("_ok"), F.col("weight")).otherwise(0.0)), F.sum("weight")).alias("share"))




# ---------------------------------------------------------------- reference SQL

def _estimate_ctes() -> list[str]:
    from voltsurvey.plans.census_estimates import BLD_CLASS_SQL, OCCUPIED_SQL
    from voltsurvey.plans.households import charging_households_ctes

    survey_class = "CASE " + " ".join(f"WHEN housing_code = {c} THEN '{cls}'" for c, cls in SURVEY_HOUSING_CLASSES) + " END"
    reps = ", ".join(f"sum(WGTP{r}) AS r{r}" for r in range(1, 81))
    return charging_households_ctes() + [
        f"""census_counts AS (
  SELECT {BLD_CLASS_SQL} AS housing_class, sum(WGTP) AS households, {reps}
  FROM census_households WHERE {OCCUPIED_SQL} AND BLD IS NOT NULL GROUP BY 1)""",
        f"""survey_shares AS (
  SELECT {survey_class} AS housing_class, count(*) AS survey_households,
         avg(CAST(coalesce(any_charging AND parking_ranking <= {CHARGING_RANKING_LIMIT}, false) AS INTEGER)) AS share
  FROM charging_households WHERE source IS NOT NULL AND NOT contains(source, 'ZEV') AND {survey_class} IS NOT NULL
  GROUP BY 1)"""]


def _with(final: str) -> str:
    from voltsurvey.sql import with_ctes

    return with_ctes(*_estimate_ctes(), final)


STATEWIDE_HOME_CHARGING_ESTIMATE_SQL = _with("""
SELECT coalesce(c.housing_class, s.housing_class) AS housing_class, CAST(c.households AS BIGINT) AS census_households,
       CAST(coalesce(s.survey_households, 0) AS BIGINT) AS survey_households, s.share,
       c.households * s.share AS estimate
FROM census_counts c FULL JOIN survey_shares s ON s.housing_class = c.housing_class""")

STATEWIDE_ESTIMATE_STANDARD_ERROR_SQL = _with(
    "SELECT coalesce(sum(c.households * s.share), 0) AS estimate, sqrt(4.0 / 80 * ("
    + " + ".join(f"pow(coalesce(sum(c.r{r} * s.share), 0) - coalesce(sum(c.households * s.share), 0), 2)"
                 for r in range(1, 81))
    + ")) AS se FROM census_counts c JOIN survey_shares s ON s.housing_class = c.housing_class "
      "WHERE s.share IS NOT NULL")
