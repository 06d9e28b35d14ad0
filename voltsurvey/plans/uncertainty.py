"""How sure the charging shares are: intervals, steadied shares and odds ratios.

All three reduce the households with Spark to tables whose size the answer
codes fix (regions, counties and housing types, cells of traits), so what is
fitted on the driver never grows with the number of households.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsurvey.plans import charging
from voltsurvey.plans.charging import ACCESS_LEVELS, REGIONAL_POWERTRAINS
from voltsurvey.plans.estimation import can_charge, general_sample
from voltsurvey.plans.facts import eligible_rows

RESAMPLES = 2000
ROWS_AT_ONCE = 500
EVERYWHERE = "all"
TRAITS = ("housing", "region", "hh_income", "vehicle_class")


# ---------------------------------------------------------------- bootstrap intervals

def resample_weights(households: np.ndarray, resamples: int) -> np.ndarray:
    """How often each household is drawn into each resample: Poisson numbers
    with mean 1, made from a hash of household and resample."""
    x = households.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = (x >> np.uint64(11)) / float(1 << 53)
    steps = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(steps, uniform, "right")


def charging_access_intervals(facts: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Regional and overall charging shares of vehicles with standard errors
    and 95 % intervals, by a bootstrap of households.

    Each household is first reduced to its numbers of rows, and of rows that
    meet a condition.  Tasks weigh these for all resamples at once and return
    one row of sums per region and resample.  The weights depend on the
    household only, so the result is the same under any partitioning.
    """
    names = [name for name, _ in ACCESS_LEVELS]
    counts = [f"{kind}_{name}" for name in names for kind in ("yes", "known")]
    rows = eligible_rows(facts).where(F.col("ev_cat").isin(*REGIONAL_POWERTRAINS))
    aggregates = [f(charging.can_charge(limit)).cast("long").alias(f"{kind}_{name}") for name, limit in ACCESS_LEVELS for kind, f in (("yes", F.count_if), ("known", F.count))]
    households = rows.groupBy("region", "sampno").agg(*aggregates)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                weights = resample_weights(part["sampno"].to_numpy(), resamples)
                values = np.stack([part[c].to_numpy() for c in counts], 1)
                regions = np.array(part["region"].to_pylist(), object)
                for region in set(regions.tolist()):
                    own = np.array([r == region for r in regions])
                    sums[region] = sums.get(region, 0) + weights[own].T @ values[own]
        for region, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([region] * resamples, pa.string()), pa.array(range(resamples), pa.int32()), *map(pa.array, total.T)], ["region", "resample", *counts])

    drawn = households.mapInArrow(weighed, f"region string, resample int, {', '.join(f'{c} long' for c in counts)}")
    drawn = drawn.groupBy("region", "resample").agg(*[F.sum(c).alias(c) for c in counts])
    exact = households.groupBy("region").agg(F.count(F.lit(1)).alias("households"), *[F.sum(c).alias(c) for c in counts])

    def with_total(df: DataFrame, *by: str) -> DataFrame:
        summed = [c for c in df.columns if c not in ("region", *by)]
        total = df.groupBy(*by).agg(*[F.sum(c).alias(c) for c in summed]).withColumn("region", F.lit(EVERYWHERE))
        return df.unionByName(total)

    def shares(df: DataFrame, *kept: str) -> DataFrame:
        return df.select("region", *kept, F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.try_divide(f"yes_{n}", f"known_{n}").alias("share")) for n in names])).alias("_s")).select("region", *kept, "_s.*")

    spread = shares(with_total(drawn, "resample")).groupBy(F.col("region").alias("_region"), F.col("measure").alias("_measure")).agg(
        F.stddev_pop("share").alias("se"), F.percentile("share", F.array(F.lit(0.025), F.lit(0.975))).alias("_ends"))
    found = shares(with_total(exact).where("households IS NOT NULL"), "households")
    return (found.join(spread, F.col("region").eqNullSafe(F.col("_region")) & (F.col("measure") == F.col("_measure")), "left")
            .select("region", "measure", "households", "share", *[F.when(F.col("share").isNotNull(), c).alias(n) for n, c in (("se", F.col("se")), ("low", F.col("_ends")[0]), ("high", F.col("_ends")[1]))]))


# ---------------------------------------------------------------- small groups

def log_rising(x: float, k: int) -> float:
    """log(x (x + 1) ... (x + k - 1)), also for an x far beyond k."""
    if x < 1e5:
        return math.lgamma(x + k) - math.lgamma(x)
    return (x + k - 0.5) * math.log1p(k / x) - k + k * math.log(x) + (1 / (x + k) - 1 / x) / 12


def strength_of(cells: list[tuple[int, int]], p: float) -> float:
    """How strongly groups resemble each other: the likeliest ``strength`` if
    each group's share comes from a beta distribution around ``p``.

    ``cells``: (rows, rows that are true) of each group.  Groups that differ no
    more than chance allows have no upper bound; then a very large number says so.
    """
    def likelihood(log_strength: float) -> float:
        s = math.exp(log_strength)
        return sum(log_rising(s * p, k) + log_rising(s * (1 - p), n - k) - log_rising(s, n) for n, k in cells)

    grid = [k / 4 for k in range(-100, 241)]
    best = max(grid, key=likelihood)
    low, high = best - 0.25, best + 0.25
    for _ in range(40):
        third = (high - low) / 3
        low, high = (low + third, high) if likelihood(low + third) < likelihood(high - third) else (low, high - third)
    return math.exp(max((best, (low + high) / 2), key=likelihood))


def charging_access_by_county_and_housing(charging_households: DataFrame) -> DataFrame:
    """Share of general-sample households that can charge, per county and
    housing type, with small groups pulled towards the overall share.

    A group counts as if ``strength`` more households had answered as all
    households did (empirical Bayes), so large groups hardly move.
    """
    groups = (general_sample(charging_households).where(F.col("county").isNotNull() & F.col("housing").isNotNull())
              .groupBy("county", "housing").agg(F.count(F.lit(1)).alias("households"), F.count_if(can_charge()).alias("able")))
    rows = [tuple(r) for r in groups.collect()]  # at most counties times housing types
    total, able = sum(r[2] for r in rows), sum(r[3] for r in rows)
    p = able / total if total else 0.0
    strength = strength_of([r[2:] for r in rows], p) if 0 < p < 1 else None
    steadied = [(*r, r[3] / r[2], p if strength is None else (r[3] + strength * p) / (r[2] + strength), strength) for r in rows]
    return charging_households.sparkSession.createDataFrame(
        steadied, "county string, housing string, households bigint, able bigint, raw_share double, steadied_share double, strength double")


# ---------------------------------------------------------------- traits held equal

def fit_effects(places: np.ndarray, n: np.ndarray, able: np.ndarray, effects: int) -> np.ndarray:
    """Effects that maximise the log-likelihood less half their sum of squares.

    ``places``: the numbers of each cell's categories; a constant is fitted
    too, without a penalty.  Newton's method with halved steps.
    """
    x = np.zeros((len(n), effects + 1))
    x[np.arange(len(n))[:, None], places] = 1
    x[:, effects] = 1
    penalty = np.append(np.ones(effects), 0)

    def goal(b: np.ndarray) -> float:
        odds = x @ b
        return float(able @ odds - n @ np.logaddexp(0, odds) - (penalty * b * b).sum() / 2)

    b = np.zeros(effects + 1)
    b[effects] = math.log(able.sum() / (n.sum() - able.sum()))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (able - n * chance) - penalty * b
        step = np.linalg.solve((x * (n * chance * (1 - chance))[:, None]).T @ x + np.diag(penalty), slope)
        while goal(b + step) < goal(b) and np.abs(step).max() > 1e-12:
            step = step / 2
        b = b + step
        if np.abs(step).max() < 1e-10:
            break
    return b[:effects]


def charging_access_odds(classed_households: DataFrame) -> DataFrame:
    """Per trait and category: households, share that can charge, and how the
    odds of charging differ from the average when the other traits are equal.

    ``classed_households``: charging households with their ``vehicle_class``.
    """
    cells = (general_sample(classed_households).groupBy(*TRAITS)
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(can_charge()).alias("able")).collect())  # as many as the answer codes allow
    categories = sorted({(t, r[t]) for r in cells for t in TRAITS}, key=lambda c: (c[0], c[1] is not None, c[1] or ""))
    number = {c: k for k, c in enumerate(categories)}
    places = np.array([[number[t, r[t]] for t in TRAITS] for r in cells], np.int64).reshape(-1, len(TRAITS))
    n, able = np.array([r["n"] for r in cells], float), np.array([r["able"] for r in cells], float)
    agree = able.sum() in (0, n.sum())
    effects = np.zeros(len(categories)) if agree else fit_effects(places, n, able, len(categories))
    rows = []
    for (trait, category), k in number.items():
        own = (places == k).any(1)
        rows.append((trait, category, int(n[own].sum()), float(able[own].sum() / n[own].sum()), float(math.exp(effects[k]))))
    return classed_households.sparkSession.createDataFrame(rows, "trait string, category string, households bigint, share double, odds_ratio double")
