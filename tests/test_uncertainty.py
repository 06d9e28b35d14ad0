"""Intervals, steadied shares and odds ratios against brute force on made-up households."""

import math
import random

import numpy as np
import pytest

from voltsurvey import jobs
from voltsurvey.plans import uncertainty
from voltsurvey.plans.uncertainty import charging_access_by_county_and_housing, charging_access_intervals, charging_access_odds, log_rising, resample_weights, strength_of


def fact_rows(spark, rows):
    return spark.createDataFrame([(s, "Panel", region, "ICEV", True, rank) for s, region, rank in rows],
                                 "sampno long, source string, region string, ev_cat string, any_charging boolean, parking_ranking int")


def test_intervals_match_a_plain_bootstrap(spark):
    rng, rows = random.Random(1), []
    for s in range(400):
        rank, region = rng.choice([1, 1, 3, 4, 9, None]), rng.choice(["North", "South", None])
        rows += [(s, region, rank)] * rng.choice([1, 1, 2, 5])
    facts = fact_rows(spark, rows)
    got = {(r.region, r.measure): r for r in charging_access_intervals(facts.repartition(5)).collect()}
    assert len(got) == 12 and got["all", "garage"].households == 400
    draws = np.random.default_rng(3)
    for region in ("North", "South", None, "all"):
        own = {}
        for s, place, rank in rows:
            if region in ("all", place) and rank is not None:
                yes, known = own.get(s, (0, 0))
                own[s] = yes + (rank <= 3), known + 1
        own.update({s: (0, 0) for s, place, rank in rows if region in ("all", place) and rank is None})
        values = np.array(list(own.values()))
        picks = draws.integers(0, len(values), (4000, len(values)))
        shares = values[picks, 0].sum(1) / values[picks, 1].sum(1)
        r = got[region, "carport"]
        assert math.isclose(r.share, values[:, 0].sum() / values[:, 1].sum())
        assert abs(r.se / shares.std() - 1) < 0.15
        assert abs(r.low - np.quantile(shares, 0.025)) < 0.4 * r.se and abs(r.high - np.quantile(shares, 0.975)) < 0.4 * r.se
    again = charging_access_intervals(facts.repartition(2)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got.values()))


def test_intervals_without_doubt_and_without_answers(spark):
    rows = [(1, "a", 1), (2, "a", 2), (3, "a", None), (4, "b", None)]
    got = {(r.region, r.measure): tuple(r)[2:] for r in charging_access_intervals(fact_rows(spark, rows)).collect()}
    assert got["b", "garage"] == (1, None, None, None, None)
    assert got["a", "garage"][:2] == (3, 1.0) and got["a", "garage"][2:] == (0.0, 1.0, 1.0)
    assert charging_access_intervals(fact_rows(spark, rows).limit(0)).count() == 0


def test_intervals_cover_the_truth():
    """Surveys of 200 households with a known share: about 95 in 100 intervals hold it."""
    rng, held = np.random.default_rng(8), 0
    for survey in range(300):
        can = rng.random(200) < 0.4
        weights = resample_weights(np.arange(200) + 1000 * survey, 400)
        low, high = np.quantile(can @ weights / weights.sum(0), [0.025, 0.975])
        held += low <= 0.4 <= high
    assert 0.90 < held / 300 < 0.99


def charging(spark, rows):
    return spark.createDataFrame([(i, "Panel", True, 1 if able else 9, *r) for i, (able, *r) in enumerate(rows)],
                                 "sampno long, source string, any_charging boolean, parking_ranking int, county string, housing string, region string, hh_income string, vehicle_class string")


def test_small_groups_lean_on_the_overall_share(spark):
    groups = {("A", "house"): (4000, 3000), ("B", "house"): (2, 0), ("C", "flat"): (300, 60), ("D", "flat"): (1, 1)}
    rows = [(i < able, county, housing, "r", "i", "1") for (county, housing), (n, able) in groups.items() for i in range(n)]
    got = {(r.county, r.housing): r for r in charging_access_by_county_and_housing(charging(spark, rows)).collect()}
    p = sum(k for _, k in groups.values()) / sum(n for n, _ in groups.values())
    for key, (n, able) in groups.items():
        r = got[key]
        assert (r.households, r.able, r.raw_share) == (n, able, able / n) and r.strength > 0
        assert min(p, able / n) < r.steadied_share < max(p, able / n)
    assert abs(got["A", "house"].steadied_share - 0.75) < 0.002 and 0.1 < got["B", "house"].steadied_share < p
    everyone = charging_access_by_county_and_housing(charging(spark, [(True, "A", "h", "r", "i", "1")] * 3)).collect()
    assert [(r.steadied_share, r.strength) for r in everyone] == [(1.0, None)]


def test_strength_is_the_likeliest():
    def likelihood(s, cells, p):
        return sum(math.log(s * p + j) for _, k in cells for j in range(k)) + sum(math.log(s * (1 - p) + j) for n, k in cells for j in range(n - k)) \
            - sum(math.log(s + j) for n, _ in cells for j in range(n))

    cells = [(10, 2), (50, 30), (7, 7), (200, 90), (3, 0)]
    p = sum(k for _, k in cells) / sum(n for n, _ in cells)
    found = strength_of(cells, p)
    assert likelihood(found, cells, p) >= max(likelihood(math.exp(k / 50), cells, p) for k in range(-200, 600)) - 1e-6
    assert strength_of([(1000, 500)] * 5, 0.5) > 1e6  # no more different than chance allows
    for x in (9e4, 1.1e5, 1e9):
        assert math.isclose(log_rising(x, 300), sum(math.log(x + j) for j in range(300)), rel_tol=1e-12)


def test_odds_hold_the_other_traits_equal(spark):
    """Income goes with charging only through housing, so its odds ratios stay near 1."""
    rng, rows = random.Random(2), []
    for _ in range(6000):
        house = rng.random() < 0.5
        rich = rng.random() < (0.8 if house else 0.2)
        rows.append((rng.random() < (0.8 if house else 0.3), "c", "house" if house else None, rng.choice("ns"), "high" if rich else "low", "1"))
    df = charging(spark, rows)
    got = {(r.trait, r.category): r for r in charging_access_odds(df).collect()}
    assert got["housing", "house"].odds_ratio / got["housing", None].odds_ratio == pytest.approx((0.8 / 0.2) / (0.3 / 0.7), rel=0.25)
    assert got["hh_income", "high"].odds_ratio == pytest.approx(1, abs=0.12) and got["hh_income", "high"].share > 0.6
    assert got["vehicle_class", "1"].odds_ratio == pytest.approx(1) and sum(r.households for (t, _), r in got.items() if t == "region") == 6000
    # At the maximum, each category's effect is what its households were able beyond expectation.
    effect = {k: math.log(r.odds_ratio) for k, r in got.items()}

    def excess(constant):
        total = dict.fromkeys(effect, 0.0)
        for able, _, *traits in rows:
            own = list(zip(uncertainty.TRAITS, traits))
            left = able - 1 / (1 + math.exp(-constant - sum(effect[k] for k in own)))
            for k in own:
                total[k] += left
        return total

    low, high = -5.0, 5.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle)["vehicle_class", "1"] > 0 else (low, middle)
    assert all(abs(v - effect[k]) < 1e-5 for k, v in excess(low).items())
    assert {r.odds_ratio for r in charging_access_odds(df.where("parking_ranking = 1")).collect()} == {1.0}


def test_jobs_on_all_tables(spark, odd_tables):
    for job in (jobs.charging_access_intervals, jobs.charging_access_by_county_and_housing, jobs.charging_access_odds):
        assert job(spark, odd_tables).count() > 0
