"""Models, raking and approximate counts, checked by brute force, margins and
held-out accuracy."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from voltsurvey import jobs
from voltsurvey.plans import estimation, modeling
from voltsurvey.sources.tables import SURVEY_HOUSEHOLDS


def test_classifier_scores_everyone_and_beats_chance(spark, tables):
    scores = jobs.charging_access_classifier(spark, tables)
    rows = scores.collect()
    households = pq.read_table(f"{tables}/survey_households.parquet", columns=["sampno"]).to_pandas()
    assert len(rows) == households["sampno"].nunique()
    held_out = [r for r in rows if not r["in_training"]]
    assert held_out and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    accuracy = sum(r["predicted"] == r["can_charge"] for r in held_out) / len(held_out)
    majority = max(sum(r["can_charge"] for r in held_out), sum(1 - r["can_charge"] for r in held_out)) / len(held_out)
    assert accuracy > majority


def _household(sampno, region, housing, options):
    cols = SURVEY_HOUSEHOLDS.fieldNames()
    values = {c: None for c in cols}
    values.update(sampno=sampno, submitted_at=dt.datetime(2019, 2, 1), region=region, housing=housing, hh_size=1)
    for k, v in enumerate(options, start=1):
        values[f"home_parking_{k}"] = v
    return tuple(values[c] for c in cols)


def test_imputation_draws_from_the_finest_cell(spark):
    # Made-up households: region 1 / housing 1 donors pick option 1 or 2;
    # region 2 has no housing-2 donors, so the region's donors are used.
    opt = lambda *sel: [1 if k in sel else 0 for k in range(1, 11)]
    skipped = [None] * 10
    rows = [_household(1, 1, 1, opt(1)), _household(2, 1, 1, opt(1)), _household(3, 1, 1, opt(2)),
            _household(4, 1, 1, skipped),
            _household(5, 2, 1, opt(3)), _household(6, 2, 2, skipped),
            _household(7, 3, None, opt(4)), _household(8, 3, None, skipped),
            _household(9, 1, 1, [1, None, 0, 0, 0, 0, 0, 0, 0, 0])]
    got = {r["sampno"]: r for r in modeling.impute_parking(spark.createDataFrame(rows, SURVEY_HOUSEHOLDS)).collect()}
    pick = lambda r: [k for k in range(1, 11) if r[f"home_parking_{k}"] == 1]
    assert pick(got[4]) in ([1], [2]) and got[4]["donor_cell"] == "region+housing"
    assert pick(got[6]) == [3] and got[6]["donor_cell"] == "region"
    assert pick(got[8]) == [4] and got[8]["donor_cell"] == "region+housing"
    assert not got[9]["parking_imputed"] and got[9]["home_parking_2"] is None
    assert [s for s, r in got.items() if r["parking_imputed"]] == [4, 6, 8]


def test_raking_matches_both_census_margins(spark, tables):
    raked = jobs.rake_survey_weights(spark, tables).collect()
    assert raked and all(r["converged"] for r in raked)
    census = pq.read_table(f"{tables}/census_households.parquet",
                           columns=["TYPE", "TEN", "BLD", "VEH", "WGTP"]).to_pandas()
    occ = census[(census.TYPE == "1") & census.TEN.notna() & census.BLD.notna() & census.VEH.notna()].copy()
    bld = dict(estimation.__dict__["SURVEY_HOUSING_CLASSES"])
    cls = {code: c for code, c in [("01", "mobile"), ("02", "detached"), ("03", "attached"), ("10", "other")]}
    occ["h"] = occ.BLD.map(lambda b: cls.get(b, "apartment"))
    occ["v"] = occ.VEH.astype(int).map(lambda v: "3+" if v >= 3 else str(v))
    survey_h = {r["housing_class"] for r in raked}
    survey_v = {r["vehicle_class"] for r in raked}
    occ = occ[occ.h.isin(survey_h) & occ.v.isin(survey_v)]
    assert set(bld.values()) >= survey_h
    for col, key in [("h", "housing_class"), ("v", "vehicle_class")]:
        targets = occ.groupby(col)["WGTP"].sum().to_dict()
        for k in {r[key] for r in raked}:
            total = sum(r["weight"] for r in raked if r[key] == k)
            assert total == pytest.approx(targets.get(k, 0.0), rel=1e-7)


def test_rake_cells_against_hand_worked_case():
    cells = [("a", "x", 1), ("a", "y", 1), ("b", "x", 1), ("b", "y", 1)]
    w, ok = estimation.rake_cells(cells, {"a": 30.0, "b": 10.0}, {"x": 20.0, "y": 20.0})
    assert ok
    assert w[("a", "x")] + w[("a", "y")] == pytest.approx(30.0)
    assert w[("a", "x")] + w[("b", "x")] == pytest.approx(20.0)


def test_approx_households_per_county_within_five_percent(spark, tables):
    from pyspark.sql import functions as F

    got = {r["county"]: r for r in jobs.approx_households_per_county(spark, tables).collect()}
    exact = {r["county"]: r for r in jobs.survey_households_decoded(spark, tables).groupBy("county").agg(
        F.countDistinct("sampno").alias("households"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(got) == set(exact)
    for county, want in exact.items():
        assert abs(got[county]["households"] - want["households"]) <= 0.05 * want["households"]
        assert got[county]["rows"] == want["rows"]


def test_weighted_shares_use_raked_weights(spark, tables):
    shares = jobs.weighted_charging_shares_by_region(spark, tables).collect()
    raked = jobs.rake_survey_weights(spark, tables).collect()
    assert sum(r["households"] for r in shares) == len(raked)
    assert sum(r["weighted_households"] for r in shares) == pytest.approx(sum(r["weight"] for r in raked))
    assert all(0.0 <= r["share"] <= 1.0 for r in shares)


def test_imputation_keeps_the_mix_of_answers(spark):
    # Made-up households: a quarter of the donors pick option 2, the rest option 1.
    picks = [[int(k == (2 if i % 4 == 0 else 1)) for k in range(1, 11)] for i in range(400)]
    rows = [_household(i, 1, 1, p) for i, p in enumerate(picks)] + [_household(1000 + i, 1, 1, [None] * 10) for i in range(1000)]
    got = modeling.impute_parking(spark.createDataFrame(rows, SURVEY_HOUSEHOLDS)).where("parking_imputed").toPandas()
    assert len(got) == 1000 and 0.2 < got["home_parking_2"].mean() < 0.3


def test_home_charging_by_area_adds_up_to_the_state(spark, tables):
    rows = jobs.home_charging_by_area(spark, tables).collect()
    state = jobs.statewide_estimate_standard_error(spark, tables).first()
    assert sum(r["estimate"] for r in rows if r["basis"] == "survey") == pytest.approx(state["estimate"])
    assert {r["basis"] for r in rows} == {"survey", "study_l1", "study_l2"}


def test_home_charging_by_area_by_hand(spark):
    # Two made-up dwellings in one area, with two replicate weights.
    census = spark.createDataFrame([("1", "00101", "1", "02", 10, 12, 10), ("1", "00101", "1", "03", 5, 5, 9)],
                                   "TYPE string, PUMA string, TEN string, BLD string, WGTP int, WGTP1 int, WGTP2 int")
    shares = spark.createDataFrame([("detached", 0.5)], "housing_class string, share double")
    got = {r["basis"]: r for r in estimation.home_charging_by_area(census, shares).collect()}
    assert tuple(got["survey"])[2:] == pytest.approx((10, 5.0, 0.5, (4 / 2 * (1.0 ** 2)) ** 0.5))
    assert tuple(got["study_l2"])[2:5] == pytest.approx((15, 10 * 84 / 201 + 5 * 9 / 42, (10 * 84 / 201 + 5 * 9 / 42) / 15))
