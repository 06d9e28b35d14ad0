"""Donor households for census dwellings."""

from collections import Counter

from pyspark.sql import functions as F

from voltsurvey import jobs
from voltsurvey.plans.matching import census_survey_match
from voltsurvey.plans.inputs import SurveyData

CLASSES = {"02": "detached", "03": "attached", "04": "apartment"}


def dwellings(spark, rows):
    return spark.createDataFrame([(f"s{i}", "00101", 10, "1", "1", bld, veh) for i, (bld, veh) in enumerate(rows)],
                                 "SERIALNO string, PUMA string, WGTP int, TYPE string, TEN string, BLD string, VEH string")


def test_matches_and_mix(spark):
    # Donors made up for the test: detached homes with 1 car, of which 30 % can charge, and with 2 cars; attached ones with 0.
    found = spark.createDataFrame([(i, "detached", i % 10 < 3, "1") for i in range(500)] + [(1000 + i, "detached", True, "2") for i in range(100)]
                                  + [(2000, "attached", False, "0")], "sampno long, housing_class string, can_charge boolean, vehicle_class string")
    census = dwellings(spark, [("02", "1")] * 6000 + [("02", "0")] * 6000 + [("02", "5")] * 5 + [("03", "1")] * 20 + [("04", "1")] * 20 + [(None, "1"), ("02", None)])
    rows = census_survey_match(census, found).collect()
    assert len(rows) == len({r.SERIALNO for r in rows}) == 12_045
    donors = {r.sampno: r for r in found.collect()}
    for r in rows:
        if r.match == "none":
            assert r.sampno is r.can_charge is None and r.housing_class == "apartment"
        else:
            donor = donors[r.sampno]
            assert donor.can_charge == r.can_charge and donor.housing_class == r.housing_class
            assert (r.match == "both") == (donor.vehicle_class == r.vehicle_class) == ((r.housing_class, r.vehicle_class) in {("detached", "1"), ("detached", "2")})
    same = [r for r in rows if r.match == "both"]
    assert abs(sum(r.can_charge for r in same) / len(same) - 0.3) < 0.03
    housing = Counter(r.sampno for r in rows if r.vehicle_class == "0" and r.housing_class == "detached")
    assert len(housing) > 590 and max(housing.values()) < 35  # all donors take part, about ten times each
    again = census_survey_match(census.repartition(7, "PUMA", F.rand()), found.repartition(5).orderBy(F.desc("sampno")))
    assert sorted(again.collect()) == sorted(rows)
    assert {r.match for r in census_survey_match(census, found.limit(0)).collect()} == {"none"}


def test_all_dwellings(spark, tables):
    rows = jobs.census_survey_match(spark, tables)
    counted = jobs.housing_class_weighted_counts(spark, tables).agg(F.sum("records")).first()[0]
    without_vehicles = SurveyData(spark, tables).census.where("TYPE = '1' AND TEN IS NOT NULL AND BLD IS NOT NULL AND VEH IS NULL").count()
    assert rows.count() == counted - without_vehicles == rows.select("SERIALNO").distinct().count()
    assert rows.where("match <> 'none' AND (sampno IS NULL OR can_charge IS NULL)").count() == 0
