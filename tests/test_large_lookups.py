"""Decoding gives the same table whether labels are inlined or joined."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, normalize
from voltsurvey.operators.decode import build_lookup
from voltsurvey.plans import census, decoding
from voltsurvey.plans.decoding import CODED
from voltsurvey.plans.inputs import HOUSEHOLD_SOURCE, VEHICLE_SOURCE, SurveyData


@pytest.mark.parametrize("copy", ["tables", "odd_tables"])
@pytest.mark.parametrize("source,table", [(HOUSEHOLD_SOURCE, "survey_households"), (VEHICLE_SOURCE, "survey_vehicles")])
def test_survey_answers(spark, request, copy, source, table):
    data = SurveyData(spark, request.getfixturevalue(copy))
    inlined, joined = (decoding.decode_survey(data.table(table), data.codebook, source, limit=n) for n in (50_000, 3))
    assert inlined.dtypes == joined.dtypes and all(t == "string" for c, t in joined.dtypes if c in CODED[source])
    assert normalize(map(tuple, inlined.collect())) == normalize(map(tuple, joined.collect()))
    audits = [decoding.unknown_codes(data.table(table), data.codebook, source, table, limit=n) for n in (50_000, 3)]
    assert audits[0].dtypes == audits[1].dtypes and sorted(audits[0].collect()) == sorted(audits[1].collect())


@pytest.mark.parametrize("job,sql", [
    (lambda c, d: census.household_extract(c, d, limit=3), census.CENSUS_HOUSEHOLD_EXTRACT_SQL),
    (lambda c, d: census.household_extract(c, d, "keep", limit=3), census.CENSUS_HOUSEHOLD_EXTRACT_KEEP_VALUES_SQL),
    (lambda c, d: census.unmapped_values(c, d, limit=3), census.CENSUS_UNMAPPED_VALUES_SQL)], ids=["null", "keep", "unmapped"])
def test_census_records(spark, odd_tables, odd_duck, job, sql):
    data = SurveyData(spark, odd_tables)
    assert_same_rows(job(data.census, data.dictionary), odd_duck, sql)


def test_more_labels_than_are_inlined(spark, tables):
    data = SurveyData(spark, tables)
    extra = spark.range(60_000).select(F.lit("VAL").alias("identifying_flag"), F.lit("PUMA").alias("pums_variable"), F.lit("C").alias("variable_type"), F.lit(5).alias("length"),
                                       *[F.concat(F.lit("x"), "id").alias(c) for c in ("starting_value", "ending_value", "description")], F.lit("z").alias("_file"), F.col("id").alias("_row"))
    more = data.dictionary.unionByName(extra)
    assert build_lookup(census.value_maps(data.census, more).toDF("column", "code", "label"), ["PUMA"]).maps is None
    assert census.household_extract(data.census, more).count() == data.census.count()
