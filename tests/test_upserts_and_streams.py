"""Keyed merges, the fact-table upsert and the streaming jobs: reference SQL,
idempotent re-runs, any split into batches, and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from voltsurvey import jobs
from voltsurvey.operators.merge import KeyedTable
from voltsurvey.plans import upserts
from voltsurvey.sources.tables import SURVEY_HOUSEHOLDS, SURVEY_VEHICLES
from voltsurvey.streaming import households as streams

from tests.compare import assert_same_rows, normalize

CASES = [
    (jobs.survey_vehicle_merge, upserts.VEHICLE_MERGE_SQL),
    (jobs.survey_person_merge, upserts.PERSON_MERGE_SQL),
    (jobs.survey_household_history, upserts.HOUSEHOLD_HISTORY_SQL),
    (jobs.household_vehicle_stream_facts, upserts.FACT_TABLE_UPSERT_SQL),
    (jobs.survey_household_stream_upsert, streams.HOUSEHOLD_STREAM_UPSERT_SQL),
    (jobs.daily_response_counts, streams.DAILY_RESPONSE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)


def test_fact_table_upsert_matches_reference(spark, small_tables):
    from tests.conftest import duck_for

    assert_same_rows(jobs.fact_table_upsert(spark, small_tables), duck_for(small_tables),
                     upserts.FACT_TABLE_UPSERT_SQL)


def test_merge_is_idempotent_and_split_free(spark, tables):
    vehicles = spark.read.parquet(f"{tables}/survey_vehicles.parquet")
    def table():
        return KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", vehicles.schema, ["vehicle_num"])

    once = table().merge(vehicles)
    first = normalize(once.read().collect())
    assert normalize(once.merge(vehicles).read().collect()) == first
    split = table()
    for part in vehicles.randomSplit([0.3, 0.3, 0.4], seed=7):
        split.merge(part).tidy()
    assert normalize(split.read().collect()) == first


def test_latest_wins_whatever_the_arrival_order(spark):
    # Made-up answer rows: household 1 answers twice; the newer row arrives first.
    t0, t1 = dt.datetime(2019, 3, 1, 10), dt.datetime(2019, 3, 5, 10)
    cols = SURVEY_HOUSEHOLDS.fieldNames()

    def row(sampno, ts, housing):
        values = {c: None for c in cols}
        values.update(sampno=sampno, submitted_at=ts, region=1, hh_size=2, housing=housing)
        return tuple(values[c] for c in cols)

    newer = spark.createDataFrame([row(1, t1, 2), row(2, t0, 1)], SURVEY_HOUSEHOLDS)
    older = spark.createDataFrame([row(1, t0, 5), row(1, t0, 5)], SURVEY_HOUSEHOLDS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/h"
    table = KeyedTable(spark, path, SURVEY_HOUSEHOLDS, ["sampno"], order="submitted_at").merge(newer).merge(older)
    got = {r["sampno"]: r["housing"] for r in table.read().collect()}
    assert got == {1: 2, 2: 1}


def test_one_delivery_is_read_back_without_a_shuffle(spark, tmp_path):
    # Rows made up for the test: repeated and null keys, and a row without a time.
    rows = spark.createDataFrame([(1, "a", 1), (1, None, 2), (None, "c", 1), (None, "d", 3), (2, "e", None)], "k int, v string, t int")
    table = KeyedTable(spark, f"{tmp_path}/t", rows.schema, ["k"], order="t").merge(rows)
    want = {(1, None, 2), (None, "d", 3), (2, None, None)}
    assert "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in table.read().collect()} == want
    assert {tuple(r) for r in table.merge(rows.where("t = 1")).read().collect()} == want
    assert {tuple(r) for r in table.tidy().read().collect()} == want


def test_answers_and_parking_of_a_household_are_shuffled_together(spark, small_tables):
    households, vehicles = (spark.read.parquet(f"{small_tables}/survey_{n}.parquet") for n in ("households", "vehicles"))
    facts = upserts.facts_of_pairs(households.join(vehicles, "sampno"), jobs.SurveyData(spark, small_tables).codebook)
    assert facts._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 2  # the same one, read by both


def test_stream_restart_resumes_without_double_counting(spark, tables):
    """Answers arrive as several files; the job stops after the first files and
    is restarted with more, then once more with nothing new."""
    households = spark.read.schema(SURVEY_HOUSEHOLDS).parquet(f"{tables}/survey_households.parquet")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = households.randomSplit([0.25, 0.25, 0.25, 0.25], seed=3)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    table, ck = f"{state}/households", f"{state}/checkpoint"

    def run():
        stream = streams.household_stream(spark, landing + "/*", max_files_per_trigger=1)
        streams.upsert_household_stream(stream, table, ck)

    run()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    run()
    run()
    got = streams.current_households(spark, table)
    want = households.groupBy("sampno").agg(F.max("submitted_at").alias("submitted_at"))
    assert got.count() == want.count() == got.select("sampno").distinct().count()
    assert got.join(want, ["sampno", "submitted_at"], "left_anti").count() == 0


@pytest.mark.parametrize("job,sql", CASES[4:], ids=[c[0].__name__ for c in CASES[4:]])
def test_streams_read_a_folder_of_part_files(spark, small_tables, tmp_path, job, sql):
    from tests.conftest import duck_for

    for name in ("survey_households", "codebook_rows"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), duck_for(small_tables), sql)


def test_fact_table_is_the_same_in_batches(spark, small_tables):
    from voltsurvey.sources.tables import read_table

    households, vehicles, codebook = (read_table(spark, small_tables, t) for t in ("survey_households", "survey_vehicles", "codebook_rows"))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rebuilder = upserts.FactRebuilder(spark, state, households, vehicles.dropDuplicates(["vehicle_num"]), jobs.SurveyData(spark, small_tables).codebook)
    middle = F.lit("2019-04-15").cast("timestamp")
    for batch in (households.where("sampno < 0"), households.where(F.col("submitted_at") >= middle), households.where(F.col("submitted_at") < middle)):
        rebuilder.upsert(batch)
    assert normalize(rebuilder.fact_table().collect()) == normalize(jobs.fact_table_upsert(spark, small_tables).collect())


def test_history_is_the_same_in_any_deliveries(spark, small_tables, tmp_path):
    households = spark.read.schema(SURVEY_HOUSEHOLDS).parquet(f"{small_tables}/survey_households.parquet")
    versions = upserts.household_versions(spark, f"{tmp_path}/versions", households.schema)
    late = F.lit("2019-04-15").cast("timestamp")
    for part in (households.where(F.col("submitted_at") >= late), households.where("sampno % 3 = 0"), households.where(F.col("submitted_at") < late)):
        versions.merge(part).tidy()
    assert normalize(upserts.household_history(versions.read()).collect()) == normalize(jobs.survey_household_history(spark, small_tables).collect())


def test_unchanged_answers_make_no_new_version(spark):
    # Answers made up for the test.
    rows = [(1, "2019-01-03", 2, None), (1, "2019-01-01", 2, None), (1, "2019-01-05", None, "x"), (1, "2019-01-06", None, "X"), (1, "2019-01-07", 2, None), (2, "2019-01-01", 1, "")]
    versions = spark.createDataFrame(rows, "sampno long, submitted_at string, housing int, comments string")
    got = upserts.household_history(versions).drop("housing").collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 1, "2019-01-01", "2019-01-05", None), (1, 2, "2019-01-05", "2019-01-06", "x"), (1, 3, "2019-01-06", "2019-01-07", "X"),
        (1, 4, "2019-01-07", None, None), (2, 1, "2019-01-01", None, "")]


@pytest.mark.parametrize("first", ["households", "vehicles"])
def test_either_stream_can_come_first_and_stop(spark, small_tables, tmp_path, first):
    """One side arrives whole before the other does, which comes in two parts with a restart in between."""
    schemas = {"households": SURVEY_HOUSEHOLDS, "vehicles": SURVEY_VEHICLES}
    second = "vehicles" if first == "households" else "households"
    sides = {n: spark.read.schema(s).parquet(f"{small_tables}/survey_{n}.parquet") for n, s in schemas.items()}
    for name in sides:
        sides[name].limit(0).coalesce(1).write.parquet(f"{tmp_path}/{name}/empty")

    def arrive(name, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/new")
        arriving = [streams.table_stream(spark, f"{tmp_path}/{n}/*", s) for n, s in schemas.items()]
        streams.join_fact_streams(*arriving, f"{tmp_path}/pairs", f"{tmp_path}/checkpoint")

    arrive(first, sides[first])
    assert streams.vehicle_pairs(spark, f"{tmp_path}/pairs").read().count() == 0
    late = F.col("submitted_at") >= "2019-04-15" if second == "households" else F.col("vehno") > 1
    arrive(second, sides[second].where(late))
    arrive(second, sides[second].where(~late))
    facts = upserts.facts_of_pairs(streams.vehicle_pairs(spark, f"{tmp_path}/pairs").read(), jobs.SurveyData(spark, small_tables).codebook)
    assert normalize(facts.collect()) == normalize(jobs.fact_table_upsert(spark, small_tables).collect())
