"""Tables that grow by small merges: size of writes, crashes, tidying and cleaning up."""

import random
import time

import pytest

from voltsurvey.operators.merge import KeyedTable

SCHEMA = "k int, v string"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def table(spark, path, **options):
    return KeyedTable(spark, f"{path}/t", rows(spark).schema, ["k"], **options)


def stored(t):
    return sorted((tuple(r) for r in t.read().collect()), key=str)


def test_groups_of_rows_replace_each_other(spark, tmp_path):
    t = table(spark, tmp_path, groups=True)
    assert stored(t) == []
    assert stored(t.merge(rows(spark))) == []
    t.merge(rows(spark, (1, "a"), (1, "b"), (2, "c"), (None, "n")))
    assert stored(t.merge(rows(spark), replaced=rows(spark, (1, None), (7, None)))) == [(2, "c"), (None, "n")]
    assert stored(t.merge(rows(spark, (2, "d"), (2, "d"), (None, "m")))) == [(2, "d"), (2, "d"), (None, "m")]
    assert stored(t.tidy()) == [(2, "d"), (2, "d"), (None, "m")]


def test_small_merges_write_only_their_rows(spark, tmp_path):
    t = table(spark, tmp_path)
    t.merge(spark.range(200_000).selectExpr("CAST(id AS INT) AS k", "uuid() AS v"))
    large = t.folders()[0].path
    for n in range(8):
        t.merge(rows(spark, *[(n * 5 + i, f"new {n}") for i in range(10)])).tidy()
    assert t.folders()[0].path == large  # never rewritten
    assert sum(spark.read.parquet(f.path).count() for f in t.folders()[1:]) <= 80
    assert len(t.folders()) <= 5
    assert t.read().count() == 200_000 and t.read().where("v LIKE 'new %'").count() == 45


@pytest.mark.parametrize("groups", [False, True])
def test_any_tidying_gives_the_same_table(spark, tmp_path, groups):
    rng, t, want = random.Random(6), table(spark, tmp_path, groups=groups), {}
    for n in range(7):
        batch = {rng.randrange(12): f"{n}" for _ in range(rng.randrange(5))}
        gone = {rng.randrange(12)} - set(batch) if groups else set()
        t.merge(rows(spark, *batch.items()), replaced=rows(spark, *[(k, None) for k in gone]) if groups else None)
        want = {k: v for k, v in (want | batch).items() if k not in gone}
        if rng.random() < 0.6:
            t.tidy()
        assert stored(t) == sorted(want.items(), key=str)


def test_crashes_leave_the_table_as_it_was(spark, tmp_path):
    t = table(spark, tmp_path).merge(rows(spark, (1, "a"))).merge(rows(spark, (1, "b"), (2, "c")))
    before = stored(t)

    def unfinished(write):
        known = set((tmp_path / "t").iterdir())
        write()
        (new,) = set((tmp_path / "t").iterdir()) - known
        (new / "_SUCCESS").unlink()
        return str(new)

    lost = [unfinished(lambda: t.merge(rows(spark, (3, "half")))), unfinished(t.tidy)]
    assert stored(t) == before
    later = table(spark, tmp_path)  # a new run
    assert stored(later.merge(rows(spark, (3, "d")))) == [*before, (3, "d")]
    assert stored(later.tidy()) == [*before, (3, "d")]
    assert set(lost) <= set(later.clean_up(0)) and stored(later) == [*before, (3, "d")]


def test_replaced_folders_go_after_a_time(spark, tmp_path):
    t = table(spark, tmp_path).merge(rows(spark, (1, "a"))).merge(rows(spark, (2, "b")))
    reading = t.read()
    t.tidy()
    assert t.clean_up() == [] and sorted(reading.collect()) == [(1, "a"), (2, "b")]  # still there for readers
    assert table(spark, tmp_path).clean_up(0) and len(list((tmp_path / "t").iterdir())) == 3  # not this run's own
    time.sleep(1.1)
    assert t.clean_up(1) == [] and len(list((tmp_path / "t").iterdir())) == 1
    assert stored(t) == [(1, "a"), (2, "b")]
