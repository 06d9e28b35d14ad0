"""Importance resampling against a plain version with one dictionary per corpus."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from voltsurvey.llm.resampling import interned, ranked, resampled, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(docs, target, percent=10, least_words=20, seed=2024, sizes=(1, 1), buckets=10_000):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[k:k + n]) for n in range(sizes[0], sizes[1] + 1) for k in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for k, r in enumerate(fit[:percent * len(fit) // 100]):
        r[5] = k + 1
    return rows


def test_documents(spark, small_tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").select("text").collect()]
    want = sorted((r[0], *r[2:]) for r in plain_ranks(docs, target))
    assert sorted(tuple(r) for r in resampled_documents(spark, small_tables).collect()) == want


@pytest.mark.parametrize("sizes", [(1, 2), (2, 3)])
def test_odd_rows(spark, sizes):
    # Texts made up for the test.
    texts = [None, "", "--", "One two, ONE two one", "É é straße 漢字 x", "one\x00two\x7fthree", "one two " * 9000, "one two " * 9000, "x"]
    docs = [(i if i else None, t) for i, t in enumerate(texts * 3)]
    df = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, weight int, rank string").repartition(7)
    target, options = ["two one", None, "", "straße"], {"percent": 50, "least_words": 2, "sizes": sizes, "buckets": 50}
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(repr, (list(r) for r in ranked(df, goal, **options).collect()))) == sorted(map(repr, plain_ranks(docs, target, **options)))
    kept = resampled(df, goal, **options)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in plain_ranks(docs, target, **options) if r[5]}
    assert ranked(df.limit(0), goal, **options).count() == 0
    assert ranked(df, goal.limit(0), **options).count() == len(docs)


def test_colliding_keys_keep_their_own_slots(monkeypatch):
    import xxhash

    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda run: 3)  # every run gets the same key
    runs = [b"a", b"b", b"a", b"c", b"b", b"a"] * 4
    slot, holder = interned(runs)
    assert [runs[k] for k in holder[slot]] == runs
    assert len(np.unique(slot)) == 3


def test_close_documents_are_preferred(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, ("solar panel roof " if i % 10 == 0 else "green apple tree ") * 10) for i in range(400)], "doc_id long, text string")
    drawn = resampled(docs, spark.createDataFrame([("solar panel",)], "text string"))
    assert drawn.count() == 40 and drawn.where("doc_id % 10 = 0").count() == 40
