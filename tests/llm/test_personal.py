"""Personal data: rules against plain regular expressions, what the model adds, and odd rows.

All addresses and numbers are made up for the test.
"""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltsurvey.llm import personal
from voltsurvey.llm.personal import KINDS, SpanModel, by_rules, digits_of, documents_with_personal_data, luhn, personal_spans, redacted, rewritten, train, unlike, windows

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """One search of the whole text for each kind."""
    valid = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
             "card": lambda t: 13 <= len(digits_of(t)) <= 19 and luhn(digits_of(t)), "phone": lambda t: 9 <= len(digits_of(t)) <= 15}
    return [(k, m.start(), m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if valid[kind](m.group())]


def test_rules_equal_plain_searches():
    rng = random.Random(3)
    pieces = ["1", "23", "456", "0007", "4111111111111111", "255", ".", ".", "-", " ", " ", "(", ")", "+", "+", "@", "a", "b.c", "_", "é", "\n", "x@y.z", "1.2.3.4", "+1 (017) 555-7713"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert by_rules(text) == plainly(text), text
        found += len(by_rules(text))
    assert found > 5000


def test_long_texts_take_linear_time():
    for unit in ("1", "a", "a@", "1 ", "1.", "+1 ", "@", "(at)", "1.1.1.1 "):
        text = unit * (300_000 // len(unit))
        by_rules(text)
        SpanModel(np.zeros((1, 4))).weights is None or windows(text)


@pytest.fixture(scope="module")
def written(spark):
    rng, words = random.Random(5), "the meeting is over and we write to them at once. Then, call or pay here".split()

    def sentence():
        return " ".join(rng.choices(words, k=9))

    def number(n):
        return "".join(rng.choices("0123456789", k=n))

    def card():
        start = number(15)
        return next(start + d for d in "0123456789" if luhn(start + d))

    make = [lambda: f"{rng.choice(words).strip('.,')}.{number(2)}@mail{number(1)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            card, lambda: f"+{number(1)} ({number(3)}) 555-{number(4)}"]
    return [(k, make[k](), sentence() + " ", " " + sentence()) for k in list(range(4)) * 150]


@pytest.fixture(scope="module")
def model(spark, written):
    docs = spark.createDataFrame([(i, b + t + a) for i, (_, t, b, a) in enumerate(written[:480])], "doc_id long, text string")
    return train(docs.repartition(5))


def test_other_ways_of_writing_are_found(written, model):
    rng, right, false = np.random.default_rng(2), 0, 0
    for kind, text, before, after in written[480:]:
        shown = rewritten(kind, text, rng)
        full = before + shown + after
        right += model.spans([(0, a, full[a:b]) for a, b in windows(full)]) == [(0, kind, len(before), len(before) + len(shown))]
        full = before + unlike(rng) + after
        false += bool(model.spans([(0, a, full[a:b]) for a, b in windows(full)]))
    assert right >= 110 and false <= 4  # of 120


def test_best_set_of_runs_equals_all_sets(model):
    """The dynamic programme against trying every set of runs that don't overlap."""
    rng = random.Random(9)
    for _ in range(60):
        text = "".join(rng.choices(["555", "017", "7713", " ", "-", "a", "(at)", "b", ".", "com", "12.5"], k=9))
        pieces = [(0, 0, text)]
        tokens = personal.Tokens(pieces)
        runs = [(i, j, s.max()) for a, b in tokens.runs() for i, j, s in zip(a, b, tokens.features(a, b) @ model.weights) if s.max() > 0]
        best = max((sum(r[2] for r in some) for n in range(4) for some in itertools.combinations(sorted(runs), n)
                    if all(p[1] <= q[0] for p, q in zip(some, some[1:]))), default=0)
        scores = {(int(tokens.start[i]), int(tokens.end[j - 1])): s for i, j, s in runs}
        assert np.isclose(sum(scores[a, b] for _, _, a, b in model.spans(pieces)), best, atol=1e-3)


def test_odd_rows(spark, model):
    texts = [None, "", "é ann.lee@example.org 漢字 10.0.0.1", "ring (017) 555-7713 or write to ann [at] example [dot] org today", "@" * 70_000, "12 " * 70_000, "x"]
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts + texts)], "doc_id long, text string, spans string, kind int")
    spans = personal_spans(F.col("text"), model)
    rows = docs.select("text", spans.alias("s")).withColumn("clean", redacted(F.col("text"), F.col("s"))).collect()
    assert [r.clean for r in rows[:4]] == [None, "", "é [email] 漢字 [ip]", "ring [phone] or write to [email] today"]
    assert [tuple(s) for s in rows[2].s] == [("email", 2, 21, True), ("ip", 25, 33, True)]
    assert rows[:7] == rows[7:] and len(rows) == 14 and not rows[6].s
    assert train(docs.limit(0)).spans([(0, 0, "(017) 555-7713")]) == []


def test_documents(spark, small_tables):
    import hashlib

    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()}
    rows = documents_with_personal_data(spark, small_tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        base = plainly(docs[r.doc_id])
        shown = [f"{KINDS[k]}:{a}:{b}" for k, a, b in base]
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(k == n for k, _, _ in base) for n in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest() and set(shown) <= set(r.spans.split(",")) | {""}
