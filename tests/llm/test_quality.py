"""The classifier: scores in linear time, held-out accuracy, and odd rows."""

import os

import numpy as np

from tests.conftest import data_root
from voltsurvey.llm.quality import FACTORS, FEATURES, FactorisationMachine, good_documents, scored_documents


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(0, 0.3, (FEATURES, 1 + FACTORS)))
    number, value = np.array([4, 9, 70, 5, 8]), rng.random(5)
    odds = model.parts(number, value, np.array([0, 3, 5]))[0]
    for got, own in zip(odds, ([0, 1, 2], [3, 4])):
        w, v, x = model.weights[number[own], 0], model.weights[number[own], 1:], value[own]
        pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(len(own)) for j in range(i))
        assert np.isclose(got, 0.3 + w @ x + pairs)


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = (scored_documents(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas())
    right = rows["predicted"] == rows["quality"]
    assert right[rows["quality"] == 1].mean() > 0.98
    assert right[rows["quality"] == 0].mean() > 0.8


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = [None, "", " ", "A good text, with words.", "### ### $$$ %%%", "x" * 100_000, "A good text, with words."]
    docs = spark.createDataFrame([(i if i else None, t, None if i % 2 else 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (6, 1), (None, 1), (5, None)], "doc_id long, quality int")
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {3, 6}
    assert good_documents(docs.limit(0), labels).count() == 0
    assert good_documents(docs, labels.limit(0)).count() == len(texts)
