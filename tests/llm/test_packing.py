"""Packed sequences must hold every token of every document once, in few sequences."""

import numpy as np

from voltsurvey.llm.bpe import encoded_documents, special_id, tokenizer_json
from voltsurvey.llm.packing import best_fit_decreasing, pack, packed_documents


def plain_best_fit(sizes, length):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits)[1]] -= size
        else:
            rooms.append(length - size)
    return sorted(rooms)


def test_equals_a_search_of_all_sequences():
    rng = np.random.default_rng(3)
    for length in (1, 7, 64, 100):
        sizes = rng.integers(1, length + 1, 300)
        used = np.bincount(best_fit_decreasing(sizes, length), sizes)
        assert sorted(length - used) == plain_best_fit(sizes.tolist(), length)


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr("voltsurvey.llm.packing.GROUP_TOKENS", 300)
    rng = np.random.default_rng(4)
    docs = {i: rng.integers(0, 90, n).tolist() for i, n in enumerate([0, 1, 15, 16, 17, 31, 32, 500, *rng.integers(0, 40, 200)])}
    docs[1000] = None
    coded = spark.createDataFrame([(i, ids, 1) for i, ids in docs.items()], "doc_id long, ids array<int>, positions int")
    rows, found = pack(coded, 99, 16).collect(), {}
    for r in rows:
        assert len(r.ids) == len(r.positions) == 16
        start = 0
        for end, doc, at in zip(r.segment_ends, r.doc_ids, r.doc_starts):
            assert r.positions[start:end] == list(range(end - start))
            found.setdefault(doc, {})[at] = r.ids[start:end]
            start = end
        assert r.ids[start:] == [99] * (16 - start)
    assert {d: sum((p[at] for at in sorted(p)), []) for d, p in found.items()} == {d: (ids or []) + [99] for d, ids in docs.items()}
    assert pack(coded.limit(0), 99).collect() == []


def test_copies_and_null_ids_are_all_packed(spark):
    coded = spark.createDataFrame([(None, [1]), (None, [1]), (3, [1, 2]), (3, [1, 2])], "doc_id long, ids array<int>")
    rows = pack(coded.coalesce(1), 9, 32).collect()
    assert sorted(sum((r.doc_ids for r in rows), []), key=str) == [3, 3, None, None]


def test_all_documents_are_packed_whole(spark, small_tables):
    tokenizer, found = tokenizer_json(), {}
    for r in packed_documents(spark, small_tables).collect():
        for start, end, doc, at in zip([0, *r.segment_ends], r.segment_ends, r.doc_ids, r.doc_starts):
            found.setdefault(doc, {})[at] = r.ids[start:end]
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    want = {r.doc_id: [*(r.ids or []), special_id(tokenizer)] for r in encoded_documents(docs, tokenizer).collect()}
    assert {d: sum((p[at] for at in sorted(p)), []) for d, p in found.items()} == want
