"""Groups of near duplicates must equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from voltsurvey.llm.components import connected_components
from voltsurvey.llm.simhash import PARTS, fingerprint_links, homes, near_duplicates, one_of_each_group


def union(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_value_is_near_its_home():
    home = homes()
    assert len(np.unique(home)) == 4096
    assert np.bitwise_count(home ^ np.arange(len(home), dtype=np.uint32)).max() == 3


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 230)] + [(7, 7)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = union({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != 7 and any(n in x and x[0] != x[1] for x in links)}


def test_all_close_fingerprints_are_linked(spark, monkeypatch):
    monkeypatch.setattr("voltsurvey.llm.simhash.GROUP_ROWS", 50)  # so that groups are split
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(100)}
    for v in list(values):
        for _ in range(6):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << b
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 4]
    rows = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert union(signed, [(r.a, r.b) for r in rows]) == union(signed, near)


def test_fingerprints_of_one_split_codeword_are_linked(spark, monkeypatch):
    monkeypatch.setattr("voltsurvey.llm.simhash.GROUP_ROWS", 50)  # so that the codeword 0 of each part is split
    rng = random.Random(3)
    values = set()
    while len(values) < 600:  # up to three bits in each part, so all are at home there
        bits = [b for first, size in PARTS for b in rng.sample(range(first, first + size), rng.randint(2, 3))]
        value = sum(1 << b for b in bits)
        moved = value ^ 1 << bits[0] ^ 1 << bits[2] ^ 1 << bits[-1]  # three bits away, one in each part
        values |= {value, moved}
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    rows = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert union(signed, [(r.a, r.b) for r in rows]) == union(signed, near)


# Texts made up for the test.
BASE = " ".join(f"word{i}" for i in range(300))
TEXTS = [None, "", " \n", "one", "ONE", "one two three", BASE, BASE.replace("word7 ", "other "), BASE + " end", BASE, "é ç\x1cx ñ", "unlike all others " * 3]


@pytest.fixture
def docs(spark):
    rows = [(10 + i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", "x"), (12, " \n", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string")


def test_documents(docs):
    prints = {10 + i: simhash(t) for i, t in enumerate(TEXTS)}
    links = [(a, b) for a in prints for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 4]
    groups = union(prints, links)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id])
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect()} - {None}) == sorted(set(groups.values()))


def test_empty_table(docs):
    assert near_duplicates(docs.limit(0)).collect() == []
