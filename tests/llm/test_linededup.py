"""Repeated lines are taken out as a comparison of all pairs would have it."""

import random

import numpy as np
import pandas as pd
import pytest

from voltsurvey.llm.linededup import alike, band_keys, line_hashes, line_links, runs, signatures, similar, without_repeated_lines


def made_up_line(rng, words=12):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


def test_bands_find_similar_lines():
    rng = random.Random(5)
    first, second = [], []
    for _ in range(600):
        line = made_up_line(rng, 30)
        at = rng.randrange(len(line) - 12)
        first.append(line)
        second.append(line[:at] + "".join(rng.choices("xyz", k=rng.randint(1, 10))) + line[at + 5:])
    near = alike(pd.Series(first), pd.Series(second)).to_numpy()
    met = (band_keys(signatures(first)) == band_keys(signatures(second))).any(1)
    assert near.sum() > 300 and met[near].mean() > 0.98
    strangers = (band_keys(signatures(first)) == np.roll(band_keys(signatures(first)), 1, axis=0)).any(1)
    assert strangers.mean() < 0.01


@pytest.mark.parametrize("length", [12, 20, 25, 30, 40, 60, 75, 120])
def test_bands_find_similar_lines_of_every_length(length):
    rng = random.Random(length)
    first, second = [], []
    for _ in range(20_000):
        line = made_up_line(rng, 30)[:length]
        at = rng.choice([0, length, rng.randrange(length)])
        first.append(line)
        second.append(line[:at] + "".join(rng.choices("xyz", k=rng.randint(1, 1 + length // 12))) + line[at:])
    own = [(runs(a), runs(b)) for a, b in zip(first, second)]
    border = [i for i, (a, b) in enumerate(own) if 0.8 <= len(a & b) / len(a | b) < 0.86][:2000]
    near = border or [i for i, (a, b) in enumerate(own) if similar(a, b)]
    met = (band_keys(signatures([first[i] for i in near])) == band_keys(signatures([second[i] for i in near]))).any(1)
    assert len(near) > 300 and met.mean() > 0.97


def joined(nodes, links):
    """The nodes of each group that the links join."""
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


@pytest.mark.parametrize("small_group, cells", [(1000, 1 << 24), (1000, 0), (40, 1 << 24)])
def test_copies_edited_on_their_own_are_joined(spark, monkeypatch, small_group, cells):
    monkeypatch.setattr("voltsurvey.llm.linededup.MATRIX_CELLS", cells)  # 0, so that holders are counted
    monkeypatch.setattr("voltsurvey.llm.linededup.SMALL_GROUP", small_group)  # 40, so that groups are split
    rng = random.Random(7)
    lines = []
    for _ in range(2):
        original = made_up_line(rng, 30)
        lines.append(original)
        for _ in range(200):
            copy = original
            for at in rng.sample(range(len(original)), 2):
                copy = copy[:at] + rng.choice("uvwxyz") + copy[at + 1:]
            lines.append(copy)
    lines = sorted(set(lines))
    hashes, keys, own = line_hashes(lines).view(np.int64).tolist(), band_keys(signatures(lines)), [runs(x) for x in lines]
    near = [(hashes[i], hashes[j]) for i in range(len(lines)) for j in range(i) if (keys[i] == keys[j]).any() and similar(own[i], own[j])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    members = spark.createDataFrame([(k, h) for h, row in zip(hashes, keys.tolist()) for k in row], "key long, line long")
    want = joined(hashes, near)
    assert max(map(len, want)) > 190
    assert joined(hashes, [(r.a, r.b) for r in line_links(docs, members).collect()]) == want


def test_documents(spark):
    rng = random.Random(6)
    lines = [made_up_line(rng) for _ in range(8)]
    near = lines[0][:-1] + "é"
    texts = {1: [lines[0], "short", lines[1]], 2: ["short", near, lines[2]], 3: [lines[0], lines[1]], 4: [lines[3], lines[3], "short"],
             5: ["", "", lines[4]], 6: [lines[5] + "x" * 40_000], 7: [lines[4]], 8: ["日本語のテキスト" * 5], 9: ["日本語のテキスト" * 5 + "!"]}
    rows = [(i, "\n".join(t), 7, "x") for i, t in texts.items()] + [(None, lines[0], 7, "x"), (10, None, None, "x"), (11, "", 0, "x"), (3, "\n".join(texts[3]), 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, line string")
    got = without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"]
    rows = got.collect()
    found = {r.doc_id: (r.text, r.lines_removed) for r in rows}
    assert len(rows) == 13
    assert found == {
        1: ("\n".join(texts[1]), 0), 2: (lines[2], 2), 3: ("", 2), 4: (lines[3], 2), 5: ("\n\n" + lines[4], 0),
        6: (texts[6][0], 0), 7: ("", 1), 8: (texts[8][0], 0), 9: ("", 1), None: (lines[0], 0), 10: (None, 0), 11: ("", 0)}
    assert all(r.n_chars == len(r.text) for r in rows if r.lines_removed)
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_documents_as_all_pairs_would_have_them(spark):
    rng = random.Random(9)
    originals = [made_up_line(rng, 30)[:rng.choice([1, 5, 9, 14, 22, 35, 60, 150])] for _ in range(60)]
    texts = []
    for _ in range(150):
        own = []
        for line in rng.choices(originals, k=rng.randint(0, 6)):
            at = rng.randrange(len(line) + 1)
            own.append(line[:at] + rng.choice(["", "", "x", "yz"]) + line[at:])
        texts.append(own)
    places = [(i, at, line) for i, own in enumerate(texts) for at, line in enumerate(own)]
    distinct = sorted({line for *_, line in places if line.strip()})
    sets = [runs(line) for line in distinct]
    near = [(distinct[i], distinct[j]) for i in range(len(distinct)) for j in range(i) if sets[i] and sets[j] and similar(sets[i], sets[j])]
    first = {}
    for group in joined(distinct, near):
        kept = min((i, at) for i, at, line in places if line in group)
        first |= dict.fromkeys(group, kept)
    want = {str(i): "\n".join(line for at, line in enumerate(own) if first.get(line, (i, at)) == (i, at)) for i, own in enumerate(texts)}
    rows = [(f"{i:04}", "\n".join(own), 0) for i, own in enumerate(texts)]  # ids may be texts
    got = {str(int(r.doc_id)): r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id string, text string, n_chars int")).collect()}
    assert got == want
