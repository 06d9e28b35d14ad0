"""Document lengths from flat token files, with blocks that cut documents."""

import numpy as np
import pytest

from voltsurvey.llm.tokencounts import document_lengths

END = 9
# Ids made up for the test: empty documents, an open last one, one longer than blocks, no end at all.
FILES = {"a.bin": [1, 2, END, END, 3, END, 4, 5], "b.bin": [1] * 100 + [END] + [2] * 3 + [END], "sub/c.bin": [7] * 20, "d.bin": [], "e.bin": [END]}


def expected(ids):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == END:
            out.append((start, i - start))
            start = i + 1
    return out + [(start, len(ids) - start)] * (start < len(ids))


@pytest.mark.parametrize("block_bytes", [2, 6, 1 << 20])
def test_lengths(spark, tmp_path, block_bytes):
    (tmp_path / "sub").mkdir()
    for name, ids in FILES.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "_SUCCESS").write_bytes(b"x")
    rows = document_lengths(spark, f"file://{tmp_path}", END, block_bytes).collect()
    want = [(name, i, *d) for name, ids in FILES.items() for i, d in enumerate(expected(ids))]
    assert sorted(tuple(r) for r in rows) == sorted(want)


def test_half_an_id_is_an_error(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"abc")
    with pytest.raises(ValueError):
        document_lengths(spark, f"file://{tmp_path}", END)


def test_no_files(spark, tmp_path):
    assert document_lengths(spark, f"file://{tmp_path}", END).collect() == []
