"""Fill-in-the-middle rewriting against a word-by-word version, and back again."""

import hashlib
import re

from pyspark.sql import functions as F

from voltsurvey.llm import infilling
from voltsurvey.llm.infilling import infilled, infilled_documents, original

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Texts made up for the test.
TEXTS = [None, "", " ", "one", " one two  three\nfour\tfive ", "no <P> marker", "<M", "<S<P", "a<S b<P> c", "É ñ x   y 漢字 🙂 end",
         "\x00 \xff \x1c \x85 z", "word " * 30_000, "\n\n\n", "<P", "S> >", "one"]


def rewritten(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    pre, mid, suf = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return len(units), "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def test_odd_texts(spark, monkeypatch):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS * 12)] + [(None, "no id at all", None, 1), (3, "one", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, h1 int")
    got = infilled(docs).withColumn("back", original(F.col("text"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in got))) == sorted(repr((i, n, form, p, m, t)) for i, text, *_ in rows
                                                                     for n, form, p, m, t in [rewritten(i, text)])
    texts = {i: t or "" for i, t, *_ in rows}
    assert all(r.back == texts[r.doc_id] for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilled(docs.limit(0)).count() == 0


def test_slices_hold_all_rows():
    import pyarrow as pa
    texts = pa.array(["x" * n for n in (0, infilling.SLICE_BYTES * 2, 1, 1, infilling.SLICE_BYTES, 0)])
    parts = list(infilling.parts_of(texts))
    assert len(parts) == 4 and [r for at, n in parts for r in range(at, at + n)] == list(range(6))


def test_documents(spark, small_tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()}
    rows = infilled_documents(spark, small_tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, form, p, m, text = rewritten(r.doc_id, docs[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, p, m, hashlib.sha256(text.encode()).hexdigest(),
                            hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest())
