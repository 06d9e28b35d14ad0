"""Benchmark windows found must equal those of a word-by-word search."""

import hashlib
import re

from voltsurvey.llm.decontaminate import contaminated_documents, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"w{i}" for i in range(25))
# Rows made up for the test.
ITEMS = [(1, LONG), (2, "Three short words"), (10, LONG), (3, "  ... "), (4, None), (None, "anonymous item text"), (5, "École 123 ünï")]
DOCS = [
    (0, None), (1, ""), (2, "!!!"), (3, f"before {LONG.upper()}, after"), (4, " ".join(LONG.split()[3:12])),
    (5, "x " + "; ".join(LONG.split()[3:13])), (6, "three\nshort--words, three short words"), (7, "École 123 ünï école"),
    (8, "École"), (None, "three short words"), (9, "an Anonymous item text"), (10, "words " * 3000 + LONG), (11, "three short"),
    (12, "words"), (13, f"{LONG} {LONG}"), (14, "three short words"), (14, "three short words"),
]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text):
    own, hit, items = words(text), set(), set()
    for item_id, item in ITEMS:
        every = words(item)
        for i in range(max(1, len(every) - 9) if every else 0):
            w = every[i:i + 10]
            for at in range(len(own) - len(w) + 1):
                if own[at:at + len(w)] == w:
                    hit |= set(range(at, at + len(w)))
                    items |= {str(item_id)} - {"None"}
    return len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def test_equals_a_plain_search(spark, tmp_path):
    spark.createDataFrame([(*r, 1) for r in DOCS], "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted((tuple(r) for r in contaminated_documents(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *expected(t)) for i, t in DOCS), key=str)
    docs, benchmark = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "benchmark"))
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in DOCS if not expected(t)[-1]]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame(DOCS[:5], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert not any(r.contaminated for r in contaminated_documents(spark, str(tmp_path)).collect())
