"""Labels and places must equal those of a plain search over all words."""

import re
from math import ceil

from voltsurvey.llm import licenses
from voltsurvey.llm.licenses import BASE_PHRASES, NOTICES, licensed_documents, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WRAPPED = {
    "bsd": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above""",
}
# Texts made up for the test.
TEXTS = [
    None, "", "---", "Released under the MIT License.", "mit\nlicense MIT-LICENSE, mit the license", "The license of MIT is general, public license",
    "Licensed under the Apache License, Version 2.0.\nGNU General\nPublic License", "x Licensed under CC BY-NC 4.0. x", "Licensed under CC BY 4.0",
    "redistribution and use in source and binary forms with modification", "lıcense mit", "permission is hereby granted to any person",
    "This program is free software: you can redistribute it and/or modify it", "word " * 30_000 + "apache license", "MIT License " * 500,
    "word " * 70 + WRAPPED["bsd"] + " word" * 70, WRAPPED["isc"], "redistribution and use in source " + "word " * 40 + "binary forms with or without modification are permitted",
]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text):
    own = words(text)
    places = [(i, label) for label, p in BASE_PHRASES.items() for i in range(len(own)) if own[i:i + len(p.split())] == p.split()]
    best = {}
    for label, notice in NOTICES:
        length = ceil(len(notice.split()) / 0.8 - 1e-9)
        for i in range(max(1, len(own) - length + 1)):
            share = len(set(own[i:i + length]) & set(notice.split())) / len(set(notice.split()))
            if share >= 0.8 - 1e-9:
                best[label] = max(share, best.get(label, 0))
    starts, base = [i for i, _ in places], {label for _, label in places}
    return (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(best))), 1.0 if places else max(best.values(), default=0.0))


def test_equals_a_plain_search(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "x"), (3, TEXTS[3], "y")]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r) for r in licensed_documents(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *expected(t)) for i, t, _ in rows), key=str)


def test_words_are_those_of_a_plain_search(spark):
    # Texts made up for the test: separators at both ends, and capitals that only a full lower-casing would change.
    texts = [*TEXTS, " ", "a", "--MIT--", "\x00A\x7fB\n", "ÄPFEL Äpfel", "M\u0130T LICENSE", "LI\u212aE like", "\U0001f600MIT \U0001f600", "\u00a0MIT\u2028LICENSE"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert {r.id: r.words for r in rows.select("id", words_of(rows.text).alias("words")).collect()} == {i: words(t) for i, t in enumerate(texts)}


def test_texts_are_cut_into_words_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plans, calls = [], []
    monkeypatch.setattr(licenses, "saved", lambda df, name, save=licenses.saved: plans.append(df) or save(df, name))
    monkeypatch.setattr(licenses, "words_of", lambda text, cut=words_of: calls.append(text) or cut(text))
    licensed_documents(spark, str(tmp_path))
    assert len(calls) == 1
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("split(") for df in plans] == [1]


def test_wrapped_notices(spark, tmp_path):
    spark.createDataFrame(list(WRAPPED.items()), "doc_id string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: (r.labels, r.score) for r in licensed_documents(spark, str(tmp_path)).collect()} == {k: (k, 1.0) for k in WRAPPED}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert licensed_documents(spark, str(tmp_path)).collect() == []
