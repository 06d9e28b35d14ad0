"""Encoding must equal the tokenizers library, whatever the text holds."""

import hashlib
import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from voltsurvey.llm.bpe import TOKENIZER_FILE, TextEncoder, bpe_round_trip, decode, encode, tokenizer_json

# Texts made up for the test: odd spacing, marks, scripts and special tokens.
TEXTS = [
    None, "", "   ", "Hello, world!  it's  we'll DON'T", "a\x1cb\x85c d e ́x", "<|endoftext|>a<|ENDOFTEXT|> <|x",
    "ÉTÉ été été ΑΣ ΣΑΣ İstanbul ǅ ß ﬁ", "日本語 テスト 한국어 ไทย हिन्दी", "x²³ ½ 123 ٣٤ ª º ­ soft", "''s 're'll!'s", "🙂👩‍👩‍👧 ‍﻿",
    "word " * 50_000, "x" * 20_000, "Hello, world!  it's  we'll DON'T", "tab\tnew\nline\r\x0bf\x0c.",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("bpe")
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_equals_the_library(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    got = {r.doc_id: r for r in bpe_round_trip(spark, folder).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), text
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), text


def test_decoding_apart(spark):
    tokenizer = tokenizer_json()
    ids = spark.createDataFrame([("Two words",), (None,)], "text string").select(encode(F.col("text"), tokenizer).alias("ids"))
    assert [r[0] for r in ids.select(decode(F.col("ids"), tokenizer)).collect()] == ["two</w> words</w>", ""]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert bpe_round_trip(spark, str(tmp_path)).collect() == []
    assert tokenizer_json().startswith("{")


def test_a_piece_is_merged_once(monkeypatch):
    """However many words hold it, and in whichever array of texts."""
    encoder, merged = TextEncoder(tokenizer_json()), []
    model = encoder.encoder.tokenizer.model

    class Counting:
        def tokenize(self, piece):
            merged.append(piece)
            return model.tokenize(piece)

    monkeypatch.setattr(encoder.encoder, "model", Counting())
    texts = ["Lamp lamp, (lamp) lamp-oil", "LAMP! oil"]
    got = [encoder.ids(pa.array([text])).to_pylist()[0] for text in texts]
    assert got == [encoder.encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(merged) == ["!", "(", ")", ",", "-", "lamp", "oil"]
