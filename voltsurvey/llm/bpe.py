"""BPE encoding and decoding through tables of distinct words and pieces.

A text is cut at white space, the distinct words of 1,000 texts are cut into
pieces, each distinct piece of a task's texts is encoded once, and the ids go
back to every place where the word stands.
This is exact for tokenizers that never merge across white space.  Decoding
looks up each id's piece and joins the pieces.

The table of pieces belongs to one task, not to the whole corpus: a corpus-wide
table would grow with the data, so it could not be broadcast, and shuffling
every occurrence to it costs far more than encoding a piece again in each task.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read

TOKENIZER_FILE = "word_bpe_49k.json"
TEXTS_AT_ONCE = 1000
TABLE_PIECES = 300_000  # a task's table of pieces starts anew beyond

# Printable characters up to U+024F, but for U+0130, whose lower case is two
# characters.  Their case and class are the same in every Unicode version, and
# composing them changes nothing.
PLAIN_WORD = "^[!-~¡-įı-ɏ]+$"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, which is sent to the executors as text."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Path(path).read_text(encoding="utf-8")


def special_id(tokenizer: str, token: str = "<|endoftext|>") -> int:
    """The id of a special token, given the tokenizer file's content."""
    return next(t["id"] for t in json.loads(tokenizer)["added_tokens"] if t["content"] == token)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes arrays of distinct words that hold no white space.

    Plain words are lower-cased and cut here by the tokenizer's own pattern,
    which leaves words of letters whole, and each new piece goes to its merge
    model.  All other words go through the whole tokenizer, which is slower.
    """

    def __init__(self, content: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        pattern = json.loads(content)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces_or_space = regex.compile(f"{pattern}| ")
        letters = byte_letters() | {ord(" "): " "}
        self.letters = "".join(letters[b] for b in range(256))
        self.table: dict[str, bytes] = {}  # the ids of the pieces seen so far

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN_WORD), pc.match_substring(words, "<|"))
        letters = pc.and_(plain, pc.utf8_is_alpha(words))
        whole, cut, rest = (np.flatnonzero(mask) for mask in (letters, pc.and_not(plain, letters), pc.invert(plain)))

        found = pa.array(self.pieces_or_space.findall(" ".join(_strings(words.take(pa.array(cut)))).lower()), pa.string())
        space = np.asarray(pc.equal(found, " "))
        pieces = pa.concat_arrays([pc.utf8_lower(words.take(pa.array(whole))), found.filter(pa.array(~space))]).dictionary_encode()
        ids = self.piece_ids(_strings(pieces.dictionary)) + self.whole_ids(_strings(words.take(pa.array(rest))))

        # Pieces and words that were encoded whole, in the order of their words.
        word = np.concatenate([whole, cut[np.cumsum(space)[~space]], rest])
        entry = np.concatenate([pieces.indices, len(pieces.dictionary) + np.arange(len(rest))])
        return joined(_lists(ids).take(pa.array(entry[np.argsort(word, kind="stable")])),
                      np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))]))

    def piece_ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.table) > TABLE_PIECES:
            self.table = {}
        new = [p for p in pieces if p not in self.table]
        spelled = codecs.charmap_decode(" ".join(new).encode(), "strict", self.letters)[0].split(" ")
        self.table.update((p, array("i", [t.id for t in self.model.tokenize(s)]).tobytes()) for p, s in zip(new, spelled))
        return [self.table[p] for p in pieces]

    def whole_ids(self, words: list[str]) -> list[bytes]:
        return [array("i", encoding.ids).tobytes() for k in range(0, len(words), 1000)
                for encoding in self.tokenizer.encode_batch_fast(words[k:k + 1000], add_special_tokens=False)]


def _strings(texts: pa.StringArray) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def joined(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Neighbouring lists as one: the k-th result joins those from ``bounds[k]`` to ``bounds[k + 1]``."""
    return pa.ListArray.from_arrays(lists.offsets.take(pa.array(bounds)), lists.values)


class TextEncoder:
    """Token ids of texts, each distinct word of an array encoded once."""

    def __init__(self, tokenizer: str):
        self.encoder = WordEncoder(tokenizer)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return joined(self.encoder.encode(coded.dictionary).take(coded.indices), bounds)


class Decoder:
    """Texts of token ids, by a table of each id's piece."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        vocabulary = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
        by_id = dict(zip(vocabulary.values(), vocabulary))
        self.pieces = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())

    def texts(self, ids: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(ids, [])
        starts = pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py())
        return pc.binary_join(pa.ListArray.from_arrays(starts, self.pieces.take(ids.flatten())), " ")


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for k in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(k, TEXTS_AT_ONCE)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of ``text`` as array<int>.  ``tokenizer`` is the file's content."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer)
        for texts in parts(batches):
            yield encoder.ids(texts)

    return token_ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The pieces of ``ids``, special tokens included, joined by one space.

    This is what the tokenizer returns for a vocabulary without a decoder.
    Null ids give an empty text; an id outside the vocabulary is an error.
    """
    @F.arrow_udf("string")
    def pieces_joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer)
        for part in parts(batches):
            yield decoder.texts(part)

    return pieces_joined(ids)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """A struct of ``ids`` and what they decode to, ``decoded``, made in one pass."""

    @F.arrow_udf("struct<ids:array<int>, decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = TextEncoder(tokenizer), Decoder(tokenizer)
        for texts in parts(batches):
            ids = encoder.ids(texts)
            yield pa.StructArray.from_arrays([ids, decoder.texts(ids)], ["ids", "decoded"])

    return both(text)


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``, repeated rows included."""
    return docs.select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded text).
    """
    content = tokenizer_json(tokenizer_path)
    coded = read(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), content).alias("c")).select("doc_id", "c.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
