"""Near duplicates by SimHash, found through an anchor-point covering.

Two fingerprints within four bits differ in at most one bit in one of three
parts of the fingerprint.  Each part is covered by the 4,096 codewords of the
perfect binary Golay code: every value lies within three bits of exactly one
codeword, its home.  A fingerprint goes to every codeword within 3 + 1 bits,
so one of two linked fingerprints always visits the home of the other, and
all comparing happens per codeword.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.components import connected_components, smallest_linked
from voltsurvey.llm.staging import read, saved
from voltsurvey.llm.wordhash import LOWER, UPPER

SHINGLE_WORDS = 4
MAX_BITS = 4  # what the covering is built for

PARTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
CODE_BITS = 23
GENERATOR = 0b101011100011  # of the [23, 12, 7] Golay code
GROUP_ROWS = 20_000  # a codeword with more fingerprints is split among tasks


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function: each text's 64-bit SimHash, as a signed long.

    Words stand between ASCII white space, A-Z count as a-z.  A bit is set if
    over half of the shingles' XXH64 hashes (seed 42) have it.  A text without
    words, null included, gives 0.
    """
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        lower = bytes.maketrans(UPPER.encode(), LOWER.encode())
        for texts in batches:
            out = np.zeros(len(texts), np.uint64)
            for i, text in enumerate(texts):
                words = (text.as_py() or "").encode().translate(lower).split()
                if not words:
                    continue
                line = b" ".join(words)
                ends = np.cumsum([len(w) + 1 for w in words])
                last = ends[shingle_words - 1:] - 1 if len(words) >= shingle_words else ends[-1:] - 1
                first = np.concatenate([[0], ends])[:len(last)]
                hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
                counts = np.zeros(64, np.int64)
                for k in range(0, len(hashes), 1 << 16):
                    counts += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                out[i] = np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0]
            yield pa.array(out.view(np.int64))

    return simhash


def homes() -> np.ndarray:
    """The codeword within three bits of every 23-bit value."""
    remainder = np.zeros(1 << CODE_BITS, np.uint16)
    for bit in range(CODE_BITS):
        value = 1 << bit
        for shift in range(CODE_BITS - 12, -1, -1):
            if value >> (shift + 11) & 1:
                value ^= GENERATOR << shift
        remainder[1 << bit:2 << bit] = remainder[:1 << bit] ^ np.uint16(value)
    errors = np.zeros(1 << 11, np.uint32)
    for weight in range(4):
        for bits in combinations(range(CODE_BITS), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder[pattern]] = pattern
    return np.arange(1 << CODE_BITS, dtype=np.uint32) ^ errors[remainder]


def anchors(fps: DataFrame) -> DataFrame:
    """(anchor, home, fp): each fingerprint at every codeword that it visits."""

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        home = homes()
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            for part, (first, bits) in enumerate(PARTS):
                value = (fp.view(np.uint64) >> np.uint64(first)) & np.uint64((1 << bits) - 1)
                near = np.stack([home[value], *(home[value ^ np.uint64(1 << b)] for b in range(CODE_BITS))])
                own = near[0].copy()
                near.sort(axis=0)
                new = np.ones(near.shape, bool)
                new[1:] = near[1:] != near[:-1]
                at = np.nonzero(new)[1]
                code = near[new]
                yield pd.DataFrame({"anchor": code.astype(np.int64) * len(PARTS) + part, "home": code == own[at], "fp": fp[at]})

    return fps.mapInPandas(visits, "anchor long, home boolean, fp long")


def compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links among one group's fingerprints, as one link from each to the
    smallest that it is joined with there."""
    fp = np.unique(group["fp"].to_numpy(np.int64))
    at_home = np.unique(np.searchsorted(fp, group["fp"].to_numpy(np.int64)[group["home"].to_numpy(bool)]))
    bits = fp.view(np.uint64)

    def pairs():
        step = max(1, (1 << 21) // max(1, len(fp)))
        for k in range(0, len(at_home), step):
            part = at_home[k:k + step]
            a, b = np.nonzero(np.bitwise_count(bits[part][:, None] ^ bits[None, :]) <= MAX_BITS)
            yield part[a], b

    root = smallest_linked(len(fp), pairs())
    linked = np.flatnonzero(root != np.arange(len(fp)))
    return pd.DataFrame({"a": fp[linked], "b": fp[root[linked]]})


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within four bits of each other.

    A codeword with many fingerprints is cut into t x t groups, so that no
    task holds more than a bounded part of it.  Those at home go to a row of
    groups, and all go to a column, so each one at home meets all others.
    """
    visits = saved(anchors(fps), "anchors")
    tiles = (visits.groupBy("anchor").count()  # 3 x 4,096 rows at most
             .select("anchor", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("t")))
    salt = F.pmod(F.hash("fp"), F.col("t"))
    other = F.sequence(F.lit(0), F.col("t") - 1)
    in_row = F.transform(other, lambda i: F.struct(salt.alias("row"), i.alias("column"), F.lit(True).alias("home")))
    in_column = F.transform(other, lambda i: F.struct(i.alias("row"), salt.alias("column"), F.lit(False).alias("home")))
    places = F.when(~F.col("home"), in_column).when(F.col("t") == 1, in_row).otherwise(F.concat(in_row, in_column))
    dealt = visits.join(F.broadcast(tiles), "anchor").select("anchor", "fp", F.explode(places).alias("place")).select("anchor", "fp", "place.*")
    return dealt.groupBy("anchor", "row", "column").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id among all documents that can be
    reached over fingerprints within four bits.  Copies share a fingerprint
    and are compared once.  Null ids never name a component that has others.
    """
    own = saved(docs.select("doc_id", fingerprints(shingle_words)("text").alias("fp")), "fingerprints")
    distinct = saved(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(fingerprint_links(distinct.select("fp")))
    classes = distinct.join(joined, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fp", "component_id")
    return own.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates.

    Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle_words)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read(spark, folder, "documents"))
