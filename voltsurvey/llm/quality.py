"""A text-quality classifier: a factorisation machine.

A document is described by its hashed words, by statistics of its structure
and by its metadata (its recorded length).  The model has a weight for each
feature and, for pairs of features, products of short vectors.  By

    sum over pairs of <v_i, v_j> x_i x_j  =  (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2

a score takes time in proportion to the number of features, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read
from voltsurvey.llm.wordhash import Words, in_slices

WORD_BITS = 16
BINS = 32
FACTORS = 8
MAX_TRAINING_ROWS = 16_000  # labelled documents that the model is fitted on, at most
THRESHOLD = 0.3

KINDS = ("upper", "lower", "digit", "space", "line", "bar", "mark", "symbol", "other")
STATISTICS = len(KINDS) + 5
FEATURES = (1 << WORD_BITS) + STATISTICS * BINS


def byte_kinds() -> np.ndarray:
    """The number in KINDS of each byte; bytes of non-ASCII letters are 'other'."""
    kind = np.full(256, KINDS.index("other"), np.uint8)
    kind[33:127] = KINDS.index("symbol")
    kind[65:91], kind[97:123], kind[48:58] = 0, 1, 2
    kind[[32, 9, 13]], kind[10], kind[124] = 3, 4, 5
    kind[[ord(c) for c in ".,;:!?'\"-()"]] = KINDS.index("mark")
    return kind


def share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bins of a share, finer near 0."""
    return np.minimum(np.sqrt(part / np.maximum(whole, 1)) * BINS, BINS - 1).astype(np.int64)


def size_bin(size: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(size, 0) + 1) * 1.5, BINS - 1).astype(np.int64)


def features(words: Words, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features begin.

    ``recorded`` is each text's recorded length, or -1.  Each text has all
    statistics, so none is without features.
    """
    n = len(words.first) - 1
    sizes, counts = np.diff(words.bounds), np.diff(words.first)
    kinds = byte_kinds()[words.data]
    statistics = []
    for k in range(len(KINDS)):
        total = np.concatenate([[0], np.cumsum(kinds == k)])
        statistics.append(share_bin(np.diff(total[words.bounds]), sizes))
    repeats = np.bincount(words.text[1:][(words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])], minlength=n)
    bucket = (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    distinct = np.unique((words.text << WORD_BITS) | bucket)
    per_text = np.bincount(distinct >> WORD_BITS, minlength=n)
    statistics += [share_bin(repeats, counts), share_bin(counts - per_text, counts), size_bin(counts),
                   np.minimum(sizes / np.maximum(counts, 1) * 2, BINS - 1).astype(np.int64),
                   np.where(recorded < 0, BINS - 1, np.minimum(size_bin(recorded), BINS - 2))]
    fixed = np.stack(statistics, 1) + np.arange(STATISTICS) * BINS + (1 << WORD_BITS)
    text = np.concatenate([np.repeat(np.arange(n), STATISTICS), distinct >> WORD_BITS])
    number = np.concatenate([fixed.ravel(), distinct & ((1 << WORD_BITS) - 1)])
    value = np.concatenate([np.full(n * STATISTICS, 0.5), 1 / np.sqrt(np.maximum(per_text, 1))[distinct >> WORD_BITS]])
    order = np.argsort(text, kind="stable")
    return number[order], value[order].astype(np.float32), np.concatenate([[0], np.cumsum(per_text + STATISTICS)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # (FEATURES, 1 + FACTORS): the weight, then the vector

    def parts(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text, its summed vectors, and each feature's term."""
        terms = self.weights[number] * value[:, None]
        sums = np.add.reduceat(terms, starts[:-1], axis=0)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(1), starts[:-1])
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, sums[:, 1:], terms[:, 1:]

    def probabilities(self, *rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(*rows)[0], -30, 30)))


def fit(numbers: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray,
        epochs: int = 4, batch: int = 32, least_steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by logistic loss and adaptive steps (AdaGrad), always in the same order.

    Few rows are gone over more often, until ``least_steps`` steps are done.
    Without rows the model gives every text 0.5.
    """
    rng = np.random.default_rng(7)
    weights = np.zeros((FEATURES, 1 + FACTORS), np.float32)
    if not len(labels):
        return FactorisationMachine(0.0, weights)
    weights[:, 1:] = rng.normal(0, 0.02, (FEATURES, FACTORS))
    share = np.clip(labels.mean(), 0.01, 0.99)
    model, seen = FactorisationMachine(float(np.log(share / (1 - share))), weights), np.full_like(weights, 1e-2)
    for _ in range(max(epochs, least_steps * batch // len(labels))):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            number, value = np.concatenate([numbers[i] for i in rows]), np.concatenate([values[i] for i in rows])
            counts = np.array([len(numbers[i]) for i in rows])
            odds, sums, terms = model.parts(number, value, np.concatenate([[0], np.cumsum(counts)]))
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
            slope = np.repeat(error, counts) * value
            step = np.column_stack([slope, slope[:, None] * (np.repeat(sums, counts, axis=0) - terms)])
            used, place = np.unique(number, return_inverse=True)
            gradient = np.column_stack([np.bincount(place, step[:, f]) for f in range(1 + FACTORS)]) + decay * weights[used]
            seen[used] += gradient ** 2
            weights[used] -= rate * gradient / np.sqrt(seen[used])
    return model


def described(text: Column, recorded: Column) -> Column:
    """Feature numbers and values of a text, for fitting."""

    @F.arrow_udf("struct<number:array<int>, value:array<float>>")
    def feature_lists(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths in batches:
            lengths = lengths.fill_null(-1).to_numpy()
            numbers, values = [], []
            for at, words in in_slices(texts):
                number, value, starts = features(words, lengths[at:at + len(words.first) - 1])
                numbers += np.split(number.astype(np.int32), starts[1:-1])
                values += np.split(value, starts[1:-1])
            yield pa.StructArray.from_arrays([pa.array(numbers, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["number", "value"])

    return feature_lists(text, recorded)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit on labelled documents (doc_id, quality 0 or 1) that are not held out.

    Of more than ``max_rows`` labels, those whose ids have the smallest hashes
    are used, so the choice is the same on every run.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", described(F.col("text"), F.col("n_chars")).alias("f"))
            .select("doc_id", "quality", "f.*").toArrow().sort_by("doc_id").combine_chunks())
    if not len(rows):
        return fit([], [], np.empty(0))
    number, value = rows["number"].chunk(0), rows["value"].chunk(0)
    ends = number.offsets.to_numpy()[1:-1] - number.offsets[0].as_py()
    return fit(np.split(number.flatten().to_numpy(), ends), np.split(value.flatten().to_numpy(), ends),
               rows["quality"].to_numpy().astype(np.float64))


def score(model: FactorisationMachine, text: Column, recorded: Column) -> Column:
    """The probability that a text is good, from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def probability(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths in batches:
            lengths = lengths.fill_null(-1).to_numpy()
            out = [model.probabilities(*features(words, lengths[at:at + len(words.first) - 1])) for at, words in in_slices(texts)]
            yield pa.array(np.concatenate([np.empty(0), *out]))

    return probability(text, recorded.cast("long"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    return docs.where(score(train(docs, labels), docs["text"], docs["n_chars"]) >= threshold)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, the held-out fifth included."""
    docs = read(spark, folder, "documents")
    model = train(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
