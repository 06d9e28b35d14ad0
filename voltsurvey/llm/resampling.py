"""Draw the documents whose words resemble those of a target corpus.

Importance resampling: every run of words is hashed into one of a fixed number
of buckets.  A bucket's gain is the log of how much more common it is in the
target than in the documents, and a document's weight is the sum of the gains
of its word runs.  Weights plus Gumbel noise are ranked, and the highest are
drawn, which samples without replacement in proportion to the weights'
exponentials.

Within a task, word runs are interned in an open-addressed table, a slice of
texts at a time: the bytes of a run, found by their XXH64, are hashed into a
bucket only once, and its occurrences share the slot.

Missing texts have no words; rows with the same id are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read, saved
from voltsurvey.llm.wordhash import CLASSES

BUCKETS = 10_000
SIZES = (1, 1)  # words in the shortest and in the longest run
SCALE = 1000  # gains and noise are whole thousandths
SLICE_CHARS = 1 << 20

WORD_BYTES = bytes(int(b) or 32 for b in CLASSES)  # letters in lower case; all between words is a space


def word_runs(text: str, shortest: int, longest: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of ``shortest`` to ``longest`` of them."""
    words = text.encode().translate(WORD_BYTES).split()
    runs = words if shortest == 1 else []
    for size in range(max(shortest, 2), longest + 1):
        runs = runs + [b" ".join(words[k:k + size]) for k in range(len(words) - size + 1)]
    return len(words), runs


def interned(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each run's slot in an open-addressed table, and for each slot the number
    of a run that it holds, or -1.

    All runs look at their slots at once; those that find other bytes there go
    on to the next slot.
    """
    from xxhash import xxh64_intdigest

    n = len(runs)
    grams, keys = np.empty(n, object), np.fromiter(map(xxh64_intdigest, runs), np.uint64, n)
    grams[:] = runs
    mask = (1 << (2 * n).bit_length()) - 1
    holder, slot = np.full(mask + 1, -1, np.int64), (keys & np.uint64(mask)).astype(np.int64)
    looking = np.arange(n)
    while len(looking):
        at = slot[looking]
        free = holder[at] < 0
        holder[at[free]] = looking[free]
        held = holder[at]
        found = keys[held] == keys[looking]
        found[found] = grams[held[found]] == grams[looking[found]]
        looking = looking[~found]
        slot[looking] = (slot[looking] + 1) & mask
    return slot, holder


def slices(texts: pa.Array, sizes: tuple[int, int], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their numbers of words, where each one's runs
    begin and the last one's end, and every run's bucket."""
    from zlib import crc32

    def buckets_of(runs: list[bytes]) -> np.ndarray:
        slot, holder = interned(runs)
        used = np.flatnonzero(holder >= 0)
        bucket = np.zeros(len(holder), np.int64)
        bucket[used] = [crc32(runs[k]) % buckets for k in holder[used].tolist()]
        return bucket[slot]

    counts, ends, runs, chars = [], [0], [], 0
    for text in texts:
        text = text.as_py() or ""
        n, own = word_runs(text, *sizes)
        counts.append(n)
        runs += own
        ends.append(len(runs))
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield np.array(counts), np.array(ends), buckets_of(runs)
            counts, ends, runs, chars = [], [0], [], 0
    if counts:
        yield np.array(counts), np.array(ends), buckets_of(runs)


def bucket_counts(texts: DataFrame, sizes: tuple[int, int] = SIZES, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket in slices(batch["text"], sizes, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain, in thousandths, with one more occurrence in each bucket."""
    source, target, buckets = source.astype(np.float64), target.astype(np.float64), len(source)
    return np.floor(SCALE * np.log((target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets)))).astype(np.int64)


def weighed(text: Column, gain: np.ndarray, sizes: tuple[int, int] = SIZES) -> Column:
    """A struct of ``n_words``, ``n_features`` (its word runs) and ``weight``."""

    @F.arrow_udf("struct<n_words:long, n_features:long, weight:long>")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.empty((3, 0), np.int64)]
            for counts, ends, bucket in slices(texts, sizes, len(gain)):
                total = np.concatenate([[0], np.cumsum(gain[bucket])])[ends]
                parts.append(np.stack([counts, np.diff(ends), np.diff(total)]))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], ["n_words", "n_features", "weight"])

    return weights(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def ranked(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
           sizes: tuple[int, int] = SIZES, buckets: int = BUCKETS) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (doc_id, text).

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, rounded down; ``rank`` counts them from 1 by falling score, then
    rising id, and is null for the others.  ``target`` has a column ``text``.
    """
    gain = gains(bucket_counts(docs, sizes, buckets), bucket_counts(target, sizes, buckets))
    scored = saved(docs.select("doc_id", weighed(F.col("text"), gain, sizes).alias("w")).select("doc_id", "w.*")
                   .withColumns({"score": F.col("weight") + noise(F.col("doc_id"), seed), "fit": F.col("n_words") >= least_words}), "weights")
    # Row numbers: sorted parts are written once, then each part starts where those before it end.
    ordered = saved(scored.orderBy(F.desc("fit"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("fit").alias("fit_rows"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                     F.expr(f"{int(percent)} * sum(fit_rows) OVER () DIV 100").alias("drawn")))
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(parts), "part")  # one row for each sorted part
            .select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("fit") & (rank <= F.col("drawn")), rank).alias("rank")))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose ids are drawn; options as for ``ranked``."""
    return docs.join(ranked(docs, target, **options).where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and rank, with the benchmark texts as the target."""
    return ranked(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
