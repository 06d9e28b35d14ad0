"""Finding benchmark passages in training text.

Every window of ten consecutive benchmark words goes into a hash set, a bit
table of 32 MB at most that is sent to all tasks, however large the benchmark is.
The tasks scan every window of the documents; windows that the table knows
are then verified by a join on their exact words.  Documents are read once and
never shuffled for the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.bittable import BitTable, bit_table
from voltsurvey.llm.staging import read, saved
from voltsurvey.llm.wordhash import LOWER, UPPER, WORD, in_slices

WINDOW = 10

CANDIDATES = "struct<n_words:long, found:array<struct<at:int, size:int, words:string>>>"


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, words, size): all windows of each item.

    An item with fewer words is one window; one without words has none.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("all"))
            .where(F.size("all") > 0)
            .select("item_id", "all", F.explode(F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))).alias("at"))
            .select("item_id", F.slice("all", F.col("at") + 1, size).alias("window"))
            .select("item_id", F.array_join("window", " ").alias("words"), F.size("window").alias("size"))
            .distinct())


def window_table(windows: DataFrame) -> tuple[BitTable, list[int]]:
    """The bit table of all windows' hashes, and the window sizes that occur."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes = np.concatenate([np.empty(0, np.uint64), *(words.whole() for _, words in in_slices(texts))])
            yield pa.array(hashes.view(np.int64))

    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # ten at most
    return bit_table(windows.select(hashed("words").alias("hash"))), sizes


def scan(table: BitTable, sizes: list[int]):
    """A column function: the number of words, and the windows that the table knows."""

    @F.arrow_udf(CANDIDATES)
    def windows_found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for at, words in in_slices(texts):
                counts[at:at + len(words.first) - 1] = np.diff(words.first)
                for size in sizes:
                    first, hashes = words.windows(size)
                    for w in first[table.holds(hashes)]:
                        text = words.text[w]
                        found[at + text].append({"at": w - words.first[text], "size": size, "words": words.joined(w, size)})
            kind = pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32()), ("words", pa.string())]))
            yield pa.StructArray.from_arrays([pa.array(counts), pa.array(found, kind)], ["n_words", "found"])

    return windows_found


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """For each row of ``docs``: doc_id, text_hash, n_words, spans and items.

    ``spans`` are the (at, size) word ranges that are benchmark windows, and
    ``items`` the sorted ids, as text, of the items that the windows are from.
    Both are empty for clean rows, null texts included.  Rows that share id
    and text share the result.  An item without an id is found but not listed.
    """
    windows = saved(benchmark_windows(benchmark, size), "benchmark-windows")
    scanned = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                scan(*window_table(windows))("text").alias("s")), "scanned-windows")
    found = (scanned.where(F.size("s.found") > 0).select("doc_id", "text_hash", F.explode("s.found").alias("w"))
             .select("doc_id", "text_hash", "w.*").distinct().join(windows.drop("size"), "words")
             .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
             .agg(F.collect_set(F.struct("at", "size")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return scanned.join(found, same, "left").select(
        "doc_id", "text_hash", F.col("s.n_words").alias("n_words"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<at:int, size:int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` without the rows in which any benchmark window occurs."""
    hit = (contamination(docs, benchmark, size).where(F.size("spans") > 0)
           .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct())
    same = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_hash"])
    return docs.join(hit, same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: n_words, n_hit (words inside a benchmark window), n_items,
    items_sha256 (of the comma-joined item ids) and contaminated."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hit_words = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1))))
    return found.select(
        "doc_id", "n_words", F.size(hit_words).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
