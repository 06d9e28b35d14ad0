"""Fuzzy line dedup: of all lines that are nearly the same, one is kept.

Lines are compared by their runs of eight characters.  Each line gets a
MinHash signature; lines that agree in one of its bands are candidates, and
each group of them is joined as a comparison of all its pairs would join it.
In large groups all lines are first compared with one centre.  Those like it
are joined and need no comparing among themselves; those unlike it are compared
with all others, in blocks spread over tasks.  The exact Jaccard similarity
decides, and a distributed union-find joins the links into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltsurvey.llm.bittable import BitTable, bit_table
from voltsurvey.llm.components import connected_components
from voltsurvey.llm.staging import read, saved
from voltsurvey.llm.wordhash import BASE, mixed

SHINGLE = 8  # characters
SIMILARITY = 0.8
ROWS, BANDS = 5, 12  # a pair at 0.8 meets in a band with 99 %, one at 0.9 nearly always
FEW = 4  # lines of a group whose pairs are listed one by one
SMALL_GROUP = 1000  # lines that one task compares among themselves
MATRIX_CELLS = 1 << 24  # lines times distinct runs that are compared as a matrix of 64 MB
SIGNED_TOGETHER = 250  # lines whose runs fit into a processor's cache
NONE = np.uint32(0xFFFFFFFF)


def signatures(lines: list[str]) -> np.ndarray:
    """The MinHash signature of each line of at least SHINGLE characters.

    All runs are hashed once.  In lines with at least as many runs as a
    signature has places, the hash deals a run to one place, where the smallest
    stays; an empty place takes the next one's.  Shorter lines would leave too
    many places empty, so there each place orders all runs in its own way.
    """
    sizes = np.array([len(line) for line in lines])
    hashes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    line = np.repeat(np.arange(len(lines)), sizes)
    for step in (1, 2, 4):  # runs of 2, 4 and 8 characters
        hashes = hashes[:-step] * np.uint64(pow(int(BASE), step, 2**64)) + hashes[step:]
    inside = line[:len(hashes)] == line[SHINGLE - 1:]
    hashes, line = mixed(mixed(hashes[inside])), line[:len(hashes)][inside]
    places = ROWS * BANDS
    least = np.full(len(lines) * places, NONE)
    np.minimum.at(least, line * places + ((hashes >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64), hashes.astype(np.uint32))
    least = least.reshape(-1, places)
    counts = np.bincount(line, minlength=len(lines))
    few = np.flatnonzero(counts < places)
    if len(few):
        orders = mixed(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)
        own = orders[:, None] * hashes[counts[line] < places] >> np.uint64(32)
        least[few] = np.minimum.reduceat(own, np.cumsum(counts[few]) - counts[few], axis=1).T
    short = np.flatnonzero((least == NONE).any(1))
    while len(short):
        part = least[short]
        least[short] = np.where(part == NONE, np.roll(part, -1, axis=1), part)
        short = short[(least[short] == NONE).any(1)]
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature.

    A band's places lie far apart, so that in short lines it does not hold one
    run of characters and the copies of it that filled the places beside.
    """
    values = least.astype(np.uint64).reshape(len(least), ROWS, BANDS).transpose(0, 2, 1)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys * BASE + values[:, :, row])
    return keys.view(np.int64)


def line_hashes(lines: list[str]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(line.encode()) for line in lines), np.uint64, len(lines))


def lines_of(text: str | None) -> list[tuple[int, str]]:
    """The numbered lines of a text, without blank ones, which part paragraphs."""
    return [(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip()]


def keys_of(lines: list[str]) -> np.ndarray:
    parts = [band_keys(signatures(lines[k:k + SIGNED_TOGETHER])) for k in range(0, len(lines), SIGNED_TOGETHER)]
    return np.concatenate([np.empty((0, BANDS), np.int64), *parts])


def signed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, line, keys) for each line.

    keys are null where the line's hash came before in the same part of the
    batch, and in lines too short for a run, which only equal lines are like.
    """

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                numbered = [lines_of(t.as_py()) for t in batch["text"]]
                row = pa.array(np.repeat(np.arange(len(numbered)), [len(x) for x in numbered]))
                lines = [line for own in numbered for _, line in own]
                hashes = line_hashes(lines)
                signed = np.zeros(len(lines), bool)
                signed[np.unique(hashes, return_index=True)[1]] = True
                signed &= np.array([len(line) >= SHINGLE for line in lines], bool)
                keys = keys_of([lines[i] for i in np.flatnonzero(signed)])
                bounds = pa.array(np.concatenate([[0], np.cumsum(signed)]) * BANDS, pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(keys.ravel()), mask=pa.array(~signed))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(row), batch["text_hash"].take(row), pa.array([i for own in numbered for i, _ in own], pa.int32()),
                    pa.array(hashes.view(np.int64)), lists,
                ], ["doc_id", "text_hash", "at", "line", "keys"])

    return (docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(with_keys, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, at int, line long, keys array<long>"))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, text) of the wanted line hashes, a DataFrame's only column."""
    table: BitTable = bit_table(wanted)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list({line for text in batch["text"] for _, line in lines_of(text.as_py())})
            hashes = line_hashes(lines)
            at = np.flatnonzero(table.holds(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array([lines[i] for i in at], pa.string())], ["line", "text"])

    rows = docs.where("doc_id is not null").select("text").mapInArrow(found, "line long, text string")
    return rows.join(wanted, rows["line"] == wanted[wanted.columns[0]], "left_semi").dropDuplicates(["line"])


def runs(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(len(line) - SHINGLE + 1)}


def similar(a: set[str], b: set[str]) -> bool:
    """Whether the Jaccard similarity is at least SIMILARITY."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    common = len(a & b)
    return common >= SIMILARITY * (len(a) + len(b) - common)


def alike(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([similar(runs(a), runs(b)) for a, b in zip(first, second)], dtype=bool)


def comparer(own: list[set[str]]) -> Callable[[int], np.ndarray]:
    """A function that tells which lines are similar to the i-th, given all lines' runs.

    A matrix of lines and their runs, times itself, counts what all lines have
    in common.  Where it would get too large, each run's holders are listed, and
    counted over one line's runs at a time.
    """
    number: dict[str, int] = {}
    ids = np.array([number.setdefault(run, len(number)) for x in own for run in x])
    sizes = np.array([len(x) for x in own])
    line = np.repeat(np.arange(len(own)), sizes)
    if len(own) * len(number) <= MATRIX_CELLS:
        cells = np.zeros((len(own), len(number)), np.float32)
        cells[line, ids] = 1
        shared = cells @ cells.T
        alike_all = shared >= SIMILARITY * (sizes[:, None] + sizes - shared)
        return lambda i: alike_all[i]
    holders = np.split(line[np.argsort(ids, kind="stable")], np.cumsum(np.bincount(ids))[:-1])
    numbered = np.split(ids, np.cumsum(sizes)[:-1])

    def near(i: int) -> np.ndarray:
        common = np.bincount(np.concatenate([holders[run] for run in numbered[i]]), minlength=len(own))
        return common >= SIMILARITY * (sizes[i] + sizes - common)

    return near


def links_within(group: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all lines alike among about SMALL_GROUP lines.

    The line of middle length is compared with all others first.  Those like it
    are joined by that, so only the rest must be compared with all lines too.
    Each line is linked to one of those it is joined with, so there are fewer
    links than lines.
    """
    lines, own = group["line"].to_numpy(), [runs(text) for text in group["text"]]
    near, root = comparer(own), np.arange(len(own))
    centre = np.argsort([len(x) for x in own], kind="stable")[len(own) // 2]
    root[near(centre)] = centre
    for i in np.flatnonzero(root != centre):
        joined = np.unique(root[near(i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(root != np.arange(len(own)))
    return pd.DataFrame({"a": lines[linked], "b": lines[root[linked]]})


def blocks(large: DataFrame) -> DataFrame:
    """(centre, first, second, line): large groups dealt out in pairs of blocks.

    ``large`` has centre, line and whether it is joined with the group's centre.
    Every line that is not meets all others of its group in some pair of blocks.
    """
    half = SMALL_GROUP // 2
    by_centre = Window.partitionBy("centre")
    unlike, joined = (F.ceil(F.count_if(x).over(by_centre) / half).cast("int") for x in (~F.col("joined"), F.col("joined")))
    salt = F.xxhash64("line", "centre")
    block = F.when(F.col("joined"), F.col("u") + F.pmod(salt, F.col("j"))).otherwise(F.pmod(salt, F.col("u"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("joined"), F.col("u")).otherwise(F.col("u") + F.col("j")) - 1)
    return (large.select("centre", "line", "joined", unlike.alias("u"), joined.alias("j")).where("u > 0")
            .select("centre", "line", block.alias("block"), F.explode(others).alias("other")).where("block != other")
            .select("centre", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "line"))


def line_groups(members: DataFrame) -> DataFrame:
    """(centre, line, n): lines to compare among themselves, n in a group.

    ``members`` has (key, line), and may hold rows twice.  A key's centre is its
    smallest line.  Keys with one centre, which near copies have in several
    bands, make one group, so a pair that meets in many bands is compared once.
    """
    shared = saved(members.groupBy("key").agg(F.min("line").alias("centre"), F.max("line").alias("last"))
                   .where("centre != last").select("key", "centre"), "shared-keys")
    return (members.join(shared, "key").select("centre", "line").distinct()
            .select("centre", "line", F.count("*").over(Window.partitionBy("centre")).alias("n")))


def line_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that join all lines alike that share a key in ``members``."""
    groups = saved(line_groups(members), "line-groups")
    texts = saved(texts_of(docs, saved(groups.select(F.col("line").alias("wanted")).distinct(), "wanted-lines")), "line-texts")

    few = groups.where(F.col("n") <= FEW).groupBy("centre").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    each = F.flatten(F.transform("lines", lambda a, i: F.transform(F.slice("lines", i + 2, F.size("lines")), lambda b: F.struct(a.alias("line"), b.alias("centre")))))
    large = groups.where(F.col("n") > SMALL_GROUP).select("line", "centre")
    pairs = few.select(F.explode(each).alias("pair")).select("pair.*").union(large.where("line != centre")).distinct()
    # The last join deals the pairs out by line, so one centre's many lines are compared by many tasks.
    judged = saved(pairs.join(texts.toDF("centre", "b"), "centre").join(texts.toDF("line", "a"), "line")
                   .select("line", "centre", F.pandas_udf(alike, "boolean")("a", "b").alias("alike")), "line-pairs")

    near = large.join(judged, ["line", "centre"], "left").select("centre", "line", F.coalesce("alike", F.lit(True)).alias("joined"))
    whole = groups.where(F.col("n").between(FEW + 1, SMALL_GROUP)).select("centre", F.lit(0).alias("first"), F.lit(0).alias("second"), "line")
    within = (whole.union(blocks(near)).join(texts, "line").select("centre", "first", "second", "line", "text")
              .groupBy("centre", "first", "second").applyInPandas(links_within, "a long, b long"))
    return judged.where("alike").select(F.col("line").alias("a"), F.col("centre").alias("b")).union(within)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each group's repeated lines taken out of ``text``, n_chars
    to match, and lines_removed.

    The line with the smallest doc_id stays, and in it the first.  A document
    whose lines all stand elsewhere is left with an empty text.  Blank lines
    stay, and lines under eight characters go only where equal.  Rows without
    an id, and null texts, stay as they are and take no part.  Rows that share
    id and text count as one document.
    """
    lines = saved(signed_lines(docs), "signed-lines")
    links = line_links(docs, lines.where("keys is not null").select("line", F.explode("keys").alias("key")))
    groups = connected_components(links).withColumnRenamed("node", "line")
    place = F.struct("doc_id", "text_hash", "at")
    placed = lines.select("line", place.alias("place")).join(groups, "line", "left").select(F.coalesce("component", "line").alias("group"), "place")
    placed = saved(placed, "line-places")
    # Written first, so that Spark can split the places of a very common line in the join.
    repeated = saved(placed.groupBy("group").agg(F.min("place").alias("kept"), F.max("place").alias("last")).where("kept != last").select("group", "kept"), "kept-lines")
    gone = (placed.join(repeated, "group").where("place != kept")
            .groupBy(F.col("place.doc_id").alias("gone_id"), F.col("place.text_hash").alias("gone_hash")).agg(F.collect_set("place.at").alias("gone")))
    found = docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_hash"]), "left")
    left = F.array_join(F.filter(F.transform(F.split(docs["text"], "\n"), lambda line, i: F.when(~F.array_contains("gone", i), line)), lambda x: x.isNotNull()), "\n")
    text = F.when(F.col("gone").isNull(), docs["text"]).otherwise(left)
    changed = {"text": text, "n_chars": F.when(F.col("gone").isNull(), docs["n_chars"]).otherwise(F.length(text).cast(docs.schema["n_chars"].dataType))}
    return found.select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns), F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each group of nearly equal lines kept once."""
    return without_repeated_lines(read(spark, folder, "documents"))
