"""Document lengths in flat token files that have no index.

A file is a plain run of little-endian 16-bit ids in which an end-of-document
id closes each document.  Tasks read blocks of the files and search them for
that id.  A running sum over the blocks' counts and last ends then numbers the
documents and joins those that reach over a block's edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltsurvey.llm.staging import saved

ID_BYTES = 2
BLOCK_BYTES = 8 << 20


def token_files(folder: str) -> list[tuple[str, int]]:
    """(path below the folder, bytes) of all files but hidden ones."""
    files, root = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted((f.path[len(root):].lstrip("/"), f.size) for f in found if f.is_file and f.base_name[0] not in "._")


def document_lengths(spark: SparkSession, folder: str, end_id: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, first_token, n_tokens) of every document in the files.

    Documents count from 0 in each file, and n_tokens leaves out the end id.
    Tokens after a file's last end id are a document too.  A file that does
    not hold whole ids is an error.  ``folder`` must be readable by all tasks.
    """
    files = token_files(folder)
    if odd := [name for name, size in files if size % ID_BYTES]:
        raise ValueError(f"not a whole number of ids: {odd[:5]}")

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, size in zip(batch["file"], batch["start"], batch["size"]):
                with store.open_input_file(f"{root}/{name}") as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - start), start), "<u2")
                yield pd.DataFrame({"file": [name], "block": [start // ID_BYTES], "ends": [np.flatnonzero(ids == end_id) + start // ID_BYTES]})

    sizes = spark.createDataFrame(files, "file string, size long")
    blocks = (sizes.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))).alias("start"))
              .repartition("file", "start"))
    scanned = saved(blocks.mapInPandas(ends, "file string, block long, ends array<long>"), "token-blocks")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    closed = (scanned.join(carried, ["file", "block"])
              .withColumn("from", F.concat(F.array("previous"), F.col("ends")))
              .select("file", "documents", "from", F.posexplode("ends").alias("i", "end"))
              .select("file", (F.col("documents") + F.col("i")).alias("document"), (F.element_at("from", F.col("i") + 1) + 1).alias("first_token"), "end"))
    last = scanned.groupBy("file").agg(F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("first_token"))
    open_end = last.join(sizes, "file").select("file", "document", "first_token", (F.col("size") / ID_BYTES).cast("long").alias("end")).where("end > first_token")
    return closed.union(open_end).select("file", "document", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"))
