"""Tables that grow by small merges, kept in Parquet folders.

A merge writes only its own rows, as a new folder.  Reading puts the folders
together: per key, the row with the greatest order value wins, or the row that
came last.  So that the folders stay few, ``tidy`` merges the newest ones
whenever they have grown as large as the one before them; a row is thus
rewritten only as often as the table doubles.

Folders are named ``rows-<first>-<last>-<id>`` after the merges they hold.  One
that holds the merges of others replaces them from the moment Spark has
finished it, so a crash at any point leaves the table as it was, and the step
can simply be run again.  A table has one writer at a time; readers may come at
any time, as replaced folders stay until ``clean_up``.
"""

from __future__ import annotations

import functools
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from voltsurvey.operators.keys import latest_per_key

FOLDER = re.compile(r"rows-(\d+)-(\d+)-\w+")
KEEP_SECONDS = 24 * 3600.0  # how long replaced folders stay for those who still read them


@dataclass(frozen=True)
class Folder:
    """Finished rows of merges ``first`` to ``last``; ``finished`` is a time in seconds."""

    path: str
    first: int
    last: int
    finished: float

    def within(self, other: Folder) -> bool:
        """Whether ``other`` holds all merges of this one, and more."""
        return other.first <= self.first and self.last <= other.last and other.last - other.first > self.last - self.first


class KeyedTable:
    """A table at ``path`` with one row, or one group of rows, per key.

    ``order`` names the column whose greatest value wins, so an old row that
    arrives late never replaces a newer one.  Without it the last merge wins.
    With ``groups`` a merge replaces all earlier rows of the keys it holds.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], order: str | None = None, groups: bool = False):
        self.spark, self.path, self.keys, self.order, self.groups = spark, path, keys, order, groups
        self.schema = StructType([f for f in schema if f.name != "_gone"])
        self.made: set[str] = set()

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm.org.apache.hadoop.fs.Path, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root

    def _names(self) -> list[str]:
        _, fs, root = self._files()
        return [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []

    def _finished(self) -> list[Folder]:
        path, fs, _ = self._files()
        found = []
        for name in self._names():
            match, done = FOLDER.fullmatch(name), path(f"{self.path}/{name}/_SUCCESS")
            if match and fs.exists(done):
                found.append(Folder(f"{self.path}/{name}", int(match[1]), int(match[2]), fs.getFileStatus(done).getModificationTime() / 1000))
        return sorted(found, key=lambda f: (f.first, f.last, f.path))

    def folders(self) -> list[Folder]:
        """The folders that make up the table, oldest merges first."""
        found = self._finished()
        return [f for f in found if not any(f.within(g) for g in found)]

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.path}/rows-{first:09d}-{last:09d}-{uuid.uuid4().hex[:8]}"
        self.made.add(path)
        rows.write.parquet(path)

    def _rows(self, folders: list[Folder], whole: bool = False) -> DataFrame:
        """Current rows of some folders, with keys that are gone marked as ``_gone``.

        ``whole`` says that all columns will be used.
        """
        stored = StructType([*self.schema, StructField("_gone", BooleanType())])
        if not folders:
            return self.spark.createDataFrame([], stored)
        rows = self.spark.read.schema(stored).parquet(*[f.path for f in folders])
        if len(folders) == 1:  # has each key's current rows only, as it was written
            return rows
        if self.order:
            return latest_per_key(rows, self.keys, self.order, whole)
        rows = rows.withColumn("_merge", F.regexp_extract("_metadata.file_path", r"/rows-\d+-(\d+)-\w+/[^/]*$", 1).cast("long"))
        if not self.groups:
            return latest_per_key(rows, self.keys, "_merge", whole).drop("_merge")
        last = rows.groupBy([F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(F.max("_merge").alias("_last"))
        same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in self.keys])
        return rows.join(last, same & (F.col("_merge") == F.col("_last"))).select(*self.schema.names, "_gone")

    def read(self) -> DataFrame:
        return self._rows(self.folders()).where("NOT coalesce(_gone, false)").select(*self.schema.names)

    def merge(self, updates: DataFrame, replaced: DataFrame | None = None) -> KeyedTable:
        """Add ``updates``.  With ``groups``, ``replaced`` names further keys whose rows go."""
        rows = updates.select(*self.schema.names)
        if self.order:
            rows = latest_per_key(rows, self.keys, self.order, whole=True)
        elif not self.groups:
            rows = rows.dropDuplicates(self.keys)
        rows = rows.withColumn("_gone", F.lit(False))
        if replaced is not None:
            rows = rows.unionByName(replaced.select(*self.keys).distinct().withColumn("_gone", F.lit(True)), allowMissingColumns=True)
        number = 1 + max((int(m[2]) for m in map(FOLDER.fullmatch, self._names()) if m), default=0)
        self._write(rows, number, number)
        return self

    def tidy(self) -> KeyedTable:
        """Merge the newest folders as long as they are together at least as large as the next older one."""
        path, fs, _ = self._files()
        folders, size, take = self.folders(), 0, 0
        for k, folder in enumerate(reversed(folders)):
            own = fs.getContentSummary(path(folder.path)).getLength()
            if k and own > size:
                break
            size, take = size + own, k + 1
        if take > 1:
            newest = folders[-take:]
            self._write(self._rows(newest, whole=True), newest[0].first, newest[-1].last)
        return self

    def clean_up(self, after: float = KEEP_SECONDS) -> list[str]:
        """Delete folders that were replaced over ``after`` seconds ago.

        Only those that this object wrote are deleted.  Returns the others, left
        by earlier runs or by a crash, for the table's owner to remove.
        """
        path, fs, _ = self._files()
        found = self._finished()
        left = {f.path: min(g.finished for g in found if f.within(g)) for f in found if any(f.within(g) for g in found)}
        for folder in self.made & {p for p, since in left.items() if time.time() - since >= after}:
            fs.delete(path(folder), True)
            self.made.discard(folder)
        live = {f.path for f in self.folders()}
        return sorted(p for p in (f"{self.path}/{n}" for n in self._names() if FOLDER.fullmatch(n)) if p not in live | self.made)
