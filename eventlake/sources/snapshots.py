"""Versioned Parquet snapshots, published with one atomic rename.

A snapshot holds one or more named tables (for the serving layer, the
running totals and the batch ledger) that must change together. A commit
writes every table under a hidden pending folder and then renames that
folder to the next version number; readers always take the highest version.
A crash before the rename leaves only a hidden folder that readers never see.
The design assumes a single writer per snapshot root and a file system with
atomic directory rename (local disk, HDFS); on object stores without it,
this class is the one piece to swap for a transactional table format.
Old versions are kept; pruning them is left to the operator. The serving
store builds on this with hash buckets of its totals (``sources/serving.py``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.sources.fs import FileSystem

_PREFIX = "v="


def write_counted(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write ``df`` as Parquet (optionally partitioned) into a hidden, not yet published
    folder and return how many rows were written.

    The count is observed during the write job itself, so the data is
    computed once, without caching it or running a separate count.
    """
    seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


class ConcurrentCommitError(RuntimeError):
    """Another writer published the same version first."""


class VersionedSnapshot:
    """Atomic, versioned group of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables)
        self.fs = FileSystem(spark, self.root)

    def versions(self) -> list[int]:
        names = self.fs.list_names(self.root, dirs_only=True)
        return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit())

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _dir(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:010d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """One table of a version (the latest by default), under its fixed schema."""
        if version is None:
            version = self.current()
        if version is None:
            raise FileNotFoundError(f"no snapshot under {self.root}")
        return self.spark.read.schema(self.tables[name]).parquet(f"{self._dir(version)}/{name}")

    def commit(self, frames: dict[str, DataFrame], unless_empty: str | None = None) -> int | None:
        """Write all tables as the next version and publish them together.

        With ``unless_empty``, nothing is published (and None returned) when
        that table turns out to have no rows; the rows are counted while
        they are written.
        """
        missing = set(self.tables) - set(frames)
        if missing:
            raise ValueError(f"a commit needs every table; missing {sorted(missing)}")
        current = self.current()
        version = 0 if current is None else current + 1
        pending = f"{self.root}/_pending-{uuid.uuid4().hex}"
        self.last_counts = {}
        for name, schema in self.tables.items():
            out = frames[name].select(*[f.name for f in schema.fields])
            self.last_counts[name] = write_counted(out, f"{pending}/{name}")
        if unless_empty is not None and self.last_counts[unless_empty] == 0:
            self.fs.delete(pending)
            return None
        self.fs.mkdirs(self.root)
        if not self.fs.rename(pending, self._dir(version)):
            raise ConcurrentCommitError(f"version {version} of {self.root} already exists")
        return version

    def ensure(self) -> bool:
        """Create an empty first version when none exists; True if it created one."""
        if self.current() is not None:
            return False
        empty = {n: self.spark.createDataFrame([], s) for n, s in self.tables.items()}
        try:
            self.commit(empty)
        except ConcurrentCommitError:
            return False
        return True
