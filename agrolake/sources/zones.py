"""Zone folders: the landing, raw, exploration and staging tables as Parquet.

Parquet files cannot be updated in place, and overwriting a folder that the same
plan reads fails and leaves it empty. A table here is therefore a folder of
committed *entries*, each written once by one Spark job:

* ``b-<entry id>``: a batch appended to the table;
* ``s-<entry id>``: a snapshot that replaces everything before it.

Entry ids sort in write order (run time, then a step counter). A reader takes
the last snapshot and every batch after it. A job only counts once Spark has
committed it (``_SUCCESS``), so a crashed write is invisible and its retry, which
reuses the same entry id, simply overwrites it. Reads inside a run only see
entries older than the one being written, so an insert-if-absent or an upsert can
read its own target while writing the next entry. Nothing is ever deleted:
earlier snapshots stay on disk for rollback until an operator's retention job
removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from agrolake.sources.tables import conform, empty

BATCH = "b-"
SNAPSHOT = "s-"


def utc_now() -> datetime:
    """Current UTC time as a naive datetime (all load times are zone-less)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """One run of a job: its clock and the ids of the entries it writes.

    The same ``run_ts`` and the same order of writes give the same entry ids, so
    retrying a failed run rewrites its own entries instead of adding new ones.
    """

    run_ts: datetime = field(default_factory=utc_now)
    _step: int = 0

    def next_entry(self) -> str:
        self._step += 1
        return f"{self.run_ts:%Y%m%dT%H%M%S%f}-{self._step:05d}"


def shared_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which the cluster points at
    storage every executor can reach; it is never a machine-local temporary path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base.rstrip('/')}/agrolake/{label}/{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    Later steps start from the files: a lost executor never repeats the work before
    them, every reader sees the same rows, and joins are planned by the measured size.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Zone:
    """Tables of one zone under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def is_directory(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()

    def _children(self, name: str) -> list[tuple[str, str]]:
        """Entry folders of a table as (entry name, path), oldest first, committed or not."""
        fs, hpath = self._fs(self.path(name))
        if not fs.exists(hpath):
            return []
        found = [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(hpath)
                 if st.isDirectory() and st.getPath().getName().startswith((BATCH, SNAPSHOT))]
        return sorted(found, key=lambda e: e[0][2:])

    def _committed(self, path: str) -> bool:
        fs, marker = self._fs(f"{path}/_SUCCESS")
        return fs.exists(marker)

    def entries(self, name: str) -> list[tuple[str, str]]:
        """Committed entries of a table as (entry name, path), oldest first."""
        return [(e, p) for e, p in self._children(name) if self._committed(p)]

    def exists(self, name: str) -> bool:
        return bool(self.entries(name))

    def live_paths(self, name: str, before: str | None = None) -> list[str]:
        """Paths of the last committed snapshot and the committed batches after it.

        Walks back from the newest entry and stops at the first committed
        snapshot, so a long history costs one listing, not one check per entry.
        """
        live: list[str] = []
        for entry, path in reversed(self._children(name)):
            if before is not None and entry[2:] >= before:
                continue
            if not self._committed(path):
                continue
            live.append(path)
            if entry.startswith(SNAPSHOT):
                break
        return list(reversed(live))

    def read(self, name: str, target: StructType, before: str | None = None) -> DataFrame:
        """The current rows of a table: the last snapshot plus later batches.

        ``before`` limits the read to entries older than the given entry id.
        A table that was never written reads as empty with the declared schema.
        """
        live = self.live_paths(name, before)
        if not live:
            return empty(self.spark, target)
        return self.spark.read.schema(target).parquet(*live)

    def compact(self, name: str, target: StructType, entry_id: str) -> DataFrame:
        """Rewrite the current rows as one snapshot, so reads skip the batches before it."""
        return self.replace(name, self.read(name, target, before=entry_id), target, entry_id)

    def _write(self, name: str, df: DataFrame, target: StructType, entry: str) -> DataFrame:
        path = f"{self.path(name)}/{entry}"
        conform(df, target).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(target).parquet(path)

    def append(self, name: str, df: DataFrame, target: StructType, entry_id: str) -> DataFrame:
        """Append rows as one committed batch; returns exactly the rows written."""
        return self._write(name, df, target, BATCH + entry_id)

    def replace(self, name: str, df: DataFrame, target: StructType, entry_id: str) -> DataFrame:
        """Write a snapshot that supersedes the table's earlier rows."""
        return self._write(name, df, target, SNAPSHOT + entry_id)
