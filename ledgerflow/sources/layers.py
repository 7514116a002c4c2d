"""Storage of the raw, trusted and refined layers as Parquet.

A table is a folder on a shared file system holding

* ``snapshot=<n>``: the whole table as one run wrote it. Every replacement
  writes a new snapshot and readers take the newest one that carries a
  ``_SUCCESS`` marker, so a job never writes a path it reads and a failed
  write leaves the previous table in place.
* ``added=<n>/batch=<key>~<version>``: rows appended to snapshot ``n`` since.
  A batch is written in a hidden folder and renamed into place when complete,
  so readers and streams only ever see whole batches. Appending under a key
  again adds a version, and readers take each key's newest one: a rerun
  replaces its rows without touching them before the new ones are complete.

:meth:`LayerStore.read` gives the newest snapshot with everything appended to
it; :meth:`LayerStore.compact` folds the batches into a new snapshot.

File listing goes through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disks. Only folder names are listed on the
driver, never data. On stores without an atomic folder rename, keep streams
away from a table while a batch is being renamed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "snapshot="
ADDED_PREFIX = "added="
BATCH_PREFIX = "batch="
VERSION_MARK = "~"
SUCCESS_MARKER = "_SUCCESS"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext. Raises when
    neither is set: a machine-local temporary folder is no place for tables
    on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    from_context = spark.sparkContext.getCheckpointDir()
    if from_context:
        return from_context.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text.strip("/")) or "root"


class LayerStore:
    """Tables of the raw, trusted and refined layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "LayerStore":
        """A store in the shared folder, named after the landing data it is built from.

        A checksum of the whole path keeps folders apart whose names differ only in special characters.
        """
        name = f"{_slug(data_dir)}-{crc32(data_dir.encode()):08x}"
        return cls(spark, f"{shared_dir(spark)}/ledgerflow-layers/{name}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "LayerStore":
        """A new, empty store in the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/ledgerflow-{_slug(label)}-{uuid.uuid4().hex[:12]}")

    # -- file system helpers -------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def _children(self, path: str, prefix: str) -> list[str]:
        fs = self._fs(path)
        p = self._Path(path)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix))

    def _committed(self, path: str, prefix: str) -> list[str]:
        return [
            n for n in self._children(path, prefix) if self.exists(f"{path}/{n}/{SUCCESS_MARKER}")
        ]

    # -- snapshot tables -----------------------------------------------------
    def snapshots(self, layer: str, name: str) -> list[str]:
        found = self._committed(self.table_path(layer, name), SNAPSHOT_PREFIX)
        return sorted(found, key=lambda n: int(n[len(SNAPSHOT_PREFIX) :]))

    def overwrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table whole with a new snapshot and return the stored rows."""
        return self.spark.read.parquet(self.write_snapshot(df, layer, name))

    def _next_snapshot(self, layer: str, name: str) -> str:
        base = self.table_path(layer, name)
        taken = self._children(base, SNAPSHOT_PREFIX)
        number = 1 + max((int(n[len(SNAPSHOT_PREFIX):]) for n in taken), default=0)
        return f"{base}/{SNAPSHOT_PREFIX}{number:06d}"

    def write_snapshot(self, df: DataFrame, layer: str, name: str) -> str:
        """Write ``df`` as the table's next snapshot and return the snapshot's path."""
        target = self._next_snapshot(layer, name)
        df.write.mode("errorifexists").parquet(target)
        return target

    def overwrite_partitioned(self, df: DataFrame, layer: str, name: str, by: str) -> str:
        """Replace a table whole with a snapshot partitioned by column ``by``; returns its path.

        One write produces a folder per value of ``by``, so rows meant for
        different readers are stored in a single pass over the input. Each
        task keeps the files of a few values open side by side; with more
        values Spark sorts the task's rows by ``by`` first.
        """
        target = self._next_snapshot(layer, name)
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, "8")
        try:
            df.write.mode("errorifexists").partitionBy(by).parquet(target)
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        return target

    def remove_snapshot(self, path: str) -> None:
        """Delete a snapshot folder; callers pass only snapshots they wrote in the same run."""
        if not path.startswith(f"{self.root}/") or f"/{SNAPSHOT_PREFIX}" not in path:
            raise ValueError(f"{path} is not a snapshot of this store")
        self._fs(path).delete(self._Path(path), True)

    # -- appended batches ----------------------------------------------------
    def _newest(self, layer: str, name: str) -> int:
        """Number of the newest committed snapshot, 0 before the first."""
        base = self.table_path(layer, name)
        numbers = sorted((int(n[len(SNAPSHOT_PREFIX) :]) for n in self._children(base, SNAPSHOT_PREFIX)), reverse=True)
        return next((n for n in numbers if self.exists(f"{base}/{SNAPSHOT_PREFIX}{n:06d}/{SUCCESS_MARKER}")), 0)

    def _added_path(self, layer: str, name: str, snapshot: int) -> str:
        return f"{self.table_path(layer, name)}/{ADDED_PREFIX}{snapshot:06d}"

    def _versions(self, added: str) -> dict[str, int]:
        """Newest version of every batch key under an ``added=<n>`` folder."""
        newest: dict[str, int] = {}
        for folder in self._children(added, BATCH_PREFIX):
            key, _, version = folder[len(BATCH_PREFIX) :].rpartition(VERSION_MARK)
            newest[key] = max(int(version), newest.get(key, 0))
        return newest

    def batches(self, layer: str, name: str) -> list[str]:
        """Keys of the batches appended to the newest snapshot."""
        return sorted(self._versions(self._added_path(layer, name, self._newest(layer, name))))

    def _move(self, source: str, target: str) -> None:
        fs = self._fs(target)
        fs.mkdirs(self._Path(target).getParent())
        if not fs.rename(self._Path(source), self._Path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def append(self, df: DataFrame, layer: str, name: str, key: str | None = None, partition_by: str | None = None) -> str:
        """Append rows to a table as one batch and return the batch's path.

        Appending under the same ``key`` again replaces that batch; without a
        key the rows are always added. ``partition_by`` splits the batch into
        a folder per value of that column.
        """
        slug = _slug(key) if key else uuid.uuid4().hex
        staging = f"{self.table_path(layer, name)}/_staging-{uuid.uuid4().hex}"
        writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
        writer.parquet(staging)
        added = self._added_path(layer, name, self._newest(layer, name))
        target = f"{added}/{BATCH_PREFIX}{slug}{VERSION_MARK}{self._versions(added).get(slug, 0) + 1:06d}"
        self._move(staging, target)
        return target

    def append_by_key(self, df: DataFrame, layer: str, name: str, key_column: str, partition_by: str | None = None) -> None:
        """Append one batch per value of ``key_column``, all written by a single job.

        Each batch replaces an earlier one of its key. ``key_column`` itself is not stored.
        """
        staging = f"{self.table_path(layer, name)}/_staging-{uuid.uuid4().hex}"
        df.write.partitionBy(key_column, *([partition_by] if partition_by else [])).parquet(staging)
        added = self._added_path(layer, name, self._newest(layer, name))
        versions = self._versions(added)
        for folder in self._children(staging, f"{key_column}="):
            slug = _slug(folder.partition("=")[2])
            self._move(f"{staging}/{folder}", f"{added}/{BATCH_PREFIX}{slug}{VERSION_MARK}{versions.get(slug, 0) + 1:06d}")

    def read(self, layer: str, name: str, schema: StructType | None = None, without: Collection[str] = ()) -> DataFrame:
        """The newest snapshot of a table and every batch appended to it, but for the batches of keys ``without``.

        ``schema``, partition column included, lets tables be read that hold
        no file yet; without it a missing table raises.
        """
        number = self._newest(layer, name)
        added = self._added_path(layer, name, number)
        skipped = {_slug(k) for k in without}
        paths = [
            f"{added}/{BATCH_PREFIX}{key}{VERSION_MARK}{version:06d}"
            for key, version in sorted(self._versions(added).items())
            if key not in skipped
        ]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        parts = []
        if number:
            parts.append(reader.parquet(f"{self.table_path(layer, name)}/{SNAPSHOT_PREFIX}{number:06d}"))
        if paths:
            # The added folder is the base path, so batches split into partition folders read together.
            parts.append(reader.option("basePath", added).parquet(*paths).drop("batch"))
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {layer}/{name} holds nothing under {self.root}")
            return self.spark.createDataFrame([], schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows if schema is None else rows.select(*schema.fieldNames())

    def stream_path(self, layer: str, name: str) -> str:
        """Pattern of the folders a stream reads to follow the newest snapshot and what is appended to it."""
        return f"{self.table_path(layer, name)}/*={self._newest(layer, name):06d}"

    def adopt(self, other: "LayerStore", layer: str, name: str) -> None:
        """Make another store's newest snapshot of a table this store's next one, by renaming its folder."""
        source = f"{other.table_path(layer, name)}/{SNAPSHOT_PREFIX}{other._newest(layer, name):06d}"
        self._move(source, self._next_snapshot(layer, name))

    def staging(self) -> "LayerStore":
        """An empty store in a hidden folder of this one, for tables to :meth:`adopt` when all are complete."""
        return LayerStore(self.spark, f"{self.root}/_staging-{uuid.uuid4().hex}")

    def compact(self, layer: str, name: str, schema: StructType, partition_by: str | None = None) -> None:
        """Fold the appended batches into a new snapshot; run it while nothing appends to the table."""
        rows = self.read(layer, name, schema)
        if partition_by is None:
            self.write_snapshot(rows, layer, name)
        else:
            self.overwrite_partitioned(rows, layer, name, partition_by)


class SnapshotPublisher:
    """Publishes successive snapshots of one table from a long-running job.

    Each publish writes a new snapshot; the snapshots this publisher wrote
    before the newest ``keep`` are removed, so a stream that republishes a
    small table every micro-batch does not pile up folders, and readers of
    the previous snapshot are not cut off.
    """

    def __init__(self, store: "LayerStore", layer: str, name: str, keep: int = 2):
        self.store, self.layer, self.name, self.keep = store, layer, name, keep
        self._written: list[str] = []

    def publish(self, df: DataFrame) -> None:
        self._written.append(self.store.write_snapshot(df, self.layer, self.name))
        while len(self._written) > self.keep:
            self.store.remove_snapshot(self._written.pop(0))
