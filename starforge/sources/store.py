"""Stored warehouse tables as folders of Parquet batches, each written all-or-nothing.

A table ``name`` is the folder ``<root>/<name>``. Every write adds one batch folder named
``v<version>-b<sequence>-<tag>`` and is an ordinary Spark Parquet write; Spark's commit
protocol creates ``_SUCCESS`` only after every task's output is in place. Readers take the
committed batches of the highest version and ignore any folder without ``_SUCCESS``, so a
write cut short by a lost driver or a failed job is never read, and a restart simply
writes again. Appends add a batch to the current version; a replacement (for example a
recomputed derived column) writes a complete new version that becomes current when it
commits. Files are never rewritten in place. ``drop_superseded`` removes what no reader needs
any more, as far as this run wrote it.

One writer per table is assumed, as for any plain Parquet table.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.operators.keys import new_keys_only

_BATCH = re.compile(r"^v(\d{6})-b(\d{6})-(.+)$")

# Folders that this process has written. Nothing else is ever removed.
_written: set[str] = set()


@dataclass(frozen=True)
class Batch:
    version: int
    sequence: int
    tag: str
    path: str


class TableStore:
    """Warehouse tables under one root folder (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    # Listing -------------------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _list(self, folder: str) -> list[str]:
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def folders(self, folder: str) -> list[str]:
        """The paths of all folders inside ``folder``."""
        return [f"{folder.rstrip('/')}/{name}" for name in self._list(folder)]

    def _committed(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{path}/_SUCCESS")))

    def batches(self, name: str) -> list[Batch]:
        """Committed batches of the current version, in write order."""
        found = []
        for entry in self._list(self.table_path(name)):
            m = _BATCH.match(entry)
            if not m:
                continue
            path = f"{self.table_path(name)}/{entry}"
            if self._committed(path):
                found.append(Batch(int(m.group(1)), int(m.group(2)), m.group(3), path))
        if not found:
            return []
        current = max(b.version for b in found)
        return sorted((b for b in found if b.version == current), key=lambda b: b.sequence)

    def exists(self, name: str) -> bool:
        return bool(self.batches(name))

    # Reading -------------------------------------------------------------------------
    def read_paths(self, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
        if not paths:
            if schema is None:
                raise ValueError("no committed batches and no schema given")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table (empty with ``schema`` when never written)."""
        return self.read_paths([b.path for b in self.batches(name)], schema)

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    # Writing -------------------------------------------------------------------------
    def _next(self, name: str, new_version: bool) -> tuple[int, int]:
        existing = self.batches(name)
        if not existing:
            return 1, 1
        version = existing[-1].version
        if new_version:
            return version + 1, 1
        return version, existing[-1].sequence + 1

    def _write(self, name: str, df: DataFrame, new_version: bool, tag: str | None) -> str:
        version, seq = self._next(name, new_version)
        label = f"{tag}-{uuid.uuid4().hex[:8]}" if tag else uuid.uuid4().hex[:12]
        path = f"{self.table_path(name)}/v{version:06d}-b{seq:06d}-{label}"
        _written.add(path)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Add ``df`` as one batch of the current version."""
        return self._write(name, df, False, tag)

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the complete next version of the table."""
        return self._write(name, df, True, None)

    def append_new_keys(
        self, name: str, batch: DataFrame, key: list[str], tag: str | None = None, unique: bool = False
    ) -> int:
        """Insert-if-absent: append rows whose key is not stored; return how many.

        A batch that is ``unique`` by its key already isn't de-duplicated again.

        The new rows are counted before the write and the plan's file listing of the
        stored table is fixed when it is built, so the append cannot see its own output.
        """
        if not self.exists(name):
            fresh = batch if unique else batch.dropDuplicates(key)
        else:
            fresh = new_keys_only(batch, self.read(name), key, unique)
        self.append(name, fresh, tag)
        return self.count_last(name)

    def count_last(self, name: str) -> int:
        last = self.batches(name)[-1]
        return self.read_paths([last.path]).count()

    # Removing ------------------------------------------------------------------------
    def wrote(self, path: str) -> str:
        """Note a folder outside the tables, such as an export, as written by this run."""
        _written.add(path)
        return path

    def remove(self, paths: list[str]) -> list[str]:
        """Remove the folders that this run has written; returns the others, which stay."""
        for path in set(paths) & _written:
            self._fs.delete(self._Path(path), True)
            _written.discard(path)
            paths = [p for p in paths if p != path]
        return paths

    def drop_superseded(self, name: str) -> list[str]:
        """Remove a table's earlier versions and unfinished batches that this run has written.

        Returns those of other runs. They hold rows that readers no longer see, so whoever runs
        the warehouse has to remove them where rows must not survive.
        """
        current = {b.path for b in self.batches(name)}
        return self.remove([p for p in self.folders(self.table_path(name)) if p not in current])
