"""Datasets kept in several folders, with a snapshot that lists the current ones.

A change writes new folders and then one small file that lists them along with the
unchanged ones. Until that file is in place, readers see the dataset as it was, so a
change that stops half-way has no effect. The snapshot also keeps notes, such as which
input has been taken in: rows and progress change together.

    <root>/_snapshots/<version>.json     one file per change; the newest counts
    <root>/<name>-<random>/...           data, never altered once listed

Folders that no snapshot lists any more are left for readers of older snapshots.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightlog.sinks.files import file_system, list_partition_dirs


class Snapshot(NamedTuple):
    """The current folder of each part, relative to the root, and the notes."""

    version: int
    folders: dict[str, str]
    notes: dict


class SnapshotTable:
    """Reads and changes the dataset at ``root``. One writer at a time: if two change
    it at once, the later one fails and has no effect."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def latest(self) -> Snapshot:
        """The newest snapshot; an empty one, with version 0, for a new dataset."""
        fs, path = file_system(self.spark, self.root)
        listed = path(f"{self.root}/_snapshots")
        names = [s.getPath().getName() for s in fs.listStatus(listed)] if fs.exists(listed) else []
        versions = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        if not versions:
            return Snapshot(0, {}, {})
        (text,) = self.spark.read.text(self._file(max(versions)), wholetext=True).first()
        return Snapshot(max(versions), **json.loads(text))

    def new_folder(self, name: str) -> str:
        """Name of a folder, relative to the root, that nothing uses yet."""
        return f"{name}-{uuid.uuid4().hex[:12]}"

    def write(self, rows: DataFrame, name: str) -> str:
        """Write ``rows`` into a new folder and return its name."""
        folder = self.new_folder(name)
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def write_parts(self, rows: DataFrame, column: str) -> dict[str, str]:
        """Write ``rows`` into a new folder split by ``column``; returns the folder of
        each part, named ``column=value``."""
        folder = self.new_folder(column)
        rows.write.partitionBy(column).parquet(f"{self.root}/{folder}")
        found = list_partition_dirs(self.spark, f"{self.root}/{folder}", column)
        return {f"{column}={value}": f"{folder}/{column}={value}" for value, _ in found}

    def commit(self, before: Snapshot, folders: dict[str, str | None], notes: dict) -> Snapshot:
        """Make ``folders`` the current ones of their parts (None: the part ends) and
        replace the ``notes`` given, on top of snapshot ``before``."""
        kept = {part: folder for part, folder in (before.folders | folders).items() if folder is not None}
        after = Snapshot(before.version + 1, kept, before.notes | notes)
        fs, path = file_system(self.spark, self.root)
        written, target = path(f"{self.root}/_snapshots/.{uuid.uuid4().hex}"), path(self._file(after.version))
        stream = fs.create(written, False)
        stream.write(bytearray(json.dumps({"folders": after.folders, "notes": after.notes}), "utf-8"))
        stream.close()
        if fs.exists(target) or not fs.rename(written, target):
            raise RuntimeError(f"{self.root} was changed by another job since version {before.version}")
        return after

    def read(self, snapshot: Snapshot, schema: StructType | str, parts: list[str] | None = None) -> DataFrame:
        """The rows of ``parts`` (default: all) as listed in ``snapshot``."""
        folders = [f"{self.root}/{snapshot.folders[p]}" for p in (snapshot.folders if parts is None else parts)]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _file(self, version: int) -> str:
        return f"{self.root}/_snapshots/{version:09d}.json"
