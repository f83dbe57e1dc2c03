"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, so the table can neither be read concurrently nor
be the write's own input. Here each change writes new data files, then commits a small manifest
listing the table's directories. Files from a failed write are in no manifest and are never read.

    <table>/data/<change id>/[<partition>=<value>/]*.parquet
    <table>/versions/<number>.json
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import chain
from time import monotonic
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bannercast.storage.files import Folder

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
# Each append adds a directory per partition. At this count, the smaller half is compacted.
_MAX_FOLDERS = 32


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    columns = StructType.fromDDL(schema)
    nulls = (F.lit(None).cast(column.dataType).alias(column.name) for column in columns)
    return spark.range(1).select(*nulls).limit(0)


@dataclass
class TableVersion:
    """A table snapshot: each partition's directories and the commit metadata (``notes``)."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class TableChange(NamedTuple):
    """Arguments to ``VersionedTable.replace``: the rows to write and partitions to overwrite."""

    rows: DataFrame
    partitions: Collection[str] | None
    arranged: bool = False

    @classmethod
    def adding(cls, rows: DataFrame) -> Self:
        return cls(rows, ())

    @classmethod
    def replacing_all(cls, rows: DataFrame) -> Self:
        return cls(rows, None)


class VersionedTable:
    """A table that supports a single writer and any number of concurrent readers.

    ``partition_by`` must evaluate to a non-null date, number or plain word. Partitions are named
    by that value's string form and can be read and overwritten independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._versions = Folder(spark, f"{path}/versions")
        manifests = self._versions.names()
        self._seen = self._load(manifests[-1]) if manifests else TableVersion()
        # Directories written by this instance, mapped to when each was first seen as superseded.
        self._written: dict[str, float | None] = {}

    def current(self) -> TableVersion:
        """Return the latest version. Probing for newer manifests is cheaper than relisting all."""
        while self._versions.has(name := _manifest_name(self._seen.number + 1)):
            self._seen = self._load(name)
        return self._seen

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame."""
        folders = self.current().folders
        selected = (
            name for name in folders if partitions is None or name in partitions
        )
        return self._read_folders(chain(*map(folders.get, selected)))

    def partitions(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self.current().folders)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        names = rows.select(self.partition_by).distinct().collect()
        return {str(name) for (name,) in names}

    def merged_with(
        self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> TableChange:
        """Build an upsert that rewrites only the affected partitions. ``rows`` is evaluated twice.

        ``merge`` reduces existing and new rows to one per key. The key must determine the partition.
        """
        affected = self.partitions_of(rows)
        return TableChange(merge(self.read(affected).unionByName(rows)), affected)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        arranged: bool = False,
        **metadata: Any,
    ) -> None:
        """Atomically drop the given partitions (all of them if None) and append ``rows``.

        ``metadata`` is committed with the data, so a writer can use it to confirm the commit.
        Set ``arranged`` to skip the shuffle when each task already holds only a few partitions.
        """
        folders = {
            partition: list(dirs)
            for partition, dirs in self.current().folders.items()
            if partitions is not None and partition not in partitions
        }
        to_compact = []
        for partition, dirs in folders.items():
            if len(dirs) >= _MAX_FOLDERS:
                by_size = sorted(dirs, key=Folder(self.spark, self.path).size)
                half = len(dirs) // 2
                to_compact, folders[partition] = (
                    to_compact + by_size[:half],
                    by_size[half:],
                )
        if to_compact:
            rows = rows.select(*self.schema.names).unionByName(
                self._read_folders(to_compact)
            )
        for partition, folder in self.stage(rows, arranged and not to_compact).items():
            folders.setdefault(partition, []).append(folder)
            self._written[folder] = None
        self._commit(folders, metadata)

    def annotate(self, **metadata: Any) -> None:
        """Commit metadata without changing any data."""
        self._commit(self.current().folders, metadata)

    def stage(self, rows: DataFrame, arranged: bool = False) -> Mapping[str, str]:
        """Write data files without committing them, and return each partition's directory."""
        change_dir = f"data/{uuid4().hex}"
        rows = rows.selectExpr(*self.schema.names).to(self.schema)
        if self.partition_by is None:
            writer = rows.write
        else:
            output_df = rows.withColumn(_PARTITION_COLUMN, self.partition_by)
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            output_df = (
                output_df
                if arranged
                else output_df.hint("rebalance", _PARTITION_COLUMN)
            )
            writer = output_df.write.partitionBy(_PARTITION_COLUMN)
        writer.parquet(f"{self.path}/{change_dir}")
        return self._folders_of(change_dir)

    def remove_superseded(self, grace: timedelta) -> None:
        """Delete superseded directories written by this instance after the ``grace`` period."""
        now = monotonic()
        for folder in self._written.keys() - set(
            chain(*self.current().folders.values())
        ):
            superseded_at = self._written[folder] = self._written[folder] or now
            if now - superseded_at >= grace.total_seconds():
                Folder(self.spark, self.path).remove(folder)
                del self._written[folder]

    def unused_folders(self, kept_versions: int = 2) -> list[str]:
        """List directories unreferenced by the last ``kept_versions`` versions, for manual cleanup.

        Do not call this during a write: its uncommitted directory would be reported as unused.
        """
        referenced = {
            folder
            for name in self._versions.names()[-kept_versions:]
            for folders in self._load(name).folders.values()
            for folder in folders
        }
        change_ids = Folder(self.spark, f"{self.path}/data").names()
        written = (
            self._folders_of(f"data/{change_id}").values() for change_id in change_ids
        )
        return [
            f"{self.path}/{folder}"
            for folder in chain(*written)
            if folder not in referenced
        ]

    def _commit(self, folders: dict[str, list[str]], metadata: dict[str, Any]) -> None:
        new_version = TableVersion(
            self._seen.number + 1, folders, self._seen.notes | metadata
        )
        self._versions.create(
            _manifest_name(new_version.number), json.dumps(asdict(new_version))
        )
        self._seen = new_version

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return empty_dataframe(self.spark, self.schema.toDDL())

    def _folders_of(self, change_dir: str) -> dict[str, str]:
        if self.partition_by is None:
            return {_UNPARTITIONED: change_dir}
        names = Folder(self.spark, f"{self.path}/{change_dir}").names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{change_dir}/{name}"
            for name in names
        }

    def _load(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._versions.read(name)))


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
