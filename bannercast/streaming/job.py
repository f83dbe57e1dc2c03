"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bannercast.sources.schemas import SCHEMAS
from bannercast.sources.tables import Sources
from bannercast.storage.files import Folder
from bannercast.storage.scratch import materialize, scratch_scope
from bannercast.storage.table import TableChange, VersionedTable

# A target table and a function that computes its change, if any, from a reduced batch.
Step = tuple[VersionedTable, Callable[[DataFrame], TableChange | None]]


@dataclass(frozen=True)
class PartitionLayout:
    """Partition granularity. A partition is the smallest unit that a batch reads or rewrites.

    Attributes:
        buckets: Number of hash buckets for tables looked up by key. Also the minimum number of
            partitions for keyed state.
        hours: Hours covered by each sample partition. Must be a divisor of 24.
    """

    buckets: int
    hours: int

    def bucket_of(self, *keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets))

    def period_of(self, time_col: str | Column) -> Column:
        return F.concat_ws(
            "_", F.to_date(time_col), F.hour(time_col) - F.hour(time_col) % self.hours
        )


# For batches that span minutes.
FINE_LAYOUT = PartitionLayout(buckets=64, hours=1)
# For batches that span weeks, which touch nearly every partition anyway.
COARSE_LAYOUT = PartitionLayout(buckets=2, hours=24)


class StreamingJob(ABC):
    """Reads ``feeds`` as streams and maintains ``table`` and any supporting tables in ``folder``.

    Writes are idempotent: each table commits its last batch ID atomically with its rows. On
    restart, Spark replays the unfinished batch and only the uncommitted steps run. The streaming
    checkpoint is stored in the same folder so that it stays in sync with the tables.

    Tables other than the feeds are read from ``static`` at each batch. Later changes to them are
    not applied retroactively to stored results.

    A job deletes its own files once they have been superseded for ``grace``, so readers must finish
    within that period. Files from earlier runs are left to ``VersionedTable.unused_folders``.
    """

    feeds: Sequence[str]
    table: VersionedTable
    batch_id: int
    grace = timedelta(hours=1)

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        self.spark = spark
        self.static = static
        self.folder = folder
        self.layout = layout
        if (stored_layout := self.first_value("layout", repr(layout))) != repr(layout):
            raise ValueError(f"{folder} holds tables in {stored_layout}, not {layout}")

    @abstractmethod
    def events(self, streams: Sources) -> DataFrame:
        """Return the stream of relevant events, before aggregation."""

    def reduce(self, events: DataFrame) -> DataFrame:
        """Aggregate one micro-batch. By default, steps read directly from the landing files."""
        return events

    @abstractmethod
    def steps(self) -> Sequence[Step]:
        """Return the table updates in order. Each step sees the commits of earlier steps."""

    def begin(self, batch: DataFrame) -> dict[str, Any]:
        """Prepare for a batch's steps and return the metadata to commit with them."""
        return {}

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def start(
        self, landing_dir: str, max_files_per_batch: int = 1000, **trigger: Any
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files in ``<landing_dir>/<table>``.

        The trigger defaults to ``availableNow``, which stops the query once it has caught up.
        """
        streams = {
            table: self.spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_batch)
            .parquet(f"{landing_dir}/{table}")
            for table in self.feeds
        }
        return (
            self.events(self.static.replacing(**streams))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to each table that has not committed it yet."""
        self.static, self.batch_id = self.static.reopened(), batch_id
        with scratch_scope(self.spark):
            reduced = self.reduce(events)
            batch = events if reduced is events else materialize(reduced)
            metadata = self.begin(batch) | {"batch": batch_id}
            for table, step in self.steps():
                if table.current().notes.get("batch", -1) >= batch_id:
                    continue
                if change := step(batch):
                    table.replace(*change, **metadata)
                else:
                    table.annotate(**metadata)
                table.remove_superseded(self.grace)

    def first_value(self, setting: str, value: str) -> str:
        """Return a setting's persisted value, initializing it to ``value`` on first use."""
        job_folder = Folder(self.spark, self.folder)
        if not job_folder.has(setting):
            job_folder.create(setting, value)
        return job_folder.read(setting)

    def open_table(
        self, name: str, schema: str, partition_by: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)


def append_with_compaction(
    table: VersionedTable, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> TableChange:
    """Append to a merge-on-read table, compacting it with ``merge`` once its size has tripled.

    Most batches write only their own rows, and the amortized cost of compaction is at most a small
    multiple of that.
    """
    table_folder = Folder(table.spark, table.path)
    sizes = [
        table_folder.size(folder) for folder in chain(*table.current().folders.values())
    ]
    if sum(sizes) <= 3 * max(sizes, default=0):
        return TableChange.adding(df)
    return TableChange.replacing_all(
        merge(table.read().unionByName(df.select(*table.schema.names)))
    )


def day_partitions_within(
    df: DataFrame, time_col: str, tolerance: timedelta
) -> set[str]:
    """Return the names of day partitions within ``tolerance`` (12 hours at most) of any row."""
    boundary_dates = F.array(
        F.to_date(F.col(time_col) - tolerance), F.to_date(F.col(time_col) + tolerance)
    )
    return {
        str(day) for (day,) in df.select(F.explode(boundary_dates)).distinct().collect()
    }
