"""Keyed rows in Spark's state store, so each micro-batch touches only the keys it contains.

Spark supports only one aggregation per query in update mode. A job that chains several therefore
runs a separate streaming query for each, and exchanges every batch with them through files.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from bannercast.operators.combine import union_all
from bannercast.session import with_settings
from bannercast.storage.files import Folder
from bannercast.storage.table import empty_dataframe

_STATE_STORE = "spark.sql.streaming.stateStore"
_SETTINGS = {
    # Unlike the default provider, RocksDB does not hold or copy all keys on the JVM heap.
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.streaming.pollingDelay": "100ms",
}
# If the merge output is already sorted by key, a sort aggregate packs it without another sort.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}
_WAITS = 5


class KeyedStateStore:
    """Stores rows of ``schema`` by key. The caller's merge must keep the rows per key small in number.

    Batch ids must be consecutive from 0. Replaying a batch returns the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        schema: str,
        keys: Sequence[str],
        partitions: int,
    ):
        self._spark = spark
        self._folder = state_dir
        self._files = Folder(spark, state_dir)
        self._row = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._partitions = partitions
        self._packed = StructType([self._row[key] for key in keys])
        self._packed.add("rows", ArrayType(self._row)).add("version", "long").add(
            "asked", "long"
        )
        self._made: list[tuple[str, int]] = []
        self.query: StreamingQuery | None = None

    def update(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Merge new rows into the state and return the affected keys' rows before and after.

        Columns missing from ``updates_df`` are filled with null, so a key-only row acts as a lookup.
        """
        self._store("news", batch_id, lambda: self._as_rows_of(self._row, updates_df))
        updates_df = self._spark.read.schema(self._row).parquet(
            f"{self._folder}/news/{batch_id}"
        )
        self._store("requests", batch_id, lambda: self._request(batch_id, updates_df))
        self._await_answer(batch_id)
        before_df = self._unpack(self._read("answers", batch_id))
        with with_settings(self._spark, _SORT_AGGREGATE_SETTINGS):
            self._store(
                "results",
                batch_id,
                lambda: self._pack(merge(before_df.union(updates_df))),
            )
        while self._made and self._made[0][1] < batch_id:
            self._files.remove("{}/{}".format(*self._made.pop(0)))
        return before_df, self._unpack(self._read("results", batch_id))

    def read(self) -> DataFrame:
        """Return a snapshot of all state rows, for inspection between batches."""
        last_batch_id = max(
            map(int, Folder(self._spark, f"{self._folder}/results").names())
        )
        state_df = self._spark.read.format("statestore").load(
            f"{self._folder}/checkpoint"
        )
        stored_df = state_df.select("key.*", "value.*").toDF(*self._packed.names)
        return self._unpack(self._latest(stored_df.union(self._result(last_batch_id))))

    def stop(self) -> None:
        if self.query:
            self.query.stop()

    def _request(self, batch_id: int, updates_df: DataFrame) -> DataFrame:
        """Build a request that looks up this batch's keys and commits the previous batch's result."""
        lookup_df = (
            updates_df.select(self._keys)
            .distinct()
            .withColumn("asked", F.lit(batch_id))
        )
        previous_results = [self._result(batch_id - 1)] if batch_id else []
        return self._as_rows_of(self._packed, lookup_df, *previous_results)

    def _result(self, batch_id: int) -> DataFrame:
        """Return a tombstone for each requested key, plus its remaining rows at a higher version."""
        keys_df = self._read("answers", batch_id).select(self._keys)
        tombstones_df = keys_df.withColumn("version", F.lit(2 * batch_id))
        upserts_df = self._read("results", batch_id).withColumn(
            "version", F.lit(2 * batch_id + 1)
        )
        return self._as_rows_of(self._packed, tombstones_df, upserts_df)

    def _as_rows_of(self, schema: StructType, *dfs: DataFrame) -> DataFrame:
        union_df = union_all([empty_dataframe(self._spark, schema.toDDL()), *dfs])
        return union_df.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )

    def _latest(self, packed_df: DataFrame) -> DataFrame:
        return packed_df.groupBy(self._keys).agg(
            F.max_by("rows", "version").alias("rows"), F.max("asked").alias("asked")
        )

    def _await_answer(self, batch_id: int) -> None:
        """Wait for the lookup result. Retry, as a trigger begun just before the request misses it."""
        for _ in range(_WAITS):
            if self._files.has(f"answers/{batch_id}"):
                return
            if not (self.query and self.query.isActive):
                self.query = self._start()
            self.query.processAllAvailable()
        raise RuntimeError(
            f"the state in {self._folder} is out of step with batch {batch_id}"
        )

    def _start(self) -> StreamingQuery:
        def write_lookup_result(batch_df: DataFrame, batch_id: int) -> None:
            requested_df = batch_df.filter(F.col("asked") == batch_id)
            if not self._store("answers", batch_id, lambda: requested_df):
                # Spark commits the state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

        reader = self._spark.readStream.schema(self._packed).option(
            "recursiveFileLookup", True
        )
        writer = self._latest(reader.parquet(f"{self._folder}/requests")).writeStream
        writer.outputMode("update").option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self._partitions)}
        with with_settings(self._spark, _SETTINGS | shuffle_settings):
            return writer.foreachBatch(write_lookup_result).start()

    def _pack(self, df: DataFrame) -> DataFrame:
        row_struct = F.struct(*self._row.names).cast(self._row)
        return df.groupBy(self._keys).agg(F.collect_list(row_struct).alias("rows"))

    def _unpack(self, packed_df: DataFrame) -> DataFrame:
        return packed_df.select(F.inline("rows"))

    def _store(
        self, subdir: str, batch_id: int, build_df: Callable[[], DataFrame]
    ) -> bool:
        """Write a batch directory atomically. Return False if an earlier attempt already wrote it."""
        if self._files.has(target_path := f"{subdir}/{batch_id}"):
            return False
        staging_path = f"drafts/{uuid4().hex}"
        build_df().write.parquet(f"{self._folder}/{staging_path}")
        self._files.move(staging_path, target_path)
        self._made.append((subdir, batch_id))
        return True

    def _read(self, subdir: str, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._packed).parquet(
            f"{self._folder}/{subdir}/{batch_id}"
        )
