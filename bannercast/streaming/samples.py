"""Streaming tables built from viewer samples."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import HOUR, moment, window_start
from bannercast.functions.windows import partition_by, rows_through_current
from bannercast.operators.bloom import might_be_in
from bannercast.operators.combine import combine, merge_aggregates, union_all
from bannercast.operators.sequences import BLOCK_DURATION, deduplicate_by_time
from bannercast.operators.time_joins import assign_overlapping_blocks
from bannercast.plans.facts import (
    SAMPLE_AGG_MEASURES,
    aggregate_samples,
    join_to_broadcasts,
)
from bannercast.plans.samples import (
    filter_listed_categories,
    filter_valid_viewer_counts,
    filter_timestamped,
    deduplicate_viewer_readings,
)
from bannercast.rules import BROADCAST_KEY, CATEGORY_KEY, SAMPLES_PER_HOUR
from bannercast.sources.platforms import SAMPLE_TABLES
from bannercast.sources.tables import Sources, min_broadcast_id_filter
from bannercast.storage.scratch import materialize
from bannercast.storage.table import TableChange
from bannercast.streaming.job import FINE_LAYOUT, PartitionLayout, StreamingJob, Step
from bannercast.streaming.replay import replay_logs

_READING_SCHEMA = (
    "platform string, stream_id string, sampled_at timestamp_ntz, viewer int"
)
_LIVE_PARTITION = "live"
_BLOCKS_PER_PARTITION = 6
_BLOCK_KEY = ["_block", *BROADCAST_KEY]
# One slot per bit of a long.
_SLOTS_PER_BLOCK = 64


class SampleIngest(StreamingJob):
    """Ingests deduplicated samples from all platforms, enriched with channel and category label.

    Duplicates share a timestamp, so deduplication only reads the partition for that hour. Samples
    with no broadcast ID or timestamp go to ``quarantine``, with their row count in ``copies``.
    """

    feeds = SAMPLE_TABLES

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.quarantine = self.open_table(
            "unplaced_samples", f"{_READING_SCHEMA}, game_id string, copies bigint"
        )
        self.table = self.open_table(
            "samples",
            f"{_READING_SCHEMA}, game_id string, streamer_id string, label string",
            layout.period_of("sampled_at"),
        )

    def events(self, streams: Sources) -> DataFrame:
        return streams.samples()

    def steps(self) -> Sequence[Step]:
        return [(self.quarantine, self._set_aside), (self.table, self._add_new_samples)]

    @staticmethod
    def _set_aside(batch: DataFrame) -> TableChange | None:
        invalid_samples = batch.filter("stream_id IS NULL OR sampled_at IS NULL")
        invalid_counts = invalid_samples.groupBy(*batch.columns).agg(
            F.count("*").alias("copies")
        )
        return None if invalid_samples.isEmpty() else TableChange.adding(invalid_counts)

    def _add_new_samples(self, batch: DataFrame) -> TableChange:
        """Deduplicate samples, attach their channel and partition the output in one shuffle."""
        incoming = filter_timestamped(batch)
        blocks = materialize(_build_slot_bitmaps(incoming))
        # A block's channel row has a null timestamp, so it sorts before the block's samples.
        channels = join_to_broadcasts(blocks, self.static.broadcasts())
        inputs = [
            channels.select(*_BLOCK_KEY, "streamer_id"),
            self._stored_near(incoming, blocks),
            _add_block_and_slot(incoming).withColumn("is_new", F.lit(True)),
        ]
        combined = union_all(inputs).drop("slot").repartitionByRange(*_BLOCK_KEY)
        stored_first = [F.asc_nulls_first("is_new")]
        value_cols = ["viewer", "game_id"]
        channel = F.first("streamer_id").over(
            rows_through_current(partition_by(*_BLOCK_KEY).orderBy("sampled_at"))
        )
        new_samples = (
            deduplicate_by_time(
                combined, BROADCAST_KEY, "sampled_at", stored_first, apart=value_cols
            )
            .withColumn("streamer_id", channel)
            .filter("is_new")
            .join(
                F.broadcast(self.static.category_labels()), list(CATEGORY_KEY), "left"
            )
        )
        return TableChange(new_samples, (), arranged=True)

    def _stored_near(self, incoming: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return stored samples in the batch's slots, plus any Bloom filter false positives."""
        stored = self.table.read(self.table.partitions_of(incoming)).select(
            *incoming.columns
        )
        overlapping_slots = (
            blocks.join(
                _build_slot_bitmaps(stored).withColumnRenamed("slots", "stored"),
                _BLOCK_KEY,
            )
            .filter("slots & stored <> 0")
            .withColumn(
                "slot", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS_PER_BLOCK - 1)))
            )
            .filter("getbit(slots & stored, slot) = 1")
        )
        return _add_block_and_slot(stored).filter(
            might_be_in(overlapping_slots, [*_BLOCK_KEY, "slot"])
        )


def _add_block_and_slot(samples: DataFrame) -> DataFrame:
    """Add each sample's time block (``_block``) and its ``slot`` index within that block."""
    offset_seconds = (F.col("sampled_at") - F.col("_block")).cast("long")
    return samples.withColumn(
        "_block", window_start("sampled_at", BLOCK_DURATION)
    ).withColumn(
        "slot",
        (offset_seconds * _SLOTS_PER_BLOCK / BLOCK_DURATION.total_seconds()).cast(
            "int"
        ),
    )


def _build_slot_bitmaps(samples: DataFrame) -> DataFrame:
    """Build a bitmap of the ``slots`` that contain a sample, per broadcast and block."""
    bitmap = F.expr("bit_or(shiftleft(1L, slot)) AS slots")
    return _add_block_and_slot(samples).groupBy(_BLOCK_KEY).agg(bitmap)


class BroadcastBoard(StreamingJob):
    """Tracks each broadcast's latest, mean and peak viewer count.

    A broadcast is live until its last sample is more than ``max_silence`` behind its platform's
    latest sample. Live broadcasts share one partition. Ended broadcasts are appended to hash
    buckets, which are rewritten only when a late sample arrives.
    """

    feeds = SAMPLE_TABLES
    max_silence = timedelta(minutes=10)
    latest = ("last_at", "last_viewer", "last_game_id")

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.table = self.open_table(
            "broadcast_board",
            "platform string, stream_id string, samples bigint, viewer_samples bigint,"
            " viewer_sum bigint, peakview int, last_at timestamp_ntz, last_viewer int,"
            " last_game_id string, is_live boolean",
            F.when(F.col("is_live"), _LIVE_PARTITION).otherwise(
                layout.bucket_of(*BROADCAST_KEY).cast("string")
            ),
        )

    def events(self, streams: Sources) -> DataFrame:
        return filter_timestamped(streams.samples()).selectExpr(
            *BROADCAST_KEY,
            "1 AS samples",
            "CAST(viewer IS NOT NULL AS INT) AS viewer_samples",
            "viewer AS viewer_sum",
            "viewer AS peakview",
            "sampled_at AS last_at",
            "viewer AS last_viewer",
            "game_id AS last_game_id",
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        """Aggregate samples per broadcast.

        Ties for the latest sample are broken by highest viewer count, then lowest category ID.
        """
        latest_first = F.struct(
            moment(datetime(2000, 1, 1)) - F.col("last_at"),
            F.isnull("last_viewer"),
            -F.col("last_viewer").cast("long"),
            F.isnull("last_game_id"),
            *self.latest,
        )
        return events.groupBy("stream_id", "platform").agg(
            *merge_aggregates(SAMPLE_AGG_MEASURES),
            *(F.min(latest_first)[name].alias(name) for name in self.latest),
        )

    def steps(self) -> Sequence[Step]:
        return [(self.table, self._upsert)]

    def read(self) -> DataFrame:
        mean_viewer = F.try_divide("viewer_sum", "viewer_samples").alias("mean_viewer")
        return self.table.read().select(
            *BROADCAST_KEY, "samples", mean_viewer, "peakview", *self.latest, "is_live"
        )

    def _upsert(self, batch: DataFrame) -> TableChange:
        """Rewrite the live partition and any buckets whose ended broadcasts appear in the batch."""
        live = self.table.read([_LIVE_PARTITION])
        unmatched = batch.join(live, list(BROADCAST_KEY), "left_anti").withColumn(
            "is_live", F.lit(False)
        )
        unmatched = materialize(unmatched)
        ended = self.table.read(self.table.partitions_of(unmatched)).filter(
            min_broadcast_id_filter(unmatched)
        )
        ended_in_batch = ended.join(unmatched, list(BROADCAST_KEY), "left_semi")
        affected_partitions = {
            _LIVE_PARTITION,
            *self.table.partitions_of(ended_in_batch),
        }
        # One row per platform, so it is small enough for a broadcast join.
        max_event_times = (
            union_all([live, batch])
            .groupBy("platform")
            .agg(F.max("last_at").alias("now"))
        )
        board = (
            self.reduce(union_all([self.table.read(affected_partitions), batch]))
            .join(F.broadcast(max_event_times), "platform")
            .withColumn("is_live", F.col("last_at") + self.max_silence >= F.col("now"))
        )
        return TableChange(board, affected_partitions)


class CategoryAudience(StreamingJob):
    """Aggregates each listed category's audience over one-hour windows sliding every 30 minutes.

    Samples are pre-aggregated per half hour, so only the aggregates are exploded into two windows.
    """

    feeds = SAMPLE_TABLES
    step = timedelta(minutes=30)

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.table = self.open_table(
            "category_audience",
            "platform string, game_id string, period_start timestamp_ntz, samples bigint,"
            " viewer_sum bigint, peakview int",
            F.to_date("period_start"),
        )

    def events(self, streams: Sources) -> DataFrame:
        return filter_valid_viewer_counts(streams.samples()).drop("stream_id")

    def reduce(self, events: DataFrame) -> DataFrame:
        slot_aggs = aggregate_samples(
            events, [*CATEGORY_KEY, window_start("sampled_at", self.step).alias("slot")]
        )
        period_start = F.explode(F.array("slot", F.col("slot") - self.step)).alias(
            "period_start"
        )
        return filter_listed_categories(slot_aggs, self.static).select(
            *CATEGORY_KEY, period_start, "samples", "viewer_sum", "peakview"
        )

    def steps(self) -> Sequence[Step]:
        return [(self.table, lambda batch: self.table.merged_with(batch, self._add_up))]

    def read(self) -> DataFrame:
        viewer_hours = (F.col("viewer_sum") / SAMPLES_PER_HOUR).alias("viewer_hours")
        return self.table.read().select(
            *CATEGORY_KEY, "period_start", "samples", viewer_hours, "peakview"
        )

    @staticmethod
    def _add_up(periods: DataFrame) -> DataFrame:
        measures = {"samples": F.sum, "viewer_sum": F.sum, "peakview": F.max}
        return combine(periods, [*CATEGORY_KEY, "period_start"], measures)


class SurgeAlerts(StreamingJob):
    """Detects surges in a broadcast's viewer count between consecutive readings.

    A late sample can create, update or retract an alert up to ``max_gap`` after its timestamp, so
    alerts are recomputed from the readings for every time block that a batch affects. Readings are
    shuffled only for blocks whose min and max viewer counts differ enough to trigger an alert.
    """

    feeds = SAMPLE_TABLES
    max_gap = timedelta(minutes=10)
    min_factor = 3
    min_gain = 100

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.block = max(self.max_gap, HOUR * layout.hours / _BLOCKS_PER_PARTITION)
        partition_expr = layout.period_of("sampled_at")
        self.readings = self.open_table("readings", _READING_SCHEMA, partition_expr)
        self.table = self.open_table(
            "surge_alerts",
            f"{_READING_SCHEMA}, previous_at timestamp_ntz, previous_viewer int",
            partition_expr,
        )

    def events(self, streams: Sources) -> DataFrame:
        return filter_valid_viewer_counts(filter_timestamped(streams.samples())).drop(
            "game_id"
        )

    def steps(self) -> Sequence[Step]:
        return [(self.readings, TableChange.adding), (self.table, self._realert)]

    def _realert(self, batch: DataFrame) -> TableChange:
        block_key = ["block", *BROADCAST_KEY]
        affected_blocks = materialize(
            self._in_blocks(batch).select(*block_key).distinct()
        )
        start_times = (F.col("block"), F.col("block") - self.max_gap)
        partition_sets = (
            F.collect_set(self.layout.period_of(start)) for start in start_times
        )
        affected_partitions, lookback_partitions = affected_blocks.agg(
            *partition_sets
        ).first()
        readings = self._in_blocks(
            self.readings.read({*affected_partitions, *lookback_partitions})
        )
        candidate_blocks = materialize(
            readings.groupBy(*block_key)
            .agg(self._is_surge(F.min("viewer"), F.max("viewer")).alias("is_uneven"))
            .filter("is_uneven")
            .join(affected_blocks, block_key, "left_semi")
        )
        prefiltered = readings.filter(might_be_in(candidate_blocks, block_key))
        candidate_readings = prefiltered.join(candidate_blocks, block_key, "left_semi")
        window_spec = partition_by(*block_key).orderBy("sampled_at")
        viewer = F.col("viewer")
        alerts = (
            deduplicate_viewer_readings(candidate_readings, by=["block"])
            .withColumns(
                {
                    "previous_at": F.lag("sampled_at").over(window_spec),
                    "previous_viewer": F.lag(viewer).over(window_spec),
                }
            )
            .filter(
                F.col("sampled_at").between(
                    F.col("block"), F.col("previous_at") + self.max_gap
                )
            )
            .filter(self._is_surge(F.col("previous_viewer"), viewer))
        )
        unaffected_alerts = (
            self.table.read(affected_partitions)
            .withColumn("block", window_start("sampled_at", self.block))
            .join(affected_blocks, block_key, "left_anti")
        )
        return TableChange(unaffected_alerts.unionByName(alerts), affected_partitions)

    def _is_surge(self, previous_viewer: Column, viewer: Column) -> Column:
        previous_viewer = previous_viewer.cast("long")
        return (viewer >= previous_viewer * self.min_factor) & (
            viewer >= previous_viewer + self.min_gain
        )

    def _in_blocks(self, readings: DataFrame) -> DataFrame:
        return assign_overlapping_blocks(
            readings, "sampled_at", self.block, self.max_gap
        )


def streaming_sample_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest samples into one deduplicated table, enriched with channel and category."""
    return replay_logs(SampleIngest, spark, data_dir)


def streaming_broadcast_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each broadcast's viewer metrics and whether it is still live."""
    return replay_logs(BroadcastBoard, spark, data_dir)


def streaming_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's audience over one-hour windows sliding every 30 minutes."""
    return replay_logs(CategoryAudience, spark, data_dir)


def streaming_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag viewer counts that at least triple and rise by 100 or more from the previous reading."""
    return replay_logs(SurgeAlerts, spark, data_dir)
