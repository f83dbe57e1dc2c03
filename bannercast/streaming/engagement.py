"""Streaming tables built from clicks and follower responses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import window_start
from bannercast.operators.combine import combine, union_all
from bannercast.plans.engagement import extract_follower_counts
from bannercast.rules import CHANNEL_KEY, TICK_SECONDS
from bannercast.sources.tables import Sources
from bannercast.storage.table import TableChange
from bannercast.streaming.job import (
    FINE_LAYOUT,
    PartitionLayout,
    StreamingJob,
    Step,
    append_with_compaction,
    day_partitions_within,
)
from bannercast.streaming.replay import replay_logs


class DailyClicks(StreamingJob):
    """Counts clicks per creator and day. Late clicks count toward their event date."""

    feeds = ("click_tracking",)

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.table = self.open_table(
            "daily_clicks",
            "creator_id string, click_date date, clicks bigint, first_at timestamp_ntz,"
            " last_at timestamp_ntz",
            F.col("click_date"),
        )

    def events(self, streams: Sources) -> DataFrame:
        return streams.clicks().selectExpr(
            "creator_id",
            "to_date(clicked_at) AS click_date",
            "1 AS clicks",
            "clicked_at AS first_at",
            "clicked_at AS last_at",
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        measures = {"clicks": F.sum, "first_at": F.min, "last_at": F.max}
        return combine(events, ["creator_id", "click_date"], measures)

    def steps(self) -> Sequence[Step]:
        return [(self.table, lambda batch: self.table.merged_with(batch, self.reduce))]


class LatestFollowers(StreamingJob):
    """Tracks each channel's latest valid follower count. Failed requests do not reset it.

    Each batch appends one row per channel in the batch, without looking up existing rows.
    """

    feeds = ("follower_response",)

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.table = self.open_table(
            "latest_followers",
            "platform string, streamer_id string, followers bigint, succeeded_at timestamp_ntz,"
            " attempted_at timestamp_ntz",
        )

    def events(self, streams: Sources) -> DataFrame:
        return extract_follower_counts(streams.responses()).selectExpr(
            *CHANNEL_KEY,
            "coalesce(followers, 0) AS followers",
            "if(followers IS NULL, NULL, fetched_at) AS succeeded_at",
            "fetched_at AS attempted_at",
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        latest_success = F.max(F.struct("succeeded_at", "followers"))
        return events.groupBy(*CHANNEL_KEY).agg(
            latest_success["followers"].alias("followers"),
            latest_success["succeeded_at"].alias("succeeded_at"),
            F.max("attempted_at").alias("attempted_at"),
        )

    def steps(self) -> Sequence[Step]:
        return [
            (
                self.table,
                lambda batch: append_with_compaction(self.table, batch, self.reduce),
            )
        ]

    def read(self) -> DataFrame:
        return self.reduce(self.table.read())


class UnmatchedClicks(StreamingJob):
    """Tracks clicks with no tick from the same creator within ``reach``.

    A late tick retracts the clicks it matches. Ticks are grouped into slots of width ``reach``.
    A click that matches any tick in a slot also matches the first or the last one, so only those
    two timestamps are stored.
    """

    feeds = ("click_tracking", "campaign_log")
    reach = timedelta(seconds=TICK_SECONDS)

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.banners = self.open_table(
            "banner_slots",
            "creator_id string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz",
            F.to_date("slot"),
        )
        self.table = self.open_table(
            "unbacked_clicks",
            "creator_id string, clicked_at timestamp_ntz, clicks bigint",
            F.to_date("clicked_at"),
        )

    def events(self, streams: Sources) -> DataFrame:
        clicks_and_ticks = union_all([streams.clicks(), streams.ticks()])
        return clicks_and_ticks.withColumn(
            "time", F.coalesce("clicked_at", "logged_at")
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        """Aggregate each creator's clicks by timestamp, and ticks (null ``clicked_at``) by slot."""
        slot = window_start("time", self.reach).alias("slot")
        return events.groupBy("creator_id", slot, "clicked_at").agg(
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
            F.count("clicked_at").alias("clicks"),
        )

    def steps(self) -> Sequence[Step]:
        return [
            (
                self.banners,
                lambda batch: TableChange.adding(batch.filter("clicked_at IS NULL")),
            ),
            (self.table, self._recheck_clicks),
        ]

    def _recheck_clicks(self, batch: DataFrame) -> TableChange:
        tolerance, slot = self.reach, F.col("slot")
        partitions = day_partitions_within(batch, "slot", tolerance)
        candidates = union_all(
            [self.table.read(partitions), batch.filter("clicked_at IS NOT NULL")]
        )
        banners = self.banners.read(partitions).select(
            F.col("creator_id").alias("banner_of"),
            F.explode(F.array(slot - tolerance, slot, slot + tolerance)).alias(
                "backed_slot"
            ),
            (F.col("first_at") - tolerance).alias("backed_from"),
            (F.col("last_at") + tolerance).alias("backed_to"),
        )
        join_condition = F.expr(
            "creator_id = banner_of AND slot = backed_slot"
            " AND clicked_at BETWEEN backed_from AND backed_to"
        )
        clicks_with_slot = candidates.withColumn(
            "slot", window_start("clicked_at", tolerance)
        )
        unmatched = clicks_with_slot.join(banners, join_condition, "left_anti")
        return TableChange(
            combine(unmatched, ["creator_id", "clicked_at"], {"clicks": F.sum}),
            partitions,
        )


def streaming_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count clicks per creator and day."""
    return replay_logs(DailyClicks, spark, data_dir)


def streaming_latest_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's latest valid follower count as responses arrive."""
    return replay_logs(LatestFollowers, spark, data_dir)


def streaming_unbacked_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks with no banner from the same creator within ten minutes."""
    return replay_logs(UnmatchedClicks, spark, data_dir)
