"""Streaming tables derived from the ad log."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import MICROSECOND, moment
from bannercast.operators.combine import combine, union_all
from bannercast.operators.intervals import bucket_events, merge_intervals
from bannercast.plans.targets import count_ticks, select_targets
from bannercast.rules import DEFAULT_RULES, TICKS_PER_HOUR, Rules
from bannercast.sources.tables import Sources
from bannercast.storage.table import TableChange
from bannercast.streaming.job import (
    FINE_LAYOUT,
    PartitionLayout,
    StreamingJob,
    Step,
    day_partitions_within,
)
from bannercast.streaming.replay import replay_logs


class AdTargets(StreamingJob):
    """Track creators with enough ticks in the trailing month ending at the latest tick seen.

    The cutoff can fall at any time of day. Full days after it use daily aggregates, and only the
    partial day containing the cutoff is counted from exact tick timestamps.
    """

    feeds = ("campaign_log",)

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.rules = rules
        counts_schema = "creator_id string, logged_at timestamp_ntz, ticks bigint"
        self.exact = self.open_table(
            "tick_times", counts_schema, F.to_date("logged_at")
        )
        self.daily = self.open_table("tick_days", counts_schema, F.to_date("logged_at"))
        self.table = self.open_table(
            "ad_targets",
            "platform string, creator_id string, streamer_id string, ticks bigint,"
            " as_of timestamp_ntz",
        )

    def events(self, streams: Sources) -> DataFrame:
        return streams.ticks()

    def reduce(self, events: DataFrame) -> DataFrame:
        return count_ticks(events, by=["logged_at"])

    def steps(self) -> Sequence[Step]:
        return [
            (
                self.exact,
                lambda batch: TableChange(
                    batch, self._expired(self.exact.partitions())
                ),
            ),
            (self.daily, self._count_days),
            (self.table, lambda _: TableChange.replacing_all(self._targets())),
        ]

    def _expired(self, days: Sequence[str]) -> set[str]:
        """Return the day partitions older than the longest lookback window."""
        if not days:
            return set()
        retention_cutoff = date.fromisoformat(days[-1]) - self.rules.longest_lookback
        return {day for day in days if day < str(retention_cutoff)}

    def _count_days(self, batch: DataFrame) -> TableChange:
        """Upsert daily counts with each day's latest tick time, and drop expired partitions."""
        keys = ["creator_id", F.to_date("logged_at")]
        measures = {"logged_at": F.max, "ticks": F.sum}
        upsert = self.daily.merged_with(batch, lambda df: combine(df, keys, measures))
        return TableChange(
            upsert.rows, {*upsert.partitions, *self._expired(self.daily.partitions())}
        )

    def _targets(self) -> DataFrame:
        days = self.daily.partitions()
        latest = F.max("logged_at")
        if not days:
            return self.table.read()
        as_of, cutoff = (
            self.daily.read(days[-1:]).agg(latest, self.rules.cutoff(latest)).first()
        )
        cutoff_day = str(cutoff.date())
        full_days = self.daily.read([day for day in days if day > cutoff_day])
        partial_day = self.exact.read([cutoff_day]).filter(
            F.col("logged_at") > moment(cutoff)
        )
        counts = combine(
            union_all([full_days, partial_day]), ["creator_id"], {"ticks": F.sum}
        )
        targets = select_targets(counts, self.static.accounts(), self.rules)
        return targets.withColumn("as_of", moment(as_of))


class AdSessions(StreamingJob):
    """Sessionize each creator's banner ticks, partitioned by session start and end date.

    A late tick may extend a session or bridge two, so existing sessions and new ticks are merged as
    intervals. Partition names encode their date range, so only partitions that cover a day near a
    new tick are read and rewritten.
    """

    feeds = ("campaign_log",)
    max_gap = timedelta(minutes=15) - MICROSECOND

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, layout)
        self.table = self.open_table(
            "ad_sessions",
            "creator_id string, started_at timestamp_ntz, ended_at timestamp_ntz, ticks bigint,"
            " ad_hours double",
            F.concat_ws("_", F.to_date("started_at"), F.to_date("ended_at")),
        )

    def events(self, streams: Sources) -> DataFrame:
        return streams.ticks()

    def reduce(self, events: DataFrame) -> DataFrame:
        return bucket_events(events, ["creator_id"], "logged_at", self.max_gap)

    def steps(self) -> Sequence[Step]:
        return [(self.table, self._merge_sessions)]

    def _merge_sessions(self, batch: DataFrame) -> TableChange:
        # A tick bucket spans at most one gap, so any session it merges with is within two gaps.
        nearby_days = day_partitions_within(batch, "started_at", 2 * self.max_gap)
        date_ranges = {name: name.split("_") for name in self.table.partitions()}
        affected = {
            name
            for name, (start, end) in date_ranges.items()
            if any(start <= day <= end for day in nearby_days)
        }
        existing = (
            self.table.read(affected)
            .withColumnRenamed("ticks", "events")
            .drop("ad_hours")
        )
        sessions = (
            merge_intervals(existing.unionByName(batch), ["creator_id"], self.max_gap)
            .withColumnRenamed("events", "ticks")
            .withColumn("ad_hours", F.col("ticks") / TICKS_PER_HOUR)
        )
        return TableChange(sessions, affected)


def streaming_ad_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertising creators, updated as ticks enter and leave the trailing month.

    The window ends at the latest tick seen, reported in the ``as_of`` column.
    """
    return replay_logs(AdTargets, spark, data_dir)


def streaming_ad_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming ticks, starting a new session after a gap of 15 minutes or more."""
    return replay_logs(AdSessions, spark, data_dir)
