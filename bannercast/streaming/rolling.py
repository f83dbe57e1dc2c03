"""Profiles over a rolling one-month window that advances with the ad log's event time."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import moment
from bannercast.operators.combine import combine, union_all
from bannercast.plans.profiles import PROFILE_COLUMNS
from bannercast.rules import DEFAULT_RULES, Rules
from bannercast.sources.platforms import PLATFORMS
from bannercast.sources.tables import Sources
from bannercast.storage.table import TableChange, VersionedTable
from bannercast.streaming.job import FINE_LAYOUT, PartitionLayout, Step
from bannercast.streaming.profiles import (
    ACTIVITY_FEEDS,
    LiveProfiles,
    ProfileJob,
    select_activity,
)
from bannercast.streaming.replay import replay_logs
from bannercast.streaming.summaries import may_be_in_window

# Until the first tick arrives, nothing expires and no creator has enough ticks for a profile.
_MIN_TICK_TIME = datetime(100, 1, 1)


class RollingProfiles(ProfileJob):
    """Maintains profiles for the month ending at the latest tick. Broadcasts are streamed too.

    Two tables, partitioned by day, hold the window's broadcasts, ticks and clicks. When the cutoff
    moves, only the rows between the old and new cutoffs are subtracted from the aggregates.
    Partitions before the cutoff are then dropped, and their aggregates are evicted from the state.
    """

    feeds = (
        *LiveProfiles.feeds,
        *(platform.broadcasts.table for platform in PLATFORMS),
    )

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, rules, layout)
        self.broadcasts = self.open_table(
            "broadcasts",
            "platform string, stream_id string, streamer_id string, started_at timestamp_ntz",
            F.to_date("started_at"),
        )
        self.activity = self.open_table(
            "activity",
            "creator_id string, day date, time timestamp_ntz, ticks bigint, clicks bigint,"
            " batch bigint",
            F.col("day"),
        )

    def logs(self, streams: Sources) -> dict[str, DataFrame]:
        def select_event_times(log: DataFrame, time_col: str) -> DataFrame:
            return log.selectExpr(
                "creator_id", f"to_date({time_col}) AS day", f"{time_col} AS time"
            )

        return {
            "ticks": select_event_times(streams.ticks(), "logged_at"),
            "clicks": select_event_times(streams.clicks(), "clicked_at"),
            "broadcasts": streams.broadcasts(),
        }

    def begin(self, batch: DataFrame) -> dict[str, Any]:
        """Advance ``as_of`` to the latest tick seen and update the cutoffs."""
        previous_as_of = self._stored_as_of()
        as_of_expr = F.greatest(
            F.max(F.when(F.col("ticks") > 0, F.col("time"))), moment(previous_as_of)
        )
        as_of, *cutoffs = batch.agg(
            as_of_expr, *map(self.rules.cutoff, (previous_as_of, as_of_expr))
        ).first()
        self.cutoffs = tuple(map(moment, cutoffs))
        self._moved, self._cut_day = sorted(cutoffs), cutoffs[1].date().isoformat()
        return {"as_of": as_of.isoformat()}

    def steps(self) -> Sequence[Step]:
        return [
            (self.broadcasts, self._list_broadcasts),
            (self.activity, self._list_activity),
            *super().steps(),
        ]

    def broadcasts_for(self, batch: DataFrame) -> DataFrame:
        between_cutoffs = self._crossed(self.broadcasts, F.col("started_at"))
        expired = self.broadcasts.read(self._expired(self.broadcasts))
        return union_all([_select_broadcasts(batch), between_cutoffs, expired])

    def activity_changes(self, batch: DataFrame) -> DataFrame:
        time_col = F.col("time")
        was_in_window, is_in_window = (
            (time_col > cutoff).cast("int") for cutoff in self.cutoffs
        )
        between_cutoffs = self._crossed(self.activity, time_col).filter(
            F.col("batch") < self.batch_id
        )
        corrections = {
            name: F.col(name) * (is_in_window - was_in_window)
            for name in ACTIVITY_FEEDS
        }
        deltas = [
            select_activity(batch).filter(is_in_window == 1),
            between_cutoffs.withColumns(corrections),
        ]
        return combine(
            union_all(deltas),
            ["creator_id", "day"],
            dict.fromkeys(ACTIVITY_FEEDS, F.sum),
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        super().process(events, batch_id)
        for table in (self.broadcasts, self.activity):
            if expired_partitions := self._expired(table):
                table.replace(table.read(()), expired_partitions)
            # These tables have no other readers, so no grace period is needed.
            table.remove_superseded(grace=timedelta(0))

    def read(self) -> DataFrame:
        as_of = moment(self._stored_as_of()).alias("as_of")
        return super().read().select("platform", as_of, *PROFILE_COLUMNS)

    def _list_broadcasts(self, batch: DataFrame) -> TableChange:
        return TableChange.adding(
            _select_broadcasts(batch).filter(may_be_in_window(self.cutoffs[1]))
        )

    def _list_activity(self, batch: DataFrame) -> TableChange:
        recent_activity = select_activity(batch).filter(
            F.col("day") >= F.to_date(self.cutoffs[1])
        )
        return TableChange.adding(
            recent_activity.withColumn("batch", F.lit(self.batch_id))
        )

    def _crossed(self, table: VersionedTable, time_col: Column) -> DataFrame:
        """Return the rows between the old and new cutoffs, whichever way the cutoff moved."""
        start, end = self._moved
        date_range = start.date().isoformat(), end.date().isoformat()
        partitions = {
            day
            for day in table.partitions()
            if start < end and date_range[0] <= day <= date_range[1]
        }
        return table.read(partitions).filter(
            (time_col > moment(start)) & (time_col <= moment(end))
        )

    def _expired(self, table: VersionedTable) -> set[str]:
        return {day for day in table.partitions() if day < self._cut_day}

    def _stored_as_of(self) -> datetime:
        stored = self.table.current().notes.get("as_of")
        return datetime.fromisoformat(stored) if stored else _MIN_TICK_TIME


def _select_broadcasts(batch: DataFrame) -> DataFrame:
    return batch.filter("feed = 'broadcasts'")


def streaming_rolling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build profiles over a rolling one-month window ending at the latest tick."""
    return replay_logs(RollingProfiles, spark, data_dir)
