"""Profiles updated incrementally from all feeds, without rereading historical raw data."""

from abc import abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from threading import Thread
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bannercast.operators.combine import union_all
from bannercast.operators.skew import splittable_join
from bannercast.plans.engagement import extract_follower_counts
from bannercast.plans.facts import (
    SAMPLE_AGG_KEY,
    SAMPLE_AGG_MEASURES,
    filter_categorized_samples,
    in_accepted_categories,
    aggregate_samples,
)
from bannercast.plans.profiles import PROFILE_COLUMNS, PROFILE_SCHEMA
from bannercast.rules import (
    BROADCAST_KEY,
    CHANNEL_KEY,
    DEFAULT_AS_OF,
    DEFAULT_RULES,
    Rules,
)
from bannercast.sources.platforms import SAMPLE_TABLES
from bannercast.sources.tables import Sources, min_broadcast_id_filter
from bannercast.storage.scratch import materialize
from bannercast.storage.table import TableChange
from bannercast.streaming import summaries
from bannercast.streaming.job import (
    FINE_LAYOUT,
    PartitionLayout,
    StreamingJob,
    Step,
    append_with_compaction,
)
from bannercast.streaming.replay import replay_logs
from bannercast.streaming.state import KeyedStateStore

ACTIVITY_FEEDS = ("ticks", "clicks")


class ProfileJob(StreamingJob):
    """Merges each batch into keyed state and recomputes the affected profiles.

    Samples are aggregated for all channels, since a creator may reach the tick threshold later.
    Each batch reads and writes state only for its own broadcasts, channels and creators, and
    appends those channels' profiles to a log.
    """

    # The cutoffs before and after the current batch.
    cutoffs: tuple[Column, Column]

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        rules: Rules,
        layout: PartitionLayout,
    ):
        super().__init__(spark, static, folder, layout)
        self.rules = rules
        num_partitions = max(layout.buckets, spark.sparkContext.defaultParallelism)
        self.tallies = KeyedStateStore(
            spark,
            f"{folder}/tallies",
            summaries.BROADCAST_SCHEMA,
            BROADCAST_KEY,
            num_partitions,
        )
        self.summaries = KeyedStateStore(
            spark,
            f"{folder}/sums",
            summaries.SUMMARY_SCHEMA,
            summaries.OWNER_KEY,
            num_partitions,
        )
        self.table = self.open_table(
            "profiles",
            f"platform string, streamer_id string, batch bigint, {PROFILE_SCHEMA}",
        )

    @abstractmethod
    def logs(self, streams: Sources) -> dict[str, DataFrame]:
        """Return ``ticks`` and ``clicks`` with ``creator_id`` and ``day``, plus any extra feeds."""

    @abstractmethod
    def broadcasts_for(self, batch: DataFrame) -> DataFrame:
        """Return broadcasts whose aggregates must be attributed to a channel or re-evaluated."""

    def activity_changes(self, batch: DataFrame) -> DataFrame:
        """Return the ``ticks`` and ``clicks`` deltas per creator and day."""
        return select_activity(batch)

    def events(self, streams: Sources) -> DataFrame:
        """Union all feeds into one stream so that each batch updates all summaries consistently."""
        responses = extract_follower_counts(streams.responses())
        feeds = {
            "samples": filter_categorized_samples(streams.samples()).select(
                *SAMPLE_AGG_KEY, "viewer"
            ),
            "responses": responses.select(*CHANNEL_KEY, "fetched_at", "followers"),
            **self.logs(streams),
        }
        return union_all(
            df.withColumn("feed", F.lit(name)) for name, df in feeds.items()
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        """Aggregate all feeds in one pass. ``samples`` holds each group's row count."""
        reduced = aggregate_samples(
            events, [name for name in events.columns if name != "viewer"]
        )
        counts = {
            name: F.expr(f"if(feed = '{name}', samples, 0)") for name in ACTIVITY_FEEDS
        }
        return reduced.withColumns(counts)

    def steps(self) -> Sequence[Step]:
        return [(self.table, self._renew_profiles)]

    def read(self) -> DataFrame:
        return _get_latest_profiles(self.table.read()).select(
            "platform", *PROFILE_COLUMNS
        )

    def start(self, *args: Any, **kwargs: Any) -> StreamingQuery:
        """Start and return the main query. The state store queries stop when it terminates."""
        query = super().start(*args, **kwargs)

        def close_on_termination() -> None:
            with suppress(StreamingQueryException):
                query.awaitTermination()
            self.close()

        Thread(target=close_on_termination, daemon=True).start()
        return query

    def close(self) -> None:
        self.tallies.stop()
        self.summaries.stop()

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Update the state of the batch's broadcasts and return the deltas for all summaries."""
        previous_cutoff, cutoff = self.cutoffs
        known_broadcasts = self.broadcasts_for(batch).select(
            *BROADCAST_KEY, "streamer_id", "started_at"
        )
        sample_aggs = in_accepted_categories(select_tallies(batch), self.static)
        old_state, new_state = self.tallies.update(
            self.batch_id,
            union_all(
                [sample_aggs, known_broadcasts.withColumn("is_known", F.lit(True))]
            ),
            partial(summaries.merge_broadcasts, cutoff=cutoff),
        )
        response_expr = (
            "struct(fetched_at, coalesce(followers, 0) AS followers) AS response"
        )
        return union_all(
            [
                summaries.compute_channel_deltas(old_state, previous_cutoff, -1),
                summaries.compute_channel_deltas(new_state, cutoff, 1),
                batch.filter("feed = 'responses'").selectExpr(
                    *CHANNEL_KEY, response_expr
                ),
                self.activity_changes(batch).select(
                    "creator_id", "day", *ACTIVITY_FEEDS
                ),
            ]
        )

    def _renew_profiles(self, batch: DataFrame) -> TableChange:
        changes = materialize(self._changes(batch))
        all_accounts = self.static.accounts()
        active_accounts = all_accounts.join(
            changes.select("creator_id").distinct(), "creator_id", "left_semi"
        )
        affected_channels = (
            changes.select(*CHANNEL_KEY)
            .union(active_accounts.select(*CHANNEL_KEY))
            .distinct()
        )
        accounts = materialize(
            all_accounts.join(affected_channels, list(CHANNEL_KEY), "left_semi")
        )
        lookup_keys = [accounts.select(*CHANNEL_KEY), accounts.select("creator_id")]
        merge = partial(summaries.merge_summaries, cutoff=self.cutoffs[1])
        _, summary_state = self.summaries.update(
            self.batch_id, union_all([changes, *lookup_keys]), merge
        )
        profiles = summaries.build_profiles(
            summary_state, accounts, self.static.category_labels(), self.rules
        )
        # A row with a null creator is a tombstone: it supersedes the channel's old profiles even
        # if there are no new ones.
        entries = union_all([profiles, accounts.select(*CHANNEL_KEY).distinct()])
        entries = entries.withColumn("batch", F.lit(self.batch_id))
        return append_with_compaction(self.table, entries, _get_latest_profiles)


class LiveProfiles(ProfileJob):
    """Maintains profiles with a fixed cutoff.

    ``as_of`` is persisted in the job folder on the first run and defaults to the time of that run.
    """

    feeds = (*SAMPLE_TABLES, "campaign_log", "click_tracking", "follower_response")

    def __init__(
        self,
        spark: SparkSession,
        static: Sources,
        folder: str,
        as_of: datetime | None = None,
        rules: Rules = DEFAULT_RULES,
        layout: PartitionLayout = FINE_LAYOUT,
    ):
        super().__init__(spark, static, folder, rules, layout)
        now = datetime.now().replace(microsecond=0)
        stored_as_of = self.first_value("as_of", (as_of or now).isoformat())
        if as_of and stored_as_of != as_of.isoformat():
            raise ValueError(
                f"{folder} holds profiles as of {stored_as_of}, not {as_of.isoformat()}"
            )
        self.cutoffs = (rules.cutoff(datetime.fromisoformat(stored_as_of)),) * 2

    def logs(self, streams: Sources) -> dict[str, DataFrame]:
        def select_recent_activity(log: DataFrame, time_col: str) -> DataFrame:
            recent = log.filter(F.col(time_col) > self.cutoffs[1])
            return recent.select("creator_id", F.to_date(time_col).alias("day"))

        return {
            "ticks": select_recent_activity(streams.ticks(), "logged_at"),
            "clicks": select_recent_activity(streams.clicks(), "clicked_at"),
        }

    def broadcasts_for(self, batch: DataFrame) -> DataFrame:
        sample_aggs = select_tallies(batch)
        candidates = self.static.broadcasts().filter(
            min_broadcast_id_filter(sample_aggs)
        )
        return candidates.join(sample_aggs, list(BROADCAST_KEY), "left_semi")


def select_tallies(batch: DataFrame) -> DataFrame:
    return batch.filter("feed = 'samples'").select(
        *SAMPLE_AGG_KEY, *SAMPLE_AGG_MEASURES
    )


def select_activity(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("feed").isin(*ACTIVITY_FEEDS))


def _get_latest_profiles(log: DataFrame) -> DataFrame:
    """Return each channel's profiles from the latest batch that updated it."""
    latest_batches = log.groupBy(*CHANNEL_KEY).agg(F.max("batch").alias("batch"))
    profiles = log.filter("creator_id IS NOT NULL")
    return splittable_join(
        profiles, latest_batches, [*CHANNEL_KEY, "batch"], "left_semi"
    )


def streaming_creator_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Incrementally build profiles for both platforms from samples, ticks, clicks and responses."""
    return replay_logs(partial(LiveProfiles, as_of=as_of), spark, data_dir)
