"""Point-in-time profiles for any number of as-of timestamps, in one pass over the logs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.functions.clock import moment
from bannercast.plans.engagement import (
    average_daily_clicks,
    count_daily_clicks,
    get_counts_for_requests,
    get_latest_requests,
    get_latest_followers,
    with_followers,
)
from bannercast.plans.facts import (
    SAMPLE_AGG_KEY,
    filter_categorized_samples,
    in_accepted_categories,
    filter_to_targets,
    aggregate_samples,
)
from bannercast.plans.profiles import (
    PROFILE_COLUMNS,
    assemble_offers,
    summarize_channels,
)
from bannercast.plans.targets import count_ticks, select_targets
from bannercast.rules import BROADCAST_KEY, DEFAULT_RULES, Rules
from bannercast.sources.tables import Sources

RUN_KEY = ("as_of",)


@dataclass
class PointInTimeRuns:
    """One profile run per as-of timestamp, each using only rows timestamped at or before it.

    Rows with a null timestamp are excluded from every run. Creators and categories have no
    timestamps, so their current state is used.
    """

    sources: Sources
    moments: Sequence[datetime]
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        self.moments = sorted(set(self.moments))
        if not self.moments:
            raise ValueError("at least one moment is needed")

    @cached_property
    def targets(self) -> DataFrame:
        tick_counts = count_ticks(
            self._in_lookbacks(self.sources.ticks(), "logged_at"), RUN_KEY
        )
        return select_targets(tick_counts, self.sources.accounts(), self.rules, RUN_KEY)

    @cached_property
    def channels(self) -> DataFrame:
        return summarize_channels(
            self._tallies(), self.sources.category_labels(), self.rules, RUN_KEY
        )

    @cached_property
    def offers(self) -> DataFrame:
        """The profiles without ``followers``."""
        return self._offers_on(self.channels)

    @cached_property
    def profiles(self) -> DataFrame:
        """The profiles, with ``as_of``, ``platform`` and the published columns."""
        responses = self.sources.responses()
        counts = get_counts_for_requests(
            get_latest_requests(self._seen(responses, "fetched_at"), RUN_KEY), responses
        )
        followers = get_latest_followers(self._seen(counts, "fetched_at"), RUN_KEY)
        profiles = self._offers_on(with_followers(self.channels, followers, RUN_KEY))
        return profiles.select(*RUN_KEY, "platform", *PROFILE_COLUMNS)

    def _offers_on(self, channels: DataFrame) -> DataFrame:
        clicks = self._in_lookbacks(self.sources.clicks(), "clicked_at")
        click_averages = average_daily_clicks(
            count_daily_clicks(clicks, RUN_KEY), RUN_KEY
        )
        return assemble_offers(
            self.targets, channels, click_averages, self.rules, RUN_KEY
        )

    def _tallies(self) -> DataFrame:
        """Aggregate each sample once, in the first run to include it; later runs reuse the result."""
        sampled_at = F.col("sampled_at")
        as_of_times = [moment(timestamp) for timestamp in self.moments]
        first_seen = F.coalesce(
            *(F.when(sampled_at <= as_of, as_of) for as_of in as_of_times)
        )
        broadcasts = self._in_any_lookback(self.sources.broadcasts(), "started_at")
        samples = self.sources.samples_for(broadcasts).filter(
            sampled_at <= as_of_times[-1]
        )
        return (
            aggregate_samples(
                filter_categorized_samples(samples),
                [*SAMPLE_AGG_KEY, first_seen.alias("first_seen")],
            )
            .join(filter_to_targets(broadcasts, self.targets), list(BROADCAST_KEY))
            .transform(in_accepted_categories, self.sources)
            .transform(self._in_lookbacks, "started_at")
            .filter("first_seen <= as_of")
        )

    def _seen(self, df: DataFrame, time_col: str) -> DataFrame:
        """Explode each row into one row per ``as_of`` at or after its timestamp."""
        return (
            df.filter(F.col(time_col) <= moment(self.moments[-1]))
            .withColumn("as_of", F.explode(F.array(*map(moment, self.moments))))
            .filter(F.col(time_col) <= F.col("as_of"))
        )

    def _in_lookbacks(self, df: DataFrame, time_col: str) -> DataFrame:
        """Like ``_seen``, but only for runs whose lookback window contains the row."""
        exploded = self._seen(self._in_any_lookback(df, time_col), time_col)
        return exploded.filter(F.col(time_col) > self.rules.cutoff(F.col("as_of")))

    def _in_any_lookback(self, df: DataFrame, time_col: str) -> DataFrame:
        """Apply a coarse time filter that, unlike the exact one, is pushed down to the scan."""
        return df.filter(
            F.col(time_col) > moment(self.moments[0] - self.rules.longest_lookback)
        )
