"""A single run of the profile plan over a set of sources."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.bloom import might_be_in, needs_shuffle
from bannercast.plans.engagement import (
    average_daily_clicks,
    count_daily_clicks,
    get_counts_for_requests,
    get_latest_requests,
    get_latest_followers,
    with_followers,
)
from bannercast.plans.facts import (
    filter_categorized_samples,
    in_accepted_categories,
    build_sample_facts,
    filter_to_targets,
    aggregate_samples,
)
from bannercast.plans.profiles import (
    PROFILE_COLUMNS,
    assemble_offers,
    summarize_channels,
)
from bannercast.plans.targets import count_ticks, select_targets
from bannercast.rules import (
    BROADCAST_KEY,
    CHANNEL_KEY,
    DEFAULT_AS_OF,
    DEFAULT_RULES,
    Rules,
)
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import materialize


@dataclass
class ProfileRun:
    """The stages of the profile plan for one as-of timestamp, each built lazily on first access.

    ``as_of`` only sets the lookback cutoff: rows timestamped after ``as_of`` are still included.
    Use ``plans.history`` for point-in-time profiles.
    """

    sources: Sources
    as_of: datetime
    rules: Rules = DEFAULT_RULES

    def recent(self, df: DataFrame, time_col: str) -> DataFrame:
        """Keep rows timestamped strictly after the cutoff."""
        return df.filter(F.col(time_col) > self.rules.cutoff(self.as_of))

    def facts_of(self, targets: DataFrame) -> DataFrame:
        """Return the samples that count towards the given targets' profiles."""
        return build_sample_facts(
            self.sources.samples_of(self.broadcasts, targets), self.sources
        )

    def sifted(self, df: DataFrame) -> DataFrame:
        """Prefilter to target broadcasts with a map-side Bloom filter, when worthwhile.

        The result may include false positives.
        """
        return (
            df.filter(might_be_in(self.target_broadcasts, BROADCAST_KEY))
            if self._sifts
            else df
        )

    def counted(self, sample_aggs: DataFrame) -> DataFrame:
        """Keep the aggregates that count towards a profile, adding channel and broadcast start."""
        target_aggs = sample_aggs.join(self.target_broadcasts, list(BROADCAST_KEY))
        return in_accepted_categories(target_aggs, self.sources)

    def followers_of(self, channels: DataFrame) -> DataFrame:
        """Return ``followers`` for the given channels, parsing only their latest responses."""
        responses = self.sources.responses()
        requests = get_latest_requests(responses).join(
            channels, list(CHANNEL_KEY), "left_semi"
        )
        return get_latest_followers(get_counts_for_requests(requests, responses))

    @cached_property
    def _lookback(self) -> Sources:
        return self.sources.since(self.rules.cutoff(self.as_of))

    @cached_property
    def broadcasts(self) -> DataFrame:
        """Broadcasts that started after the cutoff, regardless of their sample timestamps."""
        return self.recent(self._lookback.broadcasts(), "started_at")

    @cached_property
    def samples(self) -> DataFrame:
        """All samples of the recent broadcasts, plus any others that the scan cannot prune."""
        return self.sources.samples_for(self.broadcasts)

    @cached_property
    def tick_counts(self) -> DataFrame:
        return count_ticks(self.recent(self._lookback.ticks(), "logged_at"))

    @cached_property
    def targets(self) -> DataFrame:
        return select_targets(self.tick_counts, self.sources.accounts(), self.rules)

    @cached_property
    def _sifts(self) -> bool:
        """Whether to apply the Bloom filter.

        If ``broadcasts`` fits in a broadcast join, aggregating all samples is cheaper than filtering.
        """
        return needs_shuffle(self.broadcasts)

    @cached_property
    def shared_targets(self) -> DataFrame:
        """The targets for downstream stages, materialized if a Bloom filter is built from them."""
        return materialize(self.targets) if self._sifts else self.targets

    @cached_property
    def target_broadcasts(self) -> DataFrame:
        return filter_to_targets(self.broadcasts, self.shared_targets)

    @cached_property
    def facts(self) -> DataFrame:
        return self.facts_of(self.shared_targets)

    @cached_property
    def sample_tallies(self) -> DataFrame:
        """Sample aggregates before they are joined to broadcasts and categories."""
        return aggregate_samples(filter_categorized_samples(self.sifted(self.samples)))

    @cached_property
    def tallies(self) -> DataFrame:
        """Partial aggregates of the sample facts. Keys may repeat, so callers must re-aggregate.

        With a warehouse, samples are aggregated and joined to target broadcasts within each bucket.
        This needs no Bloom filter and never shuffles aggregates of non-target channels, regardless
        of the number of targets.
        """
        if not (warehouse := self.sources.warehouse):
            return self.counted(self.sample_tallies)
        samples = filter_categorized_samples(warehouse.on_days_of(self.broadcasts))
        lane_aggs = aggregate_samples(samples, ["lane", "game_id", "sample_hour"])
        target_aggs = warehouse.join_by_lane(lane_aggs, self.target_broadcasts)
        return in_accepted_categories(target_aggs, self.sources)

    @cached_property
    def channels(self) -> DataFrame:
        return summarize_channels(
            self.tallies, self.sources.category_labels(), self.rules
        )

    @cached_property
    def daily_clicks(self) -> DataFrame:
        return count_daily_clicks(self.recent(self._lookback.clicks(), "clicked_at"))

    @cached_property
    def click_averages(self) -> DataFrame:
        return average_daily_clicks(self.daily_clicks)

    @cached_property
    def followers(self) -> DataFrame:
        responses = self.sources.responses()
        return get_latest_followers(
            get_counts_for_requests(get_latest_requests(responses), responses)
        )

    @cached_property
    def offers(self) -> DataFrame:
        """The profiles without ``followers``, which is expensive to read and affects nothing else."""
        return assemble_offers(
            self.shared_targets, self.channels, self.click_averages, self.rules
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """One profile per platform and creator, with ``platform`` and the published columns."""
        channels = with_followers(self.channels, self.followers_of(self.shared_targets))
        offers = assemble_offers(
            self.shared_targets, channels, self.click_averages, self.rules
        )
        return offers.select("platform", *PROFILE_COLUMNS)


def open_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> ProfileRun:
    """Create a run with the default rules over the Parquet tables in ``data_dir``."""
    return ProfileRun(Sources.parquet(spark, data_dir), as_of)
