"""Input tables and views that normalize them to a common schema across platforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.labels import category_label
from bannercast.operators.bloom import might_be_in, needs_shuffle
from bannercast.operators.combine import union_all
from bannercast.operators.skew import splittable_join
from bannercast.rules import BROADCAST_KEY, CATEGORY_KEY, CHANNEL_KEY, TICK_TYPE
from bannercast.sources.parquet import read_parquet_table
from bannercast.sources.platforms import PLATFORMS, TableMapping, Platform
from bannercast.sources.response_log import RESPONSE_LOG, read_response_log
from bannercast.sources.warehouse import Warehouse
from bannercast.storage.files import Folder


def min_broadcast_id_filter(broadcasts: DataFrame) -> Column:
    """Build a predicate for ids at or above each platform's minimum id in ``broadcasts``.

    Every row of those broadcasts matches, regardless of id format. When ids increase over time, as
    they usually do, the lower bound lets the scan skip files of older broadcasts.
    """
    predicate = F.lit(False)
    for platform, min_id in (
        broadcasts.groupBy("platform").agg(F.min("stream_id")).collect()
    ):
        predicate |= (F.col("platform") == platform) & (F.col("stream_id") >= min_id)
    return predicate


def _read_raw_table(
    spark: SparkSession, data_dir: str, table: str, exact: bool
) -> DataFrame:
    if table != "follower_response" or not (folder := Folder(spark, data_dir)).has(
        RESPONSE_LOG
    ):
        return read_parquet_table(spark, data_dir, table, exact)
    log_df = read_response_log(spark, f"{data_dir}/{RESPONSE_LOG}")
    if folder.has(f"{table}.parquet"):
        return read_parquet_table(spark, data_dir, table, exact).unionByName(log_df)
    return log_df


class Sources:
    """Input tables, loaded lazily through ``load(table_name)``.

    Most views only project, filter and union, so they also work on streaming DataFrames. With a
    ``warehouse``, the sample and response views take advantage of its storage layout.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        platforms: Sequence[Platform] = PLATFORMS,
        warehouse: Warehouse | None = None,
    ):
        self._load = load
        self.warehouse = warehouse
        self.table = cache(load)
        self.platforms = tuple(platforms)

    @classmethod
    def parquet(
        cls, spark: SparkSession, data_dir: str, exact: bool = False
    ) -> Sources:
        """Create sources from a directory of raw Parquet tables or a warehouse.

        With ``exact``, an undeclared column in a raw table is an error. Raw follower responses may
        also be stored as JSON Lines, in addition to or instead of their Parquet table.
        """
        if warehouse := Warehouse.at(spark, data_dir):
            return cls(warehouse.table, warehouse=warehouse)
        return cls(lambda table: _read_raw_table(spark, data_dir, table, exact))

    def only(self, *platforms: Platform) -> Sources:
        """Return sources limited to ``platforms``; other platforms' tables need not exist."""
        return Sources(self._load, platforms, self.warehouse)

    def since(self, cutoff: Column) -> Sources:
        """Return sources that may omit ticks, clicks and broadcasts before ``cutoff`` or undated.

        A warehouse prunes earlier weekly partitions, so their files are never opened.
        """
        if not self.warehouse:
            return self
        return Sources(
            partial(self.warehouse.table, since=cutoff), self.platforms, self.warehouse
        )

    def reopened(self) -> Sources:
        """Return sources that reload their tables to pick up newly added files."""
        return self.only(*self.platforms)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return sources with the named tables overridden by the given DataFrames."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.platforms,
        )

    def accounts(self) -> DataFrame:
        """Return each creator's registered channels as ``platform, creator_id, streamer_id``."""
        creators = self.table("creator_info")
        return union_all(
            creators.selectExpr(
                f"'{platform.name}' AS platform",
                "creator_id",
                f"{platform.account_column} AS streamer_id",
            )
            for platform in self.platforms
        ).filter("streamer_id IS NOT NULL")

    def broadcasts(self) -> DataFrame:
        """Return broadcasts as ``platform, stream_id, streamer_id, started_at``."""
        return self._across_platforms(lambda platform: platform.broadcasts)

    def samples(self) -> DataFrame:
        """Return unfiltered samples as ``platform, stream_id, viewer, game_id, sampled_at``."""
        return self._across_platforms(lambda platform: platform.samples)

    def samples_for(self, broadcasts: DataFrame) -> DataFrame:
        """Return the samples of the given broadcasts, plus any others the scan cannot prune."""
        if self.warehouse:
            return self._on_platforms(self.warehouse.samples_for(broadcasts))
        return self.samples().filter(min_broadcast_id_filter(broadcasts))

    def samples_of(self, broadcasts: DataFrame, channels: DataFrame) -> DataFrame:
        """Join samples to the given broadcasts, restricted to the given channels.

        If the join has to shuffle raw samples, a Bloom filter first drops nearly all non-matches.
        """
        selected_broadcasts = broadcasts.join(channels, list(CHANNEL_KEY), "left_semi")
        if self.warehouse:
            return self.warehouse.samples_of(selected_broadcasts, among=broadcasts)
        samples = self.samples_for(broadcasts)
        if needs_shuffle(broadcasts):
            samples = samples.filter(might_be_in(selected_broadcasts, BROADCAST_KEY))
        return splittable_join(samples, selected_broadcasts, ["stream_id", "platform"])

    def categories(self) -> DataFrame:
        """Return categories as ``platform, game_id, game_name, game_name_kr``."""
        df = self._across_platforms(lambda platform: platform.categories)
        tables = (platform.categories.table for platform in self.platforms)
        # Prefer a broadcast join: shuffling by category would negate the samples' bucketing.
        return (
            F.broadcast(df)
            if self.warehouse and self.warehouse.are_small(tables)
            else df
        )

    def category_labels(self) -> DataFrame:
        """Return each listed category's display name as ``platform, game_id, label``."""
        label = category_label(F.col("game_name_kr"), F.col("game_name"))
        return self.categories().select(*CATEGORY_KEY, label.alias("label"))

    def ticks(self) -> DataFrame:
        """Return the ad log's banner rows as ``creator_id, logged_at``, both non-null."""
        return (
            self.table("campaign_log")
            .filter(F.col("ad_type") == TICK_TYPE)
            .filter("creator_id IS NOT NULL AND logged_at IS NOT NULL")
            .drop("ad_type")
        )

    def clicks(self) -> DataFrame:
        """Return clicks as ``creator_id, clicked_at``, both non-null."""
        return self.table("click_tracking").filter(
            "creator_id IS NOT NULL AND clicked_at IS NOT NULL"
        )

    def responses(self) -> DataFrame:
        """``platform, streamer_id, fetched_at, body``: the platforms' follower responses."""
        df = (
            self.warehouse.responses()
            if self.warehouse
            else self.table("follower_response")
        )
        return self._on_platforms(df)

    def all_responses(self) -> DataFrame:
        """Return responses for any platform; a warehouse also provides the parsed ``answer``."""
        if self.warehouse:
            return self.warehouse.responses(answers=True)
        return self.table("follower_response")

    def _on_platforms(self, df: DataFrame) -> DataFrame:
        return df.filter(
            F.col("platform").isin([platform.name for platform in self.platforms])
        )

    def _across_platforms(
        self, get_mapping: Callable[[Platform], TableMapping]
    ) -> DataFrame:
        def normalize(platform: Platform) -> DataFrame:
            mapping = get_mapping(platform)
            columns = [
                f"{source} AS {target}" for target, source in mapping.columns.items()
            ]
            return self.table(mapping.table).selectExpr(
                f"'{platform.name}' AS platform", *columns
            )

        return union_all(normalize(platform) for platform in self.platforms)
