"""Maintain an incremental hourly rollup of the samples and compute profiles from it."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import HOUR
from bannercast.operators.combine import combine
from bannercast.plans.facts import (
    SAMPLE_AGG_MEASURES,
    filter_categorized_samples,
    aggregate_samples,
)
from bannercast.plans.run import ProfileRun
from bannercast.rules import BROADCAST_KEY, DEFAULT_AS_OF
from bannercast.sources.tables import Sources, min_broadcast_id_filter
from bannercast.storage.scratch import materialize, new_shared_path, scratch_scope
from bannercast.storage.table import VersionedTable

ROLLUP_KEY = (*BROADCAST_KEY, "game_id", "hour_start")
ROLLUP_SCHEMA = """platform string, stream_id string, game_id string, hour_start timestamp_ntz,
    samples bigint, viewer_samples bigint, viewer_sum bigint, peakview int"""


class HourlyRollup:
    """Sample aggregates per broadcast, category and clock hour, partitioned by day.

    Samples without a timestamp still count as airtime. Their aggregates have a null hour and are
    stored in a separate partition.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        day_partition = F.coalesce(
            F.to_date("hour_start").cast("string"), F.lit("untimed")
        )
        self.table = VersionedTable(
            spark, f"{base_dir}/hourly_rollup", ROLLUP_SCHEMA, day_partition
        )

    def merge(self, delivery_id: str, samples: DataFrame) -> bool:
        """Merge a delivery and return True, or return False if its id was already merged.

        The id and the aggregates are written in one atomic commit. Samples without a broadcast or
        category are excluded.
        """
        merged_ids = self.table.current().notes.get("deliveries", [])
        if delivery_id in merged_ids:
            return False
        midnight = F.to_date("sampled_at").cast("timestamp_ntz")
        hourly = samples.withColumn(
            "hour_start", midnight + F.lit(HOUR) * F.hour("sampled_at")
        )
        merge_aggregates = partial(
            combine, keys=ROLLUP_KEY, measures=SAMPLE_AGG_MEASURES
        )
        with scratch_scope(samples.sparkSession):
            aggregates = materialize(
                aggregate_samples(filter_categorized_samples(hourly), ROLLUP_KEY)
            )
            update = self.table.merged_with(aggregates, merge_aggregates)
            self.table.replace(*update, deliveries=[*merged_ids, delivery_id])
        return True

    def hours(self) -> DataFrame:
        """Return the aggregates of the samples that have a timestamp."""
        return self.table.read().filter("hour_start IS NOT NULL")


@dataclass
class RollupRun(ProfileRun):
    """A run that computes the same profiles from the rollup without reading the sample tables."""

    rollup: HourlyRollup = field(kw_only=True)

    @cached_property
    def tallies(self) -> DataFrame:
        return self.counted(self.sample_tallies)

    @cached_property
    def sample_tallies(self) -> DataFrame:
        df = self.sifted(
            self.rollup.table.read().filter(min_broadcast_id_filter(self.broadcasts))
        )
        return df.withColumn("sample_hour", F.hour("hour_start")).drop("hour_start")


def profiles_from_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the profiles from the rollup, initializing it from all samples if it is new."""
    sources = Sources.parquet(spark, data_dir)
    rollup = HourlyRollup(spark, output_dir or new_shared_path(spark, "rollup"))
    if rollup.table.current().number == 0:
        rollup.merge("initial-load", sources.samples())
    return RollupRun(sources, as_of, rollup=rollup).profiles
