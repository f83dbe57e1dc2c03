"""Impute missing samples and viewer counts, which otherwise reduce airtime and distort prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from bannercast.functions.clock import MICROSECOND, to_seconds
from bannercast.functions.windows import (
    rows_before_current,
    partition_by,
    rows_through_current,
)
from bannercast.operators.sequences import deduplicate_by_time
from bannercast.plans.samples import filter_timestamped
from bannercast.rules import BROADCAST_KEY, SAMPLE_SECONDS
from bannercast.sources.tables import Sources
from bannercast.storage.files import overwriting
from bannercast.storage.scratch import new_shared_path
from bannercast.storage.table import VersionedTable

_SAMPLE_SCHEMA = (
    "platform string, stream_id string, sampled_at timestamp_ntz, game_id string"
)
_SAMPLE_INTERVAL = timedelta(seconds=SAMPLE_SECONDS)


def repair_samples(
    samples: DataFrame, max_gap: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Deduplicate samples by broadcast and timestamp, fill gaps, and label each row's ``origin``.

    Gaps longer than ``max_gap`` are treated as off air. Inserted samples forward-fill the category.
    Viewer counts of inserted and unread samples are linearly interpolated between the nearest
    valid readings.
    """
    sampled_at = F.col("sampled_at")
    before = F.col("before")
    after = F.col("after")
    gap = F.col("next_at") - sampled_at
    gap_intervals = (
        to_seconds(gap - _SAMPLE_INTERVAL / 2 - MICROSECOND) / SAMPLE_SECONDS
    )
    missing_count = F.greatest(F.when(gap <= max_gap, F.floor(gap_intervals)), F.lit(0))
    elapsed, span = (
        to_seconds(end - before.sampled_at) for end in (sampled_at, after.sampled_at)
    )
    fraction = F.try_divide(elapsed, span)
    interpolated = before.viewer + (after.viewer - before.viewer) * fraction
    origin = F.when(F.col("step") > 0, "inserted").when(F.col("viewer") >= 0, "read")
    return (
        _with_neighbours(_deduplicate_samples(samples))
        .withColumn("step", F.explode(F.sequence(F.lit(0), missing_count)))
        .withColumn("sampled_at", sampled_at + F.lit(_SAMPLE_INTERVAL) * F.col("step"))
        .select(
            *BROADCAST_KEY,
            "sampled_at",
            "game_id",
            F.coalesce(interpolated, before.viewer, after.viewer).alias("viewer"),
            origin.otherwise("unread").alias("origin"),
        )
    )


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the duplicate with the most viewers, then the lowest category id; nulls sort last."""
    order_by = [F.desc_nulls_last("viewer"), F.asc_nulls_last("game_id")]
    return deduplicate_by_time(
        filter_timestamped(samples), BROADCAST_KEY, "sampled_at", order_by
    )


def _with_neighbours(samples: DataFrame) -> DataFrame:
    """Add ``next_at``, the last reading up to the row as ``before``, and the next as ``after``.

    Each broadcast is sorted in time blocks. Per-block aggregates supply the values that lie across
    block boundaries.
    """

    def last_non_null(column: str | Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(window)

    reading = F.when(F.col("viewer") >= 0, F.struct("sampled_at", "viewer"))
    df = samples.withColumn("reading", reading)
    block_key = ["_block", *BROADCAST_KEY]
    earlier_blocks, later_blocks = (
        rows_before_current(partition_by(*BROADCAST_KEY).orderBy(order("_block")))
        for order in (F.asc, F.desc)
    )
    block_boundaries = (
        df.groupBy(*reversed(block_key))
        .agg(F.min("sampled_at"), F.min("reading"), F.max("reading"))
        .toDF(*reversed(block_key), "opens", "first", "last")
        .select(
            *block_key,
            last_non_null("opens", later_blocks).alias("_next_at"),
            last_non_null("last", earlier_blocks).alias("_before"),
            last_non_null("first", later_blocks).alias("_after"),
        )
    )
    # These window functions all reuse the existing sort order.
    block_window = partition_by(*block_key).orderBy("sampled_at")
    neighbour_columns = {
        "next_at": F.lead("sampled_at").over(block_window),
        "before": last_non_null("reading", rows_through_current(block_window)),
        "after": F.expr("lead(reading) IGNORE NULLS").over(block_window),
    }
    # An inner join would add a filter to one side and prevent reuse of the shuffle exchange.
    return (
        df.withColumns(neighbour_columns)
        .join(block_boundaries, block_key, "left")
        .withColumns({name: F.coalesce(name, f"_{name}") for name in neighbour_columns})
    )


def get_sample_quarantine(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the quarantine table for samples with a null broadcast id or timestamp."""
    return VersionedTable(
        spark, f"{base_dir}/unplaced_samples", f"{_SAMPLE_SCHEMA}, viewer int"
    )


def sample_gap_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every broadcast's samples with gaps filled and viewer counts imputed.

    ``origin`` is 'read', 'unread' or 'inserted'. The table is written as plain Parquet to
    ``repaired_samples``, overwriting any previous output.
    """
    samples = Sources.parquet(spark, data_dir).samples()
    base_dir = output_dir or new_shared_path(spark, "repair")
    schema = f"{_SAMPLE_SCHEMA}, viewer double, origin string"
    with overwriting(spark, base_dir) as staging_dir:
        repair_samples(samples).write.parquet(f"{staging_dir}/repaired_samples")
    invalid_samples = samples.filter("stream_id IS NULL OR sampled_at IS NULL")
    get_sample_quarantine(spark, base_dir).replace(invalid_samples)
    return spark.read.schema(schema).parquet(f"{base_dir}/repaired_samples")
