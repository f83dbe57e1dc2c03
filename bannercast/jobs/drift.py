"""Drift checks that block a refresh when metrics shift too far, as after a silent feed failure."""

import logging
from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.windows import partition_by
from bannercast.jobs.refresh import publish
from bannercast.jobs.stores import ProfileStore, read_published
from bannercast.operators.combine import combine, union_all
from bannercast.operators.ranking import running_totals
from bannercast.sources.platforms import Platform
from bannercast.storage.files import overwriting
from bannercast.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

DRIFT_METRICS = (
    "followers",
    "ctr",
    "airtime",
    "viewer",
    "impression",
    "cost",
    "peakview",
    "rip",
)
_SIDES = ("old", "new")
_METRIC_KEY = ["platform", "metric"]


def measure_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    platforms: Sequence[Platform],
    max_distance: float = 0.2,
) -> DataFrame:
    """Compute drift per platform and metric, and flag the platforms that are safe to publish.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the
    empirical CDFs of the old and new profiles. For the 'profiles' metric, it is the relative change
    in row count. It is null if either side is empty: a platform with no old profiles can still be
    ``published``, but one with no new profiles cannot.
    """
    tagged = union_all(
        [old_df.withColumn("old", F.lit(1)), new_df.withColumn("new", F.lit(1))]
    )
    tagged = tagged.fillna(0, _SIDES)
    count_aggs = dict.fromkeys(_SIDES, F.sum)
    values = tagged.withColumns(
        {name: F.col(name).cast("decimal(28,9)") for name in DRIFT_METRICS}
    )
    values = values.unpivot(["platform", *_SIDES], DRIFT_METRICS, "metric", "value")
    counts = combine(values, [*_METRIC_KEY, "value"], count_aggs)
    counts = running_totals(
        counts, _METRIC_KEY, ["value"], {side: F.col(side) for side in _SIDES}
    )
    scaled_cdf_gap = F.abs(
        _multiply_exact("running_old", "total_new")
        - _multiply_exact("running_new", "total_old")
    )
    max_gaps = counts.groupBy(_METRIC_KEY).agg(F.max(scaled_cdf_gap).alias("gap"))

    is_count = F.col("metric") == "profiles"
    threshold = Fraction(max_distance).limit_denominator()
    numerator = F.when(is_count, F.abs(F.col("old") - F.col("new"))).otherwise(
        F.col("gap")
    )
    denominator = F.when(is_count, F.greatest(*_SIDES)).otherwise(
        _multiply_exact(*_SIDES)
    )
    is_comparable = F.least(*_SIDES) > 0
    has_drift = is_comparable & (
        numerator * threshold.denominator > denominator * threshold.numerator
    )
    return (
        new_df.sparkSession.range(1)
        .withColumn(
            "platform", F.explode(F.lit([platform.name for platform in platforms]))
        )
        .withColumn("metric", F.explode(F.lit([*DRIFT_METRICS, "profiles"])))
        .join(combine(tagged, ["platform"], count_aggs), "platform", "left")
        .join(max_gaps, _METRIC_KEY, "left")
        .fillna(0, _SIDES)
        .select(
            *_METRIC_KEY,
            *(F.col(side).alias(f"{side}_profiles") for side in _SIDES),
            F.when(
                is_comparable, numerator.cast("double") / denominator.cast("double")
            ).alias("distance"),
            (
                (F.col("new") > 0)
                & ~F.bool_or(has_drift).over(partition_by("platform"))
            ).alias("published"),
        )
    )


def _multiply_exact(left_col: str, right_col: str) -> Column:
    """Multiply two count columns as decimals, since the product may overflow a long."""
    return F.col(left_col).cast("decimal(14)") * F.col(right_col).cast("decimal(14)")


def publish_if_stable(
    profiles: DataFrame,
    platforms: Sequence[Platform],
    store: ProfileStore,
    as_of: datetime,
    audit_dir: str,
    max_distance: float = 0.2,
) -> DataFrame:
    """Compare new and published profiles, and replace only the tables that pass the drift check.

    Profiles of failing platforms are quarantined in ``held_back`` under ``audit_dir``. The audit
    report, including the final ``stored_profiles`` count, is written to ``drift_audits`` and
    returned. Both directories retain every run.
    """
    spark = profiles.sparkSession
    run_partition = f"run={as_of:%Y%m%dT%H%M%S}"
    with scratch_scope(spark), overwriting(spark, audit_dir, depth=2) as staging:
        profiles = materialize(profiles)
        published = read_published(store, platforms)
        audit = materialize(measure_drift(published, profiles, platforms, max_distance))
        passed_by_platform = dict(
            audit.select("platform", "published").distinct().collect()
        )
        failed_platforms = [
            name for name, passed in passed_by_platform.items() if not passed
        ]
        quarantined = profiles.filter(F.col("platform").isin(failed_platforms))
        quarantined.write.parquet(f"{staging}/held_back/{run_partition}")
        for platform in platforms:
            if platform.name in failed_platforms:
                log.warning(
                    "holding back the %s profiles; see %s", platform.name, audit_dir
                )
            else:
                publish(profiles, platform, store, as_of=as_of.isoformat())
        stored_counts = read_published(store, platforms).groupBy("platform")
        stored_counts = stored_counts.agg(F.count("*").alias("stored_profiles"))
        report = audit.join(stored_counts, "platform", "left").fillna(
            0, "stored_profiles"
        )
        report.write.parquet(f"{staging}/drift_audits/{run_partition}")
    return spark.read.schema(report.schema).parquet(
        f"{audit_dir}/drift_audits/{run_partition}"
    )
