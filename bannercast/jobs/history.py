"""Profile history: backfills, daily change capture and SCD Type 2 label history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, WEEK, moment
from bannercast.plans.history import PointInTimeRuns
from bannercast.plans.profiles import PROFILE_COLUMNS, PROFILE_SCHEMA
from bannercast.rules import DEFAULT_AS_OF, PROFILE_KEY
from bannercast.sources.tables import Sources
from bannercast.storage.files import overwriting
from bannercast.storage.scratch import materialize, new_shared_path
from bannercast.storage.table import VersionedTable


def recent_mondays(as_of: datetime = DEFAULT_AS_OF, weeks: int = 5) -> list[datetime]:
    """Return the latest Mondays on or before ``as_of``, at the same time of day, oldest first."""
    latest_monday = as_of - DAY * as_of.weekday()
    return [latest_monday - WEEK * weeks_ago for weeks_ago in reversed(range(weeks))]


def filter_by_run(df: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to the rows of a single run and drop the ``as_of`` column."""
    return df.filter(F.col("as_of") == moment(as_of)).drop("as_of")


def backfill(runs: PointInTimeRuns, path: str) -> None:
    """Overwrite only the given runs' partitions, removing those of runs with no profiles."""
    partitions = {
        f"as_of={_format_partition_timestamp(as_of)}" for as_of in runs.moments
    }
    with overwriting(runs.profiles.sparkSession, path, retired=partitions) as staging:
        runs.profiles.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(
            staging
        )


def _format_partition_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as Spark does in partition paths, without trailing fractional zeros."""
    return timestamp.isoformat(" ", "microseconds").rstrip("0").removesuffix(".")


class ProfileMirror:
    """Merge target for the profiles of all platforms, with a change log."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"platform string, {PROFILE_SCHEMA}"
        self.table = VersionedTable(spark, f"{base_dir}/profiles", schema)
        self.changes = VersionedTable(
            spark,
            f"{base_dir}/profile_changes",
            f"version int, change_type string, {schema}",
            partition_by=F.col("version"),
        )

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Merge a run's profiles into the table and return the diff from ``compare_profiles``.

        The change log is written first, under the table's next version number, so retrying an
        interrupted merge overwrites its own log entries.
        """
        diff = materialize(compare_profiles(self.table.read(), incoming))
        changed = diff.filter("change_type <> 'same'")
        if not changed.isEmpty():
            version = self.table.current().number + 1
            self.changes.replace(
                changed.withColumn("version", F.lit(version)), [str(version)]
            )
            self.table.replace(diff.filter("change_type <> 'delete'"))
        return diff


def compare_profiles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Tag each stored or incoming profile with a ``change_type``: insert, update, delete or same.

    A platform with no incoming profiles is treated as a feed failure and keeps its stored rows.
    """

    def pack_as_struct(profiles: DataFrame, alias: str) -> DataFrame:
        return profiles.select(*PROFILE_KEY, F.struct(*PROFILE_COLUMNS).alias(alias))

    old, new = F.col("old"), F.col("new")
    incoming_platforms = [
        name for (name,) in incoming.select("platform").distinct().collect()
    ]
    change_type = (
        F.when(~F.col("platform").isin(incoming_platforms) | (old == new), "same")
        .when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
    )
    return (
        pack_as_struct(stored, "old")
        .join(pack_as_struct(incoming, "new"), list(PROFILE_KEY), "full")
        .select(
            "platform",
            change_type.alias("change_type"),
            F.coalesce(new, old).alias("profile"),
        )
        .select("platform", "change_type", "profile.*")
    )


class LabelHistory:
    """SCD Type 2 history of each profile's main category and dayparts.

    Current versions are stored in a separate partition, so a run never rewrites closed versions.
    """

    LABELS = ("content", "open_hour")
    SCHEMA = """platform string, creator_id string, valid_from timestamp_ntz,
        valid_to timestamp_ntz, content string, open_hour string, runs int"""
    CURRENT = ("1",)

    def __init__(self, spark: SparkSession, base_dir: str):
        is_current = F.col("valid_to").isNull().cast("int")
        self.table = VersionedTable(
            spark, f"{base_dir}/label_history", self.SCHEMA, is_current
        )

    def apply(self, profiles: DataFrame, as_of: datetime) -> None:
        """Extend unchanged versions, close changed or deleted ones, and insert new ones."""
        applied_runs = self.table.current().notes.get("runs", [])
        if as_of.isoformat() in applied_runs:
            return
        if applied_runs and as_of < datetime.fromisoformat(applied_runs[-1]):
            raise ValueError(
                f"the run of {as_of} is older than the applied run of {applied_runs[-1]}"
            )
        version_key = [*PROFILE_KEY, *self.LABELS]
        incoming = profiles.select(*version_key, F.lit(1).alias("confirmed"))
        versions = (
            self.table.read(self.CURRENT)
            .join(incoming, version_key, "full")
            .withColumns(
                {
                    "valid_from": F.coalesce("valid_from", moment(as_of)),
                    "valid_to": F.when(F.col("confirmed").isNull(), moment(as_of)),
                    "runs": F.zeroifnull("runs") + F.zeroifnull("confirmed"),
                }
            )
        )
        self.table.replace(
            versions, self.CURRENT, runs=[*applied_runs, as_of.isoformat()]
        )


def profile_backfill(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill profiles as of past timestamps (five Mondays by default) and return the history.

    Each run sees only data timestamped up to its ``as_of``, so runs are independent of each other.
    """
    path = f"{output_dir or new_shared_path(spark, 'backfill')}/profile_history"
    backfill(
        PointInTimeRuns(Sources.parquet(spark, data_dir), moments or recent_mondays()),
        path,
    )
    schema = f"platform string, {PROFILE_SCHEMA}, as_of timestamp_ntz"
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select("as_of", "platform", *PROFILE_COLUMNS)
    )


def profile_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge a run into the stored profiles and return each profile with its change type.

    A new table is first seeded with the previous day's run.
    """
    mirror = ProfileMirror(spark, output_dir or new_shared_path(spark, "mirror"))
    is_initial_load = mirror.table.current().number == 0
    run_times = [as_of - DAY, as_of] if is_initial_load else [as_of]
    profiles = materialize(
        PointInTimeRuns(Sources.parquet(spark, data_dir), run_times).profiles
    )
    if is_initial_load:
        mirror.table.replace(filter_by_run(profiles, as_of - DAY))
    return mirror.merge(filter_by_run(profiles, as_of))


def profile_label_history(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply runs as of past timestamps (five Mondays by default) and return all label versions.

    A version stays valid while ``content`` and ``open_hour`` are unchanged across consecutive runs.
    Current versions have a null ``valid_to``.
    """
    history = LabelHistory(spark, output_dir or new_shared_path(spark, "labels"))
    runs = PointInTimeRuns(
        Sources.parquet(spark, data_dir), moments or recent_mondays()
    )
    labels = materialize(
        runs.offers.select("as_of", *PROFILE_KEY, *LabelHistory.LABELS)
    )
    for as_of in runs.moments:
        history.apply(filter_by_run(labels, as_of), as_of)
    return history.table.read()
