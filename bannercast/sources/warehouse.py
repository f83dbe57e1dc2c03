"""Read the inputs from a warehouse, a directory whose layout is optimized for repeated runs.

    <table>.parquet/delivery=latest/            creators and categories
    <table>.parquet/delivery=<id>/week=<day>/   logs, broadcasts and responses, sorted by time
    samples/delivery=<id>/start_day=<day>/      both platforms' samples, bucketed and sorted by lane
    samples/delivery=waiting-<id>/...           pending samples whose broadcast has not arrived yet
    lanes/delivery=<id>/                        broadcasts that have more than one lane

Samples are attributed to their broadcast's start, so they are partitioned by that date regardless
of their own timestamp or id. A lane is a salted join key covering one broadcast, or part of a very
large one. Bucketing pre-shuffles the samples by lane, so joining them to broadcasts shuffles only
the broadcasts, and salting prevents task skew. ``jobs.warehouse`` loads the warehouse, and
``jobs.compaction`` compacts the directories of multiple deliveries.
"""

from collections.abc import Collection, Iterable
from hashlib import sha256
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.rules import BROADCAST_KEY
from bannercast.session import with_settings
from bannercast.sources.platforms import PLATFORMS
from bannercast.sources.schemas import SCHEMAS
from bannercast.storage.files import Folder, has_unfinished_overwrite, qualify_path

# Marker file that identifies a directory as a warehouse and stores its bucket count.
BUCKET_MARKER_PATH = "samples/_buckets"
# Name prefix of deliveries that hold samples whose broadcast has not arrived yet.
PENDING_PREFIX = "waiting-"
SAMPLE_COLUMNS = (*BROADCAST_KEY, "viewer", "game_id", "sampled_at")
WEEKLY_TABLES = (
    "campaign_log",
    "click_tracking",
    *(platform.broadcasts.table for platform in PLATFORMS),
    "follower_response",
)

_BROADCAST_BYTES = 4 << 20
_SAMPLES_TABLE = """
CREATE TABLE IF NOT EXISTS {name} (
    platform string, stream_id string, viewer int, game_id string, sampled_at timestamp_ntz,
    lane string, delivery string, start_day date)
USING parquet PARTITIONED BY (delivery, start_day)
CLUSTERED BY (lane) SORTED BY (lane, sampled_at) INTO {buckets} BUCKETS
LOCATION '{location}'"""


def broadcast_join_key(salt: Column) -> Column:
    """Build the salted key used for bucketing and joins.

    It is a single column because a constant platform would be optimized out of a composite key.
    """
    return F.concat_ws("/", "platform", salt, "stream_id")


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday of the timestamp's week, used as the ``week`` partition value."""
    return F.trunc(F.to_date(timestamp), "week")


class Warehouse:
    """A warehouse with at least one delivery. It must not be read during a directory swap."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self | None:
        """Return the warehouse in ``folder``, if any. Raise if an overwrite is unfinished."""
        if not Folder(spark, folder).has(BUCKET_MARKER_PATH):
            return None
        warehouse = cls(spark, folder)
        if any(
            has_unfinished_overwrite(spark, path)
            for path in warehouse.swapped_folders()
        ):
            raise RuntimeError(
                f"{folder} is half swapped; the next load or compaction finishes it"
            )
        return warehouse

    @property
    def buckets(self) -> int:
        return int(Folder(self.spark, self.folder).read(BUCKET_MARKER_PATH))

    def swapped_folders(self) -> list[str]:
        """Return the overwrite targets: the root for loads, and each table for compactions."""
        tables = ["samples", *(f"{table}.parquet" for table in WEEKLY_TABLES)]
        return [self.folder, *(f"{self.folder}/{table}" for table in tables)]

    def deliveries(self) -> list[str]:
        """Return the ids of all loaded deliveries, including compacted ones."""
        names = Folder(self.spark, f"{self.folder}/lanes").names()
        return [name.removeprefix("delivery=") for name in names]

    def table(self, name: str, since: Column | None = None) -> DataFrame:
        """Read an input table in its source schema, pruning weekly partitions before ``since``."""
        for platform in PLATFORMS:
            if name == platform.samples.table:
                samples = self.stored_samples().filter(
                    F.col("platform") == platform.name
                )
                return samples.withColumnsRenamed(platform.samples.columns).select(
                    SCHEMAS[name].names
                )
        if name not in WEEKLY_TABLES:
            return self._read(f"{name}.parquet", SCHEMAS[name].toDDL()).drop("delivery")
        df = self.stored_weeks(name)
        if since is not None:
            df = df.filter(F.col("week") >= week_start(since))
        return df.select(SCHEMAS[name].names)

    def responses(self, answers: bool = False) -> DataFrame:
        """Return responses with ``followers`` and, if ``answers``, the full parsed ``answer``."""
        df = self.stored_weeks("follower_response").drop("delivery", "week")
        return df if answers else df.drop("answer")

    def are_small(self, tables: Iterable[str]) -> bool:
        """Return whether the tables' combined size is small enough for a broadcast join."""
        root = Folder(self.spark, self.folder)
        return sum(root.size(f"{name}.parquet") for name in tables) <= _BROADCAST_BYTES

    def waiting_samples(self, deliveries: Collection[str] | None = None) -> DataFrame:
        """Return all pending samples, or those in ``deliveries``, with ``lane`` and ``delivery``."""
        delivery = F.col("delivery")
        predicate = (
            delivery.startswith(PENDING_PREFIX)
            if deliveries is None
            else delivery.isin(list(deliveries))
        )
        return (
            self.stored_samples()
            .filter(predicate)
            .select(*SAMPLE_COLUMNS, "lane", delivery)
        )

    def samples_for(self, broadcasts: DataFrame) -> DataFrame:
        """Return the samples of every broadcast that shares a start date with a given one."""
        return self.on_days_of(broadcasts).select(*SAMPLE_COLUMNS)

    def samples_of(self, broadcasts: DataFrame, among: DataFrame) -> DataFrame:
        """Join samples to the given broadcasts without shuffling the samples.

        Partitions are pruned using ``among``, a superset that is cheaper to compute.
        """
        samples = self.on_days_of(among).select(
            "lane", "viewer", "game_id", "sampled_at"
        )
        return self.join_by_lane(samples, broadcasts)

    def join_by_lane(self, df: DataFrame, broadcasts: DataFrame) -> DataFrame:
        """Join samples or their aggregates to broadcasts on ``lane``, then drop the join key."""
        return df.join(self.by_lane(broadcasts), "lane").drop("lane")

    def by_lane(self, broadcasts: DataFrame) -> DataFrame:
        """Explode each broadcast into one row per ``lane`` that may hold its samples."""
        lane_counts = self._read(
            "lanes", "platform string, stream_id string, lanes bigint"
        )
        lane_counts = lane_counts.groupBy(*BROADCAST_KEY).agg(
            F.max("lanes").alias("lanes")
        )
        return (
            broadcasts.join(lane_counts, list(BROADCAST_KEY), "left")
            .withColumn("lane", F.expr("explode(sequence(0, coalesce(lanes, 1) - 1))"))
            .select(
                broadcast_join_key(F.col("lane")).alias("lane"), *broadcasts.columns
            )
        )

    def on_days_of(self, broadcasts: DataFrame) -> DataFrame:
        """Read the sample partitions for the start dates of the given broadcasts.

        The dates are collected first so that other partitions are pruned before file listing.
        """
        days = broadcasts.select(F.to_date("started_at")).distinct().collect()
        predicate = F.col("start_day").isin([day for (day,) in days if day])
        if (None,) in days:
            predicate |= F.isnull("start_day")
        return self.stored_samples().filter(predicate)

    def stored_weeks(self, name: str) -> DataFrame:
        """Read all columns of one of the ``WEEKLY_TABLES``, including ``delivery`` and ``week``."""
        parsed_ddl = (
            ", followers bigint, answer variant" if name == "follower_response" else ""
        )
        return self._read(
            f"{name}.parquet", f"{SCHEMAS[name].toDDL()}{parsed_ddl}, week date"
        )

    def stored_samples(self) -> DataFrame:
        """Read all samples, including ``lane``, ``delivery`` and ``start_day``.

        Spark gets bucketing metadata only from its catalog, so the directory is registered as an
        external table. Every load and compaction adds a directory name, which lets a session
        detect that its catalog entry is stale.
        """
        location = qualify_path(self.spark, f"{self.folder}/samples")
        entries = (
            self.deliveries() + Folder(self.spark, f"{self.folder}/samples").names()
        )
        name = f"bannercast_samples_{_short_hash(location)}"
        fingerprint = _short_hash(str(entries))
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        sql = self.spark.sql
        sql(_SAMPLES_TABLE.format(name=name, buckets=self.buckets, location=escaped))
        if (
            sql(f"SHOW TBLPROPERTIES {name} ('deliveries')").first().value
            != fingerprint
        ):
            with with_settings(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
                sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
            sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('deliveries' = '{fingerprint}')"
            )
        return self.spark.table(name)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, delivery string").parquet(
            f"{self.folder}/{name}"
        )


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]
