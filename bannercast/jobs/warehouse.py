"""Incrementally load deliveries of the raw tables into a warehouse that any query can read.

Work that every run on raw files would repeat is done once at load time: samples are bucketed and
partitioned by their broadcast's start day, and follower responses are parsed. Shuffle and write
volumes scale with the size of the delivery, not the size of the warehouse.
"""

import re
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from bannercast.operators.bloom import might_be_in
from bannercast.operators.skew import splittable_join, repartition_for_parsing
from bannercast.plans import queries
from bannercast.plans.engagement import parse_responses
from bannercast.plans.facts import join_to_broadcasts
from bannercast.plans.run import open_run
from bannercast.rules import BROADCAST_KEY, DEFAULT_AS_OF
from bannercast.session import with_settings
from bannercast.sources.schemas import time_column
from bannercast.sources.tables import Sources
from bannercast.sources.warehouse import (
    BUCKET_MARKER_PATH,
    SAMPLE_COLUMNS,
    PENDING_PREFIX,
    Warehouse,
    broadcast_join_key,
    week_start,
)
from bannercast.storage.files import Folder, finish_overwrite, overwriting, qualify_path
from bannercast.storage.scratch import materialize, new_shared_path, scratch_scope

# A load sorts each bucket in one task, using about 250 bytes of memory per sample.
_SAMPLES_PER_BUCKET = 3_000_000
# A hash table cannot spill, so use a sort-merge join above this many broadcasts per bucket.
_HASHED_PER_BUCKET = 500_000
# Samples with a null id never match a broadcast, so salting only spreads them across buckets.
_NULL_ID_SALT_COUNT = 4096
# Allow a join on the lane and its hash to reuse partitioning by the lane alone.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Force bucketed scans, which Spark otherwise uses only when they avoid a shuffle.
BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


def load_delivery(
    spark: SparkSession,
    delivery: Sources,
    delivery_id: str,
    warehouse_dir: str,
    buckets: int | None = None,
    lane_samples: int = 100_000,
) -> bool:
    """Load a delivery and return True, or return False if its id was already loaded.

    A delivery contains new log and broadcast rows, plus full snapshots of creators and categories.
    Samples may arrive before their broadcast or long after it. Pending samples are grouped by
    delivery and rewritten only when one of their broadcasts arrives. If a broadcast is delivered
    twice, the first row is kept. The next load either completes or redoes an interrupted one.

    The first load fixes the number of ``buckets``, which sets the parallelism of sample joins and
    defaults to an estimate based on that load's size. Each broadcast gets one lane (salted join
    key) per ``lane_samples`` samples in a delivery.
    """
    if delivery_id.startswith(PENDING_PREFIX) or not re.fullmatch(
        r"[\w-]+", delivery_id, re.ASCII
    ):
        raise ValueError(f"{delivery_id!r} cannot be the id of a delivery")
    folder = Folder(spark, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    recover_pending_swaps(warehouse)
    if not folder.has(BUCKET_MARKER_PATH):
        if folder.names():
            raise ValueError(f"{warehouse_dir} is neither empty nor a warehouse")
        folder.create(
            BUCKET_MARKER_PATH,
            str(buckets or _estimate_bucket_count(delivery.samples())),
        )
    if delivery_id in (loaded_ids := warehouse.deliveries()):
        return False

    with scratch_scope(spark):
        samples, broadcasts, pending_ids = delivery.samples(), delivery.broadcasts(), []
        if loaded_ids:
            known_broadcasts = materialize(
                _find_existing_broadcasts(delivery, warehouse)
            )
            delivery = _exclude_known_broadcasts(delivery, known_broadcasts)
            pending_ids = _find_pending_deliveries(delivery.broadcasts(), warehouse)
            broadcasts = delivery.broadcasts().unionByName(known_broadcasts)

        obsolete_partitions = [
            f"samples/delivery={pending_id}" for pending_id in pending_ids
        ]
        with overwriting(spark, warehouse_dir, 2, obsolete_partitions) as staging_dir:
            _write_unbucketed_tables(delivery, staging_dir, delivery_id)
            layout = materialize(_plan_sample_layout(samples, broadcasts, lane_samples))
            skewed_keys = layout.filter("lanes > 1").select(*BROADCAST_KEY, "lanes")
            skewed_keys.write.parquet(f"{staging_dir}/lanes/delivery={delivery_id}")
            partitioned = _partition_samples(
                samples, layout, skewed_keys, delivery_id, warehouse.buckets
            )
            if pending_ids:
                reassigned = _reassign_pending_samples(
                    warehouse, pending_ids, delivery.broadcasts(), delivery_id
                )
                partitioned = partitioned.unionByName(reassigned)
            with with_settings(spark, _BUCKETED_JOIN_CONF | BUCKETED_SCAN_CONF):
                write_buckets(partitioned, f"{staging_dir}/samples", warehouse.buckets)
    return True


def recover_pending_swaps(warehouse: Warehouse) -> None:
    """Finish the swaps of an interrupted load or compaction. Only the writer may call this."""
    for path in warehouse.swapped_folders():
        finish_overwrite(warehouse.spark, path)


def write_weekly_partitions(df: DataFrame, table: str, path: str) -> None:
    """Write a few time-sorted files per weekly partition, rebalancing large weeks across tasks."""
    time_col = time_column(table)
    by_week = df.withColumn("week", week_start(time_col)).hint("rebalance", "week")
    by_week.sortWithinPartitions("week", time_col).write.partitionBy("week").parquet(
        path
    )


def write_buckets(samples: DataFrame, path: str, buckets: int) -> None:
    """Write samples already partitioned by bucket as one sorted file per bucket and directory.

    Spark only supports bucketed writes to tables, so this uses a temporary external table.
    Dropping it leaves the files in place.
    """
    staging_table = f"bannercast_staging_{uuid4().hex}"
    writer = samples.write.partitionBy("delivery", "start_day")
    writer.bucketBy(buckets, "lane").sortBy("lane", "sampled_at")
    writer.saveAsTable(
        staging_table, "parquet", path=qualify_path(samples.sparkSession, path)
    )
    samples.sparkSession.sql(f"DROP TABLE {staging_table}")


def _estimate_bucket_count(samples: DataFrame) -> int:
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, samples.count() // _SAMPLES_PER_BUCKET)


def _find_existing_broadcasts(delivery: Sources, warehouse: Warehouse) -> DataFrame:
    """Return the stored broadcasts that the delivery repeats or has samples for.

    A Bloom filter avoids shuffling them, but may return a few false positives.
    """
    delivery_keys = (
        delivery.samples()
        .select(*BROADCAST_KEY)
        .union(delivery.broadcasts().select(*BROADCAST_KEY))
    )
    stored = Sources(warehouse.table, delivery.platforms).broadcasts()
    return stored.filter(might_be_in(delivery_keys, BROADCAST_KEY))


def _exclude_known_broadcasts(
    delivery: Sources, known_broadcasts: DataFrame
) -> Sources:
    """Drop broadcasts that are already stored, since those still live may be redelivered."""
    new_broadcasts = {}
    for platform in delivery.platforms:
        table = platform.broadcasts.table
        join_key = platform.broadcasts.columns["stream_id"]
        known_ids = known_broadcasts.filter(F.col("platform") == platform.name).select(
            F.col("stream_id").alias(join_key)
        )
        new_broadcasts[table] = delivery.table(table).join(
            known_ids, join_key, "left_anti"
        )
    return delivery.replacing(**new_broadcasts)


def _find_pending_deliveries(broadcasts: DataFrame, warehouse: Warehouse) -> list[str]:
    """Return the ids of the deliveries that have pending samples for these broadcasts."""
    pending_samples = warehouse.waiting_samples().filter(
        might_be_in(broadcasts, BROADCAST_KEY)
    )
    candidates = pending_samples.select("delivery", *BROADCAST_KEY).distinct()
    delivery_ids = (
        candidates.join(broadcasts, list(BROADCAST_KEY), "left_semi")
        .select("delivery")
        .distinct()
    )
    return [delivery_id for (delivery_id,) in delivery_ids.collect()]


def _write_unbucketed_tables(
    delivery: Sources, staging_dir: str, delivery_id: str
) -> None:
    def write_log(table: str, df: DataFrame) -> None:
        write_weekly_partitions(
            df, table, f"{staging_dir}/{table}.parquet/delivery={delivery_id}"
        )

    for table in (
        "creator_info",
        *(platform.categories.table for platform in delivery.platforms),
    ):
        delivery.table(table).write.parquet(
            f"{staging_dir}/{table}.parquet/delivery=latest"
        )
    log_tables = (
        "campaign_log",
        "click_tracking",
        *(platform.broadcasts.table for platform in delivery.platforms),
    )
    for table in log_tables:
        write_log(table, delivery.table(table))
    responses = repartition_for_parsing(delivery.table("follower_response"))
    with with_settings(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        write_log("follower_response", parse_responses(responses))


def _plan_sample_layout(
    samples: DataFrame, broadcasts: DataFrame, lane_samples: int
) -> DataFrame:
    """Compute ``lanes`` (the salt count), ``is_known`` and ``start_day`` per sampled broadcast."""
    salt_counts = samples.groupBy(*BROADCAST_KEY).agg(
        F.ceil(F.count("*") / lane_samples).alias("lanes")
    )
    start_days = broadcasts.selectExpr(
        *BROADCAST_KEY, "true AS is_known", "to_date(started_at) AS start_day"
    )
    return salt_counts.join(start_days, list(BROADCAST_KEY), "left")


def _partition_samples(
    samples: DataFrame,
    layout: DataFrame,
    skewed_keys: DataFrame,
    delivery_id: str,
    buckets: int,
) -> DataFrame:
    """Shuffle the samples into buckets, then look up their broadcast's start day.

    A shuffled hash join is preferred: the writer sorts the bucket in the same task, so a sort-merge
    join would buffer all its samples a second time. The salt is a hash of the sample's values, so
    it is deterministic across task retries.
    """
    salt_count = F.when(F.isnull("stream_id"), _NULL_ID_SALT_COUNT).otherwise(
        F.nvl("lanes", F.lit(1))
    )
    salted_key = broadcast_join_key(F.pmod(F.xxhash64(*SAMPLE_COLUMNS), salt_count))
    # Small enough for a broadcast join: there is at most one skewed key per full lane of samples.
    with_salt_counts = join_to_broadcasts(
        samples, F.broadcast(skewed_keys.distinct()), "left"
    )
    exploded_layout = layout.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_samples = (
        with_salt_counts.withColumn("lane", salted_key)
        .drop(*BROADCAST_KEY, "lanes")
        .repartition(buckets, "lane")
    )
    start_days = exploded_layout.withColumn(
        "lane", broadcast_join_key(F.col("lane"))
    ).repartition(buckets, "lane")
    join_hint = (
        "shuffle_hash" if layout.count() <= buckets * _HASHED_PER_BUCKET else "merge"
    )
    is_pending = F.isnotnull("stream_id") & F.isnull("is_known")
    return splittable_join(salted_samples, start_days.hint(join_hint), ["lane"]).select(
        *SAMPLE_COLUMNS,
        "lane",
        F.when(is_pending, PENDING_PREFIX + delivery_id)
        .otherwise(delivery_id)
        .alias("delivery"),
        "start_day",
    )


def _reassign_pending_samples(
    warehouse: Warehouse,
    pending_ids: list[str],
    broadcasts: DataFrame,
    delivery_id: str,
) -> DataFrame:
    """Assign pending samples to their broadcast's start day; unmatched samples remain pending.

    Samples keep their salted keys and therefore their buckets. Only the new broadcasts are shuffled.
    """
    start_days = warehouse.by_lane(broadcasts).select(
        "lane",
        F.lit(delivery_id).alias("arrival"),
        F.to_date("started_at").alias("start_day"),
    )
    delivery = F.coalesce("arrival", "delivery").alias("delivery")
    joined = warehouse.waiting_samples(pending_ids).join(start_days, "lane", "left")
    return joined.select(*SAMPLE_COLUMNS, "lane", delivery, "start_day")


def _prepare_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    warehouse_dir = output_dir or new_shared_path(spark, "warehouse")
    load_delivery(
        spark, Sources.parquet(spark, data_dir), "initial-load", warehouse_dir
    )
    return warehouse_dir


def profiles_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the profiles from the warehouse, initializing it from the input if it is new."""
    return open_run(
        spark, _prepare_warehouse(spark, data_dir, output_dir), as_of
    ).profiles


def sample_facts_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the sample facts without shuffling samples, initializing the warehouse if it is new."""
    return queries.sample_facts(
        spark, _prepare_warehouse(spark, data_dir, output_dir), as_of
    )
