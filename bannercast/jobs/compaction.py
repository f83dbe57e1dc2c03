"""Small-file compaction for warehouses that receive frequent deliveries.

Each delivery adds a partition for every day or week it covers, and each sample partition has one
file per bucket. Without compaction, opening files would soon dominate the run time.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bannercast.jobs.warehouse import (
    BUCKETED_SCAN_CONF,
    recover_pending_swaps,
    write_buckets,
    write_weekly_partitions,
)
from bannercast.session import with_settings
from bannercast.sources.warehouse import (
    BUCKET_MARKER_PATH,
    PENDING_PREFIX,
    WEEKLY_TABLES,
    Warehouse,
)
from bannercast.storage.files import Folder, overwriting

# Spark's partition directory name for null values.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

_MergeFn = Callable[[list[str], str, str], None]


def compact_warehouse(
    spark: SparkSession, folder: str, ratio: float = 4
) -> dict[str, int]:
    """Compact the partitions of each day or week and return the number merged per table.

    Rows are unchanged and samples are not shuffled: each task merges the files of one bucket. A
    partition larger than ``ratio`` times the combined size of all smaller ones is skipped, so a few
    late rows do not trigger a rewrite of a whole day. An infinite ratio compacts each day or week
    into a single partition.

    Tables are swapped one at a time, and replaced partitions are kept under ``_overwritten``. The
    next load or compaction completes an interrupted swap. Loads and compactions must not run
    concurrently.
    """
    warehouse_dir = Folder(spark, folder)
    warehouse = Warehouse(spark, folder)
    if not warehouse_dir.has(BUCKET_MARKER_PATH):
        raise ValueError(f"{folder} is not a warehouse")
    recover_pending_swaps(warehouse)
    merge_fns = {
        f"{name}.parquet": partial(_merge_weekly_partitions, warehouse, name)
        for name in WEEKLY_TABLES
    }
    merge_fns["samples"] = partial(_merge_samples, warehouse)
    return {
        name.removesuffix(".parquet"): _compact(spark, f"{folder}/{name}", merge, ratio)
        for name, merge in merge_fns.items()
        if warehouse_dir.has(name)
    }


def select_compaction_candidates(sizes: Mapping[str, int], ratio: float) -> list[str]:
    """Select the partitions to merge within each period.

    ``sizes`` maps ``delivery=<id>/<period>`` paths to their size in bytes. Pending samples are
    merged only with other pending samples.
    """
    partitions_by_period = defaultdict(list)
    candidates = []
    for name in sorted(sizes, key=lambda name: (sizes[name], name)):
        delivery, period = name.split("/")
        partitions_by_period[
            period, delivery.startswith(f"delivery={PENDING_PREFIX}")
        ].append(name)
    for partitions in partitions_by_period.values():
        smaller_total_bytes = sum(sizes[name] for name in partitions[:-1])
        while (
            len(partitions) > 1 and sizes[partitions[-1]] > ratio * smaller_total_bytes
        ):
            partitions.pop()
            smaller_total_bytes -= sizes[partitions[-1]]
        if len(partitions) > 1:
            candidates += partitions
    return sorted(candidates)


def _compact(spark: SparkSession, path: str, merge: _MergeFn, ratio: float) -> int:
    if folders := select_compaction_candidates(
        _get_partition_sizes(spark, path), ratio
    ):
        with overwriting(spark, path, 2, set(folders)) as staging:
            merge(folders, staging, f"merged-{uuid4().hex}")
    return len(folders)


def _get_partition_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return each partition's size in bytes from the file listing, without opening any files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    partition_path = F.regexp_extract("path", "([^/]+/[^/]+)/[^/]+$", 1)
    return dict(files.groupBy(partition_path).agg(F.sum("length")).collect())


def _partition_filter(folders: list[str], period_col: str) -> Column:
    """Build a predicate on partition columns only, so Spark prunes all other partitions."""
    value = F.coalesce(F.col(period_col).cast("string"), F.lit(_NULL_FOLDER))
    return F.concat(
        F.lit("delivery="), "delivery", F.lit(f"/{period_col}="), value
    ).isin(folders)


def _merge_weekly_partitions(
    warehouse: Warehouse, table: str, folders: list[str], staging: str, name: str
) -> None:
    df = warehouse.stored_weeks(table).filter(_partition_filter(folders, "week"))
    write_weekly_partitions(df.drop("delivery"), table, f"{staging}/delivery={name}")


def _merge_samples(
    warehouse: Warehouse, folders: list[str], staging: str, name: str
) -> None:
    samples = warehouse.stored_samples().filter(_partition_filter(folders, "start_day"))
    delivery_id = F.when(
        F.col("delivery").startswith(PENDING_PREFIX), PENDING_PREFIX + name
    ).otherwise(name)
    with with_settings(warehouse.spark, BUCKETED_SCAN_CONF):
        write_buckets(
            samples.withColumn("delivery", delivery_id), staging, warehouse.buckets
        )
