"""Split raw rows into those retained for future refreshes and expired rows to archive."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import moment
from bannercast.operators.combine import combine, union_all
from bannercast.operators.skew import splittable_join
from bannercast.plans.engagement import get_latest_requests
from bannercast.rules import CHANNEL_KEY, DEFAULT_AS_OF, DEFAULT_RULES
from bannercast.sources.schemas import SCHEMAS, row_day, time_column
from bannercast.sources.tables import Sources
from bannercast.storage.files import Folder, overwriting, qualify_path
from bannercast.storage.scratch import materialize, new_shared_path, scratch_scope


def mark_expired(sources: Sources, cutoff: Column) -> dict[str, DataFrame]:
    """Return the log and broadcast tables, keyed by name, with an ``expired`` flag added.

    Samples expire by their broadcast's start time when it is known. The latest response for each
    channel never expires, and neither does a row without a timestamp.
    """

    def is_old(table: str) -> Column:
        return F.col(time_column(table)) <= cutoff

    def with_expired_flag(df: DataFrame, *conditions: Column) -> DataFrame:
        return df.withColumn("expired", F.coalesce(*conditions, F.lit(False)))

    log_tables = ["campaign_log", "click_tracking"]
    log_tables += [platform.broadcasts.table for platform in sources.platforms]
    tables = {
        table: with_expired_flag(sources.table(table), is_old(table))
        for table in log_tables
    }
    for platform in sources.platforms:
        broadcasts = platform.broadcasts
        samples = platform.samples
        join_key = samples.columns["stream_id"]
        broadcast_expiry = sources.table(broadcasts.table).select(
            F.col(broadcasts.columns["stream_id"]).alias(join_key),
            is_old(broadcasts.table).alias("old"),
        )
        joined_samples = splittable_join(
            sources.table(samples.table), broadcast_expiry, [join_key], "left"
        )
        tables[samples.table] = with_expired_flag(
            joined_samples, F.col("old"), is_old(samples.table)
        )

    responses = sources.table("follower_response")
    latest_requests = get_latest_requests(responses).withColumnRenamed(
        "fetched_at", "latest_at"
    )
    is_superseded = is_old("follower_response") & (
        F.col("fetched_at") < F.col("latest_at")
    )
    joined_responses = splittable_join(responses, latest_requests, CHANNEL_KEY, "left")
    return tables | {
        "follower_response": with_expired_flag(joined_responses, is_superseded)
    }


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: Column,
    retained_dir: str,
    archive_dir: str,
) -> DataFrame:
    """Write each table's retained and expired rows, and return row counts by table and day.

    The retained tables are fully overwritten. The archive is append-only and reconciled by row
    content: only copies of a row that are not yet archived are added. Archiving is therefore
    idempotent and independent of the source file layout.
    """
    if qualify_path(spark, data_dir) in (
        qualify_path(spark, path) for path in (retained_dir, archive_dir)
    ):
        raise ValueError("a sweep cannot write to the folder that it reads")

    def count_by_day(table: str, df: DataFrame, count_column: str) -> DataFrame:
        grouped = df.groupBy(
            F.lit(table).alias("table_name"), row_day(table).alias("row_day")
        )
        return grouped.agg(F.count("*").alias(count_column))

    counts, partition = [], f"sweep={uuid4()}"
    # Commit the archive first so that a failure between the two swaps loses no rows.
    with (
        overwriting(spark, retained_dir) as retained_staging,
        overwriting(spark, archive_dir, depth=2) as archive_staging,
        scratch_scope(spark) as persist_result,
    ):
        for table, flagged in mark_expired(
            Sources.parquet(spark, data_dir), cutoff
        ).items():
            table_dir, df = f"{table}.parquet", flagged.select(
                *SCHEMAS[table].names, "expired"
            )
            df = materialize(df)
            df.filter("NOT expired").drop("expired").write.parquet(
                f"{retained_staging}/{table_dir}"
            )
            expired = df.filter("expired").drop("expired")
            unarchived = _exclude_archived(expired, table, f"{archive_dir}/{table_dir}")
            unarchived.write.parquet(f"{archive_staging}/{table_dir}/{partition}")
            retained = spark.read.schema(SCHEMAS[table]).parquet(
                f"{retained_staging}/{table_dir}"
            )
            counts += [
                count_by_day(table, retained, "kept_rows"),
                count_by_day(table, expired, "expired_rows"),
            ]
        measures = dict.fromkeys(["kept_rows", "expired_rows"], F.sum)
        return persist_result(
            combine(union_all(counts), ["table_name", "row_day"], measures).fillna(0)
        )


def _exclude_archived(expired: DataFrame, table: str, archive_path: str) -> DataFrame:
    """Remove rows that are already archived. A timestamp filter lets the scan skip older files."""
    spark = expired.sparkSession
    timestamp = F.col(time_column(table))
    if not Folder(spark, archive_path).names():
        return expired
    (oldest,) = expired.agg(F.min(timestamp)).first()
    may_match = (
        timestamp.isNull() | (timestamp >= moment(oldest))
        if oldest
        else timestamp.isNull()
    )
    archived = spark.read.schema(SCHEMAS[table]).parquet(archive_path).filter(may_match)
    return expired.exceptAll(archived.select(*expired.columns))


def source_retention_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the logs into retained tables under ``kept`` and an archive under ``expired``.

    The retained tables produce the same profiles as the full logs for any refresh at or after
    ``as_of``. The source tables are not modified.
    """
    base_dir = output_dir or new_shared_path(spark, "retention")
    cutoff = DEFAULT_RULES.cutoff(as_of)
    return apply_retention(
        spark, data_dir, cutoff, f"{base_dir}/kept", f"{base_dir}/expired"
    )
