"""Archive of raw samples from all platforms, partitioned by platform and date."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, moment
from bannercast.plans.facts import join_to_broadcasts
from bannercast.sources.tables import Sources
from bannercast.storage.files import overwriting
from bannercast.storage.scratch import new_shared_path
from bannercast.storage.table import VersionedTable

ARCHIVE_PARTITION_COLUMNS = ("platform", "sample_date")
_SAMPLE_SCHEMA = (
    "stream_id string, viewer int, game_id string, sampled_at timestamp_ntz"
)
ARCHIVE_SCHEMA = (
    f"{_SAMPLE_SCHEMA}, streamer_id string, platform string, sample_date date"
)


class SampleArchive:
    """Plain partitioned Parquet under ``samples``.

    Samples with a null timestamp are quarantined in ``untimed``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.path = f"{base_dir}/samples"
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/untimed", f"platform string, {_SAMPLE_SCHEMA}"
        )

    def load(self, sources: Sources) -> None:
        """Overwrite the partitions that have source samples, leaving the others unchanged."""
        samples = sources.samples()
        self._write(samples.filter("sampled_at IS NOT NULL"), sources)
        self.quarantine.replace(samples.filter("sampled_at IS NULL"))

    def is_loaded(self) -> bool:
        """Check whether a full load has ever completed; the quarantine table is written last."""
        return self.quarantine.current().number > 0

    def reload_day(self, sources: Sources, day: date) -> None:
        """Overwrite one day's partitions, removing those that no longer have source samples.

        Only that day's samples are read, and other days are unchanged.
        """
        midnight = datetime.combine(day, time())
        sampled_at = F.col("sampled_at")
        in_day = (sampled_at >= moment(midnight)) & (
            sampled_at < moment(midnight + DAY)
        )
        partitions = {
            f"platform={platform.name}/sample_date={day}"
            for platform in sources.platforms
        }
        self._write(sources.samples().filter(in_day), sources, partitions)

    def read(self) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)

    def daily_summary(self) -> DataFrame:
        """Count samples, broadcasts and channels and sum viewers per platform and day."""
        return (
            self.read()
            .groupBy(*ARCHIVE_PARTITION_COLUMNS, "stream_id", "streamer_id")
            .agg(F.count("*").alias("samples"), F.sum("viewer").alias("viewer_sum"))
            .groupBy(*ARCHIVE_PARTITION_COLUMNS)
            .agg(
                F.sum("samples").alias("samples"),
                F.count("stream_id").alias("broadcasts"),
                F.count_distinct("streamer_id").alias("channels"),
                F.zeroifnull(F.sum("viewer_sum")).alias("viewer_sum"),
            )
        )

    def _write(
        self,
        samples: DataFrame,
        sources: Sources,
        stale_partitions: Collection[str] = (),
    ) -> None:
        archive_df = (
            join_to_broadcasts(samples, sources.broadcasts().drop("started_at"), "left")
            .withColumn("sample_date", F.to_date("sampled_at"))
            .hint("rebalance", *ARCHIVE_PARTITION_COLUMNS)
        )
        with overwriting(
            self.spark, self.path, len(ARCHIVE_PARTITION_COLUMNS), stale_partitions
        ) as staging:
            archive_df.write.partitionBy(*ARCHIVE_PARTITION_COLUMNS).parquet(staging)


def sample_archive_load(
    spark: SparkSession,
    data_dir: str,
    reload: date | None = date(2024, 1, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Archive the samples or reload a single day, and return a daily summary of the archive.

    With ``reload``, the other days are written only if the archive was never fully loaded.
    """
    sources = Sources.parquet(spark, data_dir)
    archive = SampleArchive(spark, output_dir or new_shared_path(spark, "archive"))
    if not (reload and archive.is_loaded()):
        archive.load(sources)
    if reload:
        archive.reload_day(sources, reload)
    return archive.daily_summary()
