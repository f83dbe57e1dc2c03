"""Replay stored logs through a streaming job to backfill its table or test a change."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bannercast.sources.deliveries import split_into_batches
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import new_shared_path
from bannercast.streaming.job import COARSE_LAYOUT, StreamingJob


def replay_logs(
    job_factory: Callable[..., StreamingJob],
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay the feeds in arrival order and return the job's final table.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    sources = Sources.parquet(spark, data_dir)
    job = job_factory(
        spark, sources, new_shared_path(spark, "live"), layout=COARSE_LAYOUT
    )
    landing_dir = f"{job.folder}/landing"
    batches = {
        table: split_into_batches(sources.table(table), num_batches)
        for table in job.feeds
    }
    for batch_index in range(num_batches):
        for table in job.feeds:
            batches[table][batch_index].write.parquet(
                f"{landing_dir}/{table}", mode="append"
            )
        job.start(landing_dir).awaitTermination()
    return job.read()
