"""Intermediate data stored in the cluster's shared directory so that it survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bannercast.storage.files import get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-process session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bannercast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, deleted when the current scope exits."""
    return f"{_current_folder(spark)}/scratch-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    This truncates the lineage and lets multiple consumers reuse the work and see the same values.
    The optimizer plans downstream joins using the table's actual size, whereas a checkpoint would
    keep its plan's size estimate, which compounds in a loop.
    """
    return _store(_current_folder(rows.sparkSession), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store data materialized within the block in a new directory that is deleted on exit.

    Yields a function that materializes a result outside that directory so it survives cleanup.
    """
    persist_result = partial(_store, _current_folder(spark))
    folder = new_shared_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield persist_result
    finally:
        _scope_folder.reset(token)
        fs, path = get_fs_and_path(spark, folder)
        fs.delete(path, True)


def leaves_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to run in its own scratch scope and persist only its result."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession) as persist_result:
            return persist_result(compute(rows, *args, **kwargs))

    return wrapper


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or shared_folder(spark)


def _store(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/scratch-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
