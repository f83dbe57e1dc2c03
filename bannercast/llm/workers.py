"""Helpers for running NumPy code on size-limited batches in Spark's Python workers."""

import gc
import pickle
from collections.abc import Callable, Iterator
from contextlib import closing
from io import BytesIO
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import bannercast
from bannercast.llm.arrays import run_start_mask, lengths_to_offsets
from bannercast.storage.files import get_fs_and_path
from bannercast.storage.scratch import new_shared_path

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
# Bytes of text processed at a time, small enough for the derived arrays to fit in the CPU cache.
_CHUNK_BYTES = 256 << 10

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_task_values: dict["PerTask", Any] = {}


class PerTask:
    """A broadcast value that is deserialized once per task and released when the task ends.

    Spark reuses workers, so a regular broadcast value and its caches would stay in memory on every
    idle worker.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(pickle.dumps(value))

    @property
    def value(self) -> Any:
        if self not in _task_values:
            _task_values[self] = pickle.loads(self._pickled.value)
        return _task_values[self]


def _with_task_cleanup(results: Iterator) -> Iterator:
    """Yield a task's results, then release its memory to the operating system."""
    try:
        yield from results
    finally:
        if _task_values:
            _task_values.clear()
            gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if it is not already set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        archive_path = f"{new_shared_path(spark, 'bannercast')}.zip"
        fs, path = get_fs_and_path(spark, archive_path)
        with closing(fs.create(path, False)) as stream:
            stream.write(_zip_package())
        spark.sparkContext.addPyFile(fs.makeQualified(path).toUri().toString())
        _prepared_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(bannercast.__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def sanitize_text(column: str | Column) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid4().int}"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunks(array: pa.Array, chunk_size: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split on row boundaries into slices of about ``chunk_size`` text bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(array).to_numpy())[:-1]
    bounds = [*np.flatnonzero(run_start_mask(starts // chunk_size)), len(array)]
    return (array[start:end] for start, end in zip(bounds, bounds[1:]))


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    array: pa.Array,
    chunk_size: int = _CHUNK_BYTES,
) -> pa.Array:
    return pa.concat_arrays([func(chunk) for chunk in chunks(array, chunk_size)])


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def with_computed_fields(
    df: DataFrame,
    func: Callable[[pa.Array], pa.StructArray],
    column: Column,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of ``column`` and add the resulting struct fields as columns.

    Only ``column`` is sent to the Python workers.
    """
    prepare_workers(df.sparkSession)

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_task_cleanup(map(func, batches))

    # Mark the UDF nondeterministic, or Catalyst inlines it into every filter and UDF using a field.
    udf = F.arrow_udf(compute_fields, schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {field: F.col(temp_col)[field] for field in udf.returnType.names}
    return df.withColumn(temp_col, udf(column)).withColumns(output_cols).drop(temp_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_task_cleanup(func(batches)), schema)
