"""Direct file I/O from Spark tasks on a filesystem shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from bannercast.storage.files import get_fs_and_path

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def folder_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark would, returning a qualified URI tasks can use without a session."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    scheme, _, rest = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a hidden temporary file that is renamed to ``name`` on success.

    Use a unique name for each task attempt and return it in the task's output rows. Spark keeps the
    output of only one attempt, so files from failed or speculative attempts are never read.
    """
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/_{name}", compression=None) as stream:
        yield stream
    fs.move(f"{path}/_{name}", f"{path}/{name}")


def open_random_access_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


@lru_cache(16)
def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder)
