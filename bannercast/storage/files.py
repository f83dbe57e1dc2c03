"""Directory and control-file utilities for any Hadoop-compatible file system."""

import json
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
# Marker file that exists while an overwrite is committed but not yet fully applied.
_OVERWRITE_MARKER = "_overwriting"


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class by its fully qualified name, avoiding a Py4J round trip per package."""
    return getattr(spark._jvm, name)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    hadoop_path = get_java_class(spark, _HADOOP_PATH_CLASS)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._root = get_fs_and_path(spark, path)
        self._to_path = get_java_class(spark, _HADOOP_PATH_CLASS)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding the hidden entries that Spark also skips."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def largest_file(self, name: str) -> int:
        """Return the size in bytes of a file or a directory's largest file; 0 if there is none."""
        statuses = self._system.listStatus(self._entry(name)) if self.has(name) else []
        return max((status.getLen() for status in statuses), default=0)

    def read(self, name: str) -> str:
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str = "") -> None:
        """Create a file atomically; fail if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._system.create(self._entry(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry; fail if the target already exists."""
        target = self._entry(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{target.toString()} was created by another writer")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._entry(name), target):
            raise OSError(f"could not move {name} to {target.toString()}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only delete entries they created."""
        self._system.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._to_path(self._root, name)


@contextmanager
def overwriting(
    spark: SparkSession, path: str, depth: int = 1, retired: Collection[str] = ()
) -> Iterator[str]:
    """Yield a staging path whose entries at ``depth`` replace those under ``path`` on exit.

    Entries listed in ``retired``, by unescaped name, are swapped out even without a replacement.

    Unlike Spark's overwrite mode, this deletes nothing. A failed write leaves the old entries in
    place, and replaced ones are archived under ``_overwritten``, which readers skip. The swap is
    recorded in a write-ahead marker so ``finish_overwrite`` can complete it after an interruption.
    """
    finish_overwrite(spark, path)
    change_dir = f"_overwritten/{uuid4().hex}"
    staging = f"{path}/{change_dir}/new"
    yield staging
    new = _list_entries_at_depth(spark, staging, depth)
    existing = _list_entries_at_depth(spark, path, depth)
    old = [name for name in existing if name in new or unquote(name) in retired]
    Folder(spark, path).create(
        _OVERWRITE_MARKER, json.dumps({"change": change_dir, "old": old, "new": new})
    )
    finish_overwrite(spark, path)


def has_unfinished_overwrite(spark: SparkSession, path: str) -> bool:
    """Return whether an overwrite is incomplete, so readers could see missing or duplicate rows."""
    return Folder(spark, path).has(_OVERWRITE_MARKER)


def finish_overwrite(spark: SparkSession, path: str) -> None:
    """Apply a recorded overwrite's remaining renames. Only the directory's writer may call this."""
    folder = Folder(spark, path)
    if not folder.has(_OVERWRITE_MARKER):
        return
    swap = json.loads(folder.read(_OVERWRITE_MARKER))
    for name in sorted({*swap["old"], *swap["new"]}):
        archived, staged = (
            f"{swap['change']}/{subdir}/{name}" for subdir in ("old", "new")
        )
        if name in swap["old"] and not folder.has(archived):
            folder.move(name, archived)
        if folder.has(staged):
            folder.move(staged, name)
    folder.move(_OVERWRITE_MARKER, f"{swap['change']}/finished")


def _list_entries_at_depth(spark: SparkSession, path: str, depth: int) -> list[str]:
    names = Folder(spark, path).names()
    if depth == 1:
        return names
    return [
        f"{name}/{entry}"
        for name in names
        for entry in _list_entries_at_depth(spark, f"{path}/{name}", depth - 1)
    ]
