"""Check that control file writes and directory overwrites never lose existing data."""

from itertools import count

import pytest

from bannercast.storage.files import Folder, finish_overwrite, overwriting


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.create("note", "기타")
    with pytest.raises(FileExistsError):
        folder.create("note", "other")
    assert (folder.names(), folder.read("note")) == (["note"], "기타")


def test_overwrite_commits_only_successful_writes_and_keeps_backup(spark, tmp_path):
    def write_partitions(staging_dir, num_days, text):
        df = spark.range(num_days).selectExpr(
            f"'{text}' AS text", "'a' AS kind", "id AS day"
        )
        df.write.partitionBy("kind", "day").parquet(staging_dir)

    for num_days, text in [(2, "first"), (1, "second")]:
        with overwriting(spark, str(tmp_path), depth=2) as staging_dir:
            write_partitions(staging_dir, num_days, text)
    with pytest.raises(KeyError), overwriting(
        spark, str(tmp_path), depth=2
    ) as staging_dir:
        write_partitions(staging_dir, 2, "failed")
        raise KeyError

    rows = spark.read.parquet(str(tmp_path)).collect()
    assert sorted(rows) == [("first", "a", 1), ("second", "a", 0)]
    (backup_dir,) = tmp_path.glob("_overwritten/*/old/kind=a/*")
    assert spark.read.parquet(str(backup_dir)).collect() == [("first",)]


@pytest.mark.parametrize("renames", range(1, 6))
def test_overwrite_recovers_from_failure_between_renames(
    spark, tmp_path, monkeypatch, renames
):
    for name in ("replaced", "retired", "untouched"):
        (tmp_path / name).write_text("old")
    original_move, move_counter = Folder.move, count()

    def move_or_fail(folder, *names):
        if next(move_counter) == renames:
            raise OSError("made up for the test")
        original_move(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        with overwriting(spark, str(tmp_path), retired=["retired"]) as staging_dir:
            for name in ("added", "replaced"):
                Folder(spark, staging_dir).create(name, "new")
            patch.setattr(Folder, "move", move_or_fail)
    finish_overwrite(spark, str(tmp_path))
    folder = Folder(spark, str(tmp_path))
    contents = {name: folder.read(name) for name in folder.names()}
    assert contents == {"added": "new", "replaced": "new", "untouched": "old"}
