"""Check that scratch data goes to shared storage and each scope cleans up only its own data."""

import pytest

from bannercast.storage import scratch
from tests.support import list_data_files


class FakeClusterSession:
    """Minimal stub of a SparkSession running on a cluster."""

    master = "yarn"

    def __init__(self, conf: dict[str, str]):
        self.conf = conf
        self.sparkContext = self
        self.getCheckpointDir = lambda: None


def test_cluster_uses_configured_checkpoint_dir():
    session = FakeClusterSession({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_shared_path(session, "models").startswith(
        "hdfs:///shared/models-"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(FakeClusterSession({}))


def test_scope_cleans_up_only_its_own_tables_on_error(spark, shared):
    unscoped_df = scratch.materialize(spark.range(3))
    files_before = list_data_files(shared)
    with pytest.raises(KeyError), scratch.scratch_scope(spark):
        assert scratch.materialize(spark.range(5)).count() == 5
        assert len(list_data_files(shared)) > len(files_before)
        raise KeyError
    assert list_data_files(shared) == files_before
    assert unscoped_df.count() == 3
