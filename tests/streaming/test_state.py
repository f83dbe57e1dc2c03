"""The keyed state store receives only keys and merged rows, and deletes rows a merge drops."""

import pytest

from bannercast.functions.clock import moment
from bannercast.rules import BROADCAST_KEY
from bannercast.storage.table import empty_dataframe
from bannercast.streaming.state import KeyedStateStore
from bannercast.streaming.summaries import BROADCAST_SCHEMA, merge_broadcasts
from tests.support import at, physical_plan


def merge(rows):
    return merge_broadcasts(rows, moment(at("2024-01-01")))


@pytest.fixture
def tallies(spark):
    """Return sample counts for five broadcasts with 100 categories each."""
    rows = spark.range(500, numPartitions=2).selectExpr(
        "if(id % 5 = 0, 'afreeca', 'twitch') AS platform",
        "string(id % 5) AS stream_id",
        "string(id) AS game_id",
        "1L AS samples",
    )
    return empty_dataframe(spark, BROADCAST_SCHEMA).unionByName(
        rows, allowMissingColumns=True
    )


@pytest.fixture
def state(spark, tmp_path):
    store = KeyedStateStore(
        spark, str(tmp_path), BROADCAST_SCHEMA, BROADCAST_KEY, partitions=1
    )
    yield store
    store.stop()


def test_merge_uses_single_shuffle(tallies):
    assert physical_plan(merge(tallies)).count("Exchange") == 1


def test_request_has_one_row_per_key_and_deleted_rows_do_not_reappear(
    spark, tmp_path, state, tallies
):
    _, after_df = state.update(0, tallies, merge)
    assert after_df.count() == 500
    assert spark.read.parquet(f"{tmp_path}/requests/0").count() == 5

    first_key_df = tallies.filter("stream_id = '0'")
    state.update(
        1, first_key_df.select(*BROADCAST_KEY), lambda rows: rows.filter("samples < 0")
    )
    assert state.read().count() == 400
    before_df, after_df = state.update(2, first_key_df.filter("game_id = '5'"), merge)
    assert (before_df.count(), after_df.count(), state.read().count()) == (0, 1, 401)
