"""Test that the Bloom filter has no false negatives and prunes unmatched rows before the shuffle."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bannercast.operators.bloom import might_be_in
from bannercast.plans import sql
from bannercast.plans.run import open_run
from tests.creators import Creator, write_creators
from tests.support import assert_matches_sql, physical_plan


@pytest.mark.parametrize(
    "keys, max_words, most_others",
    [(0, 1 << 20, 0), (1, 1 << 20, 0.01), (8000, 1 << 20, 0.02), (8000, 512, 0.4)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, keys, max_words, most_others
):
    df = spark.range(100_000).selectExpr(
        "id", "nullif(id % 3, 0) AS part", "string(id) AS name"
    )
    is_key = F.col("id") < keys
    filtered_df = df.filter(might_be_in(df.filter(is_key), ["part", "name"], max_words))
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_key), F.count_if(~is_key)
    ).first()
    assert true_positives == keys and false_positives <= most_others * (100_000 - keys)


def test_prunes_non_advertising_channels_before_aggregation(
    spark, tmp_path, as_if_large
):
    creators = {f"c{n}": Creator(ticks=0 if n % 10 else 120) for n in range(500)}
    data_dir = write_creators(tmp_path, **creators)
    run = open_run(spark, data_dir)
    # Each broadcast aggregates to one row; the filter runs before the aggregation's only shuffle.
    assert 50 <= run.sample_tallies.count() <= 60
    assert "xxhash64" in physical_plan(run.sample_tallies).partition("Exchange")[2]
    assert_matches_sql(run.profiles, sql.CREATOR_PROFILES, data_dir)


def test_building_filter_avoids_per_word_attribute_errors(spark, monkeypatch):
    original_getattr = Row.__getattr__
    accessed_attrs = []

    def getattr_spy(row, name):
        accessed_attrs.append(name)
        return original_getattr(row, name)

    monkeypatch.setattr(Row, "__getattr__", getattr_spy)
    keys_df = spark.range(2000)
    assert keys_df.filter(might_be_in(keys_df, ["id"])).count() == 2000
    assert accessed_attrs == []
