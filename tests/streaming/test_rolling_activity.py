"""Rolling profiles store ticks and clicks by timestamp but aggregate them by day."""

from bannercast.sources.tables import Sources
from bannercast.streaming.job import COARSE_LAYOUT
from bannercast.streaming.rolling import RollingProfiles
from tests.support import assert_same_rows, at, write_tables


def test_activity_changes_are_aggregated_by_creator_and_day(spark, tmp_path):
    events = [("one", at("2024-01-10", 600 * step)) for step in range(200)]
    expired_event = ("one", at("2023-12-01"))
    data_dir = write_tables(
        tmp_path / "in",
        campaign_log=[(*event, "CPM") for event in [expired_event, *events]],
        click_tracking=events[:150] * 2,
    )
    sources = Sources.parquet(spark, data_dir)
    job = RollingProfiles(spark, sources, f"{tmp_path}/job", layout=COARSE_LAYOUT)
    batch_df, job.batch_id = job.reduce(job.events(sources)), 0
    job.begin(batch_df)
    changes_df = job.activity_changes(batch_df).select("day", "ticks", "clicks")
    expected = [(at("2024-01-10").date(), 144, 288), (at("2024-01-11").date(), 56, 12)]
    assert_same_rows(changes_df, expected)
