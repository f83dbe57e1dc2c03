"""End-to-end CLI tests covering argument parsing, output tables and exit codes."""

import inspect
import subprocess
import sys
from pathlib import Path

import pytest

from bannercast import cli
from bannercast.catalog import QUERIES
from bannercast.jobs.rollup import HourlyRollup
from bannercast.sources.platforms import PLATFORMS
from bannercast.sources.tables import Sources
from bannercast.streaming.engagement import DailyClicks
from tests.creators import Creator, write_creators
from tests.support import at, list_data_files, write_rows

AS_OF = "--as-of=2024-02-01T12:00"


@pytest.fixture
def input_dir(tmp_path):
    return write_creators(tmp_path / "in", **{"007": Creator(platforms=PLATFORMS)})


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, input_dir, shared):
    """Provide a CLI runner that uses the test session and asserts no temporary files remain."""

    def run_command(*args):
        exit_code = cli.execute(spark, cli.parse_args([*args, "--input", input_dir]))
        assert not list_data_files(shared)
        return exit_code

    return run_command


def test_query_writes_result_without_overwriting_existing_output(spark, run, out):
    assert run("ad_tick_counts", AS_OF, "--result", out) == 0
    assert run("platform_accounts", "--result", out) == 1
    assert spark.read.parquet(out).collect() == [("007", 120)]


def test_merge_delivery_is_idempotent(spark, run, out):
    for _ in range(2):
        assert run("merge_delivery", "--output", out, "--id", "monday") == 0
    assert [row.samples for row in HourlyRollup(spark, out).table.read().collect()] == [
        18,
        18,
    ]


def test_follow_processes_landing_files(spark, run, input_dir, tmp_path, out):
    clicks = [("007", at("2024-01-10"))] * 3
    write_rows(
        tmp_path / "landing/click_tracking/first.parquet", "click_tracking", clicks
    )
    assert (
        run(
            "follow",
            "daily_clicks",
            "--landing",
            f"{tmp_path}/landing",
            "--output",
            out,
        )
        == 0
    )
    job = DailyClicks(spark, Sources.parquet(spark, input_dir), f"{out}/daily_clicks")
    assert [row.clicks for row in job.read().collect()] == [3]


def test_follow_leaves_as_of_unset_by_default():
    path_args = ["--input=in", "--landing=landing", "--output=out"]
    assert cli.parse_args(["follow", "creator_profiles", *path_args]).as_of is None


@pytest.mark.parametrize(
    "option", ["--resume", "--snapshots=saved", '--rules={"unknown": 1}']
)
def test_rejects_invalid_options(option):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_args(["refresh", "--input=in", "--output=out", option])


def test_every_query_parameter_has_cli_option():
    parameters = {
        name for query in QUERIES for name in inspect.signature(query).parameters
    }
    assert parameters == {"spark", "data_dir", *cli.QUERY_OPTIONS}


def test_process_exits_nonzero_on_read_error(tmp_path):
    args = ["refresh", "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    process = subprocess.run(
        [sys.executable, "-m", "bannercast", *args],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "PATH_NOT_FOUND" in process.stderr
