"""Build advertising profiles, reports and live tables from broadcast logs."""

import inspect
import json
import logging
import math
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bannercast.catalog import STREAMING_JOBS, QUERIES
from bannercast.jobs.compaction import compact_warehouse
from bannercast.jobs.database_refresh import database_run
from bannercast.jobs.drift import publish_if_stable
from bannercast.jobs.mirror import sync_mirror
from bannercast.jobs.refresh import Journal, refresh, resume_refresh
from bannercast.jobs.replay import replay_folder, replay_lines, write_snapshots
from bannercast.jobs.rollup import HourlyRollup
from bannercast.jobs.stores import DatabaseStore, FolderStore
from bannercast.jobs.warehouse import load_delivery
from bannercast.plans.run import ProfileRun
from bannercast.rules import DEFAULT_RULES, Rules
from bannercast.session import session_builder
from bannercast.sources.database import Database
from bannercast.sources.platforms import PLATFORMS
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import scratch_scope
from bannercast.streaming.profiles import LiveProfiles

log = logging.getLogger(__name__)

_TIME_ARG = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DAY_ARG = {"type": date.fromisoformat, "metavar": "DAY"}
_DIR_ARG = {"required": True, "metavar": "DIR"}

# The option behind each parameter that a query may have.
QUERY_OPTIONS = {
    "as_of": (
        "--as-of",
        {**_TIME_ARG, "help": "wall-clock time to report on (default: now)"},
    ),
    "output_dir": (
        "--output",
        {**_DIR_ARG, "help": "folder for the tables that the job keeps"},
    ),
    "moments": (
        "--moments",
        {**_TIME_ARG, "nargs": "+", "required": True, "help": "past runs"},
    ),
    "learn_before": (
        "--learn-before",
        {**_TIME_ARG, "required": True, "help": "end of training"},
    ),
    "on": (
        "--on",
        {**_DAY_ARG, "required": True, "help": "day at whose start to score"},
    ),
    "reload": (
        "--reload",
        {**_DAY_ARG, "help": "load only this day into an existing archive"},
    ),
    "days": (
        "--days",
        {"type": int, "default": SUPPRESS, "help": "length of the daily series"},
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bannercast").setLevel(logging.INFO)
    with session_builder().getOrCreate() as spark:
        return execute(spark, options)


def execute(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command, and give the process's exit status."""
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def parse_args(arguments: Sequence[str] | None) -> Namespace:
    """The options of a command, with one ``as_of`` for all that it does."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "refresh":
        if options.resume and (options.as_of is None or options.mode == "replay"):
            parser.error("--resume needs --as-of and production mode")
        if options.max_drift is not None and (
            options.resume or options.mode == "replay"
        ):
            parser.error("--max-drift goes with neither --resume nor replay mode")
        if options.snapshots and options.mode != "replay":
            parser.error("--snapshots needs --mode replay")
    # A live table remembers its own moment.
    if options.command != "follow":
        options.as_of = options.as_of or datetime.now().replace(microsecond=0)
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bannercast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        name: str, run: Callable, about: str, settings: Sequence[str]
    ) -> ArgumentParser:
        summary = about.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=about)
        command.add_argument(
            "--input", **_DIR_ARG, help="folder with <table>.parquet inputs"
        )
        for setting in settings:
            flag, details = QUERY_OPTIONS[setting]
            command.add_argument(flag, dest=setting, **details)
        command.set_defaults(run=run, as_of=None)
        return command

    command = add("refresh", _refresh, _refresh.__doc__, ["as_of", "output_dir"])
    command.add_argument(
        "--mode", choices=["production", "replay"], default="production"
    )
    names = [platform.name for platform in PLATFORMS]
    command.add_argument("--platforms", choices=names, nargs="+", default=names)
    command.add_argument(
        "--rules", type=_rules, default=DEFAULT_RULES, help="overrides, as JSON"
    )
    command.add_argument(
        "--database", action="store_true", help="use the BANNERCAST_DB_* database"
    )
    command.add_argument(
        "--resume", action="store_true", help="skip platforms done for --as-of"
    )
    command.add_argument(
        "--snapshots", metavar="DIR", help="replay these, not snapshot_line"
    )
    command.add_argument(
        "--max-drift", type=float, help="hold back a platform that moved further"
    )

    command = add("snapshot", _snapshot, _snapshot.__doc__, ["as_of", "output_dir"])
    command.add_argument(
        "--database", action="store_true", help="use the BANNERCAST_DB_* database"
    )

    command = add(
        "merge_delivery", _merge_delivery, _merge_delivery.__doc__, ["output_dir"]
    )
    command.add_argument(
        "--id", required=True, help="an id that is merged already is skipped"
    )

    command = add(
        "load_warehouse", _load_warehouse, _load_warehouse.__doc__, ["output_dir"]
    )
    command.add_argument(
        "--id", required=True, help="an id that is loaded already is skipped"
    )
    command.add_argument(
        "--buckets", type=int, help="tasks that join samples; fixed at first load"
    )

    command = add(
        "compact_warehouse", _compact_warehouse, _compact_warehouse.__doc__, []
    )
    command.add_argument(
        "--full", action="store_true", help="rewrite even large folders"
    )

    command = commands.add_parser(
        "mirror", help=_mirror.__doc__, description=_mirror.__doc__
    )
    command.add_argument("--output", **_DIR_ARG, help="folder for the copies")
    command.add_argument(
        "--full", action="store_true", help="fetch the unchanged days too"
    )
    command.set_defaults(run=_mirror, as_of=None)

    command = add("follow", _follow, _follow.__doc__, ["as_of", "output_dir"])
    command.add_argument("table", choices=STREAMING_JOBS)
    command.add_argument(
        "--landing", **_DIR_ARG, help="folder in which <table>/*.parquet arrive"
    )
    command.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this pace"
    )

    for query in QUERIES:
        settings = [
            name
            for name in inspect.signature(query).parameters
            if name in QUERY_OPTIONS
        ]
        command = add(
            query.__name__, partial(_query, query, settings), query.__doc__, settings
        )
        command.add_argument(
            "--result", metavar="DIR", help="new folder for the rows, as Parquet"
        )
    return parser


def _rules(text: str) -> Rules:
    return Rules(**json.loads(text))


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the profiles and publish them or, in replay mode, write them as CSV."""
    platforms = [
        platform for platform in PLATFORMS if platform.name in options.platforms
    ]
    files = Sources.parquet(spark, options.input).only(*platforms)
    run = ProfileRun(files, options.as_of, options.rules)
    folder = options.output_dir
    store = FolderStore(spark, folder)
    if options.database:
        database = _get_database(spark)
        run = database_run(database, files, run.as_of, run.rules)
        store = DatabaseStore(database)

    if options.snapshots:
        replay_folder(spark, options.snapshots, run, folder)
    elif options.mode == "replay":
        replay_lines(run, folder)
    elif options.resume:
        resume_refresh(run, store, Journal(spark, folder, run.as_of))
    elif options.max_drift is not None:
        audits = f"{folder}/audits"
        publish_if_stable(
            run.profiles, platforms, store, run.as_of, audits, options.max_drift
        )
    else:
        refresh(run, store)


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Save a run's facts and ad hours as CSV snapshots, which replay mode can read."""
    run = ProfileRun(Sources.parquet(spark, options.input), options.as_of)
    if options.database:
        run = database_run(_get_database(spark), run.sources, run.as_of)
    write_snapshots(run, options.output_dir)


def _get_database(spark: SparkSession) -> Database:
    if (database := Database.from_environment(spark)) is None:
        raise ValueError("set BANNERCAST_DB_URL to the service's database")
    return database


def _merge_delivery(spark: SparkSession, options: Namespace) -> None:
    """Merge the sample tables of the input folder into the hourly rollup, as one delivery."""
    samples = Sources.parquet(spark, options.input).samples()
    if not HourlyRollup(spark, options.output_dir).merge(options.id, samples):
        log.info("the delivery %s is already merged", options.id)


def _load_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Load the input folder into a warehouse as one delivery. A warehouse can be any --input."""
    delivery = Sources.parquet(spark, options.input)
    if not load_delivery(
        spark, delivery, options.id, options.output_dir, options.buckets
    ):
        log.info("the delivery %s is already loaded", options.id)


def _compact_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Merge the small folders that deliveries have left in the warehouse given as --input."""
    settings = {"ratio": math.inf} if options.full else {}
    log.info("merged folders: %s", compact_warehouse(spark, options.input, **settings))


def _mirror(spark: SparkSession, options: Namespace) -> None:
    """Bring a file copy of the BANNERCAST_DB_* database up to date."""
    sync_mirror(_get_database(spark), options.output, full=options.full)


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table current. Without a pace, stop once it has caught up."""
    make_job = STREAMING_JOBS[options.table]
    settings = {"as_of": options.as_of} if make_job is LiveProfiles else {}
    static = Sources.parquet(spark, options.input)
    job = make_job(spark, static, f"{options.output_dir}/{options.table}", **settings)
    trigger = {"processingTime": f"{options.every} seconds"} if options.every else {}
    job.start(options.landing, **trigger).awaitTermination()


def _query(
    query: Callable[..., DataFrame],
    settings: Sequence[str],
    spark: SparkSession,
    options: Namespace,
) -> None:
    rows = query(
        spark,
        options.input,
        **{k: v for k, v in vars(options).items() if k in settings},
    )
    if options.result:
        rows.write.parquet(options.result)
    else:
        rows.show()
