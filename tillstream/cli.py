"""The command line. Each command is a function of the session and the parsed arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillstream.defaults import METRIC_RETENTION, RAW_RETENTION
from tillstream.jobs import JOBS
from tillstream.marts import MARTS
from tillstream.plans.budgets.revenue_plans import RevenuePlanStore
from tillstream.plans.housekeeping.loading import Loader
from tillstream.plans.housekeeping.replay import replay_quarantine
from tillstream.plans.monitoring.dashboard import build_panels_from_table
from tillstream.plans.reports.workbench import Workbench
from tillstream.schemas import METRIC_SAMPLES, RAW_EVENTS, SITE_ACTIONS
from tillstream.session import build_session
from tillstream.sources.catalog import read_catalog_document
from tillstream.sources.dataset import stream_files
from tillstream.sources.topic import resolve_topic
from tillstream.sources.uploads import (
    validate_uploads,
    read_upload_folder,
    get_rejections,
)
from tillstream.storage.retention import event_retention_cutoff
from tillstream.streaming import live_alerts, live_carts, live_events, live_visits
from tillstream.streaming.publish import start_publishing
from tillstream.streaming.runner import CONTINUOUS, UNTIL_DRAINED, Pace, finish
from tillstream.streaming.service import run_warehouse
from tillstream.warehouse import Warehouse

Arguments = argparse.Namespace

# Each live table's tracker, and the columns of the files that feed it; None stands for a topic.
LIVE_TABLES = {
    "unique_events": (live_events.track_unique_events, None),
    "traffic_windows": (live_events.track_traffic, SITE_ACTIONS),
    "visits": (live_visits.track_visits, SITE_ACTIONS),
    "open_carts": (live_carts.track_carts, RAW_EVENTS),
    "cart_matches": (live_carts.track_cart_matches, SITE_ACTIONS),
    "lag_episodes": (live_alerts.track_lag_alerts, METRIC_SAMPLES),
}

# How a job's setting is read from text, by its declared type. Anything else stays text.
_SETTING_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda days: timedelta(float(days)),
    Sequence[str]: lambda text: text.split(","),
}
_parse_days = _SETTING_PARSERS[timedelta]
_MARTS = {mart.name: mart for mart in MARTS}


def run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run one job on a data folder or a warehouse."""
    job = JOBS[arguments.job]
    return job(
        spark, arguments.data_dir, **parse_job_settings(job, dict(arguments.set))
    )


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Complete the shop's actions from the catalogue and publish them to a topic."""
    actions = stream_files(spark, arguments.actions, SITE_ACTIONS)
    entries = read_catalog_document(spark, arguments.catalog)
    topic = resolve_topic(arguments.topic)
    finish(
        start_publishing(actions, entries, topic, arguments.progress, arguments.pace)
    )


def ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a warehouse up to date from a topic, with metrics, retention and compaction."""
    warehouse = Warehouse(spark, arguments.warehouse)
    topic = resolve_topic(arguments.topic, arguments.batch_size)
    run_warehouse(topic, warehouse, arguments.pace, arguments.echo)


def live(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Keep one live table up to date."""
    track, columns = LIVE_TABLES[arguments.table]
    source = arguments.source
    stream = (
        stream_files(spark, source, columns)
        if columns
        else resolve_topic(source).subscribe(spark)
    )
    return track(stream, arguments.warehouse, arguments.pace).result()


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Insert a folder's new files of JSON lines into the raw table and the marts."""
    outcome = Loader(Warehouse(spark, arguments.warehouse)).load(arguments.folder)
    print(json.dumps(outcome._asdict()))


def replay(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Mend and store what can be saved of a stopped warehouse's quarantine."""
    tried = replay_quarantine(Warehouse(spark, arguments.warehouse))
    return tried.fillna({"reason": "stored"}).groupBy("first_reason", "reason").count()


def erase(spark: SparkSession, arguments: Arguments) -> None:
    """Delete users' events from a stopped warehouse, and list the paths that still hold them."""
    warehouse = Warehouse(spark, arguments.warehouse)
    whole_from = event_retention_cutoff(arguments.as_of, arguments.raw_days)
    warehouse.erase(spark.read.parquet(arguments.users), whole_from)
    _print_sizes(warehouse.purge())


def upload(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply a folder of CSV and TSV revenue plans, and report what was refused."""
    files = read_upload_folder(spark, arguments.folder)
    RevenuePlanStore(spark, arguments.warehouse).apply(files)
    return get_rejections(validate_uploads(files))


def maintain(spark: SparkSession, arguments: Arguments) -> None:
    """Expire and compact a stopped warehouse, and list the paths that it no longer uses."""
    warehouse = Warehouse(spark, arguments.warehouse)
    periods = arguments.raw_days, arguments.metric_days
    _print_sizes(warehouse.maintain(arguments.as_of, *periods, grace=timedelta(0)))


def rebuild(spark: SparkSession, arguments: Arguments) -> None:
    """Recount a range of days of one mart of a stopped warehouse."""
    outcome = Warehouse(spark, arguments.warehouse).rebuild(
        _MARTS[arguments.mart], arguments.first_day, arguments.last_day, arguments.as_of
    )
    print(json.dumps(outcome._asdict(), default=str))


def sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Query a warehouse's tables; SHOW VIEWS names them."""
    workbench = Workbench.on_warehouse(
        Warehouse(spark, arguments.warehouse), arguments.days
    )
    return workbench.sql(arguments.statement, **arguments.values)


def health(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show the ingest's rates, errors and backlog."""
    return build_panels_from_table(
        Warehouse(spark, arguments.warehouse).metrics, arguments.as_of
    )


def list_jobs() -> str:
    return "\n".join(
        f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )


def describe_job(job: Callable) -> str:
    settings = list(inspect.signature(job).parameters.values())[2:]
    defaults = [
        f"--set {setting.name}=...  (default: {setting.default})"
        for setting in settings
    ]
    return "\n".join([inspect.getdoc(job), "", *defaults])


def parse_job_settings(job: Callable, texts: dict[str, str]) -> dict[str, object]:
    """Convert settings given as text to the types that the job declares."""
    known = list(inspect.signature(job).parameters)[2:]
    if unknown := texts.keys() - known:
        raise SystemExit(
            f"{job.__name__} has no setting {min(unknown)}; it has {known}"
        )
    kinds = get_type_hints(job)
    return {
        name: _SETTING_PARSERS.get(kinds[name], str)(text)
        for name, text in texts.items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstream", description="A click-stream warehouse on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    sub = commands.add_parser("jobs", help="List the jobs, or describe one.")
    sub.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    sub.set_defaults(command=None)

    def add(command: Callable, *groups: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.set_defaults(command=command)
        for add_arguments in groups:
            add_arguments(sub)
        return sub

    topic_help = "a folder of Parquet files, or kafka://SERVERS/TOPIC"
    sub = add(run, _result_arguments)
    sub.add_argument("job", choices=JOBS, metavar="job")
    sub.add_argument(
        "data_dir", help="a folder of <table>.parquet inputs, or a warehouse"
    )
    sub.add_argument(
        "--set", action="append", default=[], type=_assignment, metavar="NAME=VALUE"
    )

    sub = add(publish, _pace_arguments)
    sub.add_argument(
        "actions", help="the folder in which the shop's Parquet files arrive"
    )
    sub.add_argument("catalog", help="the catalogue's JSON document")
    sub.add_argument("topic", help=topic_help)
    sub.add_argument("progress", help="the folder in which progress is saved")

    sub = add(ingest, _warehouse_argument, _pace_arguments)
    sub.add_argument("topic", help=topic_help)
    sub.add_argument(
        "--echo", type=int, default=0, metavar="N", help="print N events per batch"
    )
    sub.add_argument(
        "--batch-size", type=int, help="most bytes of a folder, or messages of Kafka"
    )

    sub = add(live, _warehouse_argument, _pace_arguments, _result_arguments)
    sub.add_argument("table", choices=LIVE_TABLES)
    sub.add_argument(
        "source", help="a folder of Parquet files; for unique_events, a topic"
    )

    add(load, _warehouse_argument).add_argument("folder")
    add(upload, _warehouse_argument, _result_arguments).add_argument("folder")
    add(replay, _warehouse_argument, _result_arguments)

    sub = add(erase, _warehouse_argument, _moment_argument, _retention_argument)
    sub.add_argument("users", help="a Parquet table with the column user_id")

    sub = add(maintain, _warehouse_argument, _moment_argument, _retention_argument)
    sub.add_argument(
        "--metric-days", type=_parse_days, default=METRIC_RETENTION, help="default: 15"
    )

    sub = add(rebuild, _warehouse_argument, _moment_argument)
    sub.add_argument("mart", choices=_MARTS)
    sub.add_argument("first_day", type=date.fromisoformat)
    sub.add_argument("last_day", type=date.fromisoformat)

    sub = add(sql, _warehouse_argument, _result_arguments)
    sub.add_argument("statement")
    sub.add_argument(
        "--values", type=json.loads, default={}, help="JSON object for :name markers"
    )
    sub.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        default=(date.min, date.max),
        metavar=("FIRST", "LAST"),
        help="show and open only these days",
    )

    add(health, _warehouse_argument, _moment_argument, _result_arguments)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if arguments.command is None:
        print(describe_job(JOBS[arguments.job]) if arguments.job else list_jobs())
        return
    spark = SparkSession.getActiveSession() or build_session(arguments.local)
    result = arguments.command(spark, arguments)
    if result is None:
        return
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=80)


def _warehouse_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's folder")


def _result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )


def _moment_argument(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(UTC)
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=now, help="default: now"
    )


def _retention_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--raw-days", type=_parse_days, default=RAW_RETENTION, help="default: 90"
    )


def _pace_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        dest="pace",
        type=lambda seconds: Pace(timedelta(seconds=float(seconds))),
        default=CONTINUOUS,
        metavar="SECONDS",
        help="the time between batches; default: 5",
    )
    parser.add_argument(
        "--once",
        dest="pace",
        action="store_const",
        const=UNTIL_DRAINED,
        help="end when drained",
    )


def _print_sizes(sizes: dict[str, int]) -> None:
    for path, size in sizes.items():
        print(size, path, sep="\t")


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value
