"""The command line: one subcommand for each job that keeps its output, and `run` for any query."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from funnelyard.errors import FunnelyardError
from funnelyard.functions.dates import DATE_FORMATS
from funnelyard.functions.draws import DEFAULT_SEED
from funnelyard.jobs import exports
from funnelyard.jobs.merges import Contacts, CorrectedTransactions, CustomerMaster
from funnelyard.jobs.prepare import DEFAULT_DATABASE, Preparation
from funnelyard.jobs.refresh import RevenueRefresh
from funnelyard.plans.audience.queries import build_send_list
from funnelyard.plans.audience.selection import AUDIENCE_CAP
from funnelyard.plans.ledger.settlement import settle_and_export
from funnelyard.registry import discover_queries, get_query_options
from funnelyard.session import build_session
from funnelyard.sources.arrivals import ARRIVAL_BATCHES, received_since
from funnelyard.sources.catalog import run_sql
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.files import write_csv, write_jsonl, write_parquet
from funnelyard.sources.landing import LandingFolder
from funnelyard.sources.restore import restore_files
from funnelyard.streaming.intake import EventValidationJob, FileIngestionJob
from funnelyard.streaming.runner import Schedule, await_all
from funnelyard.streaming.totals import DailyRevenueJob, LivePerformanceJob
from funnelyard.streaming.touches import (
    ClickOutcomes,
    ContactProgressJob,
    EngagementSessions,
    HourlyEngagementJob,
    TimelyTouchJob,
)

WRITERS = {"parquet": write_parquet, "csv": write_csv, "jsonl": write_jsonl}
DAY_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
FOLDER_HELP = {
    "raw": "folder of raw customers, campaigns, campaign_events and transactions files",
    "data": "folder of source tables, each as <name>.parquet",
    "out": "folder for the job's outputs",
    "model": "folder in which the model is saved",
}
# Each streaming job: how it is built from a data folder and an output folder, and the tables that it follows.
STREAMING_JOBS = {
    "performance": (
        lambda data, out: LivePerformanceJob(data.valid_campaigns, out),
        ["campaign_events", "campaign_transactions"],
    ),
    "revenue": (
        lambda data, out: DailyRevenueJob(data.spark, out),
        ["campaign_transactions"],
    ),
    "events": (
        lambda data, out: EventValidationJob(data.customers, data.campaigns, out),
        ["campaign_events"],
    ),
    "contacts": (lambda data, out: ContactProgressJob(data.spark, out), ["touch_log"]),
    "hours": (
        lambda data, out: HourlyEngagementJob(data.valid_campaigns, out),
        ["touch_log"],
    ),
    "clicks": (lambda data, out: ClickOutcomes(data.spark, out), ["touch_log"]),
    "sessions": (lambda data, out: EngagementSessions(data.spark, out), ["touch_log"]),
}


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Load raw files, check their keys, store four tables and export the curated report."""
    landing = LandingFolder(
        spark, args.raw, by_name=args.by_name, date_format=args.date_format
    )
    Preparation(spark, args.out, args.database, args.single_files).run(
        landing, args.quarantine
    )


def prepare_tables(spark: SparkSession, args: Namespace) -> None:
    """Like prepare, but from Parquet tables."""
    preparation = Preparation(spark, args.out, args.database, args.single_files)
    tables = Dataset(spark, args.data).preparation_inputs()
    if args.quarantine:
        preparation.run_with_quarantine(tables)
    else:
        preparation.store(tables)
        preparation.publish()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the prepared tables and the campaign_performance view, and show the first rows."""
    Preparation(spark, args.out, args.database).reopen()
    spark.catalog.setCurrentDatabase(args.database)
    run_sql(spark, args.file or args.statement).show(args.rows)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the five datasets behind the dashboard and show their control totals."""
    data = Dataset(spark, args.data)
    sources = data.valid_campaigns, data.events, data.transactions
    exports.publish_dashboard(*sources, args.out, args.channel, args.segment).show(
        truncate=False
    )


def send_list(spark: SparkSession, args: Namespace) -> None:
    """Draw every campaign's audience and write the send list as JSON Lines."""
    build_send_list(spark, args.data, args.out, args.cap, args.seed, args.suppress)


def settle(spark: SparkSession, args: Namespace) -> None:
    """Turn paid checkouts into numbered, dated and priced transactions."""
    data = Dataset(spark, args.data)
    settle_and_export(
        data.checkouts, data.table("campaigns"), data.customers, args.out, args.strict
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the four sources as lossless CSV and JSON Lines and show their totals as read back."""
    exports.compute_control_totals(
        exports.export_sources(Dataset(spark, args.data).source_tables(), args.out)
    ).show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge pending changes into the stored customers, transactions or contacts."""
    data = Dataset(spark, args.data)
    kind, starting_rows, changes = {
        "customers": (CustomerMaster, data.valid_customers, data.customer_updates),
        "transactions": (
            CorrectedTransactions,
            data.table("campaign_transactions"),
            data.corrections,
        ),
        "contacts": (Contacts, data.events, data.touches),
    }[args.table]
    table = kind(spark, f"{args.out}/{args.table}")
    table.open(starting_rows)
    table.merge(
        changes.filter(received_since(args.since)) if args.since else changes,
        args.batches,
    )
    if args.compact:
        table.compact()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add a summary of revenue per campaign for each new month of corrections."""
    data = Dataset(spark, args.data)
    revenue = RevenueRefresh(spark, args.out)
    revenue.open(data.valid_transactions)
    revenue.refresh(data.corrections)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Unpack the archived deliveries into a folder of raw files."""
    restore_files(Dataset(spark, args.data).archive, args.raw)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append each newly delivered event and transaction file to the stored tables exactly once."""
    landing = LandingFolder(spark, args.raw, args.files_per_batch)
    await_all(FileIngestionJob(spark, landing, args.out).start(Schedule(args.every)))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in the source tables' folders."""
    data, (build, tables) = Dataset(spark, args.data), STREAMING_JOBS[args.table]
    job = build(data, f"{args.out}/{args.table}")
    if isinstance(job, TimelyTouchJob):
        job.follow(lambda: data.touches, args.every)
    else:
        await_all(
            [
                job.start(
                    *map(data.stream, tables),
                    Schedule(args.every, args.state_partitions),
                )
            ]
        )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on what happened before a day, and save it."""
    discover_queries()[args.query](
        spark, args.data, out_dir=args.model, cutoff=args.before
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to what happens from a day on, without training it again."""
    scored = discover_queries()[args.query](
        spark, args.data, cutoff=args.since, model_dir=args.model
    )
    write_parquet(scored, f"{args.out}/{args.query}")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run any query. With --out, keep its result there, beside whatever it stores; else show the first rows."""
    query = discover_queries()[args.query]
    chosen, accepted = dict(args.set), get_query_options(query)
    if unknown := sorted(chosen.keys() - accepted.keys()):
        raise FunnelyardError(
            f"{args.query} has no option {unknown[0]}; it has {', '.join(accepted) or 'none'}"
        )
    chosen |= {
        name: date.fromisoformat(value)
        for name, value in chosen.items()
        if isinstance(accepted[name], date)
    }
    if args.out and "out_dir" in accepted:
        chosen.setdefault("out_dir", f"{args.out}/stored")
    result = query(spark, args.data, **chosen)
    if args.out:
        WRITERS[args.format](result, f"{args.out}/result")
    else:
        result.show()


def setting(text: str) -> tuple[str, object]:
    """Read NAME=VALUE. The value is JSON, such as 5, true or ["Email"], or else plain text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelyard", description="Campaign performance analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries that run accepts.")

    def command(
        job: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        if job in (prepare, prepare_tables, sql):
            options.add_argument(
                "--database",
                default=DEFAULT_DATABASE,
                help="catalog database of the stored tables",
            )
        if job in (watch, stream):
            options.add_argument(
                "--every", help='keep running and look this often, such as "1 minute"'
            )
        if job in (train, score):
            models = [
                name
                for name, query in discover_queries().items()
                if "model_dir" in get_query_options(query)
            ]
            options.add_argument("query", choices=models)
        return options

    from_files = command(prepare, "raw", "out")
    from_files.add_argument(
        "--by-name",
        action="store_true",
        help="match CSV columns by name and keep further ones",
    )
    from_files.add_argument(
        "--date-format",
        choices=DATE_FORMATS,
        help="how dates are typed; a time may follow them",
    )
    for options in (from_files, command(prepare_tables, "data", "out")):
        options.add_argument(
            "--single-files",
            action="store_true",
            help="write the report as two plain files",
        )
        options.add_argument(
            "--quarantine",
            action="store_true",
            help="set aside rows that would fail the key checks",
        )

    options = command(sql, "out")
    options.add_argument("--rows", type=int, default=20)
    statement = options.add_mutually_exclusive_group(required=True)
    statement.add_argument("statement", nargs="?")
    statement.add_argument(
        "--file", type=Path, help="read the statement from this file"
    )

    options = command(dashboard, "data", "out")
    options.add_argument(
        "--channel", action="append", help="keep only this channel; may be repeated"
    )
    options.add_argument(
        "--segment",
        action="append",
        help="keep only this target segment; may be repeated",
    )

    options = command(send_list, "data", "out")
    options.add_argument(
        "--cap", type=int, default=AUDIENCE_CAP, help="most customers per campaign"
    )
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    options.add_argument(
        "--suppress",
        action="store_true",
        help="leave out customers who unsubscribed or bounce",
    )

    options = command(settle, "data", "out")
    options.add_argument(
        "--strict",
        action="store_true",
        help="stop on any repeated campaign or customer id",
    )

    command(export, "data", "out")

    options = command(merge, "data", "out")
    options.add_argument("table", choices=["customers", "transactions", "contacts"])
    options.add_argument(
        "--since", **DAY_OPTION, help="read only the changes received from this day on"
    )
    options.add_argument(
        "--batches",
        type=int,
        default=ARRIVAL_BATCHES,
        help="steps to merge the changes in",
    )
    options.add_argument(
        "--compact",
        action="store_true",
        help="afterwards rewrite the table as one Parquet folder",
    )

    command(refresh, "data", "out")

    command(restore, "data", "raw")

    options = command(watch, "raw", "out")
    options.add_argument("--files-per-batch", type=int, default=10_000)

    options = command(stream, "data", "out")
    options.add_argument("table", choices=STREAMING_JOBS)
    options.add_argument(
        "--state-partitions",
        type=int,
        help="parts that the state is kept in; fixed by the first run",
    )

    options = command(train, "data", "model")
    options.add_argument("--before", **DAY_OPTION, required=True)

    options = command(score, "data", "model", "out")
    options.add_argument("--since", **DAY_OPTION, required=True)

    options = command(run, "data")
    options.add_argument("query", choices=discover_queries(), metavar="query")
    options.add_argument("--out", help=FOLDER_HELP["out"])
    options.add_argument("--format", choices=WRITERS, default="parquet")
    options.add_argument(
        "--set",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query option, such as top=5",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1, with the reason on standard error, if a job refuses its input."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.job(build_session(args.master), args)
    except FunnelyardError as refusal:
        print(f"funnelyard: {refusal}", file=sys.stderr)
        return 1
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        print(
            f"funnelyard: {error.getMessageParameters()['errorMessage']}",
            file=sys.stderr,
        )
        return 1
    return 0
