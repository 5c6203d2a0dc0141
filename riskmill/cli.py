"""Run the payment-risk jobs from a shell or a scheduler. The exit status is 1 when data fails its checks."""

import argparse
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskmill import streaming
from riskmill.domain import DEFAULT_SCREEN, Screen
from riskmill.operators.quality import DataQualityError
from riskmill.operators.sampling import LEGITIMATE_FRACTION
from riskmill.plans import extracts, incremental, landing
from riskmill.plans.build import (
    DEFECT_POLICIES,
    QUARANTINE,
    REPORT,
    STOP,
    Warehouse,
    build_and_check,
)
from riskmill.plans.catalog import CATALOG_FORMATS, register_star
from riskmill.plans.labels import LabelStore
from riskmill.queries.catalog import discover_queries
from riskmill.session import create_session
from riskmill.sinks.table import FOLD_SHARE, publish_table, publish_view
from riskmill.sources.deliveries import stream_lines
from riskmill.sources.feed import read_feed, read_reviews, stream_feed, stream_reviews
from riskmill.sources.transactions import FORMATS, scan_transactions

Argument = tuple[str, dict[str, Any]]

_COMMANDS: dict[Callable, Sequence[Argument]] = {}


def _build_argument(name: str, help_text: str, **options: Any) -> Argument:
    return name, {"help": help_text, **options}


def _register_command(*arguments: Argument) -> Callable[[Callable], Callable]:
    """Register a function as a subcommand. It is called with the SparkSession and the parsed arguments."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[handler] = arguments
        return handler

    return register


_RAW_ARGS = _build_argument("raw", "the raw table"), _build_argument(
    "--format", "how it is stored", choices=FORMATS, default="parquet"
)
_FEED_ARG = _build_argument("feed", "the feed's Parquet files")
_STAR_ARG = _build_argument("star", "folder of the star")
_TARGET_ARG = _build_argument("target", "where the result is stored")
_THROUGH_HOUR_ARG = _build_argument(
    "--through-hour", "the last arrival hour that is complete", type=int, required=True
)
_OUTPUT_ARGS = (
    _build_argument("--target", "store the result here instead of showing it"),
    _build_argument("--rows", "how many rows to show", type=int, default=50),
)

# Streaming jobs whose only input is the feed.
_SIMPLE_STREAMING_JOBS = {
    "quality": streaming.QualityMonitor,
    "structuring": streaming.StructuringCases,
    "velocity": streaming.VelocityWindows,
    "cash-outs": streaming.TransferCashOuts,
}


@_register_command(_build_argument("inbox", "folder of delivered files"), _TARGET_ARG)
def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of comma-separated payment files as the raw table."""
    print(
        f"landed {landing.land_files(spark, args.inbox, args.target).count()} payments"
    )


@_register_command(
    *_RAW_ARGS,
    _TARGET_ARG,
    _build_argument(
        "--fraction",
        "the share of other payments to keep",
        type=float,
        default=LEGITIMATE_FRACTION,
    ),
    _build_argument("--seed", "chooses the sample", type=int, default=0),
)
def sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a working sample with all fraud and a fraction of the other payments."""
    print(
        f"kept {landing.store_sample(_read_raw_transactions(spark, args), args.target, args.fraction, args.seed).count()} payments"
    )


@_register_command(
    *_RAW_ARGS,
    _STAR_ARG,
    _build_argument(
        "--large-amount",
        "the limit of the large-amount rule",
        type=float,
        default=DEFAULT_SCREEN.large_amount,
    ),
    _build_argument(
        "--threshold",
        "the score that is suspicious",
        type=int,
        default=DEFAULT_SCREEN.threshold,
    ),
    _build_argument(
        "--on-defects",
        "what a failed test does",
        choices=DEFECT_POLICIES,
        default=REPORT,
    ),
    _build_argument(
        "--resume",
        "keep stored models whose source and settings are unchanged",
        action="store_true",
    ),
)
def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star schema from the raw table and run its data tests."""
    warehouse = Warehouse(spark, args.star)
    screen = Screen(args.large_amount, args.threshold)
    if args.on_defects == STOP:
        _show_and_validate_report(
            warehouse.build_if_tests_pass(_read_raw_transactions(spark, args), screen),
            "failed_tests = 0",
        )
    elif args.on_defects == QUARANTINE:
        warehouse.build_with_quarantine(
            _read_raw_transactions(spark, args), screen
        ).show(truncate=False)
    else:
        settings = (args.large_amount, args.threshold, args.format, args.resume)
        _show_and_validate_report(
            build_and_check(spark, args.raw, args.star, *settings), "passed"
        )


@_register_command(_FEED_ARG, _STAR_ARG, _THROUGH_HOUR_ARG)
def load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new feed payments into all models of an existing star schema, with the same data tests as its build."""
    _print_load_status(
        Warehouse(spark, args.star).load_feed(
            read_feed(spark, args.feed), args.through_hour
        )
    )


@_register_command(
    _RAW_ARGS[0],
    _build_argument(
        "--format", "how it is stored", choices=CATALOG_FORMATS, default="parquet"
    ),
    _STAR_ARG,
    _build_argument("database", "the catalog's database for the names"),
)
def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the seven models in the catalog, pointing to the latest completed build or load."""
    register_star(Warehouse(spark, args.star), args.raw, args.database, args.format)


@_register_command(
    *_RAW_ARGS,
    _FEED_ARG,
    _TARGET_ARG,
    _THROUGH_HOUR_ARG,
    _build_argument(
        "--fold-share",
        "rewrite the table once loads of this share of it wait",
        type=float,
        default=FOLD_SHARE,
    ),
)
def load_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed's new payments into a stored account dimension. Only the first run reads the raw table."""
    accounts = incremental.get_account_table(spark, args.target, args.fold_share)
    if not accounts.exists():
        incremental.store_accounts(_read_raw_transactions(spark, args), args.target)
    _print_load_status(
        incremental.upsert_accounts(
            accounts, read_feed(spark, args.feed), args.through_hour
        )
    )


@_register_command(*_RAW_ARGS, _FEED_ARG, _TARGET_ARG)
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the stored daily summary for days with new feed payments. The first run builds the summary."""
    summary = incremental.DailySummary(spark, args.target)
    raw_df = _read_raw_transactions(spark, args)
    if not summary.table.exists():
        summary.build(raw_df)
    print(f"restated days: {summary.backfill(raw_df, read_feed(spark, args.feed))}")


@_register_command(
    _FEED_ARG,
    _build_argument(
        "reviews", "Parquet files of one load, which is known by this path"
    ),
    _TARGET_ARG,
    _THROUGH_HOUR_ARG,
)
def merge_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored messages from the feed, and merge analysts' verdicts into their labels."""
    store = LabelStore(spark, args.target)
    feed_df = read_feed(spark, args.feed)
    if store.messages.exists():
        store.add_messages(feed_df, args.through_hour)
    else:
        store.store_messages(feed_df)
    _print_load_status(
        store.merge_reviews(read_reviews(spark, args.reviews), args.reviews.rstrip("/"))
    )


@_register_command(_STAR_ARG, _TARGET_ARG)
def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard extracts from an existing star schema."""
    extracts.refresh_dashboard(Warehouse(spark, args.star).fact.read(), args.target)


@_register_command(_STAR_ARG, _TARGET_ARG)
def triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write alerts from an existing star schema to daily queues for automatic action and analyst review."""
    extracts.publish_triage_queues(Warehouse(spark, args.star).fact.read(), args.target)


@_register_command(*_RAW_ARGS, _STAR_ARG, _TARGET_ARG)
def evidence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export, by account, all payments that an alerted account sent or received within a day of an alert."""
    warehouse = Warehouse(spark, args.star)
    extracts.export_alert_evidence(
        warehouse.open(_read_raw_transactions(spark, args)).stg_transactions,
        args.target,
        warehouse.screen(),
    )


@_register_command(
    _build_argument("inbox", "folder in which files arrive"),
    _build_argument("target", "folder for the tables and the checkpoint"),
    _build_argument(
        "--job",
        "what to run",
        choices=("files", "alerts", "reviews", "hourly", *_SIMPLE_STREAMING_JOBS),
        required=True,
    ),
    _build_argument(
        "--star",
        "folder of the star whose settings, and for alerts whose senders' records, are used",
    ),
    _build_argument("--reviews", "for reviews: folder in which they arrive"),
    _build_argument(
        "--interval", 'such as "1 minute"; without it, the job catches up and stops'
    ),
)
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a directory, resuming from its last checkpoint."""
    job, *inputs = _build_job_and_inputs(spark, args)
    job.start(*inputs, interval=args.interval).awaitTermination()


@_register_command(
    _build_argument(
        "name", "one of the queries below", choices=discover_queries(), metavar="name"
    ),
    _build_argument("data_dir", "folder with the input tables"),
    *_OUTPUT_ARGS,
)
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and show or write its result."""
    _show_or_write(discover_queries()[args.name](spark, args.data_dir), args)


@_register_command(
    *_RAW_ARGS, _STAR_ARG, _build_argument("statement", "the query"), *_OUTPUT_ARGS
)
def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on raw_transactions and the seven models of an existing star schema, and show or write its result."""
    Warehouse(spark, args.star).open(
        publish_view(_read_raw_transactions(spark, args), "raw_transactions")
    )
    _show_or_write(spark.sql(args.statement), args)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the command-line arguments."""
    parser = argparse.ArgumentParser(prog="riskmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    query_summaries = [
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in sorted(discover_queries().items())
    ]
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog="\n".join(query_summaries) if handler is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name, options in arguments:
            subparser.add_argument(name, **options)

    args = parser.parse_args(argv)
    if args.run is build and args.resume and args.on_defects != REPORT:
        parser.error("--resume works only with --on-defects report")
    required_option = args.run is stream and {
        "alerts": "star",
        "reviews": "reviews",
    }.get(args.job)
    if required_option and not getattr(args, required_option):
        parser.error(f"--job {args.job} needs --{required_option}")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    try:
        args.run(SparkSession.getActiveSession() or create_session(), args)
    except (DataQualityError, FileNotFoundError) as error:
        print(f"riskmill: {error}", file=sys.stderr)
        return 1 if isinstance(error, DataQualityError) else 2
    return 0


def _read_raw_transactions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return scan_transactions(spark, args.raw, args.format)


def _build_job_and_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    if args.job == "files":
        return streaming.FileLanding(spark, args.target), stream_lines(
            spark, args.inbox
        )
    feed_df = stream_feed(spark, args.inbox)
    if args.job in _SIMPLE_STREAMING_JOBS:
        return _SIMPLE_STREAMING_JOBS[args.job](spark, args.target), feed_df
    screen = Warehouse(spark, args.star).screen() if args.star else DEFAULT_SCREEN
    if args.job == "hourly":
        return streaming.HourlyActivity(spark, args.target, screen), feed_df
    if args.job == "reviews":
        return (
            streaming.ReviewOutcomes(spark, args.target, screen),
            feed_df,
            stream_reviews(spark, args.reviews),
        )
    accounts = streaming.store_sender_records(
        Warehouse(spark, args.star).fact.read(), f"{args.target}/accounts"
    )
    return streaming.ScoreAlerts(spark, args.target, accounts, screen), feed_df


def _print_load_status(loaded: bool) -> None:
    print("loaded" if loaded else "the table already holds that load")


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.target:
        publish_table(df, args.target)
    else:
        df.show(args.rows, truncate=False)


def _show_and_validate_report(report_df: DataFrame, pass_condition: str) -> None:
    report_df.show(truncate=False)
    if not report_df.filter(f"NOT ({pass_condition})").isEmpty():
        raise DataQualityError("some data tests failed")
