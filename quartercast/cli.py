"""Build customer features, train the ensemble and score a quarter, on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from quartercast.errors import QuartercastError
from quartercast.plans.backcheck import backcheck_predictions, stored_backchecks
from quartercast.plans.catalog import REPORTS
from quartercast.plans.families import cohort_members
from quartercast.plans.feature_store import backfill_features, store_features
from quartercast.plans.maintenance import StoredPanel
from quartercast.plans.models import build_default_ensemble
from quartercast.plans.quarter_end import STAGES, run_quarter_end
from quartercast.plans.scoring import train_or_score
from quartercast.plans.workspace import Workspace
from quartercast.quarters import (
    MONTHS_PER_HALF_YEAR,
    SCORING,
    QuarterWindow,
    quarters_between,
)
from quartercast.session import build_session
from quartercast.sources import feeds
from quartercast.sources.csv_files import CSV_OPTIONS, CsvDialect
from quartercast.sources.extracts import CsvExtracts, Extracts, ParquetExtracts
from quartercast.sources.tables import StoredTable
from quartercast.streaming import model_watch, monthly_feeds
from quartercast.streaming.job import StreamJob, read_landing_stream
from quartercast.streaming.scoring import StreamScoring

Arguments = argparse.Namespace

MONTHLY_FEEDS = {feed.name: feed for feed in feeds.MONTHLY_FEEDS}
FEED_JOBS = {
    "deposits": (monthly_feeds.DepositUpsert, [feeds.DEPOSITS]),
    "behaviour-totals": (monthly_feeds.BehaviourTotals, [feeds.BEHAVIOUR]),
    "delivery-counts": (monthly_feeds.DeliveryCounts, [feeds.BEHAVIOUR]),
    "month-complete": (monthly_feeds.MonthCompletion, feeds.MONTHLY_FEEDS),
    "kappa": (model_watch.RunningKappa, [feeds.FOLD_SCORES, feeds.QUARTER_LABELS]),
    "early-stopping": (model_watch.EarlyStoppingMonitor, [feeds.ROUND_LOGS]),
}


def _create_extracts(spark: SparkSession, args: Arguments) -> Extracts:
    if args.parquet:
        return ParquetExtracts(spark, args.parquet)
    dialect = CsvDialect(line_breaks=args.line_breaks, loose_numbers=args.loose_numbers)
    return CsvExtracts(spark, args.csv, dict(args.subfolder), dialect, args.key_type)


def _features(spark: SparkSession, args: Arguments) -> dict:
    window = QuarterWindow(
        args.as_of, args.months, labelled=not args.unlabelled, opening=args.opening
    )
    built = store_features(
        _create_extracts(spark, args),
        window,
        args.out,
        args.rebuild,
        strict=args.strict,
    )
    return {"table": args.out, "status": "built" if built else "reused"}


def _run_backfill(spark: SparkSession, args: Arguments) -> dict:
    windows = quarters_between(args.first_day, args.as_of)
    selected_windows = [
        window for window in windows if not args.only or window.as_of in args.only
    ]
    if not selected_windows:
        raise QuartercastError("no quarter ends within the given dates")
    backfill_features(_create_extracts(spark, args), selected_windows, args.out)
    return {
        "table": args.out,
        "quarters": [window.as_of.isoformat() for window in selected_windows],
    }


def _run_model(spark: SparkSession, args: Arguments) -> dict:
    estimator = build_default_ensemble(args.rounds, args.base_grids)
    return train_or_score(
        spark, Workspace.under(args.workspace), args.mode, estimator, args.retrain
    )._asdict()


def _run_quarter_end(spark: SparkSession, args: Arguments) -> dict:
    scoring = QuarterWindow(args.as_of, labelled=False)
    workspace = Workspace.under(args.workspace)
    estimator = build_default_ensemble(args.rounds, args.base_grids)
    options = estimator, args.stop_after, args.retrain, args.strict
    return run_quarter_end(
        _create_extracts(spark, args), workspace, scoring.previous(), scoring, *options
    )


def _run_backcheck(spark: SparkSession, args: Arguments) -> None:
    workspace = Workspace.under(args.workspace)
    quarter = QuarterWindow(args.as_of)
    backcheck_predictions(
        workspace,
        _create_extracts(spark, args).raw(feeds.LATER_LABELS, [quarter.file_quarter]),
        [quarter],
    )
    stored_backchecks(spark, workspace).read().show()


def _run_merge(spark: SparkSession, args: Arguments) -> dict:
    feed = MONTHLY_FEEDS[args.feed]
    panel = StoredPanel(spark, args.out, feed)
    panel.merge(_create_extracts(spark, args).raw(feed), args.year)
    return {"table": panel.current.path}


def _run_report(spark: SparkSession, args: Arguments) -> None:
    report = REPORTS[args.name]
    options = {
        name: value
        for name, value in (("rounds", args.rounds), ("folder", args.folder))
        if value is not None
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(report).parameters.keys()
    ):
        raise QuartercastError(
            f"the report {args.name} takes no --{min(unsupported_options)}"
        )
    result = report(spark, args.parquet, **options)
    if args.out:
        StoredTable(spark, args.out).replace(result)
    else:
        result.show(truncate=False)


def _run_export(spark: SparkSession, args: Arguments) -> None:
    StoredTable(spark, args.table).read().write.csv(args.out, **CSV_OPTIONS)


def _run_superseded(spark: SparkSession, args: Arguments) -> dict:
    return {"superseded": StoredTable(spark, args.table).superseded()}


def _run_stream(job: StreamJob, streams: Sequence, args: Arguments) -> None:
    if args.every:
        job.start(*streams, processingTime=args.every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*streams)


def _read_landing_streams(
    spark: SparkSession, args: Arguments, input_feeds: Sequence[feeds.Feed]
) -> list:
    return [
        read_landing_stream(
            spark, f"{args.landing}/{f.name}", f.landed_schema, args.files_per_batch
        )
        for f in input_feeds
    ]


def _run_follow(spark: SparkSession, args: Arguments) -> None:
    job_class, input_feeds = FEED_JOBS[args.name]
    _run_stream(
        job_class(spark, args.out),
        _read_landing_streams(spark, args, input_feeds),
        args,
    )


def _run_follow_assets(spark: SparkSession, args: Arguments) -> None:
    window = QuarterWindow(args.as_of, labelled=False)
    job = monthly_feeds.AssetFeatureUpdates(
        spark, args.out, cohort_members(_create_extracts(spark, args), window), window
    )
    _run_stream(job, _read_landing_streams(spark, args, [feeds.ASSETS]), args)


def _run_follow_scores(spark: SparkSession, args: Arguments) -> None:
    workspace = Workspace.under(args.workspace)
    schema = StoredTable(spark, workspace.training).read().schema
    stream = read_landing_stream(spark, args.landing, schema, args.files_per_batch)
    _run_stream(StreamScoring(spark, args.out, workspace.ensemble), [stream], args)


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", metavar="FOLDER", help="raw files, one per feed and month or quarter"
    )
    source.add_argument(
        "--parquet", metavar="FOLDER", help="landed tables, one per feed"
    )
    parser.add_argument(
        "--subfolder",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "NAME"),
        help="where a feed's files lie",
    )
    parser.add_argument(
        "--line-breaks",
        nargs="+",
        default=[],
        metavar="FEED",
        help="feeds besides profiles whose values span lines",
    )
    parser.add_argument(
        "--loose-numbers",
        action="store_true",
        help="accept 3.0 for 3, and nan, NA or NULL for none",
    )
    parser.add_argument(
        "--key-type",
        choices=("bigint", "string"),
        default="bigint",
        help="type of cust_no in CSV",
    )


def _add_as_of_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=SCORING.as_of,
        help="day after the quarter's last",
    )


def _add_out_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, metavar="FOLDER")


def _add_workspace_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--workspace",
        required=True,
        metavar="FOLDER",
        help=f"holds {', '.join(Workspace._fields)}",
    )


def _add_training_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rounds", type=int, help="lower the limit on boosting rounds")
    parser.add_argument(
        "--retrain", action="store_true", help="even if an ensemble is stored"
    )
    parser.add_argument(
        "--base-grids",
        type=json.loads,
        help='tune families first, e.g. {"a": [{"maxDepth": 3}, {}]}',
    )


def _add_strict_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="stop on unreadable dates, and list them"
    )


def _add_landing_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, metavar="FOLDER", help="where Parquet files arrive"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; default: catch up, stop",
    )
    _add_out_arg(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and options."""
    parser = argparse.ArgumentParser(prog="quartercast", description=__doc__)
    parser.add_argument(
        "--master", help="where to run without spark-submit, such as local[8]"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *arg_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    features = add_command(
        "features",
        _features,
        "store one quarter's feature table",
        _add_source_args,
        _add_as_of_arg,
        _add_out_arg,
    )
    features.add_argument("--months", type=int, default=MONTHS_PER_HALF_YEAR)
    features.add_argument(
        "--unlabelled", action="store_true", help="build a scoring table"
    )
    features.add_argument(
        "--opening",
        action="store_true",
        help="the first quarter, with no labels before it",
    )
    _add_strict_arg(features)
    features.add_argument(
        "--rebuild", action="store_true", help="even if a complete table is stored"
    )

    backfill = add_command(
        "backfill",
        _run_backfill,
        "store many quarters in one table",
        _add_source_args,
        _add_as_of_arg,
        _add_out_arg,
    )
    backfill.add_argument(
        "--first-day",
        type=date.fromisoformat,
        required=True,
        help="first day of the extracts",
    )
    backfill.add_argument(
        "--only",
        type=date.fromisoformat,
        nargs="+",
        help="rebuild just these as-of days",
    )

    model = add_command(
        "model",
        _run_model,
        "train if no ensemble is stored, else score",
        _add_workspace_arg,
        _add_training_args,
    )
    model.add_argument("--mode", choices=("train", "score"))

    arg_adders = (
        _add_source_args,
        _add_as_of_arg,
        _add_workspace_arg,
        _add_training_args,
        _add_strict_arg,
    )
    quarter_end = add_command(
        "quarter-end", _run_quarter_end, "run or resume the whole quarter", *arg_adders
    )
    quarter_end.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])

    add_command(
        "backcheck",
        _run_backcheck,
        "judge predictions by later labels",
        _add_source_args,
        _add_as_of_arg,
        _add_workspace_arg,
    )

    merge = add_command(
        "merge",
        _run_merge,
        "merge a delivery into a stored monthly panel",
        _add_source_args,
        _add_out_arg,
    )
    merge.add_argument("feed", choices=MONTHLY_FEEDS)
    merge.add_argument(
        "--year",
        type=int,
        required=True,
        help="the year in whose July the reporting year began",
    )

    report = add_command(
        "report", _run_report, "show or store a report on the landed tables"
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument("--parquet", required=True, metavar="FOLDER")
    report.add_argument("--out", metavar="FOLDER")
    report.add_argument("--rounds", type=int, help="lower the limit on boosting rounds")
    report.add_argument(
        "--folder", help="where the report keeps its models, or finds a stored ensemble"
    )

    add_command(
        "export", _run_export, "write a stored table as headed CSV", _add_out_arg
    ).add_argument("table")
    add_command(
        "superseded",
        _run_superseded,
        "list the folders that a stored table no longer needs",
    ).add_argument("table")

    add_command(
        "follow", _run_follow, "follow feeds as they land", _add_landing_args
    ).add_argument("name", choices=FEED_JOBS)
    add_command(
        "follow-assets",
        _run_follow_assets,
        "keep balance features current",
        _add_landing_args,
        _add_source_args,
        _add_as_of_arg,
    )
    add_command(
        "follow-scores",
        _run_follow_scores,
        "score feature rows as they land",
        _add_landing_args,
        _add_workspace_arg,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary as JSON, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quartercast").setLevel(logging.INFO)
    try:
        summary = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except QuartercastError as error:
        print(f"quartercast: {error}", file=sys.stderr)
        return 1
    if summary:
        print(json.dumps(summary))
    return 0
