"""Command-line interface. Run ``python -m wattsite <job> ...``, or pass ``__main__.py`` to spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from wattsite.errors import InvalidOptionsError, SitingError
from wattsite.market import DEFAULT_HUB, FEATURES
from wattsite.operators.normalize import ReportFormat, normalize_prices
from wattsite.operators.point_lists import listed_points
from wattsite.operators.universe import UNIVERSE_SEED, UNIVERSE_SIZE
from wattsite.options import MODEL_NAMES, SelectionOptions
from wattsite.plans import batch, incremental, ingest, selection, universe
from wattsite.session import session_builder
from wattsite.sources.store import TableStore, published
from wattsite.sources.tables import (
    read_point_list,
    read_report,
    read_table,
    stream_table,
)
from wattsite.streaming import feed
from wattsite.streaming.runner import start_stream

_REFRESH_FUNCTIONS = {
    "latest-prices": incremental.merge_latest_prices,
    "monthly-proxies": incremental.update_monthly_proxies,
}
_STREAM_VIEWS = (
    "payload-prices",
    "board",
    "exposure",
    "daily-spreads",
    "episodes",
    "basis",
    "alerts",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with an error message and a non-zero status on invalid input or options."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.job(session_builder().getOrCreate(), args)
    except SitingError as error:
        raise SystemExit(f"wattsite: {error}") from error


def _run_select(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _dataclass_from_args(SelectionOptions, args)
    output = args.output
    report_format = _dataclass_from_args(ReportFormat, args)
    input_df = read_report(spark, args.input, args.format)
    points = listed_points(read_point_list(spark, args.points)) if args.points else None
    if args.source != "report" and report_format != ReportFormat():
        raise InvalidOptionsError("The report format applies only to --source report.")
    run_selection = {
        "report": partial(selection.run_report_selection, report_format=report_format),
        "payloads": selection.run_payload_selection,
        "feed": selection.run_feed_selection,
    }[args.source]
    result = run_selection(input_df, output, options, args.start, args.end, points)
    print(
        json.dumps(
            result.first().asDict() | {"outputs": published(spark, output)}, indent=2
        )
    )


def _run_universe(spark: SparkSession, args: argparse.Namespace) -> None:
    report = read_report(spark, args.input, args.format)
    universe.run_universe(
        report, args.output, args.start, args.end, args.size, args.seed
    )
    print(f"{published(spark, args.output)}/point_list")


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = [
        read_table(spark, args.input, name)
        for name in ("run_options", "price_reports", "point_lists")
    ]
    print(
        json.dumps(
            dict(
                batch.run_batch(*tables, args.output)
                .groupBy("status")
                .count()
                .collect()
            )
        )
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.output)
    incremental.catch_up(
        store,
        read_report(spark, args.input),
        _REFRESH_FUNCTIONS[args.table],
        args.loads,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.view == "alerts":
        if not args.history:
            raise InvalidOptionsError(
                "Alerts need --history, the report from which thresholds are taken."
            )
        thresholds = feed.compute_alert_thresholds(
            normalize_prices(read_report(spark, args.history)), args.hub
        )
        update_fn = partial(feed.update_alerts, thresholds=thresholds, hub=args.hub)
    else:
        update_fn = {
            "payload-prices": ingest.ingest_payloads,
            "board": feed.update_price_board,
            "exposure": feed.update_exposure,
            "daily-spreads": feed.update_daily_spreads,
            "episodes": feed.update_episodes,
            "basis": partial(feed.update_basis, hub=args.hub),
        }[args.view]
    table_name = "report_payloads" if args.view == "payload-prices" else "price_feed"
    stream_df = stream_table(spark, args.input, table_name, args.files_per_batch)
    start_stream(stream_df, args.output, update_fn, args.every).awaitTermination()


def _dataclass_from_args(dataclass_type: type, args: argparse.Namespace):
    """Build a dataclass from the matching CLI arguments, using field defaults for those that are None."""
    values = {field.name: getattr(args, field.name) for field in fields(dataclass_type)}
    return dataclass_type(
        **{name: value for name, value in values.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattsite", description="Choose battery sites from nodal prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, summary: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=handler)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output", required=True, help="the folder under which results are kept"
        )
        return subparser

    select_parser = add_job(
        "select",
        _run_select,
        "pick three sites",
        "report rows, stored responses or feed messages",
    )
    universe_parser = add_job(
        "universe", _run_universe, "draw a list of points to study", "report rows"
    )
    for subparser in (select_parser, universe_parser):
        subparser.add_argument(
            "--format", choices=("parquet", "orc", "json", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--start", type=date.fromisoformat, help="first delivery date"
        )
        subparser.add_argument(
            "--end", type=date.fromisoformat, help="last delivery date"
        )
    universe_parser.add_argument("--size", type=int, default=UNIVERSE_SIZE)
    universe_parser.add_argument("--seed", type=int, default=UNIVERSE_SEED)
    _add_selection_options(select_parser)

    add_job(
        "batch",
        _run_batch,
        "carry out a table of requested selections",
        "the folder with the input tables",
    )

    refresh_parser = add_job(
        "refresh",
        _run_refresh,
        "merge newly landed rows into stored tables",
        "report rows, as Parquet",
    )
    refresh_parser.add_argument("table", choices=_REFRESH_FUNCTIONS)
    refresh_parser.add_argument(
        "--loads", type=int, default=1, help="commit the rows in this many steps"
    )

    stream_parser = add_job(
        "stream",
        _run_stream,
        "keep a view current as files arrive",
        "the folder in which they arrive",
    )
    stream_parser.add_argument("view", choices=_STREAM_VIEWS)
    stream_parser.add_argument(
        "--every", help="a period such as '1 minute'; by default, stop when up to date"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument("--hub", default=DEFAULT_HUB)
    stream_parser.add_argument(
        "--history", help="the report, as Parquet, that sets the thresholds of alerts"
    )
    return parser


def _add_selection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", choices=("report", "payloads", "feed"), default="report"
    )
    parser.add_argument("--points", help="a text file that names one point per line")
    parser.add_argument(
        "--row-number", help="the column that orders repeats of a time (row_id)"
    )
    parser.add_argument(
        "--hour-ending",
        action="store_true",
        help="keep hours 1 to 24 on their own date",
    )
    parser.add_argument(
        "--time-format",
        help="a Spark datetime pattern, for times in an unusual spelling",
    )
    parser.add_argument(
        "--iso-times",
        action="store_true",
        help="accept timestamps only as yyyy-MM-dd HH:mm:ss",
    )
    parser.add_argument(
        "--hub", help=f"the point against which basis is measured ({DEFAULT_HUB})"
    )
    parser.add_argument("--model", dest="model_name", choices=MODEL_NAMES)
    parser.add_argument(
        "--reg-alpha", type=float, help="strength of the model's penalty (1)"
    )
    parser.add_argument(
        "--l1-ratio",
        type=float,
        help="share of the elastic-net penalty on absolute weights (0.2)",
    )
    parser.add_argument("--risk-alpha", type=float, help="weight of downside risk (1)")
    parser.add_argument(
        "--corr-lambda", type=float, help="weight of correlation between sites (0.5)"
    )
    parser.add_argument("--top-m", type=int, help="number of candidates (150)")
    parser.add_argument(
        "--hurdle",
        type=float,
        help="monthly revenue hurdle (the market's 25th percentile)",
    )
    parser.add_argument(
        "--features",
        nargs="+",
        choices=FEATURES,
        metavar="NAME",
        help="features to model (all)",
    )
    parser.add_argument(
        "--interval-minutes", type=int, help="the reporting interval (inferred)"
    )
    parser.add_argument(
        "--full-matrix",
        action=argparse.BooleanOptionalAction,
        help="correlate all points, not just candidates (yes)",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad times, bad responses and incomplete points",
    )
