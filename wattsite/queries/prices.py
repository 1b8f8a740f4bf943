"""Reports that load, normalize, archive and validate prices."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattsite.market import DEFAULT_HUB, POINT
from wattsite.operators import normalize, quality, spreads
from wattsite.operators.panel import report_panel
from wattsite.operators.series import OrderedSeries, number_rows
from wattsite.operators.staging import run_in_parallel
from wattsite.plans import incremental
from wattsite.plans import prices as sources
from wattsite.queries import inputs
from wattsite.session import make_scratch_path
from wattsite.sources import formats
from wattsite.sources.store import TableStore, publish, publish_table
from wattsite.sources.tables import read_table

_PRICE_COLUMNS = ("seq AS row_id", POINT, "ts", "price")


def scan_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw report rows filtered to the default study's date range and point list."""
    points_df = inputs.study_points(spark, data_dir)
    raw_df = normalize.scan_price_report(
        inputs.reports(spark, data_dir), inputs.STUDY_START, inputs.STUDY_END, points_df
    )
    return raw_df.drop("landed_at")


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized point, timestamp and price rows used by all downstream analysis."""
    return inputs.prices(spark, data_dir).selectExpr(*_PRICE_COLUMNS)


def ordered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each point's prices in the order used for window and run-length calculations."""
    numbered_df = number_rows(
        inputs.prices(spark, data_dir), "series_position", ["ts", "seq"], [POINT]
    )
    return numbered_df.selectExpr(*_PRICE_COLUMNS, "series_position")


def normalize_feed_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return normalized feed prices and quarantine invalid messages with a rejection reason."""
    output = output or inputs.default_output(spark, data_dir, "normalize_feed_prices")
    messages_df = read_table(spark, data_dir, "price_feed")
    publish_table(sources.feed_rejects(messages_df), output)
    return sources.feed_prices(messages_df).selectExpr(
        "seq AS message_id", POINT, "ts", "price"
    )


def union_price_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union report, payload and feed prices into one published table, tagging each row with its source."""
    output = output or inputs.default_output(spark, data_dir, "union_price_sources")
    combined_df = sources.union_price_sources(
        inputs.prices(spark, data_dir),
        inputs.payload_prices(spark, data_dir),
        sources.feed_prices(read_table(spark, data_dir, "price_feed")),
    )
    return publish_table(combined_df, output)


def backfill_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default study's prices, backfilling hub prices if its point list omits the hub."""
    in_range_df = normalize.scan_price_report(
        inputs.reports(spark, data_dir), inputs.STUDY_START, inputs.STUDY_END
    )
    study_df = normalize.scan_price_report(
        in_range_df, points=inputs.study_points(spark, data_dir)
    )
    backfilled_df = normalize.backfill_hub(
        normalize.normalize_prices(study_df),
        normalize.normalize_prices(in_range_df),
        DEFAULT_HUB,
    )
    return backfilled_df.selectExpr(*_PRICE_COLUMNS, "backfilled")


def write_raw_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw report as CSV, replacing the previous snapshot, and return the rows read back from it."""
    output = output or inputs.default_output(spark, data_dir, "write_raw_snapshot")
    raw_df = inputs.reports(spark, data_dir)
    with publish(spark, output) as output_dir:
        formats.write_archive(raw_df, f"{output_dir}/raw_rows")
    return formats.read_csv(spark, f"{output_dir}/raw_rows", raw_df.schema).drop(
        "landed_at"
    )


def rejected_report_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the report rows dropped during normalization, each with a rejection reason."""
    output = output or inputs.default_output(spark, data_dir, "rejected_report_rows")
    rejected_df = normalize.rejected_rows(inputs.reports(spark, data_dir))
    published_df = publish_table(rejected_df, output)
    return published_df.select(
        "row_id", "settlementpoint", "settlementpointprice", "reason"
    )


def upsert_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert report loads into the latest prices table and return the table."""
    store = TableStore(spark, make_scratch_path(spark, "latest-prices"))
    incremental.catch_up(
        store, inputs.reports(spark, data_dir), incremental.merge_latest_prices
    )
    return store.read(incremental.LATEST_PRICES)


def repeated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (point, timestamp) keys in the report prices."""
    return quality.repeated_intervals(
        quality.report_quotes(inputs.reports(spark, data_dir))
    )


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time gaps between each point's consecutive prices to reveal duplicates and outages."""
    return quality.gap_profile(inputs.panel(spark, data_dir))


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the reporting interval and rows per three-hour window for the report and the feed."""

    def infer_table_cadence(
        table_name: str, build_panel: Callable[[DataFrame], OrderedSeries]
    ) -> DataFrame:
        panel = build_panel(read_table(spark, data_dir, table_name))
        return spreads.infer_cadence(panel).selectExpr(
            f"'{table_name}' AS source_table", "*"
        )

    report_cadence_df, feed_cadence_df = run_in_parallel(
        spark,
        lambda: infer_table_cadence("price_reports", report_panel),
        lambda: infer_table_cadence("price_feed", sources.feed_panel),
    )
    return report_cadence_df.unionByName(feed_cadence_df)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the priced intervals per point and delivery date, and how many also have a hub price."""
    return quality.daily_coverage(inputs.reports(spark, data_dir))
