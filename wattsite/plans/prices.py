"""Normalize live feed prices and union the prices from all sources."""

from pyspark.sql import DataFrame

from wattsite.market import POINT
from wattsite.operators.normalize import (
    ReportFormat,
    normalize_prices,
    rejected_rows,
    row_positions,
    union_batches,
)
from wattsite.operators.panel import price_panel
from wattsite.operators.series import OrderedSeries

FEED_FORMAT = ReportFormat(row_number="message_id", iso_times=True)


def feed_prices(messages: DataFrame) -> DataFrame:
    """Normalize feed messages into prices, dropping duplicate messages."""
    return normalize_prices(messages, FEED_FORMAT).distinct()


def feed_panel(messages: DataFrame) -> OrderedSeries:
    """Build a price panel from ``feed_prices``."""
    return price_panel(
        feed_prices(messages), outline=row_positions(messages, FEED_FORMAT)
    )


def feed_rejects(messages: DataFrame) -> DataFrame:
    """Return the deduplicated messages that yield no price, with the rejection reason."""
    return rejected_rows(messages, FEED_FORMAT).distinct()


def union_price_sources(
    report_df: DataFrame, payload_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Union the prices from all sources and add lineage columns. Rows are not deduplicated."""

    def add_lineage(
        prices: DataFrame, source_table: str, source_id: str = "seq", row_no: str = "1L"
    ) -> DataFrame:
        lineage_exprs = [
            f"'{source_table}' AS source_table",
            f"{source_id} AS source_id",
            f"{row_no} AS row_no",
        ]
        return prices.selectExpr(*lineage_exprs, POINT, "ts", "price")

    return union_batches(
        [
            add_lineage(report_df, "price_reports"),
            add_lineage(payload_df, "report_payloads", "payload_id", "row_no"),
            add_lineage(feed_df, "price_feed"),
        ]
    )
