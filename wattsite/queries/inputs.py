"""Shared input loading and preparation for the reports."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsite.market import DEFAULT_HUB
from wattsite.operators import payloads
from wattsite.operators.basis import require_hub
from wattsite.operators.normalize import normalize_prices
from wattsite.operators.panel import report_panel
from wattsite.operators.point_lists import listed_points
from wattsite.operators.series import OrderedSeries
from wattsite.plans import study
from wattsite.session import get_shared_dir
from wattsite.sources.tables import read_table

# Delivery date range and point list for the default study.
STUDY_START = date(2025, 1, 1)
STUDY_END = date(2025, 12, 31)
STUDY_LIST = "candidates"


def default_output(spark: SparkSession, data_dir: str, report_name: str) -> str:
    """Return a report's default output path. Reruns on the same ``data_dir`` overwrite the output."""
    data_dir_hash = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{get_shared_dir(spark)}/wattsite/outputs-{data_dir_hash}/{report_name}"


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_reports")


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_prices(reports(spark, data_dir))


def prices_with_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized report prices after validating that they include the default hub."""
    prices_df = prices(spark, data_dir)
    require_hub(prices_df, DEFAULT_HUB)
    return prices_df


def panel(spark: SparkSession, data_dir: str) -> OrderedSeries:
    return report_panel(reports(spark, data_dir))


def measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> study.Measures:
    return study.measure_study(panel(spark, data_dir), folder=output_dir)


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_payloads(read_table(spark, data_dir, "report_payloads"))


def payload_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_prices(
        payloads.read_price_rows(decoded_payloads(spark, data_dir))
    )


def study_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_points(
        read_table(spark, data_dir, "point_lists").filter(
            col("list_name") == STUDY_LIST
        )
    )
