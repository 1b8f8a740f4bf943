"""Reports on daily spreads, negative prices and price spikes."""

from pyspark.sql import DataFrame, SparkSession

from wattsite.market import INTERVAL_MINUTES, POINT, TOLERANCE
from wattsite.operators import exposure, quality, spreads
from wattsite.operators.normalize import ReportFormat, row_positions
from wattsite.operators.staging import stage
from wattsite.queries import inputs


def rolling_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its trailing three-hour mean, a battery's effective charge or discharge price."""
    rolling_df = spreads.rolling_mean_price(inputs.panel(spark, data_dir))
    snap_to_zero_expr = (
        f"IF(abs(rolling_mean) <= {TOLERANCE}, 0D, rolling_mean) AS rolling_mean"
    )
    return rolling_df.selectExpr(
        "seq AS row_id", POINT, "ts", "price", snap_to_zero_expr
    )


def daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's daily spread between its highest and lowest three-hour mean price."""
    with inputs.panel(spark, data_dir).cached() as panel:
        return stage(spreads.daily_spread(panel).drop("mean_count"))


def settled_daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spreads from corrected, deduplicated prices using the hour-ending convention."""
    reports_df = inputs.reports(spark, data_dir)
    quotes_df = quality.report_quotes(reports_df)
    positions_df = row_positions(reports_df, ReportFormat(hour_ending=True))
    return quality.settled_daily_spread(
        quotes_df, spreads.rows_per_cycle(INTERVAL_MINUTES), positions_df
    )


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and upper percentiles of each point's daily spreads."""
    with inputs.panel(spark, data_dir).cached() as panel:
        return stage(spreads.spread_stats(spreads.daily_spread(panel)))


def negative_price_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's frequency of negative prices, when a battery would be paid to charge."""
    return exposure.negative_price_frequency(inputs.prices(spark, data_dir))


def spike_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and average run length of prices above 500 and 1000 for each point."""
    return exposure.spike_exposure(inputs.panel(spark, data_dir))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price spike with its start, end, length, and peak and mean price."""
    return exposure.spike_episodes(inputs.panel(spark, data_dir)).selectExpr(
        "threshold",
        "first_seq AS first_row_id",
        POINT,
        "start_ts",
        "end_ts",
        "length_rows",
        "peak_price",
        "mean_price",
    )
