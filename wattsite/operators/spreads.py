"""Cadence, rolling means and daily spreads for estimating a three-hour battery's daily revenue.

Windows are row-based rather than time-based, so they span midnight and gaps. All points share one cadence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, percentile, row_number, when

from wattsite.errors import ZeroCadenceError
from wattsite.functions.clock import price_date, seconds_between
from wattsite.market import BATTERY_MINUTES, INTERVAL_MINUTES, POINT
from wattsite.operators.panel import get_study_keys
from wattsite.operators.quantiles import group_quantiles
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import stage


def interval_gaps(panel: OrderedSeries) -> DataFrame:
    """Add ``gap_seconds``, the time since the point's previous price, or null for its first price."""
    df = panel.with_previous(previous_ts="ts").rows
    return df.withColumn("gap_seconds", seconds_between(col("previous_ts"), col("ts")))


def infer_cadence(panel: OrderedSeries) -> DataFrame:
    """Compute the median gap across all points and the number of rows per battery cycle for each study.

    With no gaps to measure, the cadence defaults to the standard reporting interval.
    ``window_rows`` is null if the cadence is zero minutes.
    """
    study_keys = get_study_keys(panel)
    gap_counts = stage(interval_gaps(panel).groupBy(*study_keys, "gap_seconds").count())
    medians = group_quantiles(
        gap_counts,
        study_keys,
        col("gap_seconds"),
        {"median_seconds": 0.5},
        col("count"),
    )
    all_studies = medians.unionByName(
        gap_counts.select(*study_keys), allowMissingColumns=True
    )
    cadence_sql = (
        f"coalesce(CAST(bround(median_seconds / 60) AS BIGINT), {INTERVAL_MINUTES})"
    )
    window_rows_sql = (
        f"greatest(1, CAST(bround({BATTERY_MINUTES} / cadence_minutes) AS BIGINT))"
    )
    return (
        all_studies.groupBy(*study_keys)
        .agg(
            expr("coalesce(max(value_count), 0)").alias("gap_count"),
            F.max("median_seconds").alias("median_seconds"),
        )
        .withColumn("cadence_minutes", expr(cadence_sql))
        .withColumn(
            "window_rows", expr(f"IF(cadence_minutes > 0, {window_rows_sql}, NULL)")
        )
    )


def rows_per_cycle(interval_minutes: int) -> int:
    """Return the number of rows per battery cycle for a known reporting interval."""
    return round(BATTERY_MINUTES / interval_minutes) or 1


def infer_window_rows(panel: OrderedSeries) -> int:
    """Infer the number of rows per battery cycle for a single-study panel."""
    cadence = infer_cadence(panel).first()
    if cadence.window_rows is None:
        raise ZeroCadenceError(
            f"The cadence is zero minutes: the median gap between prices is {cadence.median_seconds} s. "
            "Remove repeated pulls, or state the reporting interval."
        )
    return cadence.window_rows


def trailing_mean(window: WindowSpec, window_rows: int) -> Column:
    """Return the mean of the last ``window_rows`` prices, or null until the window is full."""
    total = F.sum("price").over(window.rowsBetween(1 - window_rows, 0))
    return when(row_number().over(window) >= window_rows, total / window_rows)


def rolling_mean_price(
    panel: OrderedSeries, window_rows: int | None = None
) -> DataFrame:
    """Add ``rolling_mean``, the average price of a battery cycle ending at each row."""
    size = window_rows or infer_window_rows(panel)
    return panel.with_lookback(
        size - 1, lambda window: {"rolling_mean": trailing_mean(window, size)}
    ).rows


def spread_of_means() -> Column:
    """Return an aggregate expression for the maximum minus the minimum rolling mean, regardless of time order."""
    return expr("max(rolling_mean) - min(rolling_mean)").alias("daily_3h_spread")


def daily_spread(panel: OrderedSeries, window_rows: int | None = None) -> DataFrame:
    """Compute the spread per point and date from full windows, assigning each window to the date of its last row."""
    return (
        rolling_mean_price(panel, window_rows)
        .filter("rolling_mean IS NOT NULL")
        .groupBy(*panel.keys, price_date())
        .agg(count("*").alias("mean_count"), spread_of_means())
    )


def spread_features() -> list[Column]:
    """Return aggregate expressions for the p90, p95 and mean of daily spreads.

    Each point has one spread per day, so the memory used by ``percentile`` is bounded by the number of days.
    """
    tail = percentile("daily_3h_spread", [0.9, 0.95])
    return [
        tail[0].alias("spread_p90"),
        tail[1].alias("spread_p95"),
        avg("daily_3h_spread").alias("spread_mean"),
    ]


def spread_stats(daily_spreads: DataFrame, keys: Sequence[str] = (POINT,)) -> DataFrame:
    """Compute the count, upper percentiles and mean of each point's daily spreads."""
    return daily_spreads.groupBy(*keys).agg(
        count("daily_3h_spread").alias("spread_days"), *spread_features()
    )
