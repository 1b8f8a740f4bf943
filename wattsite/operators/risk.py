"""Monthly revenue proxies, revenue hurdles and downside risk (shortfall CVaR)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, first, percentile

from wattsite.functions.clock import year_month
from wattsite.market import POINT, TOLERANCE
from wattsite.operators.quantiles import group_quantiles

# Quantile of revenue across all point-months used as the default hurdle.
HURDLE_LEVEL = 0.25
# A point's tail months are those at or above this quantile of its shortfalls.
TAIL_LEVEL = 0.95


def monthly_revenue_proxy(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``r_i_m``, the mean daily spread per point and calendar month."""
    return (
        daily_df.filter("daily_3h_spread IS NOT NULL")
        .groupBy(*by, POINT, year_month("price_date"))
        .agg(count("*").alias("spread_days"), avg("daily_3h_spread").alias("r_i_m"))
    )


def expected_revenue(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the model target ``y``: each point's mean monthly revenue, with partial months weighted equally."""
    return monthly_df.groupBy(*by, POINT).agg(
        count("*").alias("month_count"), avg("r_i_m").alias("y")
    )


def revenue_hurdle(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    levels: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute monthly revenue percentiles per study: ``hurdle`` by default, or one column per entry in ``levels``."""
    hurdles = group_quantiles(
        monthly_df, by, col("r_i_m"), levels or {"hurdle": HURDLE_LEVEL}
    )
    return hurdles.drop("value_count")


def monthly_shortfall(monthly_df: DataFrame) -> DataFrame:
    """Add ``shortfall``, the amount by which ``r_i_m`` falls below ``hurdle``, floored at 0."""
    return monthly_df.withColumn("shortfall", expr("greatest(0D, hurdle - r_i_m)"))


def cvar_shortfall(shortfalls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the CVaR ``d_i``, the mean shortfall over each point's tail months.

    Each point has one row per month, so window partitions stay small.
    """
    threshold = percentile("shortfall", TAIL_LEVEL).over(Window.partitionBy(*by, POINT))
    tail_shortfall = expr(
        f"IF(shortfall >= shortfall_p95 - {TOLERANCE}, shortfall, NULL)"
    )
    return (
        shortfalls.withColumn("shortfall_p95", threshold)
        .groupBy(*by, POINT)
        .agg(
            count("*").alias("month_count"),
            first("hurdle").alias("hurdle"),
            first("shortfall_p95").alias("shortfall_p95"),
            count(tail_shortfall).alias("tail_months"),
            avg(tail_shortfall).alias("d_i"),
        )
    )
