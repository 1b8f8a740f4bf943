"""Data quality for price reports: completeness metrics, duplicate detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from wattsite.functions.clock import add_minutes
from wattsite.market import DEFAULT_HUB, POINT
from wattsite.operators.normalize import normalize_prices
from wattsite.operators.panel import price_panel
from wattsite.operators.series import OrderedSeries
from wattsite.operators.spreads import daily_spread, interval_gaps
from wattsite.operators.staging import broadcast_if_small

# Deduplication key: a quote ingested later supersedes an earlier one with the same key.
QUOTE_KEY = (POINT, "point_type", "ts", "dst_flag")


def report_quotes(reports: DataFrame) -> DataFrame:
    """Return valid prices with the columns needed to distinguish corrections from separate quotes."""
    extra_cols = [
        "row_id",
        "landed_at",
        col("settlementpointtype").alias("point_type"),
        expr("dstflag IS TRUE").alias("dst_flag"),
    ]
    return normalize_prices(reports, keep=extra_cols).select(
        "row_id", *QUOTE_KEY, "price", "landed_at"
    )


def latest_quotes(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on ``by`` and ``QUOTE_KEY``, keeping the latest ``landed_at``, then the highest ``row_id``."""
    # Spark sorts by these keys. Data is ingested in roughly timestamp order, so leading with ts is fastest.
    keys = list(dict.fromkeys([*by, "ts", *QUOTE_KEY]))
    struct_cols = dict.fromkeys(
        [
            "landed_at",
            "row_id",
            "price",
            *(name for name in quotes.columns if name not in keys),
        ]
    )
    latest_df = quotes.groupBy(keys).agg(F.max(struct(*struct_cols)).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(quotes.columns)


def settled_prices(latest_df: DataFrame) -> DataFrame:
    """Average prices per point and timestamp, then shift back one hour for the hour-ending convention."""
    avg_prices = latest_df.groupBy(POINT, "ts").agg(
        avg("price").alias("price"), F.min("row_id").alias("seq")
    )
    return avg_prices.withColumn("ts", add_minutes(col("ts"), -60))


def settled_daily_spread(
    quotes: DataFrame, window_rows: int, outline: DataFrame
) -> DataFrame:
    """Apply ``latest_quotes``, ``settled_prices`` and ``daily_spread``. See ``price_panel`` for ``outline``.

    Non-skewed points are shuffled once, and all three steps reuse that partitioning.
    Only skewed points that are too large for a single task are reshuffled at each step.
    """

    def get_settled_prices(df: DataFrame) -> DataFrame:
        return settled_prices(latest_quotes(df))

    panel = price_panel(get_settled_prices(quotes), outline=outline)
    non_skewed_df = quotes.filter(~panel.is_long) if panel.is_split else quotes
    daily_df = daily_spread(
        OrderedSeries(
            get_settled_prices(non_skewed_df.repartition(POINT)),
            panel.keys,
            panel.order,
        ),
        window_rows,
    )
    if not panel.is_split:
        return daily_df
    return daily_df.unionByName(
        daily_spread(panel.with_rows(panel.rows.filter(panel.is_long)), window_rows)
    )


def repeated_intervals(quotes: DataFrame) -> DataFrame:
    """Summarize duplicate (point, timestamp) keys, which distort row-based windows and fan out the basis join."""
    keys = [POINT, "ts"]
    # Two distinct counts triple the shuffled rows, so filter to the duplicate keys first.
    duplicate_keys = quotes.groupBy(keys).count().filter("count > 1").select(keys)
    return (
        quotes.join(broadcast_if_small(duplicate_keys), keys, "left_semi")
        .groupBy(keys)
        .agg(
            count("*").alias("price_rows"),
            count_distinct(col("price") + 0.0).alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count_distinct("landed_at").alias("pulls"),
            bool_or("dst_flag").alias("has_dst_row"),
        )
    )


def gap_profile(panel: OrderedSeries) -> DataFrame:
    """Count gaps between consecutive prices by point and duration, with their first and last occurrence."""
    return (
        interval_gaps(panel)
        .filter("gap_seconds IS NOT NULL")
        .groupBy(*panel.keys, "gap_seconds")
        .agg(
            count("*").alias("gap_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def daily_coverage(reports: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Count raw rows, valid prices, priced timestamps and those shared with the hub, per point and delivery date."""
    keys = [POINT, "deliverydate"]
    prices = normalize_prices(reports, keep=["deliverydate"])
    hub_times = (
        prices.filter(col(POINT) == hub)
        .select("ts")
        .distinct()
        .withColumn("hub_times", lit(1))
    )
    interval_counts = (
        prices.groupBy(*keys, "ts")
        .agg(count("*").alias("price_rows"), lit(1).alias("priced_times"))
        .join(broadcast_if_small(hub_times), "ts", "left")
    )
    raw_df = reports.selectExpr(
        f"settlementpoint AS {POINT}", "deliverydate", "1 AS raw_rows"
    ).dropna()
    count_cols = ("raw_rows", "price_rows", "priced_times", "hub_times")
    return (
        raw_df.unionByName(interval_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )
