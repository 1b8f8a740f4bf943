"""Materialized views of the five-minute price feed. Each update function applies a micro-batch to one view."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    row_number,
    sort_array,
    struct,
    when,
)

from wattsite.functions.clock import price_date
from wattsite.market import DEFAULT_HUB, POINT, SPIKE_THRESHOLDS, TOLERANCE
from wattsite.operators import basis
from wattsite.operators.spreads import rows_per_cycle
from wattsite.operators.staging import broadcast_if_small, size_of, stage
from wattsite.plans.history import DATE_OF_TS, POINT_DAY, add_prices, prices_near
from wattsite.plans.incremental import refresh_daily_spreads
from wattsite.plans.prices import feed_prices
from wattsite.sources.store import TableSpec, TableStore
from wattsite.streaming.episodes import refresh_episodes

log = logging.getLogger(__name__)

FEED_INTERVAL_MINUTES = 5
WINDOW_ROWS = rows_per_cycle(FEED_INTERVAL_MINUTES)

_BASIS_SCHEMA = "message_id bigint, hub_message_id bigint, settlement_point string, ts timestamp_ntz, basis double"

PRICE_BOARD = TableSpec(
    "board",
    """settlement_point string, message_id bigint, ts timestamp_ntz, price double, rolling_mean double,
    recent array<struct<ts timestamp_ntz, seq bigint, price double>>""",
)
EXPOSURE = TableSpec(
    "exposure",
    """settlement_point string, price_date date, price_rows bigint, negative_rows bigint, above_500_rows bigint,
    above_1000_rows bigint, min_price double, max_price double""",
    "price_date",
)
BASIS = TableSpec("basis", _BASIS_SCHEMA, DATE_OF_TS)
ALERTS = TableSpec("alerts", f"{_BASIS_SCHEMA}, threshold double", DATE_OF_TS)


def update_price_board(
    store: TableStore, messages: DataFrame, window_rows: int = WINDOW_ROWS
) -> None:
    """Update each point's latest price and rolling mean in ``board``.

    Only the latest window per point is kept as state: a redelivered message is either
    deduplicated within that window or too old to affect the result.
    """
    stored_prices = store.read(PRICE_BOARD).select(POINT, inline("recent"))
    recency_window = Window.partitionBy(POINT).orderBy(desc("ts"), desc("seq"))
    board = (
        stored_prices.unionByName(feed_prices(messages))
        .distinct()
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= window_rows)
        .groupBy(POINT)
        .agg(
            sort_array(collect_list(struct("ts", "seq", "price")), asc=False).alias(
                "recent"
            ),
            when(count("*") == window_rows, avg("price")).alias("rolling_mean"),
        )
    )
    latest_exprs = [
        "recent[0].seq AS message_id",
        "recent[0].ts AS ts",
        "recent[0].price AS price",
    ]
    store.replace(PRICE_BOARD, board.selectExpr("*", *latest_exprs))


def update_exposure(store: TableStore, messages: DataFrame) -> None:
    """Merge new prices into each point's daily counts of negative and spike prices in ``exposure``."""
    conditions = {"price_rows": "true", "negative_rows": "price < 0"}
    conditions |= {
        f"above_{threshold}_rows": f"price > {threshold}"
        for threshold in SPIKE_THRESHOLDS
    }
    increments = _deduplicate_and_append_prices(store, messages).select(
        POINT,
        price_date(),
        *(
            expr(condition).cast("long").alias(name)
            for name, condition in conditions.items()
        ),
        col("price").alias("min_price"),
        col("price").alias("max_price"),
    )
    daily_groups = (
        store.read_near(EXPOSURE, increments)
        .unionByName(increments)
        .groupBy(*POINT_DAY)
    )
    count_aggs = [F.sum(name).alias(name) for name in conditions]
    min_max_aggs = [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    store.replace(EXPOSURE, daily_groups.agg(*count_aggs, *min_max_aggs))


def update_daily_spreads(
    store: TableStore, messages: DataFrame, window_rows: int = WINDOW_ROWS
) -> None:
    """Update ``daily_spreads``, recomputing earlier days affected by late-arriving prices."""
    refresh_daily_spreads(
        store, _deduplicate_and_append_prices(store, messages), window_rows
    )


def update_basis(
    store: TableStore, messages: DataFrame, hub: str = DEFAULT_HUB
) -> None:
    """Append newly matched pairs of point and hub prices to ``basis``."""
    store.append(BASIS, _get_new_hub_pairs(store, messages, hub))


def compute_alert_thresholds(
    price_history: DataFrame, hub: str = DEFAULT_HUB
) -> DataFrame:
    """Compute and stage each point's ``threshold``: the 99th percentile of its historical absolute basis."""
    thresholds = stage(
        basis.basis_tails(price_history, [hub]).selectExpr(
            POINT, "basis_abs_p99 AS threshold"
        )
    )
    if not size_of(thresholds).rows:
        log.warning(
            "The history has no usable prices of the hub %r, so no point can raise an alert.",
            hub,
        )
    return thresholds


def update_alerts(
    store: TableStore,
    messages: DataFrame,
    thresholds: DataFrame,
    hub: str = DEFAULT_HUB,
) -> None:
    """Append new hub pairs to ``alerts`` when their absolute basis exceeds the point's threshold."""
    pairs_with_thresholds = _get_new_hub_pairs(store, messages, hub).join(
        broadcast_if_small(thresholds), POINT
    )
    store.append(
        ALERTS, pairs_with_thresholds.filter(f"abs(basis) - threshold > {TOLERANCE}")
    )


def update_episodes(
    store: TableStore, messages: DataFrame, threshold: int = SPIKE_THRESHOLDS[0]
) -> None:
    """Update ``episodes``, extending or splitting existing episodes for late-arriving prices."""
    refresh_episodes(store, _deduplicate_and_append_prices(store, messages), threshold)


def _deduplicate_and_append_prices(store: TableStore, messages: DataFrame) -> DataFrame:
    """Deduplicate the batch against ``prices``, then append and return the new rows."""
    return add_prices(store, feed_prices(messages))


def _get_new_hub_pairs(store: TableStore, messages: DataFrame, hub: str) -> DataFrame:
    """Store new prices and return the point/hub pairs in which either side is new, regardless of arrival order."""
    stored_prices = prices_near(store, feed_prices(messages).select("ts"))
    new_prices = _deduplicate_and_append_prices(store, messages)
    new_point_pairs = basis.join_hub_prices(
        new_prices, basis.hub_series(stored_prices.unionByName(new_prices), hub)
    )
    new_hub_pairs = basis.join_hub_prices(
        stored_prices, basis.hub_series(new_prices, hub)
    )
    return new_point_pairs.unionByName(new_hub_pairs).withColumnsRenamed(
        {"seq": "message_id", "hub_seq": "hub_message_id"}
    )
