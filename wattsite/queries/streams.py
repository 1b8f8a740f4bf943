"""Streaming queries, each run until its input table is fully processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattsite.plans import incremental, ingest
from wattsite.queries import inputs
from wattsite.session import make_scratch_path
from wattsite.sources.store import TableStore
from wattsite.sources.tables import stream_table, get_table_path
from wattsite.streaming import feed
from wattsite.streaming.episodes import EPISODES
from wattsite.streaming.runner import BatchUpdateFn, drain_stream


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming response payloads and append their prices to a table exactly once."""
    return _run_stream_to_completion(
        spark, data_dir, ingest.ingest_payloads, "report_payloads"
    ).read(ingest.PRICES)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each settlement point's latest price and three-hour rolling mean."""
    return (
        _run_stream_to_completion(spark, data_dir, feed.update_price_board)
        .read(feed.PRICE_BOARD)
        .drop("recent")
    )


def stream_price_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count negative and spike prices per point and day."""
    return _run_stream_to_completion(spark, data_dir, feed.update_exposure).read(
        feed.EXPOSURE
    )


def stream_daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's daily spread from the live feed, updating it for late-arriving prices."""
    spreads = _run_stream_to_completion(
        spark, data_dir, feed.update_daily_spreads
    ).read(incremental.DAILY_SPREADS)
    return spreads.filter("daily_3h_spread IS NOT NULL").drop("price_rows", "hours")


def stream_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track episodes of prices above 500 and whether each is still open."""
    return _run_stream_to_completion(spark, data_dir, feed.update_episodes).read(
        EPISODES
    )


def stream_hub_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live prices to hub prices on timestamp, regardless of arrival order."""
    return _run_stream_to_completion(spark, data_dir, feed.update_basis).read(
        feed.BASIS
    )


def stream_extreme_basis_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a point's absolute basis exceeds its historical 99th percentile."""
    thresholds = feed.compute_alert_thresholds(inputs.prices(spark, data_dir))
    return _run_stream_to_completion(
        spark, data_dir, partial(feed.update_alerts, thresholds=thresholds)
    ).read(feed.ALERTS)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    update_fn: BatchUpdateFn,
    table_name: str = "price_feed",
) -> TableStore:
    stream_df = stream_table(spark, get_table_path(data_dir, table_name), table_name)
    return drain_stream(stream_df, make_scratch_path(spark, "stream"), update_fn)
