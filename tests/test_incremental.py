"""Stored tables reach the same state regardless of input batching, replays or interruptions."""

import random
from datetime import date

import pytest

from tests import brute_force as slow
from tests import odd_market
from tests.helpers import (
    PRICE_SCHEMA,
    assert_same,
    make_df,
    price_rows,
    collect_dicts,
    rows,
)
from wattsite import normalize_prices
from wattsite.plans import ingest
from wattsite.sources.store import TableStore
from wattsite.sources.tables import SCHEMAS, read_table, stream_table
from wattsite.streaming import feed
from wattsite.streaming.runner import drain_stream


def test_history_without_hub_raises_no_alerts(spark, tmp_path, caplog):
    thresholds = feed.compute_alert_thresholds(
        make_df(spark, price_rows({"A": [1, 2]}), PRICE_SCHEMA)
    )
    store = TableStore(spark, str(tmp_path))
    messages = to_feed_messages(price_rows({"A": [900], "HB_NORTH": [1]}))
    feed.update_alerts(
        store, make_df(spark, messages, SCHEMAS["price_feed"]), thresholds
    )
    assert (
        store.read(feed.ALERTS).isEmpty()
        and "no point can raise an alert" in caplog.text
    )


def to_feed_messages(prices):
    return [(seq, ts, str(ts), point, price) for point, ts, seq, price in prices]


def run_with_restart(spark, base_dir, table_name, input_batches, update):
    """Stream each input batch in a separate run that resumes from the previous checkpoint.

    The first batch simulates a replay: it is already applied to the store but not committed to Spark's checkpoint.
    """
    (base_dir / "arrivals").mkdir()
    batch_sizes = []

    def update_spy(store, batch):
        batch_sizes.append(batch.count())
        update(store, batch)

    for index, records in enumerate(input_batches):
        odd_market.write_table(
            f"{base_dir}/arrivals/{index}.parquet", table_name, records
        )
        if not index:
            tables = TableStore(spark, f"{base_dir}/tables")
            with tables.transaction():
                update(tables, spark.read.parquet(f"{base_dir}/arrivals"))
        tables = drain_stream(
            stream_table(spark, f"{base_dir}/arrivals", table_name, 1),
            f"{base_dir}/tables",
            update_spy,
        )
    assert batch_sizes == [len(records) for records in input_batches]
    return tables


def test_each_response_is_loaded_or_quarantined_once(spark, odd_tables, tmp_path):
    responses = odd_market.make_payload_rows()
    input_batches = [responses[::2], responses[1:]]
    tables = run_with_restart(
        spark, tmp_path, "report_payloads", input_batches, ingest.ingest_payloads
    )
    prices = slow.payload_prices(odd_tables)
    assert_same(
        tables.read(ingest.PRICES),
        [(*seq, point, ts, price) for point, ts, seq, price in prices],
    )

    decoded = slow.read_responses(odd_tables)
    quarantine = collect_dicts(tables.read(ingest.QUARANTINE))
    expected = {
        (key, n + 1)
        for key, response in decoded.items()
        if response.usable
        for n in range(len(response.rows))
    }
    expected |= {
        (key, None) for key, response in decoded.items() if not response.usable
    }
    expected -= {price[2] for price in prices}
    assert_same([(row["payload_id"], row["row_no"]) for row in quarantine], expected)
    assert {row["reason"] for row in quarantine} == {
        *(
            "unreadable",
            "no_table",
            "no_point_column",
            "no_price_column",
            "no_time_column",
        ),
        *("no_point", "no_time", "no_price", "bad_price"),
    }
    assert '["2025-02-30",2,"X",0,1]' in [row["content"] for row in quarantine]
