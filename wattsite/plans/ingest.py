"""Exactly-once ingestion of stored responses into a price table."""

from pyspark.sql import DataFrame

from wattsite.operators import payloads
from wattsite.operators.staging import run_in_parallel, persisted
from wattsite.sources.store import TableSpec, TableStore

# Duplicate responses are identical rows, so they land in the same fetch date partition.
_FETCH_DATE = "CAST(fetched_at AS DATE)"
_KEY_SCHEMA = "payload_id bigint, fetched_at timestamp_ntz"

LEDGER = TableSpec(
    "ledger", f"{_KEY_SCHEMA}, shape string, usable boolean", _FETCH_DATE
)
QUARANTINE = TableSpec(
    "quarantine",
    f"{_KEY_SCHEMA}, row_no bigint, reason string, content string",
    _FETCH_DATE,
)
PRICES = TableSpec(
    "prices",
    "payload_id bigint, row_no bigint, settlement_point string, ts timestamp_ntz, price double",
    "CAST(ts AS DATE)",
)


def ingest_payloads(store: TableStore, responses: DataFrame) -> None:
    """Append prices from responses not yet in the ``ledger``, and quarantine their invalid records.

    Inside a transaction the three tables are updated atomically, which makes the load idempotent.
    """
    new_responses = responses.join(
        store.read_near(LEDGER, responses), "payload_id", "left_anti"
    )
    with persisted(payloads.decode_payloads(new_responses)) as decoded, persisted(
        payloads.read_price_rows(decoded)
    ) as rows:
        rows.count()
        run_in_parallel(
            store.spark,
            lambda: store.append(PRICES, payloads.payload_prices(rows)),
            lambda: store.append(QUARANTINE, payloads.payload_rejects(decoded, rows)),
            lambda: store.append(LEDGER, decoded),
        )
