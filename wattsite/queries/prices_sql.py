"""DuckDB SQL for the price ingestion, normalization and data quality reports."""

from wattsite.queries.inputs_sql import FEED, LATEST, LISTED, PRICES, build_cadence_sql

_STUDY_FILTER_CTES = f"""{PRICES}, {LISTED},
names AS (SELECT settlement_point FROM listed WHERE list_name = 'candidates'),
dated AS (SELECT * FROM price_reports WHERE deliverydate BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
scanned AS (SELECT * FROM dated WHERE settlementpoint IN (FROM names) OR NOT EXISTS (FROM names))"""

SCAN_PRICE_REPORT = (
    f"WITH {_STUDY_FILTER_CTES} SELECT * EXCLUDE (landed_at) FROM scanned"
)

NORMALIZE_PRICES = (
    f"WITH {PRICES} SELECT row_id, settlement_point, ts, price FROM prices"
)

ORDERED_PRICES = f"""
WITH {PRICES}
SELECT row_id, settlement_point, ts, price,
       row_number() OVER (PARTITION BY settlement_point ORDER BY ts, row_id) AS series_position
FROM prices"""

NORMALIZE_FEED_PRICES = f"WITH {FEED} SELECT * FROM feed"

BACKFILL_HUB = f"""
WITH {_STUDY_FILTER_CTES},
own AS (SELECT * FROM prices SEMI JOIN scanned USING (row_id))
SELECT row_id, settlement_point, ts, price, false AS backfilled FROM own
UNION ALL
SELECT row_id, settlement_point, ts, price, true FROM prices SEMI JOIN dated USING (row_id)
WHERE settlement_point = 'HB_NORTH' AND NOT EXISTS (FROM own WHERE own.settlement_point = 'HB_NORTH')"""

WRITE_RAW_SNAPSHOT = "SELECT * EXCLUDE (landed_at) FROM price_reports"

REJECTED_REPORT_ROWS = f"""
WITH {PRICES}
SELECT row_id, settlementpoint, settlementpointprice,
       CASE WHEN settlementpoint IS NULL THEN 'no_point' WHEN ts IS NULL THEN 'no_time'
            WHEN settlementpointprice IS NULL THEN 'no_price' ELSE 'bad_price' END AS reason
FROM report ANTI JOIN prices USING (row_id)"""

UPSERT_LATEST_PRICES = f"WITH {LATEST} SELECT * FROM latest"

REPEATED_INTERVALS = f"""
WITH {PRICES}
SELECT settlement_point, ts, count(*) AS price_rows, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT landed_at) AS pulls,
       bool_or(dstflag IS TRUE) AS has_dst_row
FROM prices GROUP BY ALL HAVING count(*) > 1"""

INTERVAL_GAPS = f"""
WITH {PRICES},
gaps AS (
    SELECT settlement_point, ts,
           epoch(ts - lag(ts) OVER (PARTITION BY settlement_point ORDER BY ts))::BIGINT AS gap_seconds
    FROM prices
)
SELECT settlement_point, gap_seconds, count(*) AS gap_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM gaps WHERE gap_seconds IS NOT NULL GROUP BY ALL"""

INFER_CADENCE = f"""
WITH {PRICES}, {FEED}
SELECT 'price_reports' AS source_table, * FROM ({build_cadence_sql("prices")})
UNION ALL
SELECT 'price_feed', * FROM ({build_cadence_sql("feed")})"""

DAILY_COVERAGE = f"""
WITH {PRICES}
SELECT settlementpoint AS settlement_point, deliverydate, count(*) AS raw_rows,
       count(ts) FILTER (price IS NOT NULL) AS price_rows,
       count(DISTINCT ts) FILTER (price IS NOT NULL) AS priced_times,
       count(DISTINCT ts) FILTER (
           price IS NOT NULL AND ts IN (SELECT ts FROM prices WHERE settlementpoint = 'HB_NORTH')) AS hub_times
FROM report WHERE settlementpoint IS NOT NULL AND deliverydate IS NOT NULL GROUP BY ALL"""
