"""DuckDB queries for the expected output of the streaming jobs after all messages are processed."""

from wattsite.queries.basis_sql import BASIS_TAIL
from wattsite.queries.inputs_sql import FEED

_ROLLING_MEAN_CTES = f"""{FEED},
rolled AS (
    SELECT *, CASE WHEN count(*) OVER cycle = 36 THEN avg(price) OVER cycle END AS rolling_mean,
           count(*) FILTER (price <= 500) OVER series AS calm_before, lead(ts) OVER series IS NULL AS is_last
    FROM feed
    WINDOW series AS (PARTITION BY settlement_point ORDER BY ts, message_id),
           cycle AS (PARTITION BY settlement_point ORDER BY ts, message_id ROWS 35 PRECEDING)
)"""

STREAM_LATEST_PRICES = f"""
WITH {_ROLLING_MEAN_CTES} SELECT settlement_point, message_id, ts, price, rolling_mean FROM rolled WHERE is_last"""

STREAM_PRICE_EXPOSURE = f"""
WITH {FEED}
SELECT settlement_point, ts::DATE AS price_date, count(*) AS price_rows, count(*) FILTER (price < 0) AS negative_rows,
       count(*) FILTER (price > 500) AS above_500_rows, count(*) FILTER (price > 1000) AS above_1000_rows,
       min(price) AS min_price, max(price) AS max_price
FROM feed GROUP BY ALL"""

STREAM_DAILY_SPREAD = f"""
WITH {_ROLLING_MEAN_CTES}
SELECT settlement_point, ts::DATE AS price_date, max(rolling_mean) - min(rolling_mean) AS daily_3h_spread
FROM rolled WHERE rolling_mean IS NOT NULL GROUP BY ALL"""

STREAM_SPIKE_EPISODES = f"""
WITH {_ROLLING_MEAN_CTES}
SELECT first(message_id ORDER BY ts, message_id) AS first_message_id, settlement_point, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS length_rows, max(price) AS peak_price, bool_or(is_last) AS is_open
FROM rolled WHERE price > 500 GROUP BY settlement_point, calm_before"""

STREAM_HUB_BASIS = f"""
WITH {FEED}
SELECT own.message_id, hub.message_id AS hub_message_id, own.settlement_point, ts, own.price - hub.price AS basis
FROM feed own JOIN feed hub USING (ts) WHERE hub.settlement_point = 'HB_NORTH'"""

STREAM_EXTREME_BASIS_ALERTS = f"""
SELECT live.*, basis_abs_p99 AS threshold FROM ({STREAM_HUB_BASIS}) live JOIN ({BASIS_TAIL}) USING (settlement_point)
WHERE abs(basis) - basis_abs_p99 > 1e-9"""
