"""DuckDB queries for the spread, negative price and spike reports."""

from wattsite.queries.inputs_sql import DAILY_SPREAD_CTES, LATEST, PRICES

_EPISODE_CTES = f"""{PRICES},
levelled AS (SELECT *, unnest([500, 1000])::BIGINT AS threshold FROM prices),
episodes AS (
    SELECT threshold, first(row_id ORDER BY ts, row_id) AS first_row_id, settlement_point,
           min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS length_rows,
           max(price) AS peak_price, avg(price) AS mean_price
    FROM (SELECT *, count(*) FILTER (price <= threshold) OVER (
                        PARTITION BY settlement_point, threshold ORDER BY ts, row_id) AS calm_before
          FROM levelled)
    WHERE price > threshold GROUP BY threshold, settlement_point, calm_before
)"""

ROLLING_MEAN_PRICE = f"""
WITH {DAILY_SPREAD_CTES}
SELECT * REPLACE (CASE WHEN abs(rolling_mean) <= 1e-9 THEN 0 ELSE rolling_mean END AS rolling_mean) FROM rolled"""

DAILY_SPREAD = f"WITH {DAILY_SPREAD_CTES} SELECT * FROM daily"

SETTLED_DAILY_SPREAD = f"""
WITH {LATEST},
settled AS (SELECT settlement_point, ts - INTERVAL 1 HOUR AS ts, avg(price) AS price FROM latest GROUP BY ALL),
rolled AS (
    SELECT *, avg(price) OVER cycle AS rolling_mean FROM settled
    WINDOW cycle AS (PARTITION BY settlement_point ORDER BY ts ROWS 11 PRECEDING)
    QUALIFY count(*) OVER cycle = 12
)
SELECT settlement_point, ts::DATE AS price_date, count(*) AS mean_count,
       max(rolling_mean) - min(rolling_mean) AS daily_3h_spread
FROM rolled GROUP BY ALL"""

SPREAD_STATS = f"""
WITH {DAILY_SPREAD_CTES}
SELECT settlement_point, count(*) AS spread_days, quantile_cont(daily_3h_spread, 0.9) AS spread_p90,
       quantile_cont(daily_3h_spread, 0.95) AS spread_p95, avg(daily_3h_spread) AS spread_mean
FROM daily GROUP BY ALL"""

NEGATIVE_PRICE_FREQUENCY = f"""
WITH {PRICES}
SELECT settlement_point, count(*) AS price_rows, count(*) FILTER (price < 0) AS negative_rows,
       negative_rows / price_rows AS cheap_freq_lt0
FROM prices GROUP BY settlement_point"""

SPIKE_EXPOSURE = f"""
WITH {_EPISODE_CTES},
shares AS (
    SELECT settlement_point, threshold, count(*) FILTER (price > threshold) AS spike_rows,
           avg((price > threshold)::INT) AS spike_freq
    FROM levelled GROUP BY ALL
),
runs AS (SELECT settlement_point, threshold, count(*) AS runs, avg(length_rows) AS length FROM episodes GROUP BY ALL)
SELECT shares.*, coalesce(runs, 0) AS run_count, coalesce(length, 0) AS spike_runlen
FROM shares LEFT JOIN runs USING (settlement_point, threshold)"""

SPIKE_EPISODES = f"WITH {_EPISODE_CTES} SELECT * FROM episodes"
