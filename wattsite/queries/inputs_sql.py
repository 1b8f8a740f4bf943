"""Shared common table expressions (CTEs) for the DuckDB report queries."""

PRICES = r"""
report AS (
    SELECT *,
           deliverydate + to_minutes(deliveryhour::BIGINT * 60 + (deliveryinterval::BIGINT - 1) * 15) AS ts,
           CASE WHEN isfinite(number) THEN number END AS price
    FROM (
        SELECT *, TRY_CAST(regexp_extract(settlementpointprice,
                   '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE) AS number
        FROM price_reports)
),
prices AS (
    SELECT *, settlementpoint AS settlement_point
    FROM report WHERE settlementpoint IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
)"""

FEED = r"""
feed AS (
    SELECT DISTINCT message_id, settlement_point_name AS settlement_point,
           TRY_CAST(delivery_datetime AS TIMESTAMP) AS ts, spp AS price
    FROM price_feed
    WHERE settlement_point_name IS NOT NULL AND isfinite(spp) AND year(ts) > 0
      AND regexp_full_match(delivery_datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)"""

LISTED = r"""
listed AS (
    SELECT list_name, line_id,
           regexp_replace(line_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS settlement_point
    FROM point_lists WHERE settlement_point <> '' AND NOT starts_with(settlement_point, '#')
)"""

LATEST = f"""{PRICES},
latest AS (
    SELECT row_id, settlement_point, settlementpointtype AS point_type, ts,
           coalesce(dstflag, false) AS dst_flag, price, landed_at
    FROM prices
    QUALIFY row_number() OVER (
        PARTITION BY settlement_point, point_type, ts, dst_flag ORDER BY landed_at DESC, row_id DESC) = 1
)"""


def build_cadence_sql(prices: str) -> str:
    """Build SQL that infers the reporting interval and rolling window size of the table named by ``prices``."""
    return f"""
    SELECT gap_count, median_seconds,
           coalesce(round_even(median_seconds / 60, 0), 15)::BIGINT AS cadence_minutes,
           CASE WHEN cadence_minutes > 0
                THEN greatest(1, round_even(180 / cadence_minutes, 0))::BIGINT END AS window_rows
    FROM (
        SELECT count(gap) AS gap_count, median(gap) AS median_seconds
        FROM (SELECT epoch(ts - lag(ts) OVER (PARTITION BY settlement_point ORDER BY ts)) AS gap FROM {prices}))"""


DAILY_SPREAD_CTES = f"""{PRICES},
cadence AS ({build_cadence_sql("prices")}),
rolled AS (
    SELECT row_id, settlement_point, ts, price,
           CASE WHEN count(*) OVER cycle = window_rows THEN avg(price) OVER cycle END AS rolling_mean
    FROM (SELECT *, (SELECT window_rows FROM cadence) AS window_rows FROM prices)
    WINDOW cycle AS (PARTITION BY settlement_point ORDER BY ts, row_id ROWS window_rows - 1 PRECEDING)
),
daily AS (
    SELECT settlement_point, ts::DATE AS price_date, max(rolling_mean) - min(rolling_mean) AS daily_3h_spread
    FROM rolled WHERE rolling_mean IS NOT NULL GROUP BY ALL
),
monthly AS (
    SELECT settlement_point, strftime(price_date, '%Y-%m') AS year_month,
           count(*) AS spread_days, avg(daily_3h_spread) AS r_i_m
    FROM daily GROUP BY ALL
)"""

# Must follow PRICES in the WITH clause.
BASIS_CTES = """
basis AS (
    SELECT own.row_id, hub.row_id AS hub_row_id, own.settlement_point, ts, own.price,
           hub.price AS hub_price, own.price - hub.price AS basis
    FROM prices own JOIN prices hub USING (ts) WHERE hub.settlement_point = 'HB_NORTH'
)"""

# Must follow BASIS_CTES in the WITH clause. Each point is also paired with itself.
CORRELATION_CTES = """
cells AS (SELECT settlement_point, ts, avg(basis) AS basis FROM basis GROUP BY ALL),
correlations AS (
    SELECT a.settlement_point AS point_a, b.settlement_point AS point_b, count(*) AS shared_times,
           CASE WHEN max(a.basis) - min(a.basis) > 1e-9 AND max(b.basis) - min(b.basis) > 1e-9
                THEN corr(a.basis, b.basis) END AS rho
    FROM cells a JOIN cells b ON a.ts = b.ts AND a.settlement_point <= b.settlement_point GROUP BY ALL
)"""

# Must follow DAILY_SPREAD_CTES in the WITH clause.
DOWNSIDE_RISK_CTES = """
shortfalls AS (
    SELECT settlement_point, year_month, r_i_m, quantile_cont(r_i_m, 0.25) OVER () AS hurdle,
           greatest(0, hurdle - r_i_m) AS shortfall
    FROM monthly
),
downside AS (
    SELECT settlement_point, count(*) AS month_count, hurdle, shortfall_p95,
           count(*) FILTER (shortfall >= shortfall_p95 - 1e-9) AS tail_months,
           avg(shortfall) FILTER (shortfall >= shortfall_p95 - 1e-9) AS d_i
    FROM (SELECT *, quantile_cont(shortfall, 0.95) OVER (PARTITION BY settlement_point) AS shortfall_p95
          FROM shortfalls)
    GROUP BY ALL
)"""
