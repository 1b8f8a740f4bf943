"""DuckDB SQL for the monthly revenue and downside risk reports."""

from wattsite.queries.inputs_sql import DAILY_SPREAD_CTES, DOWNSIDE_RISK_CTES, PRICES

MONTHLY_REVENUE_PROXY = f"WITH {DAILY_SPREAD_CTES} SELECT * FROM monthly"

INCREMENTAL_MONTHLY_PROXY = f"""
WITH {PRICES},
rolled AS (
    SELECT *, avg(price) OVER cycle AS rolling_mean FROM prices
    WINDOW cycle AS (PARTITION BY settlement_point ORDER BY ts, row_id ROWS 11 PRECEDING)
    QUALIFY count(*) OVER cycle = 12
),
daily AS (
    SELECT settlement_point, ts::DATE AS price_date, max(rolling_mean) - min(rolling_mean) AS spread
    FROM rolled GROUP BY ALL
)
SELECT settlement_point, strftime(price_date, '%Y-%m') AS year_month, count(*) AS spread_days, avg(spread) AS r_i_m
FROM daily GROUP BY ALL"""

EXPECTED_REVENUE = f"""
WITH {DAILY_SPREAD_CTES} SELECT settlement_point, count(*) AS month_count, avg(r_i_m) AS y FROM monthly GROUP BY ALL"""

REVENUE_HURDLE = f"WITH {DAILY_SPREAD_CTES}, {DOWNSIDE_RISK_CTES} SELECT DISTINCT hurdle FROM shortfalls"

MONTHLY_SHORTFALL = (
    f"WITH {DAILY_SPREAD_CTES}, {DOWNSIDE_RISK_CTES} SELECT * FROM shortfalls"
)

CVAR_SHORTFALL = (
    f"WITH {DAILY_SPREAD_CTES}, {DOWNSIDE_RISK_CTES} SELECT * FROM downside"
)
