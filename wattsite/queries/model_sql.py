"""DuckDB SQL for the feature and ridge model reports."""

from wattsite.market import FEATURES
from wattsite.queries.basis_sql import basis_measures
from wattsite.queries.inputs_sql import (
    BASIS_CTES,
    DAILY_SPREAD_CTES,
    DOWNSIDE_RISK_CTES,
)

_FEATURE_COLUMNS_SQL = ", ".join(FEATURES)


def _build_feature_ctes(group_keys: str) -> str:
    """Build the CTEs ending in ``features``, grouped by ``group_keys``, which may include ``year_month``."""
    return f"""{DAILY_SPREAD_CTES}, {BASIS_CTES},
of_spreads AS (
    SELECT {group_keys}, quantile_cont(daily_3h_spread, 0.9) AS spread_p90,
           quantile_cont(daily_3h_spread, 0.95) AS spread_p95, avg(daily_3h_spread) AS spread_mean
    FROM (SELECT *, strftime(price_date, '%Y-%m') AS year_month FROM daily) GROUP BY ALL
),
of_prices AS (
    SELECT {group_keys}, avg((price < 0)::INT) AS cheap_freq_lt0,
           avg((price > 500)::INT) AS spike_freq_gt500, avg((price > 1000)::INT) AS spike_freq_gt1000,
           count_if(price > 500) / greatest(1, count_if(price > 500 AND earlier <= 500)) AS spike_runlen_gt500,
           count_if(price > 1000) / greatest(1, count_if(price > 1000 AND earlier <= 1000)) AS spike_runlen_gt1000
    FROM (SELECT *, strftime(ts, '%Y-%m') AS year_month,
                 lag(price, 1, 0) OVER (PARTITION BY {group_keys} ORDER BY ts, row_id) AS earlier
          FROM prices)
    GROUP BY ALL
),
of_basis AS ({basis_measures("(SELECT *, strftime(ts, '%Y-%m') AS year_month FROM basis)", group_keys)}),
features AS (
    SELECT {group_keys}, {_FEATURE_COLUMNS_SQL} FROM of_spreads JOIN of_prices USING ({group_keys}) LEFT JOIN of_basis USING ({group_keys})
)"""


_TRAINING_CTES = f"""{_build_feature_ctes("settlement_point")},
training AS (
    SELECT * FROM features JOIN (SELECT settlement_point, avg(r_i_m) AS y FROM monthly GROUP BY ALL)
    USING (settlement_point) WHERE basis_abs_p95 IS NOT NULL
),
scaled AS (
    SELECT settlement_point, y, feature, list_position({list(FEATURES)}, feature)::BIGINT AS k, feature_value,
           CASE WHEN stddev_pop(feature_value) OVER alike < 1e-9 THEN 0
                ELSE (feature_value - avg(feature_value) OVER alike) / stddev_pop(feature_value) OVER alike
           END AS z_score
    FROM training UNPIVOT (feature_value FOR feature IN ({_FEATURE_COLUMNS_SQL}))
    WINDOW alike AS (PARTITION BY feature)
)"""

# Solve the ridge normal equations by Gauss-Jordan elimination. Column 0 holds the right-hand side.
SCORECARD_CTES = f"""{_TRAINING_CTES}, {DOWNSIDE_RISK_CTES},
equations AS (
    SELECT a.k AS i, b.k AS j, sum(a.z_score * b.z_score) + (a.k = b.k)::INT AS entry
    FROM scaled a JOIN scaled b USING (settlement_point) GROUP BY a.k, b.k
    UNION ALL
    SELECT k, 0, sum(z_score * y) FROM scaled GROUP BY k
),
elimination AS (
    SELECT 1 AS step, * FROM equations
    UNION ALL
    SELECT step + 1, i, j, CASE WHEN i = step THEN ratio ELSE entry - factor * ratio END
    FROM (
        SELECT *, max(entry) FILTER (j = step) OVER (PARTITION BY i) AS factor,
               max(entry) FILTER (i = step) OVER (PARTITION BY j)
                   / max(entry) FILTER (i = step AND j = step) OVER () AS ratio
        FROM elimination WHERE step <= {len(FEATURES)})
),
weights AS (SELECT i AS k, entry AS weight FROM elimination WHERE step > {len(FEATURES)} AND j = 0),
contributions AS (
    SELECT settlement_point, feature, feature_value, z_score, weight, z_score * weight AS contribution,
           sum(z_score * weight) OVER (PARTITION BY settlement_point) AS v_i
    FROM scaled JOIN weights USING (k)
),
scorecard AS (
    SELECT settlement_point, v_i, d_i, {_FEATURE_COLUMNS_SQL}
    FROM features JOIN downside USING (settlement_point)
    JOIN (SELECT settlement_point, any_value(v_i) AS v_i FROM contributions GROUP BY ALL) USING (settlement_point)
)"""

NODE_FEATURES = f"WITH {_build_feature_ctes('settlement_point')} SELECT * FROM features"

MONTHLY_NODE_FEATURES = (
    f"WITH {_build_feature_ctes('settlement_point, year_month')} SELECT * FROM features"
)

MODELLED_POINTS = f"WITH {_TRAINING_CTES} SELECT * FROM training"

STANDARDIZE_FEATURES = f"""
WITH {_TRAINING_CTES}
SELECT * FROM (SELECT settlement_point, feature, z_score FROM scaled) PIVOT (max(z_score) FOR feature IN {FEATURES})"""

RIDGE_WEIGHTS = f"""
WITH RECURSIVE {SCORECARD_CTES} SELECT {list(FEATURES)}[k] AS feature, k AS feature_position, weight FROM weights"""

NODE_SCORECARD = f"WITH RECURSIVE {SCORECARD_CTES} SELECT * FROM scorecard"

SCORE_CONTRIBUTIONS = f"WITH RECURSIVE {SCORECARD_CTES} SELECT * FROM contributions"
