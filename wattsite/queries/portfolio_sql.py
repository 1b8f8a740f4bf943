"""DuckDB SQL for the candidate and portfolio reports."""

from wattsite.queries.inputs_sql import CORRELATION_CTES
from wattsite.queries.model_sql import SCORECARD_CTES

PORTFOLIO_SEARCH_CTES = f"""{SCORECARD_CTES}, {CORRELATION_CTES},
candidates AS (
    SELECT settlement_point, row_number() OVER (ORDER BY round(v_i - d_i, 9) DESC, settlement_point) AS candidate_rank,
           v_i, d_i, v_i - d_i AS base
    FROM scorecard QUALIFY candidate_rank <= 150
),
pairs AS (
    SELECT a.settlement_point AS point_a, b.settlement_point AS point_b,
           a.candidate_rank AS rank_a, b.candidate_rank AS rank_b,
           coalesce(known.rho, 0) AS rho, known.rho IS NOT NULL AS rho_defined, a.base AS base_a, b.base AS base_b
    FROM candidates a JOIN candidates b ON a.candidate_rank < b.candidate_rank
    LEFT JOIN correlations known ON known.point_a = least(a.settlement_point, b.settlement_point)
                                AND known.point_b = greatest(a.settlement_point, b.settlement_point)
),
triples AS (
    SELECT [ab.point_a, ab.point_b, bc.point_b] AS top3, [ab.rank_a, ab.rank_b, bc.rank_b] AS ranks,
           ab.base_a + ab.base_b + bc.base_b AS base_sum, ab.rho + ac.rho + bc.rho AS rho_sum,
           base_sum - 0.5 * rho_sum AS objective
    FROM pairs ab JOIN pairs bc ON bc.rank_a = ab.rank_b
    JOIN pairs ac ON ac.rank_a = ab.rank_a AND ac.rank_b = bc.rank_b
),
winner AS (
    SELECT top3, objective, (SELECT any_value(hurdle) FROM downside) AS hurdle FROM triples
    QUALIFY objective >= max(objective) OVER () - 1e-9 ORDER BY ranks LIMIT 1
)"""

RISK_ADJUSTED_SCORE = f"WITH RECURSIVE {SCORECARD_CTES} SELECT settlement_point, v_i, d_i, v_i - d_i AS base FROM scorecard"

TOP_CANDIDATES = f"WITH RECURSIVE {PORTFOLIO_SEARCH_CTES} SELECT * FROM candidates"

CANDIDATE_PAIRS = f"WITH RECURSIVE {PORTFOLIO_SEARCH_CTES} SELECT * EXCLUDE (base_a, base_b) FROM pairs"

PORTFOLIO_SCORES = f"""
WITH RECURSIVE {PORTFOLIO_SEARCH_CTES}
SELECT top3[1] AS point_a, top3[2] AS point_b, top3[3] AS point_c, base_sum, rho_sum, objective FROM triples"""

BEST_PORTFOLIO_PER_SITE = f"""
WITH RECURSIVE {PORTFOLIO_SEARCH_CTES},
tied AS (
    SELECT * FROM (SELECT *, unnest(top3) AS settlement_point, max(objective) OVER () AS overall FROM triples)
    QUALIFY objective >= max(objective) OVER (PARTITION BY settlement_point) - 1e-9
)
SELECT settlement_point, top3, objective,
       CASE WHEN overall - objective > 1e-9 THEN overall - objective ELSE 0 END AS regret
FROM tied QUALIFY row_number() OVER (PARTITION BY settlement_point ORDER BY ranks) = 1"""

SELECT_PORTFOLIO = f"WITH RECURSIVE {PORTFOLIO_SEARCH_CTES} SELECT * FROM winner"
