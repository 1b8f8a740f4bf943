"""DuckDB SQL for the default site selection and its correlation matrix."""

from wattsite.queries.portfolio_sql import PORTFOLIO_SEARCH_CTES

SITE_SELECTION = f"""
WITH RECURSIVE {PORTFOLIO_SEARCH_CTES}
SELECT top3, objective, 'HB_NORTH' AS hub, hurdle, 1::DOUBLE AS risk_alpha, 0.5::DOUBLE AS corr_lambda,
       150::BIGINT AS top_m, 'ridge' AS model_name, 1::DOUBLE AS reg_alpha
FROM winner"""

WRITE_CORR_MATRIX = f"""
WITH RECURSIVE {PORTFOLIO_SEARCH_CTES},
square AS (
    SELECT settlement_point AS point_a, unnest((SELECT list(settlement_point) FROM training)) AS point_b FROM training
)
SELECT square.*, rho FROM square
LEFT JOIN correlations known ON known.point_a = least(square.point_a, square.point_b)
                            AND known.point_b = greatest(square.point_a, square.point_b)"""
