"""DuckDB SQL for the basis and basis correlation reports."""

from wattsite.market import TRADING_HUBS
from wattsite.queries.inputs_sql import BASIS_CTES, CORRELATION_CTES, PRICES


def basis_measures(relation: str, group_keys: str) -> str:
    """Build SQL for the basis tail percentiles, sign flips and extreme runs in ``relation``, per ``group_keys``."""
    return f"""
    SELECT {group_keys}, count(*) AS basis_rows, any_value(threshold) AS basis_abs_p90,
           quantile_cont(abs(basis), 0.95) AS basis_abs_p95, quantile_cont(abs(basis), 0.99) AS basis_abs_p99,
           count(side) AS signed_rows, count(*) FILTER (side <> side_before) AS flips,
           flips / greatest(1, signed_rows - 1) AS basis_sign_flip_rate,
           count(*) FILTER (is_extreme) AS extreme_rows, count(*) FILTER (is_extreme AND NOT was_extreme) AS run_count,
           extreme_rows / greatest(1, run_count) AS basis_extreme_avg_runlen
    FROM (
        SELECT *, lag(side IGNORE NULLS) OVER series AS side_before,
               lag(is_extreme, 1, false) OVER series AS was_extreme
        FROM (
            SELECT *, CASE WHEN abs(basis) >= 1e-6 THEN sign(basis) END AS side,
                   quantile_cont(abs(basis), 0.9) OVER (PARTITION BY {group_keys}) AS threshold,
                   abs(basis) - threshold > 1e-9 AS is_extreme
            FROM {relation})
        WINDOW series AS (PARTITION BY {group_keys} ORDER BY ts, row_id, hub_row_id))
    GROUP BY {group_keys}"""


_MEASURES_CTES = f"{PRICES}, {BASIS_CTES}, measures AS ({basis_measures('basis', 'settlement_point')})"
_PAIRS_CTES = f"{PRICES}, {BASIS_CTES}, {CORRELATION_CTES}"
_LINKS_CTES = f"""{_PAIRS_CTES},
links AS (
    SELECT unnest([point_a, point_b]) AS settlement_point, unnest([point_b, point_a]) AS peer, shared_times, rho
    FROM correlations WHERE point_a < point_b AND rho IS NOT NULL AND shared_times >= 96
)"""

HUB_SERIES = f"""
WITH {PRICES} SELECT row_id AS hub_row_id, ts, price AS hub_price FROM prices WHERE settlement_point = 'HB_NORTH'"""

HUB_BASIS = f"WITH {PRICES}, {BASIS_CTES} SELECT * FROM basis"

BASIS_TAIL = f"WITH {_MEASURES_CTES} SELECT settlement_point, basis_rows, basis_abs_p95, basis_abs_p99 FROM measures"

BASIS_TAIL_BY_HUB = f"""
WITH {PRICES},
tails AS (
    SELECT own.settlement_point, quote.settlement_point AS hub, count(*) AS basis_rows,
           quantile_cont(abs(own.price - quote.price), 0.95) AS basis_abs_p95,
           quantile_cont(abs(own.price - quote.price), 0.99) AS basis_abs_p99
    FROM prices own JOIN prices quote USING (ts) WHERE quote.settlement_point IN {TRADING_HUBS} GROUP BY ALL
)
SELECT * EXCLUDE (lowest),
       hub = min(hub) FILTER (basis_abs_p95 <= lowest + 1e-9) OVER (PARTITION BY settlement_point) AS is_closest
FROM (SELECT *, min(basis_abs_p95) OVER (PARTITION BY settlement_point) AS lowest FROM tails)"""

BASIS_SIGN_FLIP_RATE = f"""
WITH {_MEASURES_CTES} SELECT settlement_point, signed_rows, flips, basis_sign_flip_rate FROM measures"""

BASIS_EXTREME_RUN_LENGTH = f"""
WITH {_MEASURES_CTES}
SELECT settlement_point, basis_abs_p90, extreme_rows, run_count, basis_extreme_avg_runlen FROM measures"""

BASIS_PIVOT = f"""
WITH {_PAIRS_CTES},
times AS (
    SELECT ts, count(*) AS filled_points, (SELECT list_sort(list(DISTINCT settlement_point)) FROM cells) AS names,
           map_from_entries(list((settlement_point, CASE WHEN abs(basis) <= 1e-9 THEN 0 ELSE basis END))) AS by_name
    FROM cells GROUP BY ts
)
SELECT ts, filled_points, [by_name[name] FOR name IN names] AS basis_values FROM times"""

BASIS_CORRELATION = (
    f"WITH {_PAIRS_CTES} SELECT * FROM correlations WHERE point_a < point_b"
)

MOST_CORRELATED_PEERS = f"""
WITH {_LINKS_CTES}
SELECT settlement_point,
       row_number() OVER (PARTITION BY settlement_point ORDER BY round(rho, 9) DESC, peer) AS peer_rank,
       peer, shared_times, rho
FROM links QUALIFY peer_rank <= 5"""

REDUNDANT_SITE_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTES},
reached AS (
    SELECT settlement_point AS origin, settlement_point FROM cells
    UNION
    SELECT origin, peer FROM reached JOIN links USING (settlement_point) WHERE rho >= 0.95
)
SELECT origin AS settlement_point, min(settlement_point) AS group_name, count(*) AS group_size
FROM reached GROUP BY origin"""
