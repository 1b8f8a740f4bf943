"""DuckDB SQL for the point list and candidate universe reports."""

from wattsite.market import CORE_POINTS
from wattsite.queries.inputs_sql import LISTED, PRICES

_CATALOG_CTES = f"""
points AS (
    SELECT settlementpoint AS settlement_point, count(*) AS raw_rows,
           min(deliverydate) AS first_date, max(deliverydate) AS last_date,
           bool_or((settlementpointtype = 'RN') IS TRUE) AS is_resource_node,
           list_position({list(CORE_POINTS)}, settlementpoint) AS declared
    FROM price_reports WHERE settlementpoint IS NOT NULL GROUP BY settlementpoint
),
catalog AS (
    SELECT * EXCLUDE (declared),
           CASE WHEN declared IS NOT NULL THEN row_number() OVER (ORDER BY declared NULLS LAST) END AS core_position,
           declared IS NULL AND (is_resource_node OR NOT bool_or(is_resource_node) OVER ()) AS in_pool
    FROM points
)"""

READ_POINT_LISTS = f"""
WITH {LISTED}
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY line_id) AS list_position, settlement_point
FROM listed"""

VALIDATE_POINT_LISTS = f"""
WITH {PRICES}, {LISTED},
names AS (SELECT *, settlement_point IN (SELECT settlement_point FROM prices) AS is_priced FROM listed)
SELECT list_name, count(settlement_point) AS listed_names, count(DISTINCT settlement_point) AS distinct_names,
       count(DISTINCT settlement_point) FILTER (is_priced) AS priced_names,
       coalesce(list_sort(list(DISTINCT settlement_point) FILTER (NOT is_priced)), []) AS missing_names,
       bool_or((settlement_point = 'HB_NORTH') IS TRUE) AS has_hub
FROM (SELECT DISTINCT list_name FROM point_lists) LEFT JOIN names USING (list_name) GROUP BY ALL"""

POINT_CATALOG = f"WITH {_CATALOG_CTES} SELECT * FROM catalog"

CANDIDATE_UNIVERSE = f"""
WITH {_CATALOG_CTES}
SELECT row_number() OVER (ORDER BY core_position NULLS LAST, md5('7:' || settlement_point)) AS list_position,
       settlement_point, core_position IS NOT NULL AS is_core
FROM catalog WHERE is_core OR in_pool QUALIFY list_position <= 100"""

UNIVERSE_SUMMARY = f"""
WITH {_CATALOG_CTES},
counts AS (
    SELECT count(core_position) AS core_size, least(100 - count(core_position), count(*) FILTER (in_pool)) AS drawn,
           list(settlement_point ORDER BY core_position) FILTER (core_position IS NOT NULL) AS core_points,
           count(*) AS points_available, count(*) FILTER (is_resource_node) AS rn_available
    FROM catalog
)
SELECT core_size + drawn AS points_written, coalesce(core_points, []) AS core_points, points_available,
       rn_available, CASE WHEN rn_available > 0 THEN drawn ELSE 0 END AS rn_sampled
FROM counts"""
