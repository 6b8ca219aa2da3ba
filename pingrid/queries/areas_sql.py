"""DuckDB SQL equivalents of queries in ``areas``."""

from pingrid.queries.context_sql import SPACE, trimmed

CLEAN_AREA_NAMES = rf"""
SELECT id,
       nullif(regexp_replace({trimmed("display_name")}, '^\d{{6}}{SPACE}*[-–]?{SPACE}*', ''), '')
           AS clean_name
FROM admin_areas"""

ANCESTOR_CHAINS = """
WITH RECURSIVE live AS (SELECT * FROM admin_areas WHERE to_date IS NULL),
walk AS (
    SELECT id AS start_id, 1 AS depth, live AS node FROM live WHERE aa_order = 55
    UNION ALL
    SELECT start_id, depth + 1, live
    FROM walk JOIN live ON live.id = node.aa_in_aa_id AND depth < 10)
SELECT start_id, depth, node.id AS area_id, node.display_name, node.aa_order FROM walk"""
