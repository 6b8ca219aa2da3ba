"""DuckDB SQL equivalents of the queries in ``extraction`` that need no URL or JSON parsing."""

from pingrid.queries.context_sql import (
    LOCATED_SUBMISSIONS,
    PLACEHOLDERS,
    SPACE,
    trimmed,
    utc,
)

_NUMBER_PATTERN = r"([-+]?\d*\.?\d+(?:e[-+]?\d+)?)"
_WKT_POINT_PATTERN = (
    rf"(?i)point{SPACE}*\({SPACE}*{_NUMBER_PATTERN}{SPACE}+{_NUMBER_PATTERN}{SPACE}*\)"
)

TEXT_POINTS = f"""
SELECT survey_id, {utc("server_created_at")} AS server_created_at, latitude, longitude
FROM {LOCATED_SUBMISSIONS}"""

WKT_POINTS = f"""
SELECT requestid, {utc("created_at")} AS created_at,
       TRY_CAST(found.y AS DOUBLE) AS latitude, TRY_CAST(found.x AS DOUBLE) AS longitude
FROM (SELECT *, regexp_extract(data, '{_WKT_POINT_PATTERN}', ['x', 'y']) AS found FROM response_logs)
WHERE found.x <> ''"""

NORMALIZE_GEO_FIELDS = rf"""
SELECT field, raw_value,
       CASE WHEN field <> 'pincode' AND lower(core) NOT IN {PLACEHOLDERS} THEN core
            WHEN regexp_full_match(core, '\d{{6}}({SPACE}*[-–]{SPACE}*[^\n]*)?') THEN core[:6]
       END AS clean_value,
       count(*) AS row_count
FROM (SELECT field, raw_value, {trimmed("raw_value")} AS core
      FROM (UNPIVOT stored_hits ON pincode, district, state, address
            INTO NAME field VALUE raw_value))
GROUP BY ALL"""
