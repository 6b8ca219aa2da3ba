"""DuckDB SQL equivalents of the queries in ``activity``."""

from pingrid.queries.context_sql import (
    CONFIGURED_REQUESTS,
    LOCATED_SUBMISSIONS,
    utc,
    valid,
    window_start,
)

_REQUEST_TEXT = "coalesce(nullif(path, ''), query_string, '')"
_IS_VALID_POINT = valid("searched_latitude", "searched_longitude")
_SEARCHES = rf"""(
    SELECT id, session_id, api_type,
           nullif(regexp_extract(api_type, '/(v\d+\.\d+)', 1), '') AS api_version,
           TRY_CAST(regexp_extract(path, '/brands/(\d+)([/.?]|$)', 1) AS BIGINT) AS bunit_id,
           CASE WHEN {_IS_VALID_POINT} THEN searched_latitude END AS latitude,
           CASE WHEN {_IS_VALID_POINT} THEN searched_longitude END AS longitude,
           {utc("created_at")} AS created_at, {_REQUEST_TEXT} AS request_text
    FROM session_activities
    WHERE created_at IS NOT NULL AND searched_latitude <> 0 AND searched_longitude <> 0
      AND api_type IN (SELECT api_type FROM api_types WHERE feed = 'session'))"""

READ_MAPPED_REQUESTS = f"""
SELECT id, requestid, api_type, api_version, bunit_id, tenant_id, path AS request_path,
       query_string AS request_query_string, {utc("created_at")} AS created_at,
       status AS request_status
FROM request_logs"""

SCAN_REQUESTS = f"""
SELECT id, requestid, api_type, api_version, bunit_id, tenant_id, {_REQUEST_TEXT} AS request_text,
       {utc("created_at")} AS created_at, {window_start("created_at")} AS window_start,
       window_start + INTERVAL 3 DAY AS window_end
FROM {CONFIGURED_REQUESTS}"""

SCAN_SUBMISSIONS = f"""
SELECT survey_id, content, {utc("server_created_at")} AS server_created_at,
       {window_start("server_created_at")} AS window_start,
       window_start + INTERVAL 3 DAY AS window_end
FROM submissions WHERE server_created_at IS NOT NULL"""

ATTACH_SURVEYS = f"""
SELECT survey_id, {utc("server_created_at")} AS server_created_at, latitude, longitude, name,
       CAST(bunit_id AS VARCHAR) AS bunit_id, id IS NOT NULL AS survey_matched
FROM {LOCATED_SUBMISSIONS} LEFT JOIN surveys ON id = survey_id
WHERE server_created_at IS NOT NULL"""

ATTACH_RESPONSES = f"""
SELECT id, q.requestid, api_type, {utc("q.created_at")} AS created_at,
       a.requestid IS NOT NULL AS has_response, a.data AS response_data,
       {utc("a.created_at")} AS response_created_at
FROM {CONFIGURED_REQUESTS} q LEFT JOIN response_logs a ON a.requestid = q.requestid"""

SCAN_SESSIONS = f"SELECT * EXCLUDE (request_text) FROM {_SEARCHES}"

UNION_ACTIVITY = f"""
SELECT 'request' AS feed, id, q.requestid, NULL AS session_id, api_type, api_version, bunit_id,
       tenant_id, {_REQUEST_TEXT} AS request_text, a.data AS response_data,
       {utc("q.created_at")} AS created_at
FROM {CONFIGURED_REQUESTS} q LEFT JOIN response_logs a ON a.requestid = q.requestid
UNION ALL
SELECT 'session', id, NULL, session_id, api_type, api_version, bunit_id, NULL, request_text, NULL,
       created_at
FROM {_SEARCHES}"""

VALIDATE_SESSION_POINTS = """
SELECT id, CASE WHEN y IS NULL OR x IS NULL THEN 'missing'
                WHEN NOT (isfinite(y) AND isfinite(x)) THEN 'not_finite'
                WHEN abs(y) > 90 OR abs(x) > 180 THEN 'out_of_range'
                WHEN y = 0 OR x = 0 THEN 'zero' ELSE 'valid' END AS verdict
FROM (SELECT id, searched_latitude AS y, searched_longitude AS x FROM session_activities)"""
