"""DuckDB SQL equivalents of the queries in ``seeking``."""

from pingrid.queries.context_sql import (
    CONFIGURED_REQUESTS,
    local_day,
    utc,
    window_start,
)
from pingrid.queries.windows_sql import NEXT_WINDOW


def _in_due_window(time: str) -> str:
    return f"EXISTS (FROM due WHERE {utc(time)} >= window_start AND {utc(time)} < window_end)"


ARCHIVE_AND_SEEK_LOGS = f"""
WITH due AS (SELECT * FROM ({NEXT_WINDOW}) WHERE job_name = 'api_geo'),
asked AS (SELECT * FROM {CONFIGURED_REQUESTS} WHERE {_in_due_window("created_at")}),
logs (source, time, payload, fetched) AS (
    SELECT 'request_logs', created_at, path, id IN (SELECT id FROM asked) FROM request_logs
    UNION ALL
    SELECT 'response_logs', created_at, data, requestid IN (SELECT requestid FROM asked)
    FROM response_logs
    UNION ALL
    SELECT 'session_activities', created_at, path,
           {_in_due_window("created_at")} AND searched_latitude != 0 AND searched_longitude != 0
           AND api_type IN (SELECT api_type FROM api_types WHERE feed = 'session')
    FROM session_activities
    UNION ALL
    SELECT 'submissions', server_created_at, content, {_in_due_window("server_created_at")}
    FROM submissions)
SELECT source, {local_day("time")} AS day, count(*) AS row_count,
       count(*) FILTER (fetched) AS fetched_rows,
       coalesce(sum(strlen(payload)) FILTER (fetched), 0)::BIGINT AS fetched_bytes
FROM logs GROUP BY ALL"""

PLAN_BOUNDED_READS = f"""
WITH logs (source, time) AS (
    SELECT 'request_logs', created_at FROM {CONFIGURED_REQUESTS}
    UNION ALL
    SELECT 'submissions', server_created_at FROM submissions WHERE server_created_at IS NOT NULL),
numbered AS (
    SELECT source, {window_start("time")} AS window_start, {utc("time")} AS moment,
           row_number() OVER (PARTITION BY source, window_start ORDER BY moment) - 1 AS earlier
    FROM logs),
cut AS (
    SELECT *, max(IF(earlier % 100 = 0, moment, NULL))
              OVER (PARTITION BY source, window_start ORDER BY moment) AS since
    FROM numbered)
SELECT source, window_start, row_number() OVER pieces::INTEGER AS piece,
       IF(min(earlier) = 0, window_start, since) AS range_start,
       coalesce(lead(since) OVER pieces, window_start + INTERVAL 3 DAY) AS range_end,
       count(*) AS row_count
FROM cut GROUP BY source, window_start, since
WINDOW pieces AS (PARTITION BY source, window_start ORDER BY since)"""
