"""DuckDB SQL equivalents of the queries in ``windows``."""

from pingrid.queries.context_sql import (
    CONFIGURED_REQUESTS,
    local_month,
    utc,
    window_start,
)

_LEDGER = f"""(
    SELECT job_name, {utc("window_start")} AS window_start, {utc("window_end")} AS window_end,
           last_processed_id, status, {utc("updated_at")} AS updated_at
    FROM run_ledger)"""
_REQUESTS = f"""(
    SELECT id, requestid, api_type, {utc("created_at")} AS created_at FROM {CONFIGURED_REQUESTS})"""
_IN_WINDOW = "created_at >= window_start AND created_at < window_end"
_IS_LATEST = """row_number() OVER (
    PARTITION BY job_name ORDER BY window_end DESC, window_start DESC) = 1"""
_ANCHOR = "TIMESTAMP '2026-07-31 18:30:00'"
_NOW = "TIMESTAMP '2026-11-30 18:30:00'"

NEXT_WINDOW = f"""
WITH latest AS (SELECT * FROM {_LEDGER} QUALIFY {_IS_LATEST}),
configured AS (
    SELECT unnest(['api_geo', 'fresh_dated']) AS job_name, {_ANCHOR} AS since
    UNION ALL
    SELECT 'fresh_undated', coalesce(min({utc("created_at")}), {_NOW} - INTERVAL 3 DAY)
    FROM request_logs),
fresh AS (
    SELECT * FROM configured ANTI JOIN latest USING (job_name)
    UNION ALL
    SELECT job_name, window_end FROM latest WHERE status NOT IN ('RUNNING', 'FAILED'))
SELECT *, window_end <= {_NOW} AS is_due
FROM (SELECT job_name, window_start, window_end, last_processed_id, true AS is_resume
      FROM latest WHERE status IN ('RUNNING', 'FAILED')
      UNION ALL
      SELECT job_name, since, since + INTERVAL 3 DAY, 0, false FROM fresh)"""

PENDING_REQUESTS = f"""
SELECT job_name, id, window_start, requestid, api_type, created_at
FROM ({NEXT_WINDOW}) JOIN {_REQUESTS} ON {_IN_WINDOW} AND id > last_processed_id"""

LATEST_SUCCESSFUL_WINDOW = f"""
SELECT * EXCLUDE (status) FROM {_LEDGER} WHERE status = 'SUCCESS' QUALIFY {_IS_LATEST}"""

TOUCHED_MONTHS = f"""
SELECT job_name, window_start, CAST(begins AS DATE) AS month,
       lower(strftime(begins, '%B_%Y')) AS month_label,
       local_end >= begins + INTERVAL 1 MONTH AS closes_month
FROM (SELECT *, window_end + INTERVAL 330 MINUTE AS local_end,
             unnest(range({local_month("window_start")}, local_end, INTERVAL 1 MONTH)) AS begins
      FROM {_LEDGER})"""

WINDOW_PROGRESS = f"""
SELECT job_name, window_start, status, count(id) AS total_rows,
       count(id) FILTER (id <= last_processed_id) AS done_rows,
       CASE total_rows WHEN 0 THEN 100 ELSE 100 * done_rows / total_rows END AS percent_done
FROM {_LEDGER} LEFT JOIN {_REQUESTS} ON {_IN_WINDOW}
GROUP BY job_name, window_start, status"""

WINDOW_VOLUMES = f"""
SELECT source, window_start, window_start + INTERVAL 3 DAY AS window_end, count(*) AS row_count
FROM (SELECT source, {window_start("created_at")} AS window_start
      FROM (SELECT 'request_logs' AS source, created_at FROM request_logs
            UNION ALL SELECT 'response_logs', created_at FROM response_logs
            UNION ALL SELECT 'session_activities', created_at FROM session_activities
            UNION ALL SELECT 'submissions', server_created_at FROM submissions))
GROUP BY ALL"""

WINDOW_FIRST_REQUESTS = f"""
SELECT job_name, window_start, first_id, first_created_at, count(id) AS missed_rows
FROM (SELECT job_name, window_start, window_end, first(id ORDER BY created_at, id) AS first_id,
             min({utc("created_at")}) AS first_created_at
      FROM {_LEDGER} LEFT JOIN request_logs ON {utc("created_at")} >= window_start GROUP BY ALL)
LEFT JOIN {_REQUESTS} ON {_IN_WINDOW} AND id < first_id
GROUP BY ALL"""

LEDGER_GAPS = f"""
WITH proper AS (SELECT * FROM {_LEDGER} WHERE window_start < window_end),
covered AS (
    SELECT job_name, window_start AS since, window_end AS till FROM proper WHERE status = 'SUCCESS'
    UNION ALL SELECT job_name, min(window_start), min(window_start) FROM proper GROUP BY ALL
    UNION ALL SELECT job_name, max(window_end), max(window_end) FROM proper GROUP BY ALL),
gaps AS (
    SELECT job_name, since AS gap_end,
           max(till) OVER (PARTITION BY job_name ORDER BY since, till
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM covered QUALIFY gap_start < gap_end)
SELECT job_name, gap_start, gap_end, count(id) AS request_rows
FROM gaps LEFT JOIN {_REQUESTS} ON created_at >= gap_start AND created_at < gap_end
GROUP BY ALL"""
