"""DuckDB SQL equivalents of ``quality`` queries that need no payload parsing or spatial lookup."""

from pingrid.queries.context_sql import (
    CONFIGURED_REQUESTS,
    LOCATED_SUBMISSIONS,
    local_day,
    utc,
    window_start,
)

ORPHAN_SUBMISSIONS = f"""
SELECT {window_start("server_created_at")} AS window_start, count(*) AS orphan_count,
       coalesce(min(survey_id, 10), []) AS sample_survey_ids
FROM {LOCATED_SUBMISSIONS} ANTI JOIN surveys ON id = survey_id
WHERE server_created_at IS NOT NULL GROUP BY ALL"""

RESPONSE_COVERAGE = f"""
SELECT api_type, count(*) AS request_rows, count(*) FILTER (answers = 0) AS unanswered_rows,
       count(*) FILTER (answers = 1) AS single_rows, count(*) FILTER (answers > 1) AS multiple_rows,
       CAST(sum(greatest(answers, 1)) AS BIGINT) AS pair_rows, count(*) FILTER (late) AS late_rows
FROM (SELECT id, api_type, count(a.requestid) AS answers,
             bool_or({utc("a.created_at")} >= {window_start("q.created_at")} + INTERVAL 3 DAY)
                 AS late
      FROM {CONFIGURED_REQUESTS} q LEFT JOIN response_logs a ON a.requestid = q.requestid GROUP BY ALL)
GROUP BY ALL"""

DAILY_VOLUME_ANOMALIES = f"""
WITH logged AS (SELECT id, api_type, {local_day("created_at")} AS day FROM {CONFIGURED_REQUESTS}),
calendar AS (
    SELECT api_type,
           CAST(unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM logged))
                AS DATE) AS day
    FROM (SELECT DISTINCT api_type FROM logged)),
compared AS (
    SELECT api_type, day, count(id) AS request_count,
           quantile_disc(count(id), 0.5) OVER w AS baseline
    FROM calendar LEFT JOIN logged USING (api_type, day) GROUP BY api_type, day
    WINDOW w AS (PARTITION BY api_type ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 7)
SELECT *, CASE WHEN baseline > 0 AND request_count > 3 * baseline THEN 'spike'
               WHEN 3 * request_count < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM compared"""
