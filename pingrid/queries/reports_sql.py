"""DuckDB SQL equivalents of the queries in ``reports``."""

from pingrid.queries.context_sql import PLACEHOLDERS, local_month, utc


def _with_report_outcome(table: str, time: str) -> str:
    return rf"""(
        SELECT *, CASE WHEN month IS NULL THEN 'no_time'
                       WHEN coalesce(pincode, '') = '' THEN 'bad_pincode'
                       WHEN lower(trim(coalesce(district, ''), ' ')) IN {PLACEHOLDERS}
                           THEN 'bad_district'
                       WHEN lower(trim(coalesce(state, ''), ' ')) IN {PLACEHOLDERS} THEN 'bad_state'
                       ELSE 'reported' END AS outcome
        FROM (SELECT {local_month(time)} AS month,
                     * REPLACE (regexp_extract(pincode, '^[\t-\r ]*(\d{{6}})', 1) AS pincode)
              FROM {table}))"""


_CLASSIFIED_HITS = _with_report_outcome("stored_hits", "created_at")
_CLASSIFIED_SUBMISSIONS = _with_report_outcome(
    "stored_submissions", "server_created_at"
)
_REPORTABLE_HITS = (
    f"(SELECT * EXCLUDE (outcome) FROM {_CLASSIFIED_HITS} WHERE outcome = 'reported')"
)
_LEVEL = "['pincode', 'district', 'state'][1 + grouping(pincode) + grouping(district)] AS level"


def _expand_by_report(relation: str) -> str:
    return f"""(
        SELECT 'overall' AS report, * FROM {relation}
        UNION ALL
        SELECT name, h.* FROM {relation} h JOIN report_segments
          ON name <> 'overall' AND (list_contains(bunit_ids, CAST(bunit_id AS VARCHAR))
                                    OR list_contains(tenant_ids, tenant_id)))"""


REPORTABLE_ROWS = (
    f"SELECT * REPLACE ({utc('created_at')} AS created_at) FROM {_REPORTABLE_HITS}"
)

MONTHLY_COUNTS = f"""
SELECT month, pincode, district, state, bunit_id, tenant_id, count(*) AS hit_count
FROM {_REPORTABLE_HITS} GROUP BY ALL"""

ASSIGN_SEGMENTS = f"""
SELECT report, bunit_id, tenant_id, count(*) AS hit_count
FROM {_expand_by_report("stored_hits")} GROUP BY ALL"""

ROLLUP_HITS = f"""
SELECT month, report, {_LEVEL}, pincode, district, state, count(*) AS hit_count
FROM {_expand_by_report(_REPORTABLE_HITS)} GROUP BY month, report, state, ROLLUP (district, pincode)"""

ROLLUP_SUBMISSIONS = f"""
SELECT month, {_LEVEL}, pincode, district, state, count(*) AS submission_count
FROM {_CLASSIFIED_SUBMISSIONS} WHERE outcome = 'reported'
GROUP BY month, state, ROLLUP (district, pincode)"""

MONTHLY_REPORT = f"""
SELECT *, CAST(row_number() OVER (
           PARTITION BY month, report, level
           ORDER BY hit_count DESC, submission_count DESC, pincode, district, state) AS INTEGER)
       AS position
FROM (SELECT coalesce(h.month, s.month) AS month, coalesce(h.report, 'overall') AS report,
             coalesce(h.level, s.level) AS level, coalesce(h.pincode, s.pincode) AS pincode,
             coalesce(h.district, s.district) AS district, coalesce(h.state, s.state) AS state,
             coalesce(h.hit_count, 0) AS hit_count,
             CASE WHEN coalesce(h.report, 'overall') = 'overall'
                  THEN coalesce(s.submission_count, 0) END AS submission_count
      FROM ({ROLLUP_HITS}) h FULL JOIN (SELECT *, 'overall' AS report FROM ({ROLLUP_SUBMISSIONS})) s
        ON h.month = s.month AND h.report = s.report AND h.state = s.state
       AND h.district IS NOT DISTINCT FROM s.district
       AND h.pincode IS NOT DISTINCT FROM s.pincode)"""

REPORT_EXCLUSIONS = f"""
SELECT 'hits' AS source, month, outcome, count(*) AS row_count FROM {_CLASSIFIED_HITS} GROUP BY ALL
UNION ALL
SELECT 'submissions', month, outcome, count(*) FROM {_CLASSIFIED_SUBMISSIONS} GROUP BY ALL"""

TOP_PINCODES = f"""
SELECT month, report, state,
       CAST(row_number() OVER (w ORDER BY hit_count DESC, pincode, district) AS INT) AS position,
       pincode, district, hit_count, hit_count / sum(hit_count) OVER w AS state_share
FROM ({ROLLUP_HITS}) WHERE level = 'pincode'
WINDOW w AS (PARTITION BY month, report, state) QUALIFY position <= 5"""

DISTRICT_MONTH_CHANGE = f"""
WITH later AS (SELECT month, district, state, count(*) AS hits FROM {_REPORTABLE_HITS} GROUP BY ALL),
earlier AS (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM later)
SELECT month, district, state, coalesce(later.hits, 0) AS hit_count,
       coalesce(earlier.hits, 0) AS previous_count, hit_count - previous_count AS hit_change,
       hit_change / earlier.hits AS growth
FROM later FULL JOIN earlier USING (month, district, state)
WHERE month IN (SELECT month FROM later INTERSECT SELECT month FROM earlier)"""

CUSTOMER_USAGE = f"""
SELECT month, bunit_id, count(*) AS hit_count, count(DISTINCT api_type) AS api_count,
       count(DISTINCT pincode) AS pincode_count,
       count(DISTINCT (district, state)) AS district_count,
       first(state ORDER BY in_state DESC, state) AS top_state, max(in_state) AS top_state_hits
FROM (SELECT *, count(*) OVER (PARTITION BY month, bunit_id, state) AS in_state FROM {_REPORTABLE_HITS})
GROUP BY ALL"""
