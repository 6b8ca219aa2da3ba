"""DuckDB SQL equivalents of the queries in ``loads`` that need no spatial lookup."""

from pingrid.queries.context_sql import utc

UPSERT_RESPONSES = f"""
SELECT requestid,
       first(data ORDER BY created_at DESC, data DESC) FILTER (data IS NOT NULL) AS data,
       {utc("min(created_at)")} AS first_seen_at, {utc("max(created_at)")} AS updated_at
FROM response_logs
WHERE requestid IS NOT NULL AND created_at IS NOT NULL
GROUP BY requestid"""


def _blank_to_null(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


BULK_LOAD_HITS = f"""
SELECT bunit_id, {_blank_to_null("tenant_id", "api_type", "api_version")}, latitude, longitude,
       {_blank_to_null("state", "district", "pincode", "address")},
       {utc("created_at")} AS created_at
FROM stored_hits
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""
