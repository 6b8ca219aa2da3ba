"""Schemas of the tables that the jobs read and write."""

from collections.abc import Mapping

Schema = Mapping[str, str]

REQUESTS = {
    "id": "bigint",
    "requestid": "string",
    "api_type": "string",
    "api_version": "string",
    "bunit_id": "bigint",
    "tenant_id": "string",
    "path": "string",
    "query_string": "string",
    "created_at": "timestamp",
    "status": "string",
}
RESPONSES = {"requestid": "string", "data": "string", "created_at": "timestamp"}
SESSIONS = {
    "id": "bigint",
    "session_id": "string",
    "api_type": "string",
    "path": "string",
    "query_string": "string",
    "searched_latitude": "double",
    "searched_longitude": "double",
    "created_at": "timestamp",
}
SUBMISSIONS = {
    "survey_id": "bigint",
    "content": "string",
    "server_created_at": "timestamp",
}
SURVEYS = {"id": "bigint", "name": "string", "bunit_id": "bigint"}
AREAS = {
    "id": "bigint",
    "aa_in_aa_id": "bigint",
    "display_name": "string",
    "aa_order": "int",
    "to_date": "date",
}
SHAPES = {"aa_id": "bigint", "geom": "string", "aa_order": "int", "to_date": "date"}
ENDPOINTS = {"api_type": "string", "feed": "string"}
SEGMENTS = {
    "name": "string",
    "bunit_ids": "array<string>",
    "tenant_ids": "array<string>",
}

HITS = {
    "bunit_id": "bigint",
    "tenant_id": "string",
    "api_type": "string",
    "api_version": "string",
    "latitude": "double",
    "longitude": "double",
    "state": "string",
    "district": "string",
    "pincode": "string",
    "address": "string",
    "created_at": "timestamp",
}
LOCATED_SUBMISSIONS = {
    "name": "string",
    "bunit_id": "string",
    "latitude": "double",
    "longitude": "double",
    "state": "string",
    "district": "string",
    "pincode": "string",
    "server_created_at": "timestamp",
}
REJECTS = {
    "reject_id": "string",
    "reason": "string",
    "window_start": "timestamp",
    "created_at": "timestamp",
}
UNRESOLVED = {
    "requestid": "string",
    "api_type": "string",
    "lat": "double",
    "lng": "double",
    "created_at": "timestamp",
}
LEDGER = {
    "job_name": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "last_processed_id": "bigint",
    "status": "string",
    "updated_at": "timestamp",
}
RESPONSE_WATERMARKS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "requests": "bigint",
    "answered_rows": "bigint",
}
LOADED_ROWS = {
    "feed": "string",
    "id": "bigint",
    "created_at": "timestamp",
    "answered": "boolean",
}
ARRIVALS = {
    "feed": "string",
    "id": "bigint",
    "created_at": "timestamp",
    "answers": "bigint",
}
REPORT = {
    "month": "date",
    "report": "string",
    "level": "string",
    "pincode": "string",
    "district": "string",
    "state": "string",
    "hit_count": "bigint",
    "submission_count": "bigint",
    "position": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
