"""Queries that filter, join and union the activity logs."""

from pyspark.sql import DataFrame, SparkSession

from pingrid import schemas
from pingrid.functions.points import verdict
from pingrid.functions.time import Span, from_micros
from pingrid.operators import activity, enrichment
from pingrid.operators.classification import IS_KEPT
from pingrid.operators.windows import assign_windows, next_windows
from pingrid.plans import Dataflow
from pingrid.queries.context import AS_OF, CALENDAR, read
from pingrid.settings import DEFAULT_JOB
from pingrid.sources import Source, folder_sources
from pingrid.vocabulary import FIELDS

# Maps logical column names to the request log's column names, where they differ.
REQUEST_ROLES = {
    "request_path": "path",
    "request_query_string": "query_string",
    "request_status": "status",
}

# Joins requests to responses at the source. Placeholders refer to tables in the data directory.
REQUEST_RESPONSE_JOIN_SQL = """
    SELECT asked.*, answer.data AS response_data, answer.created_at AS response_created_at
    FROM {request_logs} AS asked
    LEFT JOIN {response_logs} AS answer ON asked.requestid = answer.requestid"""


def _request_schema(column_mapping: dict[str, str]) -> dict[str, str]:
    aliases = {column: alias for alias, column in column_mapping.items()}
    schema = {
        aliases.get(column, column): dtype for column, dtype in schemas.REQUESTS.items()
    }
    return schema | {alias: "string" for alias in column_mapping if alias not in schema}


def read_mapped_requests(
    spark: SparkSession, data_dir: str, column_mapping: dict[str, str] = REQUEST_ROLES
) -> DataFrame:
    """Read the unfiltered request log, renaming source columns to their logical names."""
    source = Source(
        folder_sources(data_dir)["request_logs"].path, columns=column_mapping
    )
    return source.read(spark, _request_schema(column_mapping))


def extract_at_source(
    spark: SparkSession,
    data_dir: str,
    query: str = REQUEST_RESPONSE_JOIN_SQL,
    column_mapping: dict[str, str] = REQUEST_ROLES,
    job_name: str = DEFAULT_JOB,
) -> DataFrame:
    """Extract a job's next incremental batch of request-response pairs from a SQL query source.

    The window, endpoint and cursor filters are pushed down to the scans inside the query.
    """
    tables = {
        name: f"parquet.`{source.path}`"
        for name, source in folder_sources(data_dir).items()
    }
    response_schema = {"response_data": "string", "response_created_at": "timestamp"}
    source = Source(query=query.format_map(tables), columns=column_mapping)
    pairs = source.read(spark, _request_schema(column_mapping) | response_schema)

    ledger = read(spark, data_dir, "run_ledger")
    windows = next_windows(ledger, {job_name: CALENDAR.anchor}, CALENDAR, AS_OF)
    start, end, cursor = (
        windows.filter(windows.job_name == job_name)
        .selectExpr(
            "unix_micros(window_start)", "unix_micros(window_end)", "last_processed_id"
        )
        .first()
    )
    if start >= end:
        return pairs.filter("false")
    window = Span(from_micros(start), from_micros(end))
    return activity.select_increment(
        pairs, read(spark, data_dir, "api_types"), window, cursor
    )


def scan_requests(
    spark: SparkSession, data_dir: str, span: Span | None = None
) -> DataFrame:
    """Return requests to configured endpoints with their load window, optionally within ``span``."""
    requests = Dataflow.from_folder(spark, data_dir).requests(span)
    return assign_windows(requests, CALENDAR).drop("feed")


def scan_submissions(
    spark: SparkSession, data_dir: str, span: Span | None = None
) -> DataFrame:
    """Return timestamped submissions with their load window, optionally within ``span``."""
    submissions = Dataflow.from_folder(spark, data_dir).submissions(span)
    return assign_windows(submissions, CALENDAR, "server_created_at")


def attach_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the survey name, owner and a match flag to submissions with valid coordinates."""
    flow = Dataflow.from_folder(spark, data_dir)
    return enrichment.attach_surveys(flow.submission_points(), flow.inputs["surveys"])


def attach_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the requests for configured endpoints to all their responses."""
    flow = Dataflow.from_folder(spark, data_dir)
    return activity.attach_responses(
        flow.requests(), flow.inputs["response_logs"]
    ).select(
        "id",
        "requestid",
        "api_type",
        "created_at",
        "has_response",
        "response_data",
        "response_created_at",
    )


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store searches that have coordinates, with their business unit and API version."""
    return Dataflow.from_folder(spark, data_dir).sessions().drop("feed", "request_text")


def union_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union request-response pairs and store searches into one DataFrame."""
    flow = Dataflow.from_folder(spark, data_dir)
    pairs = activity.attach_responses(flow.requests(), flow.inputs["response_logs"])
    return activity.union_activity(pairs, flow.sessions()).select(
        "feed",
        "id",
        "requestid",
        "session_id",
        "api_type",
        "api_version",
        "bunit_id",
        "tenant_id",
        "request_text",
        "response_data",
        "created_at",
    )


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity row's coordinates, their source, and whether it is kept or dropped."""
    classified = Dataflow.from_folder(spark, data_dir).classified()
    return classified.select(
        "feed",
        "id",
        "disposition",
        "was_error",
        "point_source",
        "latitude",
        "longitude",
    )


def merge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept row's payload location fields, preferring response over request values."""
    valid_df = Dataflow.from_folder(spark, data_dir).classified().filter(IS_KEPT)
    return valid_df.select("feed", "id", "latitude", "longitude", *FIELDS)


def validate_session_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each store search's coordinates, returning ``valid`` or the failure reason."""
    verdict_expr = verdict("searched_latitude", "searched_longitude")
    return read(spark, data_dir, "session_activities").selectExpr(
        "id", f"{verdict_expr} AS verdict"
    )
