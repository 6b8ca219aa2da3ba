"""Selection of the logged requests and store searches to process in a load."""

from pyspark.sql import DataFrame

from pingrid.execution import prepare_lookup_table
from pingrid.functions.points import is_valid_point
from pingrid.functions.text import first_match, literal
from pingrid.functions.time import Span
from pingrid.functions.urls import REQUEST_TEXT
from pingrid.operators.skew import salted_join

_BRAND_PATTERN = r"/brands/([0-9]++)(?:[/.?]|\z)"
_DOTTED_VERSION_PATTERN = r"/(v[0-9]++\.[0-9]++)"

# Maximum number of endpoints to push down to the source as an IN list.
_MAX_PUSHDOWN_ENDPOINTS = 1_000


def in_span(rows: DataFrame, time: str, span: Span | None) -> DataFrame:
    """Filter to rows whose ``time`` column is within the span, or non-null if there is no span."""
    return rows.filter(span.holds(time) if span else f"{time} IS NOT NULL")


def _select_feed_endpoints(endpoints: DataFrame, feed: str) -> DataFrame:
    return endpoints.filter(f"feed = {literal(feed)}").select("api_type").dropna()


def collect_endpoint_names(endpoints: DataFrame, feed: str) -> list[str] | None:
    """Return a feed's endpoint names, or None if there are too many to push down to the source."""
    names = [
        row.api_type
        for row in _select_feed_endpoints(endpoints, feed).take(
            _MAX_PUSHDOWN_ENDPOINTS + 1
        )
    ]
    return names if len(names) <= _MAX_PUSHDOWN_ENDPOINTS else None


def _of_feed(rows: DataFrame, endpoints: DataFrame, feed: str) -> DataFrame:
    if (names := collect_endpoint_names(endpoints, feed)) is None:
        endpoint_lookup = prepare_lookup_table(
            _select_feed_endpoints(endpoints, feed), "32 + octet_length(api_type)"
        )
        return rows.join(endpoint_lookup, "api_type", "semi")
    return rows.filter(
        f"api_type IN ({', '.join(map(literal, names))})" if names else "false"
    )


def select_increment(
    requests: DataFrame,
    endpoints: DataFrame,
    span: Span | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Select requests to configured endpoints, optionally within a span and after an ID cursor.

    All three filters are simple column predicates, which Spark pushes down to the source.
    """
    if after_id is not None:
        requests = requests.filter(f"id > {after_id:d}")
    return _of_feed(in_span(requests, "created_at", span), endpoints, "request")


def scan_requests(
    requests: DataFrame,
    endpoints: DataFrame,
    span: Span | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Project the rows from ``select_increment`` to the columns needed for classification."""
    return select_increment(requests, endpoints, span, after_id).selectExpr(
        "'request' AS feed",
        "id",
        "requestid",
        "api_type",
        "api_version",
        "bunit_id",
        "tenant_id",
        f"{REQUEST_TEXT} AS request_text",
        "created_at",
    )


def select_searches(
    sessions: DataFrame, endpoints: DataFrame, span: Span | None
) -> DataFrame:
    """Select searches to configured endpoints that have coordinates, with columns unchanged."""
    with_coordinates = sessions.filter(
        "searched_latitude != 0 AND searched_longitude != 0"
    )
    return _of_feed(in_span(with_coordinates, "created_at", span), endpoints, "session")


def scan_sessions(
    sessions: DataFrame, endpoints: DataFrame, span: Span | None = None
) -> DataFrame:
    """Return store searches that have coordinates, with their business unit and API version.

    Searches without coordinates are expected and are filtered out. Invalid coordinates are a data
    error: those rows are kept with null coordinates so they can be counted as rejects.
    """
    is_valid = is_valid_point("searched_latitude", "searched_longitude")
    return select_searches(sessions, endpoints, span).selectExpr(
        "'session' AS feed",
        "id",
        "session_id",
        "api_type",
        f"{first_match('api_type', _DOTTED_VERSION_PATTERN)} AS api_version",
        f"try_cast({first_match('path', _BRAND_PATTERN)} AS bigint) AS bunit_id",
        f"IF({is_valid}, searched_latitude, NULL) AS latitude",
        f"IF({is_valid}, searched_longitude, NULL) AS longitude",
        f"{REQUEST_TEXT} AS request_text",
        "created_at",
    )


def attach_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join requests to all their responses, including late-arriving ones."""
    response_details = responses.selectExpr(
        "requestid",
        "true AS has_response",
        "data AS response_data",
        "created_at AS response_created_at",
    )
    return salted_join(requests, response_details, ["requestid"]).fillna(
        {"has_response": False}
    )


def union_activity(
    requests_with_responses: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Union both feeds by column name, filling missing columns with null."""
    return requests_with_responses.unionByName(sessions, allowMissingColumns=True)
