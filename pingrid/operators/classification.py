"""Select a point for each logged request and search, and classify the row as kept or dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pingrid.execution import repartition_if_small, run_concurrently
from pingrid.functions.points import point
from pingrid.functions.urls import is_directions_endpoint
from pingrid.operators.extraction import parse_response_bodies, parse_request_urls
from pingrid.operators.narrowing import prune_and_prefilter
from pingrid.operators.skew import HotKeys
from pingrid.vocabulary import FIELDS

DISPOSITIONS = ("kept", "dropped_error", "dropped_no_latlong")
IS_KEPT = "disposition = 'kept'"

# Aggregate expressions over classified rows, keyed by output name.
DISPOSITION_COUNTS = {
    name: f"count_if(disposition = '{name}')" for name in DISPOSITIONS
}

_SHARED_COLUMNS = (
    "feed",
    "id",
    "api_type",
    "api_version",
    "bunit_id",
    "request_text",
    "created_at",
)


def _with_disposition(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        """CASE WHEN point_source IS NOT NULL THEN 'kept'
                WHEN was_error THEN 'dropped_error'
                ELSE 'dropped_no_latlong' END AS disposition""",
    )


def classify_requests(
    requests: DataFrame,
    responses: DataFrame,
    *,
    incremental: bool = False,
    index: DataFrame | None = None,
    join_keys: Sequence[str] = ("requestid",),
) -> DataFrame:
    """Join requests to responses and derive each row's point, location fields and disposition.

    The response's point is usually the most reliable and takes precedence. Directions are the
    exception: the response describes the whole route, so the request's origin is preferred.
    Location data in error responses is ignored.

    Bodies are parsed into a small struct before the join to avoid shuffling the raw JSON. When the
    requests are an ``incremental`` batch, only the responses that could match it are read, using
    the response log's stored ``index``, if provided, to locate them.
    """

    def prepare_responses() -> tuple[HotKeys, DataFrame]:
        pruned = prefiltered = responses
        if incremental:
            pruned, prefiltered = prune_and_prefilter(
                responses, requests, join_keys, "created_at", index
            )
        payloads = prefiltered.select(*join_keys, "data")
        # The prefilter does not change a request key's weight, so skew sampling can skip it.
        hot_keys = HotKeys.find(requests, pruned.select(*join_keys, "data"), join_keys)
        return hot_keys, parse_response_bodies(
            payloads if incremental else repartition_if_small(payloads)
        )

    (hot_keys, parsed_responses), parsed_requests = run_concurrently(
        requests.sparkSession,
        prepare_responses,
        lambda: parse_request_urls(repartition_if_small(requests)),
    )
    joined = hot_keys.join(parsed_requests, parsed_responses)

    is_directions = is_directions_endpoint("api_type")
    with_point_source = joined.selectExpr(
        "*",
        "coalesce(body.is_error, false) AS was_error",
        f"""CASE WHEN origin_point IS NOT NULL AND {is_directions} THEN 'origin'
                 WHEN request_point IS NOT NULL AND {is_directions} THEN 'request'
                 WHEN body.latitude IS NOT NULL AND NOT body.is_error THEN 'response'
                 WHEN request_point IS NOT NULL THEN 'request' END AS point_source""",
    )
    selected_point = f"""CASE point_source
        WHEN 'origin' THEN origin_point
        WHEN 'request' THEN request_point
        WHEN 'response' THEN {point("body.latitude", "body.longitude")} END"""
    return with_point_source.selectExpr(
        *_SHARED_COLUMNS,
        "requestid",
        "tenant_id",
        "string(NULL) AS session_id",
        "body IS NOT NULL AS answered",
        "was_error",
        "point_source",
        f"({selected_point}).latitude AS latitude",
        f"({selected_point}).longitude AS longitude",
        *(
            f"coalesce(IF(was_error, NULL, body.{name}), url_{name}) AS {name}"
            for name in FIELDS
        ),
    ).transform(_with_disposition)


def classify_sessions(sessions: DataFrame) -> DataFrame:
    """Classify each search, using the searched coordinates as the only candidate point."""
    return (
        parse_request_urls(repartition_if_small(sessions))
        .selectExpr(
            *_SHARED_COLUMNS,
            "session_id",
            "false AS was_error",
            "IF(latitude IS NOT NULL, 'session', NULL) AS point_source",
            "latitude",
            "longitude",
            *(f"url_{name} AS {name}" for name in FIELDS),
        )
        .transform(_with_disposition)
    )
