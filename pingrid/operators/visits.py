"""Sessionization: group a session's searches into visits separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pingrid.functions.time import MICROSECOND

INACTIVITY_GAP = timedelta(minutes=30)

VISIT_SCHEMA = {
    "session_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "search_count": "bigint",
    "first_latitude": "double",
    "first_longitude": "double",
    "first_id": "bigint",
}


def _aggregate_visits(visits: DataFrame, group_col: str) -> DataFrame:
    first_search = (
        "min(struct(started_at, first_id, first_latitude, first_longitude)) AS first"
    )
    return (
        visits.groupBy("session_id", group_col)
        .agg(
            expr(first_search),
            expr("max(ended_at) AS ended_at"),
            F.sum("search_count").alias("n"),
        )
        .selectExpr("session_id", "ended_at", "n AS search_count", "first.*")
        .select(*VISIT_SCHEMA)
    )


def build_partial_visits(
    sessions: DataFrame, inactivity_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Build one partial visit per session and time slot of length ``inactivity_gap``.

    Searches in a slot always belong to the same visit, so they are pre-aggregated before the
    shuffle. Even for a hot session, at most one row per slot reaches ``merge_visits``.
    """
    searches = sessions.filter("session_id != '' AND latitude IS NOT NULL").selectExpr(
        "session_id",
        f"floor(unix_micros(created_at) / {inactivity_gap // MICROSECOND}) AS slot",
        "created_at AS started_at",
        "created_at AS ended_at",
        "1L AS search_count",
        "latitude AS first_latitude",
        "longitude AS first_longitude",
        "id AS first_id",
    )
    return _aggregate_visits(searches, "slot")


def merge_visits(
    visits: DataFrame, inactivity_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Merge a session's partial or complete visits that overlap or are at most ``inactivity_gap`` apart."""
    window_spec = "PARTITION BY session_id ORDER BY started_at, first_id ROWS"
    max_previous_end = f"max(ended_at) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new = f"unix_micros(started_at) - unix_micros({max_previous_end}) > {inactivity_gap // MICROSECOND}"
    numbered = visits.selectExpr("*", f"{is_new} AS is_new").selectExpr(
        "*", f"count_if(is_new) OVER ({window_spec} UNBOUNDED PRECEDING) AS visit"
    )
    return _aggregate_visits(numbered, "visit")
