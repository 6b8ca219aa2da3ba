"""Incremental sessionization of store-locator searches into visits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pingrid.functions.time import Span
from pingrid.operators.activity import scan_sessions
from pingrid.operators.merging import get_latest_per_key
from pingrid.operators.visits import (
    INACTIVITY_GAP,
    VISIT_SCHEMA,
    build_partial_visits,
    merge_visits,
)
from pingrid.plans import Stages
from pingrid.sinks import Batch, Layout, Table, Warehouse
from pingrid.streaming.batches import TriggerConfig, materialize_with_span, start_stream

_VISIT_KEY = ["session_id", "started_at"]
_FAR_FUTURE = datetime(9999, 1, 1, tzinfo=UTC)


def get_visit_versions_table(warehouse: Warehouse) -> Table:
    """Return the table of all visit versions. A row with ``search_count`` 0 is a tombstone."""
    return warehouse.table("visits", Layout(VISIT_SCHEMA, "ended_at"))


def _get_current_visits(versions_df: DataFrame, *also: str) -> DataFrame:
    latest_df = get_latest_per_key(versions_df, _VISIT_KEY, ["batch", "search_count"])
    return latest_df.filter("search_count > 0").select(*VISIT_SCHEMA, *also)


def stream_visits(
    stages: Stages, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Merge incoming searches into stored visits. A late search may extend a visit or merge two.

    Each batch reads only the visits that belong to its sessions and end late enough to be affected.
    Their tombstones and updated versions are appended in a single write.
    """
    inputs = stages.flow.inputs
    versions_table = get_visit_versions_table(stages.warehouse)
    versions_table.recover()

    def process_batch(batch: DataFrame, name: Batch) -> None:
        searches_df = scan_sessions(batch, inputs["api_types"])
        partial_visits_df, span = materialize_with_span(
            build_partial_visits(searches_df), "started_at"
        )
        if span:
            recent_df = versions_table.read(
                Span(span.start - INACTIVITY_GAP, _FAR_FUTURE), with_batch=True
            )
            previous_df = recent_df.filter(f"NOT {name.owns}")
            affected_df = _get_current_visits(
                previous_df.join(partial_visits_df, "session_id", "left_semi")
            )
            tombstones_df = affected_df.withColumn("search_count", lit(0))
            changes_df = merge_visits(partial_visits_df.union(affected_df)).union(
                tombstones_df
            )
            changes_df, ended_at_span = materialize_with_span(changes_df, "ended_at")
            versions_table.append(changes_df, name, ended_at_span)

    sessions_df = inputs.stream("session_activities", pace.files_per_batch)
    return start_stream(sessions_df, "visits", stages.warehouse, process_batch, pace)


def drop_old_versions(warehouse: Warehouse, span: Span | None = None) -> None:
    """Compact the table to one row per visit, so it grows with visits rather than updates.

    A version and its tombstone share an end time, so any span can be compacted independently. The
    last batch may still be replayed, so its rows and the versions it tombstoned are preserved.
    """
    versions_table = get_visit_versions_table(warehouse)
    versions_table.recover()
    if versions_table.has_windows(span):
        (last_batch,) = (
            versions_table.read(with_batch=True).selectExpr("max(batch)").first()
        )
        versions_df = versions_table.read(span, with_batch=True)
        is_last_batch = Batch(last_batch).owns
        compacted_df = _get_current_visits(
            versions_df.filter(f"NOT {is_last_batch}"), "batch"
        )
        versions_table.replace(
            compacted_df.union(versions_df.filter(is_last_batch)), span
        )


def read_visits(warehouse: Warehouse) -> DataFrame:
    """Return the current version of each visit, including visits that may still be open."""
    return _get_current_visits(
        get_visit_versions_table(warehouse).read(with_batch=True)
    ).drop("first_id")
