"""Streaming enrichment and reporting for requests, searches and submissions.

The geographic lookup data is prepared at stream startup. Responses and surveys are reloaded for
each micro-batch, and ``Jobs.repair`` corrects batches whose responses arrive late.
"""

from datetime import date
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pingrid import schemas
from pingrid.execution import repartition_if_small, stage, run_concurrently
from pingrid.operators import activity, enrichment
from pingrid.operators.classification import IS_KEPT, classify_sessions
from pingrid.operators.extraction import extract_text_points
from pingrid.operators.repair import select_arrivals
from pingrid.plans import Dataflow, Stages
from pingrid.sinks import Batch, Table, Warehouse
from pingrid.sinks.merges import insert_missing
from pingrid.sinks.partitions import Journal
from pingrid.streaming.batches import (
    TriggerConfig,
    span_from_bounds,
    start_stream,
    time_bound_aggregates,
)
from pingrid.streaming.reports import republish

_FEEDS = ("request_logs", "session_activities", "submissions")
_HAS_NULL_CONDITION = " OR ".join(
    f"{name} IS NULL" for name in schemas.LOCATED_SUBMISSIONS
)


def incomplete_arrivals(warehouse: Warehouse) -> Table:
    """Return the table of streamed submissions that contain nulls, including duplicates."""
    return warehouse.table("incomplete_arrivals", warehouse.submissions.layout)


def _committed_batch_journal(warehouse: Warehouse) -> Journal:
    """Return the journal of a stream's last fully committed batch, one row per affected month."""
    schema = {"batch": "string", "month": "date"}
    return Journal(warehouse.spark, f"{warehouse.root}/stored_batches", schema)


def _classify_requests(batch: DataFrame, flow: Dataflow) -> DataFrame:
    return flow.classified_increment(
        activity.scan_requests(batch, flow.inputs["api_types"])
    )


def _store_activity(
    stages: Stages, classified_df: DataFrame, name: Batch
) -> list[date]:
    """Append hits, rejects, unresolved rows and arrivals, and return the months with hits."""
    month_expr = stages.warehouse.calendar.month("created_at")
    staged_df, metrics = stages.stage_activity(
        enrichment.enrich_activity(classified_df, stages.flow.atlas),
        **time_bound_aggregates("created_at"),
        months=f"collect_set(IF({IS_KEPT}, {month_expr}, NULL))",
    )
    if span := span_from_bounds(metrics):
        outputs = stages.outputs_of(staged_df) | {
            stages.warehouse.arrivals: select_arrivals(staged_df)
        }
        writes = (
            partial(table.append, df, name, span) for table, df in outputs.items()
        )
        run_concurrently(stages.warehouse.spark, *writes)
    return metrics["months"]


def _store_submissions(stages: Stages, batch: DataFrame, name: Batch) -> list[date]:
    """Merge a batch of submissions and return the affected months.

    The result matches a single run over all submissions received so far. Rows containing nulls are
    not deduplicated, so they are persisted across batches to preserve their counts.
    """
    flow = stages.flow
    warehouse = stages.warehouse
    time_col = "server_created_at"
    points_df = extract_text_points(
        repartition_if_small(batch.filter(f"{time_col} IS NOT NULL"))
    )
    enriched_df, unresolved_df, metrics = stages.stage_submissions(
        enrichment.locate_submissions(points_df, flow.atlas, flow.fallback_m),
        flow.inputs.latest("surveys"),
        **time_bound_aggregates(time_col),
        months=f"collect_set({warehouse.calendar.month(time_col)})",
    )
    if span := span_from_bounds(metrics):
        incoming_df = enriched_df.select(*schemas.LOCATED_SUBMISSIONS)
        incomplete_table = incomplete_arrivals(warehouse)
        incomplete_table.recover()
        previous_df = (
            incomplete_table.read(span, with_batch=True)
            .filter(f"NOT {name.owns}")
            .drop("batch")
        )
        run_concurrently(
            warehouse.spark,
            partial(
                insert_missing,
                warehouse.submissions,
                incoming_df.union(previous_df),
                span,
            ),
            partial(warehouse.unresolved_submissions.append, unresolved_df, name, span),
        )
        incomplete_table.append(incoming_df.filter(_HAS_NULL_CONDITION), name, span)
    return metrics["months"]


def stream_hits(
    stages: Stages, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that appends hits, rejects and unresolved rows for incoming requests."""
    inputs = stages.flow.inputs

    def process_batch(batch: DataFrame, name: Batch) -> None:
        # Spark does not prune a micro-batch's columns, so without persisting it, every scan of its
        # ids would decode all of its files.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            classified_df, _ = run_concurrently(
                inputs.spark,
                partial(_classify_requests, batch, stages.flow),
                lambda: stages.flow.atlas,
            )
            _store_activity(stages, classified_df, name)
        finally:
            batch.unpersist()

    requests_df = inputs.stream("request_logs", pace.files_per_batch)
    return start_stream(requests_df, "hits", stages.warehouse, process_batch, pace)


def stream_submissions(
    stages: Stages, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that inserts incoming submissions not already in the table."""
    submissions_df = stages.flow.inputs.stream("submissions", pace.files_per_batch)
    process_batch = partial(_store_submissions, stages)
    return start_stream(
        submissions_df, "submissions", stages.warehouse, process_batch, pace
    )


def stream_to_reports(
    stages: Stages, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Run the full pipeline as one stream: store incoming rows and republish the affected months.

    All three feeds share each micro-batch, so every table has a single writer. On restart, a fully
    committed batch is only republished, while a partially committed batch is reprocessed.
    """
    inputs = stages.flow.inputs
    commit_journal = _committed_batch_journal(stages.warehouse)

    def store_batch(batch: DataFrame, name: Batch) -> set[date]:
        staged_df, _ = stage(batch, "feed")
        requests_df, searches_df, submissions_df = (
            staged_df.filter(f"feed = '{feed}'").select(f"{feed}.*") for feed in _FEEDS
        )

        def store_logs() -> list[date]:
            sessions_df = classify_sessions(
                activity.scan_sessions(searches_df, inputs["api_types"])
            )
            classified_df = activity.union_activity(
                _classify_requests(requests_df, stages.flow), sessions_df
            )
            return _store_activity(stages, classified_df, name)

        hit_months, submission_months = run_concurrently(
            inputs.spark,
            store_logs,
            partial(_store_submissions, stages, submissions_df, name),
        )
        months = {*hit_months, *submission_months}
        commit_journal.add(
            [{"batch": name.name, "month": month} for month in months], "all"
        )
        return months

    def process_batch(batch: DataFrame, name: Batch) -> None:
        journal_rows = (
            commit_journal.read().filter(name.owns).collect() if name.may_repeat else []
        )
        republish(
            stages,
            (
                {row.month for row in journal_rows}
                if journal_rows
                else store_batch(batch, name)
            ),
        )

    feed_dfs = (
        inputs.stream(feed, pace.files_per_batch).selectExpr(
            f"struct(*) AS {feed}", f"'{feed}' AS feed"
        )
        for feed in _FEEDS
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    )
    return start_stream(combined_df, "all", stages.warehouse, process_batch, pace)
