"""Queries that run jobs and sinks against a scratch warehouse and read back the output."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pingrid import schemas
from pingrid.execution import (
    scratch_folder,
    settle,
    repartition_if_small,
    stage,
    run_concurrently,
)
from pingrid.frames import aggregate_by
from pingrid.functions.time import Span, from_micros, timestamp_literal
from pingrid.operators import enrichment
from pingrid.operators.classification import DISPOSITIONS
from pingrid.operators.reports import OVERALL
from pingrid.operators.windows import (
    WINDOW_KEY,
    count_in_windows,
    explode_window_months,
)
from pingrid.plans import Dataflow
from pingrid.plans.jobs import NoSuccessfulWindowError
from pingrid.plans.stages import HISTORY_TABLES
from pingrid.queries.context import (
    AS_OF,
    CALENDAR,
    read,
    row_count,
    create_scratch_jobs,
)
from pingrid.queries.reports import monthly_report
from pingrid.sinks import Layout, Table, Warehouse, merges

# Default arguments: overlapping backfill ranges, a window that crosses a month boundary, the
# first batch's cutoff, and the job to backfill.
_EARLY_BACKFILL = Span.parse("2026-08-01T00:00+05:30", "2026-11-15T00:00+05:30")
_LATE_BACKFILL = Span.parse("2026-11-01T00:00+05:30", "2027-01-01T00:00+05:30")
BACKFILLS = (_EARLY_BACKFILL, _LATE_BACKFILL, _EARLY_BACKFILL)
REFRESHED_WINDOW = Span.parse("2026-08-31T00:00+05:30", "2026-09-03T00:00+05:30")
FIRST_BATCH_END = datetime.fromisoformat("2026-11-10T00:00+05:30")
BACKFILLED_JOB = "api_geo_daily"


def enrich_api_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all requests, responses and store searches, and return the geo-enriched hits."""
    stages = create_scratch_jobs(spark, data_dir).stages()
    stages.load_logs()
    return stages.warehouse.hits.read()


def enrich_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return all submissions with coordinates, enriched with survey and geo fields."""
    stages = create_scratch_jobs(spark, data_dir).stages()
    stages.load_submissions()
    return stages.warehouse.submissions.read()


def rebuild_reports_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish every segment's monthly reports from raw logs and submissions."""
    jobs = create_scratch_jobs(spark, data_dir)
    jobs.rebuild()
    return jobs.warehouse.reports.read()


def run_next_window(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run one incremental load on the stored tables and return its summary and new row counts."""
    jobs = create_scratch_jobs(spark, data_dir, *HISTORY_TABLES)
    jobs.run_next_window(now)
    warehouse = jobs.warehouse
    tables_to_count = {
        "hit_table_rows": warehouse.hits,
        "submission_table_rows": warehouse.submissions,
        "report_rows": warehouse.reports,
    }
    runs = warehouse.runs.read().drop("window_end", "status")
    return runs.join(warehouse.ledger.read(), WINDOW_KEY).select(
        *WINDOW_KEY,
        "window_end",
        "status",
        *DISPOSITIONS,
        "submission_rows",
        *(row_count(table).alias(name) for name, table in tables_to_count.items()),
        "duration_seconds",
        "report_path",
    )


def catch_up_windows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load every window that has ended and return the ledger with stored row counts per window."""
    jobs = create_scratch_jobs(spark, data_dir, *HISTORY_TABLES)
    jobs.catch_up(now)
    return _with_stored_row_counts(jobs.warehouse.ledger.read(), jobs.warehouse)


def _with_stored_row_counts(
    windows: DataFrame,
    warehouse: Warehouse,
    hits_col: str = "hit_rows",
    submissions_col: str = "submission_rows",
) -> DataFrame:
    """Add each window's stored hit and submission counts under the given column names."""
    events = warehouse.hits.read().selectExpr("created_at", "true AS is_hit")
    events = events.union(
        warehouse.submissions.read().selectExpr("server_created_at", "false")
    )
    return count_in_windows(
        windows, events, **{hits_col: "is_hit", submissions_col: "NOT is_hit"}
    )


def backfill_ledger_gaps(
    spark: SparkSession, data_dir: str, job_name: str = BACKFILLED_JOB
) -> DataFrame:
    """Backfill a job's ledger gaps and return each gap's outcome and before/after row counts.

    ``reported_hits`` is the overall report's post-backfill total for the months the gap overlaps.
    """
    jobs = create_scratch_jobs(spark, data_dir, *HISTORY_TABLES, job_name=job_name)
    warehouse = jobs.warehouse

    def snapshot_gap_counts() -> DataFrame:
        gaps, _ = settle(jobs.gaps())
        return settle(
            _with_stored_row_counts(
                gaps, warehouse, "hits_before", "submissions_before"
            )
        )[0]

    gaps_before, _ = run_concurrently(
        spark, snapshot_gap_counts, jobs.stages().refresh_reports
    )
    jobs.backfill_gaps()

    state_totals = warehouse.reports.read().filter(
        f"report = '{OVERALL}' AND level = 'state'"
    )
    gap_months = explode_window_months(gaps_before, CALENDAR).join(
        state_totals, "month", "left"
    )
    reported_hits = aggregate_by(
        gap_months, WINDOW_KEY, {"reported_hits": "coalesce(sum(hit_count), 0)"}
    )
    gaps_after = _with_stored_row_counts(
        gaps_before, warehouse, "hits_after", "submissions_after"
    )
    return gaps_after.join(reported_hits, WINDOW_KEY).selectExpr(
        "window_start AS gap_start",
        "window_end AS gap_end",
        "outcome",
        *(
            f"{table}_{phase}"
            for table in ("hits", "submissions")
            for phase in ("before", "after")
        ),
        "reported_hits",
    )


def export_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export submissions for the latest successful window, if any, and return the reports."""
    jobs = create_scratch_jobs(spark, data_dir, *HISTORY_TABLES)
    with suppress(NoSuccessfulWindowError):
        jobs.export_submissions()
    return jobs.warehouse.reports.read()


def backfill_submissions(
    spark: SparkSession, data_dir: str, spans: Sequence[Span] = BACKFILLS
) -> DataFrame:
    """Backfill time ranges, which may overlap or repeat, and return the stored submissions."""
    jobs = create_scratch_jobs(spark, data_dir, "stored_hits", "stored_submissions")
    jobs.backfill_submissions(spans)
    return jobs.warehouse.submissions.read()


def refresh_monthly_reports(
    spark: SparkSession, data_dir: str, window: Span = REFRESHED_WINDOW
) -> DataFrame:
    """Publish reports from hits only, then refresh them with submissions for one window.

    Only months that overlap the window get a new report version.
    """
    stages = create_scratch_jobs(spark, data_dir, "stored_hits").stages()
    stages.refresh_reports()
    stages.import_history(["stored_submissions"])
    stages.refresh_reports(window)
    return stages.warehouse.reports.read()


def retain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire each month with a complete, published successor and return the remaining reports."""
    jobs = create_scratch_jobs(spark, data_dir, "run_ledger")
    jobs.warehouse.reports.publish(monthly_report(spark, data_dir))
    jobs.stages().expire_reports(jobs.settings.job_name)
    return jobs.warehouse.reports.read()


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected log row IDs by reason and load window, then overwrite the latest window."""
    stages = create_scratch_jobs(spark, data_dir).stages()
    rejects_table = stages.warehouse.rejects
    rejects, metrics = stage(
        enrichment.select_rejects(stages.flow.classified(), CALENDAR),
        latest="coalesce(max(unix_micros(window_start)), 0)",
    )
    rejects_table.replace(rejects)
    latest_start = from_micros(metrics["latest"])
    rejects_table.replace(
        rejects, Span(latest_start, latest_start + CALENDAR.window_length)
    )
    return rejects_table.read().drop("created_at")


def write_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hits and submissions that have coordinates but no geo fields to CSV."""
    stages = create_scratch_jobs(spark, data_dir).stages()
    flow, warehouse = stages.flow, stages.warehouse
    hits = enrichment.select_unresolved(flow.enriched_activity())
    run_concurrently(
        spark,
        lambda: warehouse.unresolved_hits.replace(hits),
        lambda: warehouse.unresolved_submissions.replace(
            enrichment.select_unresolved(
                flow.located_submissions(), "server_created_at"
            )
        ),
    )
    return warehouse.unresolved_hits.read().union(
        warehouse.unresolved_submissions.read()
    )


def bulk_load_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the stored hits into a new table via CSV files, then replay the same batch."""
    stages = create_scratch_jobs(spark, data_dir).stages()
    for _ in range(2):
        merges.bulk_load_hits(
            stages.warehouse.hits, stages.flow.stored_hits(), "stored_hits"
        )
    return stages.warehouse.hits.read()


def upsert_responses(
    spark: SparkSession, data_dir: str, first_batch_end: datetime = FIRST_BATCH_END
) -> DataFrame:
    """Upsert two batches, replay the first, and return the current response for each request."""
    responses = read(spark, data_dir, "response_logs")
    first_batch, second_batch = (
        responses.filter(f"created_at {op} {timestamp_literal(first_batch_end)}")
        for op in ("<", ">=")
    )
    table_dir = scratch_folder(spark, "responses")
    table = merges.KeyedTable(
        spark, table_dir, {"requestid": "string"}, {"data": "string"}
    )
    for batch in (first_batch, second_batch, first_batch):
        table.merge(batch, "created_at")
    return table.read()


def reenrich_stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the stored hits against current boundaries and flag the rows that changed."""
    flow = Dataflow.from_folder(spark, data_dir)
    layout = Layout(schemas.HITS | {"changed": "boolean"}, "created_at")
    output_table = Table(spark, scratch_folder(spark, "hits"), layout)
    output_table.replace(
        enrichment.reenrich_hits(repartition_if_small(flow.stored_hits()), flow.atlas)
    )
    return output_table.read()
