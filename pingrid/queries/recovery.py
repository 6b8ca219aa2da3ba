"""Recovery tests that inject crashes and failures on scratch tables and return the final state."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import scratch_folder, settle
from pingrid.functions.time import Span, timestamp_literal
from pingrid.operators.classification import DISPOSITIONS
from pingrid.operators.enrichment import reenrich_hits
from pingrid.operators.windows import WINDOW_KEY
from pingrid.plans import Jobs, Stages
from pingrid.queries.context import AS_OF, row_count, create_scratch_jobs
from pingrid.sinks import Warehouse
from pingrid.sources import Source

# Default arguments: the views to publish, and the ranges to re-enrich, delete and fail mid-write.
RECOVERY_TEST_VIEWS = {
    "hits": "pingrid_drill_hits",
    "submissions": "pingrid_drill_submissions",
}
RECOVERY_TEST_RANGES = (
    Span.parse("2026-08-31T00:00+05:30", "2026-09-30T00:00+05:30"),
    Span.parse("2026-09-30T00:00+05:30", "2026-10-03T00:00+05:30"),
    Span.parse("2026-10-03T00:00+05:30", "2026-10-06T00:00+05:30"),
)

_INJECTED_FAILURE_MESSAGE = "This write fails on purpose, as a drill"


class _SimulatedCrash(BaseException):
    """Simulated process crash. Extends ``BaseException`` so no job error handler records it."""


class _LogsOnlyStages(Stages):
    """Pipeline stages that skip submission loads and report refreshes."""

    def load_submissions(self, span: Span | None = None) -> Mapping:
        return {}

    def refresh_reports(self, span: Span | None = None) -> dict:
        return {}


class _CrashAfterLogsStages(_LogsOnlyStages):
    def load_logs(self, windows: Sequence[Span] = ()) -> Mapping:
        super().load_logs(windows)
        raise _SimulatedCrash


def resume_interrupted_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a job between writing hits and recording the load, restart it, and return the hits.

    The two attempts share only the warehouse. The restart finds the window still marked as
    running and reloads it, overwriting the hits from the first attempt.
    """
    jobs = create_scratch_jobs(spark, data_dir, "run_ledger")
    window_end = jobs.next_window(AS_OF).span.end
    with suppress(_SimulatedCrash):
        Jobs(spark, jobs.settings, stages=_CrashAfterLogsStages).run_next_window(
            window_end
        )
    Jobs(spark, jobs.settings, stages=_LogsOnlyStages).run_next_window(window_end)
    return jobs.warehouse.hits.read()


def publish_current_tables(
    spark: SparkSession,
    data_dir: str,
    views: Mapping[str, str] = RECOVERY_TEST_VIEWS,
    ranges: Sequence[Span] = RECOVERY_TEST_RANGES,
) -> DataFrame:
    """Query the hit and submission views after two committed writes and one failed write.

    Hits in the first range are re-enriched and those in the second are deleted. Re-enriching the
    third fails in the last task, which cannot start until other tasks have written their files.
    """
    stages = create_scratch_jobs(
        spark, data_dir, "stored_hits", "stored_submissions", publish=views
    ).stages()
    hits, (update_span, delete_span, failure_span) = stages.warehouse.hits, ranges
    stages.reenrich_hits(update_span)
    hits.replace(hits.read(delete_span).filter("false"), delete_span)

    num_partitions = 2 * spark.sparkContext.defaultParallelism
    reenriched = reenrich_hits(hits.read(failure_span), stages.flow.atlas).repartition(
        num_partitions
    )
    failing_row = spark.range(1, numPartitions=1).selectExpr(
        f"IF(id = 0, raise_error('{_INJECTED_FAILURE_MESSAGE}'), '') AS address",
        f"{timestamp_literal(failure_span.start)} AS created_at",
    )
    try:
        hits.replace(
            reenriched.unionByName(failing_row, allowMissingColumns=True), failure_span
        )
    except (Py4JJavaError, PySparkException) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    return spark.sql(f"""
        SELECT 'hits' AS source, string(NULL) AS name, string(bunit_id) AS bunit_id, tenant_id,
               api_type, api_version, latitude, longitude, state, district, pincode, address,
               created_at AS event_time
        FROM {views["hits"]}
        UNION ALL
        SELECT 'submissions', name, bunit_id, NULL, NULL, NULL, latitude, longitude, state,
               district, pincode, NULL, server_created_at
        FROM {views["submissions"]}""")


def _snapshot_run_state(attempt: int, warehouse: Warehouse) -> DataFrame:
    """Return the latest run's summary with the current ledger status and table row counts."""
    latest_run = warehouse.runs.read().orderBy("started_at", ascending=False).limit(1)
    tables_to_count = {
        "hit_table_rows": warehouse.hits,
        "submission_table_rows": warehouse.submissions,
    }
    return (
        latest_run.selectExpr(f"{attempt} AS attempt", "* EXCEPT (window_end, status)")
        .join(warehouse.ledger.read(), WINDOW_KEY)
        .select(
            "attempt",
            "window_start",
            "window_end",
            "status",
            "failed_stage",
            "failure_message",
            *DISPOSITIONS,
            *(row_count(table).alias(name) for name, table in tables_to_count.items()),
        )
    )


def retry_failed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a run on unreadable submissions, retry successfully, and return one row per attempt."""
    jobs = create_scratch_jobs(spark, data_dir, "run_ledger")
    window_end = jobs.next_window(AS_OF).span.end
    broken_sources = {
        **jobs.settings.sources,
        "submissions": Source(scratch_folder(spark, "absent")),
    }
    with suppress(AnalysisException):
        Jobs(spark, replace(jobs.settings, sources=broken_sources)).run_next_window(
            window_end
        )
    failed_run, _ = settle(_snapshot_run_state(1, jobs.warehouse))
    jobs.run_next_window(window_end)
    return failed_run.union(_snapshot_run_state(2, jobs.warehouse))
