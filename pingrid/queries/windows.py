"""Queries over load windows and the run ledger that tracks them."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pingrid.frames import aggregate_by
from pingrid.operators import windows
from pingrid.operators.windows import WINDOW_KEY
from pingrid.plans import Dataflow
from pingrid.queries.context import AS_OF, CALENDAR, read
from pingrid.settings import DEFAULT_JOB
from pingrid.sources.inputs import EVENT_TIME_COLUMNS

# Initial start times for jobs that get a next window even before their first run. None means start
# at the earliest request.
CONFIGURED_JOBS = {
    DEFAULT_JOB: CALENDAR.anchor,
    "fresh_dated": CALENDAR.anchor,
    "fresh_undated": None,
}


def next_window(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return each job's next window: an unfinished one, the one after its latest, or its first."""
    default_start = windows.get_initial_start(
        read(spark, data_dir, "request_logs"), CALENDAR, now
    )
    initial_starts = {
        job: start or default_start for job, start in CONFIGURED_JOBS.items()
    }
    return windows.next_windows(
        read(spark, data_dir, "run_ledger"), initial_starts, CALENDAR, now
    )


def pending_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each job's next incremental batch: requests in its next window past its cursor."""
    requests = Dataflow.from_folder(spark, data_dir).requests()
    pending = windows.pending_requests(requests, next_window(spark, data_dir, now))
    return pending.select(
        "job_name", "id", "window_start", "requestid", "api_type", "created_at"
    )


def latest_successful_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successfully loaded window for each job."""
    return windows.latest_successful_windows(read(spark, data_dir, "run_ledger"))


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report months invalidated by each ledger window."""
    window_months = windows.explode_window_months(
        read(spark, data_dir, "run_ledger"), CALENDAR
    )
    return window_months.select(*WINDOW_KEY, "month", "month_label", "closes_month")


def window_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each window's requests have been processed, based on its cursor."""
    flow = Dataflow.from_folder(spark, data_dir)
    return windows.window_progress(flow.inputs["run_ledger"], flow.requests())


def window_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by source and load window. Rows with no event time get null window bounds."""
    events = (
        read(spark, data_dir, name).selectExpr(
            f"'{name}' AS source", f"{time_col} AS created_at"
        )
        for name, time_col in EVENT_TIME_COLUMNS.items()
    )
    windowed = windows.assign_windows(reduce(DataFrame.union, events), CALENDAR)
    return aggregate_by(
        windowed, ["source", "window_start", "window_end"], {"row_count": "count(*)"}
    )


def window_first_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each window's first request and count the rows a load starting at its id would miss."""
    flow = Dataflow.from_folder(spark, data_dir)
    ledger = flow.inputs["run_ledger"].select(*WINDOW_KEY, "window_end")
    return windows.count_rows_missed_by_seek(
        ledger, flow.inputs["request_logs"], flow.requests()
    ).select(*WINDOW_KEY, "first_id", "first_created_at", "missed_rows")


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges each job never loaded successfully and count their requests."""
    flow = Dataflow.from_folder(spark, data_dir)
    gaps = windows.find_ledger_gaps(flow.inputs["run_ledger"])
    return windows.count_in_windows(
        gaps, flow.requests(), request_rows="true"
    ).selectExpr(
        "job_name", "window_start AS gap_start", "window_end AS gap_end", "request_rows"
    )
