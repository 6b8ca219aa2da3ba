"""Read one window of a large log from a date-partitioned archive or remotely in bounded chunks."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import scratch_folder, run_concurrently
from pingrid.frames import aggregate_by
from pingrid.functions.time import timestamp_literal
from pingrid.operators.activity import select_increment, select_searches
from pingrid.operators.pieces import split_into_bounded_ranges
from pingrid.plans import Dataflow
from pingrid.queries.context import AS_OF, CALENDAR, create_scratch_jobs
from pingrid.sources import Inputs
from pingrid.sources.inputs import EVENT_TIME_COLUMNS

# Default arguments: the first delivery's cutoff and the row limit per chunk.
FIRST_DELIVERY_END = datetime.fromisoformat("2026-11-01T12:00+05:30")
MAX_CHUNK_ROWS = 100

# The column that accounts for most of each log's size.
_PAYLOAD_COLUMNS = {
    "request_logs": "path",
    "response_logs": "data",
    "session_activities": "path",
    "submissions": "content",
}


def archive_and_seek_logs(
    spark: SparkSession,
    data_dir: str,
    first_delivery_end: datetime = FIRST_DELIVERY_END,
) -> DataFrame:
    """Count archived rows, and the rows and bytes fetched for the next window, per log and day.

    The logs are archived in two deliveries, and the second is then replayed.
    """
    jobs = create_scratch_jobs(
        spark, data_dir, "run_ledger", archive=scratch_folder(spark, "archive")
    )
    logs = Inputs.from_folder(spark, data_dir).logs()
    for delivery_id, predicate in (
        ("first", "IS TRUE"),
        *[("second", "IS NOT TRUE")] * 2,
    ):
        delivery_logs = {
            name: df.filter(
                f"({EVENT_TIME_COLUMNS[name]} < {timestamp_literal(first_delivery_end)}) {predicate}"
            )
            for name, df in logs.items()
        }
        jobs.archive.take(delivery_id, delivery_logs)

    flow = jobs.stages().flow
    window = jobs.next_window(AS_OF).span
    archived = flow.inputs
    endpoints = flow.inputs["api_types"]
    requests = select_increment(
        archived.around("request_logs", window), endpoints, window
    )
    searches = select_searches(
        archived.around("session_activities", window), endpoints, window
    )
    request_ids = requests.select("requestid").distinct()
    fetched = {
        "request_logs": requests,
        "response_logs": flow.responses_to(requests).join(
            request_ids, "requestid", "semi"
        ),
        "session_activities": searches,
        "submissions": flow.submissions(window),
    }
    row_sizes = (
        df.selectExpr(
            f"'{name}' AS source",
            f"{CALENDAR.day(time_col)} AS day",
            f"{size_expr} AS size",
        )
        for name, time_col in EVENT_TIME_COLUMNS.items()
        for df, size_expr in (
            (archived[name], "int(NULL)"),
            (fetched[name], f"coalesce(octet_length({_PAYLOAD_COLUMNS[name]}), 0)"),
        )
    )
    aggregations = {
        "row_count": "count_if(size IS NULL)",
        "fetched_rows": "count(size)",
        "fetched_bytes": "coalesce(sum(size), 0)",
    }
    return aggregate_by(
        reduce(DataFrame.union, row_sizes), ["source", "day"], aggregations
    )


def plan_bounded_reads(
    spark: SparkSession, data_dir: str, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Plan the time ranges for chunked remote reads of each window's requests and submissions."""
    flow = Dataflow.from_folder(spark, data_dir)

    def plan_ranges(name: str, df: DataFrame) -> DataFrame:
        ranges = split_into_bounded_ranges(
            df, EVENT_TIME_COLUMNS[name], max_chunk_rows, CALENDAR
        )
        return ranges.selectExpr(f"'{name}' AS source", "*")

    request_ranges, submission_ranges = run_concurrently(
        spark,
        partial(plan_ranges, "request_logs", flow.requests()),
        partial(plan_ranges, "submissions", flow.submissions()),
    )
    return request_ranges.union(submission_ranges)
