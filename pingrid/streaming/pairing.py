"""Stream-stream join of requests and responses, which may arrive in any order.

The side that arrives first is buffered in Spark's state store, keyed by request id, so each
micro-batch only looks up its own rows and never scans previously written data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when
from pyspark.sql.streaming import StreamingQuery

from pingrid.execution import stage, run_concurrently
from pingrid.frames import conform_to_schema
from pingrid.functions.time import MICROSECOND, Span, timestamp_literal
from pingrid.operators.activity import scan_requests
from pingrid.plans import Stages
from pingrid.sinks import Batch, Layout, Table, Warehouse
from pingrid.streaming.batches import (
    TriggerConfig,
    span_from_bounds,
    start_stream,
    time_bound_aggregates,
)

# Clock skew tolerance: a response may be logged up to this long before its request.
CLOCK_SKEW = timedelta(minutes=1)

_REQUEST_SCHEMA = {
    "id": "bigint",
    "requestid": "string",
    "api_type": "string",
    "created_at": "timestamp",
}
PAIRS_SCHEMA = _REQUEST_SCHEMA | {
    "response_data": "string",
    "response_created_at": "timestamp",
}


@dataclass(frozen=True)
class JoinStateConfig:
    """Join state retention and salting settings. These cannot change once a checkpoint exists.

    By default, state never expires, so no late rows are dropped but state grows with the logs.
    If rows never arrive more than ``max_delay`` behind the latest event time, setting it adds a
    watermark so Spark can evict rows that can no longer match. ``shared_ids`` are skewed join keys
    sent by many callers: their requests are salted into ``lanes`` buckets, and their responses are
    replicated to every bucket.
    """

    max_delay: timedelta | None = None
    shared_ids: Sequence[str] = ("",)
    lanes: int = 16


def tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the stream's output tables: request-response pairs and all requests."""
    return (
        warehouse.table("request_responses", Layout(PAIRS_SCHEMA, "created_at")),
        warehouse.table("streamed_requests", Layout(_REQUEST_SCHEMA, "created_at")),
    )


def _fixed_interval_sql(length: timedelta) -> str:
    """Return a SQL interval in seconds, which, unlike a day interval, is unaffected by DST."""
    return f"make_interval(0, 0, 0, 0, 0, 0, {length.total_seconds():.6f})"


def join_within_timeout(
    requests: DataFrame,
    responses: DataFrame,
    timeout: timedelta,
    waiting: JoinStateConfig = JoinStateConfig(),
) -> DataFrame:
    """Join each request to all of its responses logged at most ``timeout`` after it."""
    num_buckets = when(
        col("requestid").isin(list(waiting.shared_ids)), waiting.lanes
    ).otherwise(1)
    salted_requests_df = requests.select(
        *_REQUEST_SCHEMA, pmod(F.hash("id"), num_buckets).alias("lane")
    )
    salted_responses_df = responses.dropna(subset=["created_at"]).select(
        col("requestid").alias("answers"),
        col("data").alias("response_data"),
        col("created_at").alias("response_created_at"),
        explode(sequence(lit(0), num_buckets - 1)).alias("copy"),
    )
    if waiting.max_delay is not None:
        delay = f"{waiting.max_delay // MICROSECOND} microseconds"
        salted_requests_df = salted_requests_df.withWatermark("created_at", delay)
        salted_responses_df = salted_responses_df.withWatermark(
            "response_created_at", delay
        )
    join_condition = f"""requestid = answers AND lane = copy
        AND response_created_at >= created_at - {_fixed_interval_sql(CLOCK_SKEW)}
        AND response_created_at <= created_at + {_fixed_interval_sql(timeout)}"""
    return salted_requests_df.join(salted_responses_df, expr(join_condition)).select(
        *PAIRS_SCHEMA
    )


def stream_request_responses(
    stages: Stages,
    pace: TriggerConfig = TriggerConfig(),
    waiting: JoinStateConfig = JoinStateConfig(),
) -> StreamingQuery:
    """Store all requests, and the request-response pairs that match within one window length."""
    inputs = stages.flow.inputs
    warehouse = stages.warehouse
    pairs_table, requests_table = tables(warehouse)

    def process_batch(batch: DataFrame, name: Batch) -> None:
        flagged_df = batch.selectExpr("*", "response_created_at IS NOT NULL AS is_pair")
        staged_df, metrics = stage(
            flagged_df, "is_pair", **time_bound_aggregates("created_at")
        )
        if span := span_from_bounds(metrics):
            run_concurrently(
                warehouse.spark,
                partial(pairs_table.append, staged_df.filter("is_pair"), name, span),
                partial(
                    requests_table.append, staged_df.filter("NOT is_pair"), name, span
                ),
            )

    request_logs_df = inputs.stream("request_logs", pace.files_per_batch)
    requests_df = scan_requests(request_logs_df, inputs["api_types"])
    responses_df = inputs.stream("response_logs", pace.files_per_batch)
    pairs_df = join_within_timeout(
        requests_df, responses_df, warehouse.calendar.window_length, waiting
    )
    combined_df = conform_to_schema(requests_df, PAIRS_SCHEMA).union(pairs_df)
    return start_stream(
        combined_df, "request_responses", warehouse, process_batch, pace
    )


def read_request_responses(
    warehouse: Warehouse, now: datetime | None = None, span: Span | None = None
) -> DataFrame:
    """Return the matched pairs, plus timed-out requests with null response columns.

    An unmatched request times out if it was made more than one window length before ``now``. If
    ``now`` is omitted, the streams are assumed to have ended and all unmatched requests are
    included. If ``span`` is given, only requests made within it are read.
    """
    pairs_df, requests_df = (table.read(span) for table in tables(warehouse))
    if now:
        requests_df = requests_df.filter(
            f"created_at < {timestamp_literal(now - warehouse.calendar.window_length)}"
        )
    return pairs_df.union(
        conform_to_schema(
            requests_df.join(pairs_df.select("id").distinct(), "id", "anti"),
            PAIRS_SCHEMA,
        )
    )
