"""Running totals of kept and dropped requests per load window, aggregated by event time.

Two streams are needed. The first classifies each micro-batch of requests as a static DataFrame,
which indexed response lookups require, and appends its counts to a log. The second aggregates that
log by window in Spark's state store and upserts the changed rows.

When a batch is recounted after a replay or late responses, only the deltas from its logged counts
are appended. Both operations are therefore idempotent, and the aggregate needs no per-batch state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, window
from pyspark.sql.streaming import StreamingQuery

from pingrid.execution import prepare_lookup_table, staging_scope
from pingrid.frames import aggregate_by
from pingrid.functions.time import MICROSECOND, Calendar, Span, from_micros
from pingrid.operators.activity import scan_requests
from pingrid.operators.classification import DISPOSITION_COUNTS, DISPOSITIONS
from pingrid.operators.repair import ARRIVAL_KEY, WINDOW_BATCH_KEY, select_arrivals
from pingrid.operators.windows import assign_windows
from pingrid.plans import Stages
from pingrid.plans.batch_repair import BatchRepair
from pingrid.schemas import to_ddl
from pingrid.sinks import Batch, Layout, Table, Warehouse
from pingrid.sinks.partitions import PartitionedDataset
from pingrid.streaming.batches import TriggerConfig, materialize_with_span, start_stream

_METRICS_SCHEMA = dict.fromkeys([*DISPOSITIONS, "last_processed_id"], "bigint")
_BATCH_COUNTS_SCHEMA = {
    "window_start": "timestamp",
    "batch": "string",
    "first_at": "timestamp",
    **_METRICS_SCHEMA,
}
WINDOW_TOTALS_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    **_METRICS_SCHEMA,
}


def window_totals(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``stream_window_totals``, with one row per load window."""
    return warehouse.table(
        "window_totals", Layout(WINDOW_TOTALS_SCHEMA, "window_start")
    )


def counted_arrivals(warehouse: Warehouse) -> Table:
    """Return the table of each counted batch's requests and their response counts."""
    return warehouse.table("counted_arrivals", warehouse.arrivals.layout)


def compute_running_totals(counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum logged counts and their corrections by window.

    There is no watermark, so windows stay open for late requests at the cost of one state row each.
    """
    offset = (calendar.anchor - from_micros(0)) % calendar.window_length
    duration, start_time = (
        f"{t // MICROSECOND} microseconds" for t in (calendar.window_length, offset)
    )
    sums = (F.sum(name).alias(name) for name in DISPOSITIONS)
    return (
        counts.groupBy(window("first_at", duration, duration, start_time))
        .agg(*sums, F.max("last_processed_id").alias("last_processed_id"))
        .selectExpr(
            "window.start AS window_start", "window.end AS window_end", *_METRICS_SCHEMA
        )
    )


def compute_count_deltas(counts: DataFrame, logged: DataFrame) -> DataFrame:
    """Return the nonzero deltas that reconcile ``logged`` with ``counts`` per window and batch."""
    counts = prepare_lookup_table(counts, "120 + octet_length(batch)")
    retractions_df = logged.join(counts, WINDOW_BATCH_KEY, "semi").withColumns(
        {n: -col(n) for n in DISPOSITIONS}
    )
    aggregates = {
        "first_at": "min(first_at)",
        **{name: f"sum({name})" for name in DISPOSITIONS},
        "last_processed_id": "max(last_processed_id)",
    }
    deltas_df = aggregate_by(
        counts.unionByName(retractions_df.select(*_BATCH_COUNTS_SCHEMA)),
        WINDOW_BATCH_KEY,
        aggregates,
    )
    return deltas_df.filter(" OR ".join(f"{name} != 0" for name in DISPOSITIONS))


class _CountLog:
    """An append-only log of per-batch counts, and the stream that aggregates it."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._totals = window_totals(warehouse)
        path = f"{warehouse.root}/batch_counts"
        schema = _BATCH_COUNTS_SCHEMA | {"counted_on": "date"}
        self._files = PartitionedDataset(
            warehouse.spark, path, schema, ["counted_on"], "day of counting"
        )

    def add(self, classified_df: DataFrame, *, may_repeat: bool) -> None:
        """Log counts by window and batch. The input must hold all rows of each group it covers."""
        aggregates = {"first_at": "min(created_at)", "last_processed_id": "max(id)"}
        windowed_df = assign_windows(classified_df, self._warehouse.calendar)
        counts_df = aggregate_by(
            windowed_df, WINDOW_BATCH_KEY, DISPOSITION_COUNTS | aggregates
        )
        if may_repeat:
            counts_df = compute_count_deltas(counts_df, self._files.read())
        self._files.append(
            counts_df.select(*_BATCH_COUNTS_SCHEMA, current_date().alias("counted_on"))
        )

    def sum_up(self) -> None:
        """Aggregate new log entries into the stored totals."""

        def upsert_totals(updates_df: DataFrame, _name: Batch) -> None:
            self._totals.replace_windows(updates_df)

        warehouse, dataset = self._warehouse, self._files
        log_df = warehouse.spark.readStream.schema(to_ddl(dataset.schema)).parquet(
            dataset.path
        )
        totals_df = compute_running_totals(log_df, warehouse.calendar)
        query = start_stream(
            totals_df,
            "window_totals",
            warehouse,
            upsert_totals,
            TriggerConfig(),
            "update",
        )
        query.awaitTermination()


def stream_window_totals(
    stages: Stages, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Maintain the kept and dropped request counts and the maximum request id per load window."""
    flow, warehouse = stages.flow, stages.warehouse
    count_log = _CountLog(warehouse)
    arrivals_table = counted_arrivals(warehouse)

    def process_batch(batch: DataFrame, name: Batch) -> None:
        classified_df = flow.classified_increment(
            scan_requests(batch, flow.inputs["api_types"])
        )
        projected_df = classified_df.select(
            *ARRIVAL_KEY, "created_at", "answered", "disposition"
        )
        staged_df, span = materialize_with_span(projected_df, "created_at")
        if span:
            arrivals_table.append(select_arrivals(staged_df), name, span)
            count_log.add(
                staged_df.withColumn("batch", lit(name.name)),
                may_repeat=name.may_repeat,
            )
            count_log.sum_up()

    requests_df = flow.inputs.stream("request_logs", pace.files_per_batch)
    return start_stream(requests_df, "batch_counts", warehouse, process_batch, pace)


@staging_scope()
def repair_window_totals(stages: Stages, span: Span | None = None) -> int:
    """Correct the totals for late-arriving responses and return the number of those responses.

    Only the (window, batch) groups with new responses are reclassified. Requests that the stream
    has not processed yet remain uncounted. The stream must be stopped while this runs.
    """
    repair = BatchRepair.find(stages, counted_arrivals(stages.warehouse), span)
    if not repair:
        return 0
    count_log = _CountLog(stages.warehouse)
    for window_range in repair.ranges:
        count_log.add(repair.classified(window_range), may_repeat=True)
    count_log.sum_up()
    repair.mark_done()
    return sum(repair.gains.values())
