"""Helpers for processing micro-batches as static DataFrames with ``foreachBatch``."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pingrid.execution import stage, staging_scope
from pingrid.functions.time import Span, from_micros
from pingrid.sinks import Batch, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval``, the stream processes available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


def start_stream(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    batch_handler: Callable[[DataFrame, Batch], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ``Batch`` to ``batch_handler``.

    Batch names are stable across replays. Checkpoints are stored in the warehouse, next to the
    tables they track. Spark replays at most the in-flight batch, so only the first batch after a
    start can be a replay.
    """
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with staging_scope():
            batch_handler(
                batch_df,
                Batch(f"{name}-{query_id}-{batch_id:010d}", may_repeat=is_first_batch),
            )
        is_first_batch = False

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        )
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def time_bound_aggregates(time: str) -> dict[str, str]:
    """Return the min and max aggregate expressions of a time column, for ``span_from_bounds``."""
    return {"first": f"min(unix_micros({time}))", "last": f"max(unix_micros({time}))"}


def span_from_bounds(bounds: Mapping) -> Span | None:
    """Return the span that includes both bounds, or None if there were no timestamps."""
    if bounds["first"] is None:
        return None
    return Span(from_micros(bounds["first"]), from_micros(bounds["last"] + 1))


def materialize_with_span(df: DataFrame, time: str) -> tuple[DataFrame, Span | None]:
    """Materialize ``df`` and return it with the span of its ``time`` column."""
    staged_df, bounds = stage(df, **time_bound_aggregates(time))
    return staged_df, span_from_bounds(bounds)
