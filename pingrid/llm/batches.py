"""Helpers for running vectorized code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pingrid.execution import MEGABYTE, get_shuffle_partitions

Built = TypeVar("Built")

BATCH_BYTES = 4 * MEGABYTE
SLICE_BYTES = MEGABYTE // 2


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about ``target_bytes``, plus at most one longer text each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in slices(texts, target_bytes)]
        )
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return results

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it to filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows, sized by its ``text`` column, to any number of output rows."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in slices(batch["text"], target_bytes)
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    min_tasks: int = 1,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded.

    The partition count is fixed because Spark would coalesce by data size rather than compute cost.
    """

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    partitioned_df = df.repartition(
        max(get_shuffle_partitions(df.sparkSession), min_tasks), *keys
    )
    return partitioned_df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def coalesce_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    """Coalesce to about ``rows_per_task`` rows per partition, but no fewer partitions than cores.

    Shuffles are sized for full texts, so ids and samples would otherwise be staged as many small
    files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_cores, ceil(row_count / rows_per_task)))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter, for use in tasks, that calls ``factory(*args)`` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"plain": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["plain"])
        return state["built"]

    return get_or_create


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
