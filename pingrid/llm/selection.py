"""Distributed top-k selection and ranking without sorting the entire DataFrame."""

from collections.abc import Sequence
from itertools import accumulate, count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pingrid.execution import stage
from pingrid.llm.batches import unique_column_name

NUM_PIVOTS = 48
RANK_ROWS_PER_TASK = 1_000_000

# monotonically_increasing_id stores the row number within a partition in its lower bits.
_ROW_BITS = 33


def _key_literal(values: Sequence, keys_df: DataFrame) -> Column:
    return struct(*map(lit, values)).cast(keys_df.schema["key"].dataType)


def select_kth_key(
    df: DataFrame, key: Column, k: int, num_pivots: int = NUM_PIVOTS
) -> Column:
    """Return the ``k``-th smallest value (1-based) of the struct ``key`` as a literal.

    Uses multi-pivot quickselect. Each pass samples random pivots from the candidate keys and counts
    exactly how many keys are below, equal to and above each one. Only keys between two adjacent
    pivots remain candidates, so the number of passes is logarithmic in the row count, and only
    pivots and counts are collected. ``df`` is scanned twice per pass and should be materialized.
    """
    candidates = df.select(key.alias("key"))
    for salt in count():
        sample_df = candidates.orderBy(xxhash64("key", lit(salt))).limit(num_pivots)
        (pivot_values,) = sample_df.agg(sort_array(collect_set("key"))).first()
        if k < 1 or not pivot_values:
            raise IndexError("No row has that place")
        pivots = [_key_literal(values, candidates) for values in pivot_values]

        # Even buckets hold the keys between pivots; odd buckets hold the keys equal to a pivot.
        pivot_array = array(*pivots)
        row_key = col("key")
        num_pivots_below = size(F.filter(pivot_array, lambda pivot: pivot < col("key")))
        bucket = 2 * num_pivots_below + array_contains(pivot_array, row_key).cast("int")
        for bucket_id, bucket_size in sorted(
            candidates.groupBy(bucket.alias("cell")).count().collect()
        ):
            if k <= bucket_size:
                break
            k -= bucket_size
        else:
            raise IndexError("No row has that place")

        upper_index, is_pivot = divmod(bucket_id, 2)
        if is_pivot:
            return pivots[upper_index]
        if upper_index > 0:
            candidates = candidates.filter(row_key > pivots[upper_index - 1])
        if upper_index < len(pivots):
            candidates = candidates.filter(row_key < pivots[upper_index])


def with_ranks(
    df: DataFrame, key: Column, estimated_rows: int, per_task: int = RANK_ROWS_PER_TASK
) -> DataFrame:
    """Add a 1-based ``rank`` column in ascending order of a unique ``key``.

    Each task sorts one key range and offsets its row numbers by the row count of earlier ranges.
    ``estimated_rows`` is used to choose the number of ranges.
    """
    position_col = unique_column_name(df, "position")
    num_partitions = max(ceil(estimated_rows / per_task), 1)
    sorted_df = df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)
    staged_df, _ = stage(
        sorted_df.withColumn(position_col, monotonically_increasing_id())
    )
    partition_id = shiftright(position_col, _ROW_BITS).cast("int")
    row_counts = dict(staged_df.groupBy(partition_id.alias("task")).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return staged_df.withColumn(
        "rank", offset + col(position_col) % (1 << _ROW_BITS)
    ).drop(position_col)
