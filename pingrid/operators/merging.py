"""Compute idempotent inserts and upserts from batches that may contain already loaded rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.frames import aggregate_by
from pingrid.operators.skew import repeat_rows


def find_rows_to_insert(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows to insert into a table whose only key is the entire row.

    Rows without nulls are deduplicated and stored once. Identical rows that contain a null may be
    distinct events, so enough copies are inserted to match the incoming count. Rows are aggregated
    before the shuffle, so any number of duplicates costs one row per task.
    """
    columns = incoming_df.columns
    has_no_nulls = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    missing_counts = (
        incoming_df.selectExpr("*", "true AS _incoming")
        .unionByName(existing_df.selectExpr(*columns, "false AS _incoming"))
        .groupBy(*columns)
        .agg(
            expr("count_if(_incoming) AS _given"),
            expr("count_if(NOT _incoming) AS _held"),
        )
        .selectExpr(
            *columns, f"IF({has_no_nulls}, least(_given, 1), _given) - _held AS _copies"
        )
    )
    return repeat_rows(missing_counts, "_copies")


def count_changes(
    before: DataFrame, after: DataFrame, *, with_copies: bool = False
) -> DataFrame:
    """Return each distinct row whose count differs, with the delta in ``change`` (null-safe).

    ``with_copies`` also keeps unchanged rows and adds ``copies``, the row's count in ``after``.
    """
    combined_df = before.selectExpr("*", "-1 AS change").unionByName(
        after.selectExpr("*", "1 AS change")
    )
    change_agg = {"change": "sum(change)"}
    if with_copies:
        return aggregate_by(
            combined_df, before.columns, {"copies": "count_if(change > 0)"} | change_agg
        )
    return aggregate_by(combined_df, before.columns, change_agg).filter("change != 0")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``."""
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def to_change_records(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Convert rows to change records for ``merge_changes``, dropping null keys and timestamps.

    Each value column gets its own ``<name>_at``, since a later partial update may not change it.
    """
    value_columns = [name for name in df.columns if name not in (*keys, time)]
    return df.dropna(subset=[*keys, time]).selectExpr(
        *keys,
        *value_columns,
        f"{time} AS first_seen_at",
        f"{time} AS updated_at",
        *(f"IF({name} IS NULL, NULL, {time}) AS {name}_at" for name in value_columns),
    )


def _latest_values_sql(value_columns: Sequence[str], condition: str = "true") -> str:
    filter_clause = f"FILTER (WHERE {condition})"
    latest_fields = (
        f"(max(struct({name}_at, {name})) {filter_clause}).{field} AS {field}"
        for name in value_columns
        for field in (name, f"{name}_at")
    )
    timestamp_fields = f"min(first_seen_at) {filter_clause} AS first_seen_at, max(updated_at) {filter_clause} AS updated_at"
    return f"struct({', '.join(latest_fields)}, {timestamp_fields})"


def merge_changes(
    changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with each column's latest non-null value; ties go to the greatest.

    The output is itself a change record, and the merge is order-independent and idempotent. Batches
    can therefore be merged into a stored table in any order and replayed safely.
    """
    return aggregate_by(
        changes, keys, {"_row": _latest_values_sql(value_columns)}
    ).select(*keys, "_row.*")


def changed_rows(
    changes: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the merged rows to upsert: those that are new or differ from the existing row.

    ``existing_df`` only needs to include the keys present in ``changes``.
    """
    combined_df = changes.selectExpr("*", "false AS _stored").unionByName(
        existing_df.selectExpr("*", "true AS _stored")
    )
    versions = aggregate_by(
        combined_df,
        keys,
        {
            "_before": _latest_values_sql(value_columns, "_stored"),
            "_after": _latest_values_sql(value_columns),
        },
    )
    return versions.filter("NOT _before <=> _after").select(*keys, "_after.*")
