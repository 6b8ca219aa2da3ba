"""Common DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit, struct

from pingrid.functions.time import Span, from_micros
from pingrid.schemas import Schema


def aggregate_by(
    rows: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per group, with a column for each named aggregate."""
    return rows.groupBy(*group_cols).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def with_evaluated(rows: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add an expensive column so that predicate pushdown does not re-evaluate its expression."""
    column = expr(value) if isinstance(value, str) else value
    return rows.withColumn(name, explode(array(column)))


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with null."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return rows.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in rows.dtypes
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as settings or run metrics."""
    records = [
        struct(*(lit(row.get(name)).alias(name) for name in schema)) for row in rows
    ]
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in schema.items())
    records_array = array(*records).cast(f"array<struct<{fields}>>")
    return spark.range(1 if records else 0, numPartitions=1).select(
        inline(records_array)
    )


def collect_spans(windows_df: DataFrame, *extra_exprs: str) -> list[tuple]:
    """Collect a small DataFrame of windows as ``(span, *extra_values)`` tuples, sorted by time."""
    bounds = ("unix_micros(window_start)", "unix_micros(window_end)")
    rows = sorted(
        windows_df.selectExpr(*bounds, *extra_exprs).collect(), key=lambda row: row[:2]
    )
    return [
        (Span(from_micros(start), from_micros(end)), *rest)
        for start, end, *rest in rows
    ]
