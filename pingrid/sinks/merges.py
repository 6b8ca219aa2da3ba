"""Idempotent load strategies: insert-if-missing, bulk load and upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import hint_batch_keys, scratch_folder, stage, staging_scope
from pingrid.frames import blank_to_null, conform_to_schema
from pingrid.functions.time import Span
from pingrid.operators.merging import (
    to_change_records,
    changed_rows,
    merge_changes,
    find_rows_to_insert,
)
from pingrid.schemas import Schema, to_ddl
from pingrid.sinks.partitions import LOSSLESS_CSV_OPTIONS, PartitionedDataset
from pingrid.sinks.table import Batch, Table

NUM_BUCKETS = 32


def insert_missing(table: Table, rows: DataFrame, span: Span | None = None) -> None:
    """Insert the rows not already in the table. All input rows must fall within ``span``."""
    table.recover()
    table.append(
        find_rows_to_insert(
            conform_to_schema(rows, table.layout.schema), table.read(span)
        )
    )


def stage_hits(hits: DataFrame, schema: Schema, staging_dir: str) -> None:
    """Write hits with non-null coordinates as CSV files to a new staging directory."""
    valid_hits = conform_to_schema(hits, schema).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    blank_to_null(valid_hits).write.options(**LOSSLESS_CSV_OPTIONS).csv(staging_dir)


def load_staged(table: Table, staging_dir: str, batch_name: str) -> None:
    """Load staged CSV files as a named batch. A malformed row fails the load."""
    reader = table.spark.read.schema(to_ddl(table.layout.schema)).options(
        **LOSSLESS_CSV_OPTIONS
    )
    table.append(
        reader.option("enforceSchema", False).csv(staging_dir), Batch(batch_name)
    )


def bulk_load_hits(table: Table, hits: DataFrame, batch_name: str) -> None:
    """Stage a batch of hits in shared scratch storage and load it, replacing any prior attempt."""
    staging_dir = scratch_folder(table.spark, "staging")
    stage_hits(hits, table.layout.schema, staging_dir)
    load_staged(table, staging_dir, batch_name)


class KeyedTable:
    """A table with one row per key, maintained by timestamped inserts and partial updates.

    Keys are hash-partitioned into a fixed number of ``buckets``, each a directory of current rows,
    so a read is a plain scan. A merge reads only the buckets for its keys and rewrites only those
    that change. Choose enough buckets to keep each under roughly 1 GB.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        values: Schema,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._keys: Sequence[str] = list(keys)
        self._values: Sequence[str] = list(values)
        self._shown = [*keys, *values, "first_seen_at", "updated_at"]
        timestamp_cols = [
            "first_seen_at",
            "updated_at",
            *(f"{name}_at" for name in values),
        ]
        self._columns = {**keys, **values, **dict.fromkeys(timestamp_cols, "timestamp")}
        self._bucket = f"int(pmod(xxhash64({', '.join(keys)}), {buckets:d}))"
        schema = self._columns | {"bucket": "int"}
        self._files = PartitionedDataset(
            spark, path, schema, ["bucket"], self._bucket, one_writer=True
        )

    @staging_scope()
    def merge(self, rows: DataFrame, time: str) -> None:
        """Upsert a batch. Null means unchanged, and older changes never overwrite newer ones.

        A batch with no effective changes writes nothing, and an interrupted batch is safe to retry.
        """
        self._files.recover()
        keys, values = self._keys, self._values
        incoming = conform_to_schema(
            to_change_records(rows.select(*keys, *values, time), keys, time),
            self._columns,
        )
        changes, batch_keys, buckets = self._staged(
            merge_changes(incoming, keys, values)
        )
        existing = self._files.read(buckets).join(batch_keys, keys, "semi")
        upserts, upsert_keys, buckets = self._staged(
            changed_rows(changes, existing, keys, values)
        )
        if buckets:
            unchanged = self._files.read(buckets).join(upsert_keys, keys, "anti")
            self._files.overwrite(
                unchanged.unionByName(upserts.hint("rebalance", "bucket"))
            )

    def read(self) -> DataFrame:
        """Return keys and values, with the timestamps of each key's first and latest change."""
        return self._files.read().select(*self._shown)

    def compact(self) -> None:
        """Compact each bucket into fewer, larger files."""
        self._files.compact()

    def _staged(self, rows: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        """Materialize rows with unique keys; return them, their join-hinted keys and bucket ids."""
        key_bytes = " + ".join(
            f"24 + octet_length(string({key}))" for key in self._keys
        )
        staged, metrics = stage(
            rows.selectExpr("*", f"{self._bucket} AS bucket"),
            size=f"sum({key_bytes})",
            buckets="collect_set(string(bucket))",
        )
        return (
            staged,
            hint_batch_keys(staged.select(*self._keys), metrics["size"]),
            metrics["buckets"],
        )
