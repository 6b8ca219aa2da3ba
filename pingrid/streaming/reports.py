"""Incremental refresh of published reports as hits and submissions are stored.

A report always covers all warehouse data for its month, regardless of which job wrote it. To avoid
scanning the full month in every batch, counts are persisted with the names of their source files.
Only new files are then aggregated, unless a job has replaced a previously processed file.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pingrid.execution import stage
from pingrid.frames import conform_to_schema, aggregate_by
from pingrid.functions.text import literal
from pingrid.operators.reports import (
    monthly_counts,
    build_report_from_counts,
    submission_counts,
)
from pingrid.plans import Stages
from pingrid.sinks import Batch, Warehouse
from pingrid.sinks.partitions import PartitionedDataset
from pingrid.streaming.batches import TriggerConfig, start_stream
from pingrid.vocabulary import GEOGRAPHY

_CUSTOMER_SCHEMA = {"bunit_id": "bigint", "tenant_id": "string"}
_KEY_SCHEMA = {
    "month": "date",
    "file": "string",
    **dict.fromkeys(GEOGRAPHY, "string"),
    **_CUSTOMER_SCHEMA,
}
_COUNT_AGGREGATORS = {
    "hit_count": monthly_counts,
    "submission_count": submission_counts,
}
_COUNTS_SCHEMA = _KEY_SCHEMA | dict.fromkeys(_COUNT_AGGREGATORS, "bigint")
_PROCESSED_FILES_SCHEMA = pa.schema({"month": pa.date32(), "file": pa.string()})

# Identify files by table, window and file name, which stay stable if the warehouse is moved.
_PATH_SUFFIX_DEPTH = 3
_FILE_NAME_EXPR = f"substring_index(_metadata.file_path, '/', -{_PATH_SUFFIX_DEPTH})"


def _get_input_files(rows: DataFrame) -> set[str]:
    return {
        "/".join(path.split("/")[-_PATH_SUFFIX_DEPTH:]) for path in rows.inputFiles()
    }


def _iter_partial_counts(
    warehouse: Warehouse, kept: PartitionedDataset, months: Collection[date]
) -> Iterator[DataFrame]:
    """Yield the hit counts, submission counts and source file manifest for the given months.

    Each is computed separately and so is written to its own files, which readers of the others
    can skip.
    """
    manifest_rows = (
        kept.read(list(map(str, months)))
        .filter("file IS NOT NULL")["month", "file"]
        .collect()
    )
    reusable_months = []
    new_manifest_rows = []
    unprocessed_dfs = defaultdict(list)
    for month in months:
        span = warehouse.calendar.month_span(month)
        source_dfs = [
            table.read(span) for table in (warehouse.hits, warehouse.submissions)
        ]
        file_sets = list(map(_get_input_files, source_dfs))
        current_files, processed_files = set.union(*file_sets), {
            row.file for row in manifest_rows if row.month == month
        }
        if processed_files <= current_files:
            reusable_months.append(str(month))
        else:
            processed_files = set()
        for metric, df, table_files in zip(_COUNT_AGGREGATORS, source_dfs, file_sets):
            if new_files_sql := ", ".join(map(literal, table_files - processed_files)):
                unprocessed_dfs[metric].append(
                    df.filter(f"{_FILE_NAME_EXPR} IN ({new_files_sql})")
                    if processed_files
                    else df
                )
        new_manifest_rows += ({"month": month, "file": file} for file in current_files)

    previous_df = kept.read(reusable_months)
    for metric, aggregator in _COUNT_AGGREGATORS.items():
        counts_df = previous_df.filter(f"{metric} > 0").select(*_KEY_SCHEMA, metric)
        if dfs := unprocessed_dfs[metric]:
            new_counts_df = aggregator(reduce(DataFrame.union, dfs), warehouse.calendar)
            combined_df = counts_df.unionByName(new_counts_df, allowMissingColumns=True)
            counts_df = aggregate_by(
                combined_df, list(_KEY_SCHEMA), {metric: f"sum({metric})"}
            )
        yield counts_df
    yield warehouse.spark.createDataFrame(
        pa.Table.from_pylist(new_manifest_rows, _PROCESSED_FILES_SCHEMA)
    ).coalesce(1)


def republish(stages: Stages, months: Collection[date]) -> None:
    """Refresh the counts and republish the reports for the given months only."""
    if not months:
        return
    warehouse = stages.warehouse
    partitions = list(map(str, months))
    path = f"{warehouse.root}/report_counts"
    partition_rule = f"months at {warehouse.calendar.zone}"
    counts_dataset = PartitionedDataset(
        warehouse.spark, path, _COUNTS_SCHEMA, ["month"], partition_rule
    )
    partial_dfs = (
        conform_to_schema(df, _COUNTS_SCHEMA)
        for df in _iter_partial_counts(warehouse, counts_dataset, months)
    )
    counts_dataset.overwrite(reduce(DataFrame.union, partial_dfs), partitions)

    counts_df = counts_dataset.read(partitions).drop("file")
    report_df = build_report_from_counts(
        counts_df.filter("hit_count > 0").drop("submission_count"),
        counts_df.filter("submission_count > 0").drop("hit_count", *_CUSTOMER_SCHEMA),
        stages.flow.inputs.latest("report_segments"),
    )
    warehouse.reports.publish(report_df, months)


def stream_reports(
    stages: Stages, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Ingest an upstream system's hits from ``stored_hits`` and republish the affected months.

    Its ``stored_submissions`` are imported once, and published if no reports exist yet.
    """
    warehouse = stages.warehouse
    if "stored_hits" in warehouse.imports.entries():
        raise ValueError(
            "stored_hits has been imported, so streaming it would count it twice"
        )
    stages.import_history(["stored_submissions"])
    if not warehouse.reports.editions.names():
        stages.refresh_reports()

    def process_batch(batch: DataFrame, name: Batch) -> None:
        hits_df, metrics = stage(
            batch, months=f"collect_set({warehouse.calendar.month('created_at')})"
        )
        warehouse.hits.append(hits_df, name)
        republish(stages, metrics["months"])

    incoming_df = stages.flow.inputs.stream("stored_hits", pace.files_per_batch)
    return start_stream(incoming_df, "reports", warehouse, process_batch, pace)
