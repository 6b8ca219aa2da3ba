"""A persistent index from request IDs to the files and dates that contain their responses.

A response can be logged at any time, so without the index every load would scan the entire log.
Each entry stores a hash of the ID and takes about eight bytes once the file and date are
run-length encoded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date

from pingrid.execution import prepare_lookup_table
from pingrid.functions.text import literal
from pingrid.operators.narrowing import (
    KEY_INDEX_SCHEMA,
    file_filter_sql,
    build_key_index,
)
from pingrid.sinks.partitions import PartitionedDataset
from pingrid.sources import Inputs

# Number of files indexed per step. A long initial build resumes after the last completed step.
FILES_PER_STEP = 10_000

_LOG_TABLE = "response_logs"
_ADDED_ON_SCHEMA = {"added_on": "date"}


class ResponseIndex:
    """Index ``entries`` for the response log, plus a manifest of the ``files`` already indexed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition_by = list(_ADDED_ON_SCHEMA)
        rule = "day of indexing"
        self.entries, self.files = (
            PartitionedDataset(
                spark,
                f"{path}/{name}",
                schema | _ADDED_ON_SCHEMA,
                partition_by,
                rule,
                one_writer=True,
            )
            for name, schema in (
                ("entries", KEY_INDEX_SCHEMA),
                ("files", {"stamp": "string"}),
            )
        )

    def extend(self, inputs: Inputs) -> DataFrame:
        """Index new and modified log files, reading no others, and return the current log.

        Files are marked as indexed only after their entries are written. Duplicate entries left by
        a crash, and stale entries for changed or deleted files, at worst cause an unnecessary scan.
        """
        self.entries.recover()
        self.files.recover()
        log_files_df = inputs.source(_LOG_TABLE).files(inputs.spark)
        # Open the log after listing it, so that it includes every listed file.
        responses_df = inputs.latest(_LOG_TABLE)
        while True:
            new_files = log_files_df.join(self.files.read(), "stamp", "anti").take(
                FILES_PER_STEP
            )
            if new_files:
                unindexed_df = responses_df.filter(
                    file_filter_sql(row.file for row in new_files)
                )
                entries_df = build_key_index(unindexed_df, ["requestid"], "created_at")
                stamps_sql = ", ".join(literal(row.stamp) for row in new_files)
                manifest_df = inputs.spark.sql(
                    f"SELECT explode(array({stamps_sql})) AS stamp"
                )
                for table, df in (
                    (self.entries, entries_df),
                    (self.files, manifest_df),
                ):
                    table.append(df.withColumn("added_on", current_date()))
            if len(new_files) < FILES_PER_STEP:
                return responses_df

    def compact(self, inputs: Inputs) -> None:
        """Compact the small files left by ``extend`` and prune entries for deleted log files.

        This keeps the index proportional to the retained log. Files are removed from the manifest
        before their entries, so a restored file is reindexed even if compaction was interrupted.
        """
        if not (self.entries.names() and inputs.source(_LOG_TABLE).is_plain_files):
            return
        log_files_df = inputs.source(_LOG_TABLE).files(inputs.spark)
        file_lookup_df = prepare_lookup_table(
            log_files_df, "64 + 2 * octet_length(stamp)"
        )
        for table, join_key in ((self.files, "stamp"), (self.entries, "file")):
            table.recover()
            retained_df = (
                table.read()
                .join(file_lookup_df, join_key, "semi")
                .select(*table.schema)
            )
            table.overwrite(
                retained_df.hint("rebalance", *_ADDED_ON_SCHEMA), table.names()
            )

    def superseded_folders(self) -> list[str]:
        """List the retained index directories of days whose log files have all been deleted."""
        return self.entries.superseded_folders() + self.files.superseded_folders()
