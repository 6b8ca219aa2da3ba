"""Checkpointing, staging, size-aware broadcasts and other execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from pingrid.files import Folder

MEGABYTE = 1 << 20
MAX_BROADCAST_BYTES = 256 * MEGABYTE

# Unlike a lookup table, a batch's keys grow with traffic and are broadcast again for every batch.
MAX_KEY_BROADCAST_BYTES = 2 * MEGABYTE

# Inputs in this range have too few row groups to use every core, but enough rows to benefit.
REPARTITION_BYTES_RANGE = range(MEGABYTE // 2, 512 * MEGABYTE)

_staged_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "staged_in_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that names none falls back to a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pingrid-")
        Folder(spark, checkpoint_dir).remove_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def _observe_metrics(
    rows: DataFrame, figures: Mapping[str, str]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that gets its metrics after an action runs."""
    if not figures:
        return rows, dict
    observation = Observation()
    aggregates = (expr(sql).alias(name) for name, sql in figures.items())
    return rows.observe(observation, *aggregates), lambda: observation.get


def settle(rows: DataFrame, /, **figures: str) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows``, collecting the given aggregate metrics in the same pass.

    Intended for lookup tables and counts, which are read in full. For fact data use ``stage``.
    """
    get_checkpoint_dir(rows.sparkSession)
    observed_df, get_metrics = _observe_metrics(rows, figures)
    # Re-alias the columns to avoid ambiguous references if the result is joined with ``rows``.
    return observed_df.checkpoint().toDF(*rows.columns), get_metrics()


def stage(
    rows: DataFrame, /, *partition_cols: str, **figures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``settle``, but write Parquet partitioned by ``partition_cols``, which then come last.

    Readers benefit from column and partition pruning. The files are kept until ``release_staged``,
    the end of the enclosing ``staging_scope`` or, outside a scope, application exit.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    observed_df, get_metrics = _observe_metrics(rows, figures)
    try:
        observed_df.write.partitionBy(*partition_cols).parquet(path)
    finally:
        if (scope_folders := _staged_in_scope.get()) is None:
            Folder(spark, path).remove_at_exit()
        else:
            scope_folders.append(Folder(spark, path))
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = Folder(spark, path)
    return staged_df, get_metrics()


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            folder.remove()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete everything staged inside the block on exit. Write any results before leaving it."""
    scope_folders: list[Folder] = []
    token = _staged_in_scope.set(scope_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def broadcast_if_small(
    rows: DataFrame, size: int | None, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``size`` is at most ``max_bytes``, otherwise a sort-merge join."""
    return broadcast(rows) if (size or 0) <= max_bytes else rows.hint("merge")


def hint_batch_keys(keys: DataFrame, size: int | None) -> DataFrame:
    """Add a join hint to a batch's keys. Only small batches are broadcast through the driver."""
    return broadcast_if_small(keys, size, MAX_KEY_BROADCAST_BYTES)


def prepare_lookup_table(rows: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Checkpoint a derived table, whose size Spark cannot estimate, and broadcast it if it fits.

    ``row_bytes_expr`` is a SQL expression for the size of one row in bytes.
    """
    checkpointed_df, metrics = settle(rows, size=f"sum({row_bytes_expr})")
    return broadcast_if_small(checkpointed_df, metrics["size"])


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``; for a scan, the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def prepare_dimension_table(rows: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Prepare a source table for a join: broadcast it if its files are tiny, else measure first."""
    is_tiny = estimated_bytes(rows) <= MEGABYTE
    return broadcast(rows) if is_tiny else prepare_lookup_table(rows, row_bytes_expr)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; skip large ones."""
    if rows.isStreaming or estimated_bytes(rows) not in REPARTITION_BYTES_RANGE:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. All finish before this returns or raises."""
    # A query passes its config to its tasks as local properties, so each step needs its own copy.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
