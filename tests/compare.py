"""Test helpers for comparing results as multisets of rows and inspecting a job's file I/O."""

import math
import os
import shutil
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

# Columns whose values depend on wall-clock time or the execution environment.
NONDETERMINISTIC_COLUMNS = {
    "run_next_window": ["duration_seconds", "report_path"],
    "catch_up_windows": ["updated_at"],
    "retry_failed_window": ["failure_message"],
}


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples of normalized, hashable values."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return [tuple(map(_to_hashable, row)) for row in result]


def _to_hashable(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value


def _is_close(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return a == b or (both_floats and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-14))


def _order(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and their counts match, ignoring order and small floating-point errors."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    extra, missing = (
        sorted(diff.elements(), key=_order)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(extra) == len(missing) and all(
        len(a) == len(b) and all(map(_is_close, a, b)) for a, b in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Count the rows output by file scans that read ``column``. Collect ``df`` before calling."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        if (
            node_type == "FileSourceScanExec"
            and column in node.requiredSchema().fieldNames()
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def list_data_files(directory) -> set[Path]:
    """Return the data files under a directory. Spark gives each file it writes a unique name."""
    return set(Path(directory).rglob("part-*"))


@contextmanager
def unreadable(files):
    """Temporarily zero out files, preserving size and mtime, so any job that reads them fails."""

    def overwrite_file(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        overwrite_file(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            overwrite_file(file, content)


def simulate_crash_during_commit(table_dir, source_dir, swapped=0):
    """Simulate a Spark crash while overwriting a table with the partitions in ``source_dir``.

    The first ``swapped`` partitions are committed, and the next is deleted but not yet replaced.
    """
    table_dir, source_dir = Path(table_dir), Path(source_dir)
    staging_dir = table_dir / ".spark-staging-killed"
    partitions = sorted(
        {file.parent.relative_to(source_dir) for file in source_dir.rglob("part-*")}
    )
    for partition in partitions:
        shutil.copytree(source_dir / partition, staging_dir / partition)
    (staging_dir / "_SUCCESS").touch()
    for partition in partitions[: swapped + 1]:
        shutil.rmtree(table_dir / partition)
    for partition in partitions[:swapped]:
        (staging_dir / partition).rename(table_dir / partition)
