"""Tests for isolation between concurrent steps and cleanup of staged files."""

from functools import partial
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from pingrid.execution import release_staged, stage, run_concurrently


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_step(name):
        inherited = sc.getLocalProperty("owner")
        barrier.wait()
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(spark, *(partial(run_step, name) for name in "abc"))
        assert results == [("caller", name) for name in "abc"]
        assert sc.getLocalProperty("owner") == "caller"
    finally:
        sc.setLocalProperty("owner", None)


def test_failure_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_release_staged_deletes_only_staged_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    staged_df, _ = stage(source_df)
    release_staged(source_df, staged_df)
    assert source_df.count() == 3
    assert not any(
        Path(urlparse(file).path).exists() for file in staged_df.inputFiles()
    )
