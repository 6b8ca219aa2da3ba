"""Streaming jobs do not route a large batch's request ids through the driver."""

import pytest

from pingrid import schemas
from pingrid.frames import conform_to_schema
from pingrid.operators import skew
from pingrid.plans import Jobs
from pingrid.settings import Settings
from pingrid.sources import Source, folder_sources
from pingrid.streaming import enrichment, totals
from tests.compare import assert_same_rows

REQUESTS, ANSWERED = 70_000, 700


@pytest.fixture
def stages(spark, tmp_path, world_dir):
    """Build pipeline stages over one batch in which only answered requests have coordinates."""
    base_df = spark.range(REQUESTS, numPartitions=2).selectExpr(
        "id",
        "string(id) AS requestid",
        "'/v2/lookup.json' AS api_type",
        "to_json(named_struct('lat', 12.01D, 'lng', 77.01D)) AS data",
        "TIMESTAMP '2026-11-03 12:00:00Z' AS created_at",
    )
    logs = {
        "request_logs": conform_to_schema(base_df, schemas.REQUESTS),
        "response_logs": conform_to_schema(
            base_df.filter(f"id < {ANSWERED}"), schemas.RESPONSES
        ),
    }
    for name, log_df in logs.items():
        log_df.write.parquet(str(tmp_path / name))
    sources = folder_sources(world_dir) | {
        name: Source(str(tmp_path / name)) for name in logs
    }
    return Jobs(spark, Settings(sources, str(tmp_path / "out"))).stages()


def test_stream_hits_avoids_broadcasting_large_batch(stages, broadcast_rows):
    enrichment.stream_hits(stages).awaitTermination()
    assert sum(broadcast_rows) < REQUESTS / 2
    hits_df = stages.warehouse.hits.read()
    rejects_df = stages.warehouse.rejects.read()
    assert_same_rows(hits_df.groupBy("pincode").count(), [("010001", ANSWERED)])
    assert rejects_df.count() == REQUESTS - ANSWERED


def test_stream_hits_reads_each_request_once_and_releases_cache(
    spark, stages, tmp_path
):
    # Synthetic edge cases: a duplicate, and one row each with a null request id, time or endpoint.
    edge_cases_df = spark.sql("""SELECT id, requestid, api_type,
                  IF(timed, TIMESTAMP '2026-11-03 12:00:00Z', NULL) AS created_at
           FROM VALUES (-1L, '0', '/v2/lookup.json', true), (-1L, '0', '/v2/lookup.json', true),
                       (-2L, NULL, '/v2/lookup.json', true), (-3L, '1', '/v2/lookup.json', false),
                       (-4L, '2', NULL, true) AS odd(id, requestid, api_type, timed)""")
    conform_to_schema(edge_cases_df, schemas.REQUESTS).write.parquet(
        str(tmp_path / "request_logs"), "append"
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    query = enrichment.stream_hits(stages)
    query.awaitTermination()

    hits_df = stages.warehouse.hits.read()
    rejects_df = stages.warehouse.rejects.read()
    assert_same_rows(hits_df.groupBy("pincode").count(), [("010001", ANSWERED + 2)])
    assert rejects_df.count() == REQUESTS - ANSWERED + 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert (
        sum(batch.numInputRows for batch in query.recentProgress)
        == REQUESTS + edge_cases_df.count()
    )


def test_window_totals_avoid_broadcasting_large_batch(stages, broadcast_rows):
    totals.stream_window_totals(stages).awaitTermination()
    assert sum(broadcast_rows) < REQUESTS / 2
    counts_df = (
        totals.window_totals(stages.warehouse).read().drop("window_start", "window_end")
    )
    assert_same_rows(counts_df, [(ANSWERED, 0, REQUESTS - ANSWERED, REQUESTS - 1)])


def test_stream_hits_broadcasts_filter_in_blocks(stages, broadcast_rows):
    assert stages.flow.atlas.grid.is_broadcast
    grid_broadcast_rows = sum(broadcast_rows)
    enrichment.stream_hits(stages).awaitTermination()
    assert sum(broadcast_rows) - grid_broadcast_rows < REQUESTS / 100
    hits_df = stages.warehouse.hits.read()
    assert_same_rows(hits_df.groupBy("pincode").count(), [("010001", ANSWERED)])


def test_window_totals_detect_hot_keys_without_broadcasting_filter(
    spark, stages, tmp_path, monkeypatch, capsys
):
    """Responses are skewed on two ids: the last in the batch, and one with no matching request."""
    rows_per_key = 60_000
    hot_key_counts = []
    original_settle = skew.settle
    skewed_df = spark.range(2 * rows_per_key, numPartitions=2).selectExpr(
        f"string({REQUESTS} - id % 2) AS requestid",
        "to_json(named_struct('lat', 12.01D, 'lng', 77.01D)) AS data",
        "TIMESTAMP '2026-11-03 12:00:00Z' AS created_at",
    )
    conform_to_schema(skewed_df, schemas.RESPONSES).write.parquet(
        str(tmp_path / "response_logs"), "append"
    )

    def spy_on_settle(weights, **kwargs):
        weights.explain()
        hot_key_counts.append(
            weights.filter(f"_key = xxhash64('{REQUESTS - 1}')").count()
        )
        return original_settle(weights, **kwargs)

    monkeypatch.setattr(
        skew, "estimated_bytes", lambda _df: skew.SaltingConfig().min_bytes
    )
    monkeypatch.setattr(skew, "settle", spy_on_settle)
    totals.stream_window_totals(stages).awaitTermination()
    counts_df = (
        totals.window_totals(stages.warehouse).read().drop("window_start", "window_end")
    )
    assert_same_rows(
        counts_df, [(ANSWERED + rows_per_key, 0, REQUESTS - ANSWERED - 1, REQUESTS - 1)]
    )
    assert hot_key_counts == [1]
    plan = capsys.readouterr().out
    assert "Sample" in plan and "BroadcastExchange" not in plan
