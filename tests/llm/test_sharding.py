"""Shard assignment follows the weights, and rows move only into or out of reweighted subtrees."""

import math
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from pingrid.llm import queries, sharding
from pingrid.llm.sharding import Shard, ShardTree
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df

TREE = ShardTree.regular(regions=3, racks=2, shards=2)


def reference_placement(tree, key):
    """Return the (region, rack, shard) for a key by walking the tree in pure Python.

    Matches Spark, which hashes multiple values by using each hash as the seed for the next.
    """
    seed, path = xxhash.xxh64_intdigest(str(key).encode(), 42), ()
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in tree.shards:
            child = shard.path[:depth]
            weights[child] += shard.weight * (child[:-1] == path)
        hashes = {
            c: xxhash.xxh64_intdigest("/".join(c).encode(), seed) for c in +weights
        }
        _, path = max(
            (math.log(((hashes[c] >> 11) + 1) / 2**53) / weights[c], c) for c in hashes
        )
    return next((s.region, s.rack, s.number) for s in tree.shards if s.path == path)


def collect_shard_moves(spark, old_tree, new_tree, num_rows=24_000):
    placements = (tree.place(col("id")) for tree in (old_tree, new_tree))
    return [
        (old, new)
        for old, new in spark.range(num_rows).select(*placements).collect()
        if old != new
    ]


def assert_contiguous_slots(df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(df["shard", "slot"]):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def max_rows_per_task(slotted_df):
    """Return the row count of the largest staged file. Each sort task writes one file."""
    return max(
        pq.read_metadata(urlparse(file).path).num_rows
        for file in slotted_df.inputFiles()
    )


def test_shard_assignment_matches_reference_and_weights(spark):
    tree = TREE.reweighted(0, 3.0).reweighted(7, 0.0)
    assignments = collect_rows(sharding.assign_shards(spark.range(13_000), tree, "id"))
    assert assignments == [(id, *reference_placement(tree, id)) for id in range(13_000)]
    counts = Counter(shard for *_, shard in assignments)
    assert all(
        counts[s.number] == pytest.approx(1000 * s.weight, rel=0.12)
        for s in tree.shards
    )


def test_increasing_weight_moves_rows_only_into_reweighted_subtree(spark):
    moves = collect_shard_moves(spark, TREE, TREE.reweighted(0, 2.0))
    assert 0 < len(moves) < 24_000 * 0.15
    for old, new in moves:
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[: level + 1] == (0, 0, 0)[: level + 1]


@pytest.mark.parametrize("tree", [TREE, TREE.grown(), queries.SHARDS])
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, tree):
    moves = collect_shard_moves(spark, tree, tree.grown(region=2, rack=1))
    num_shards = len(tree.shards)
    assert {tuple(new) for _, new in moves} == {(2, 1, num_shards)}
    assert len(moves) == pytest.approx(24_000 / (num_shards + 1), rel=0.15)


def test_hot_key_slots_are_spread_across_tasks_and_independent_of_partition_count(
    spark, configured
):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id", "IF(id < 1500, 'hot', string(id)) AS text"
    )
    results = []
    for num_partitions in ("6", "20"):
        configured({"spark.sql.adaptive.enabled": "false"})
        configured({"spark.sql.shuffle.partitions": num_partitions})
        slotted_df = sharding.assign_slots(sharding.assign_shards(df, TREE, "text"))
        results.append(collect_rows(slotted_df))
    assert_contiguous_slots(slotted_df)
    assert_same_rows(*results)
    assert slotted_df.filter("text = 'hot'").select("shard").distinct().count() == 1
    assert max_rows_per_task(slotted_df) < 500


@pytest.mark.parametrize("crowded", ["7", "NULL"])
def test_skewed_doc_id_slots_are_spread_across_tasks(spark, configured, crowded):
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    )
    df = spark.range(3_000).selectExpr(
        f"IF(id < 1000, {crowded}, id) AS doc_id", "5 AS draw"
    )
    sharded_df = sharding.assign_shards(df, TREE)
    slotted_df = sharding.assign_slots(sharded_df.repartition(30))
    assert_contiguous_slots(slotted_df)
    assert_same_rows(slotted_df.drop("slot"), collect_rows(sharded_df))
    assert max_rows_per_task(slotted_df) < 500
    assert_same_rows(slotted_df, sharding.assign_slots(sharded_df.coalesce(1)))
    slots = sorted(
        slot
        for (slot,) in collect_rows(
            slotted_df.filter(f"doc_id <=> {crowded}")[["slot"]]
        )
    )
    assert slots == list(range(slots[0], slots[0] + 1000))


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "x" * 3_000_000),
        *[(4, "twin")] * 2,
    ]
    conflicting_cols = ("'x' AS shard", "'y' AS slot", "7 AS part")
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *conflicting_cols
    )
    slotted_df = sharding.assign_slots(sharding.assign_shards(documents_df, TREE))
    sharding.write_shards(slotted_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df["doc_id", "text", "part"], [(*row, 7) for row in rows])
    assert_contiguous_slots(written_df)
    empty_df = sharding.assign_shards(make_df(spark, DOCUMENTS_SCHEMA, []), TREE)
    assert sharding.assign_slots(empty_df).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, 0, 0, -1.0)], [Shard(0, 0, 0), Shard(1, 0, 0)]]
)
def test_invalid_shard_tree_raises(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_shard_manifest_lists_every_sample_document(spark, blank_sample_dir):
    manifest_df = queries.shard_manifest(spark, blank_sample_dir)
    trees = queries.SHARDS, queries.SHARDS.grown()
    documents = collect_rows(
        queries.read_table(spark, blank_sample_dir, "documents")["doc_id", "text"]
    )
    expected = [
        (
            id,
            len(raw) + 16,
            zlib.crc32(raw),
            "key",
            *(reference_placement(tree, id)[-1] for tree in trees),
        )
        for id, raw in ((id, (text or "").encode()) for id, text in documents)
    ]
    assert_same_rows(manifest_df.drop("slot", "region", "rack"), expected)
    assert_contiguous_slots(manifest_df)
