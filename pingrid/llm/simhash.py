"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are read once, and only IDs and fingerprints are shuffled. Identical fingerprints are
deduplicated first. Two fingerprints that differ in at most ``d`` bits match on at least one of
``d + 1`` bands, so they are sharded by each band, and each shard searches its own Gray-order index.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, struct

from pingrid.execution import broadcast_if_small, get_shuffle_partitions, stage
from pingrid.frames import aggregate_by
from pingrid.llm.batches import (
    unique_column_name,
    coalesce_by_row_count,
    map_groups,
    make_text_udf,
)
from pingrid.llm.components import connected_components, union_find
from pingrid.llm.gray_index import GrayIndex
from pingrid.llm.tiles import get_tile_row_indices, with_tiles
from pingrid.operators.skew import salted_join

_SHINGLES_PER_CHUNK = 2**16 - 1
_ID_BYTES = 64
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle and the maximum Hamming distance for a match.

    ``shard_rows`` limits the number of fingerprints per index and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_rows: int = 200_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle has at least one word, and a distance is from 0 to 63"
            )

    def band_masks(self) -> list[int]:
        """Return the bitmask of each band."""
        num_bands = self.max_distance + 1
        return [
            2 ** (64 * (i + 1) // num_bands) - 2 ** (64 * i // num_bands)
            for i in range(num_bands)
        ]


def fingerprint(text: bytes, hashing: SimHashConfig = SimHashConfig()) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than the shingle size is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(hashing.shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(hashing.seed))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles))


def _compute_fingerprints(hashing: SimHashConfig, texts: pa.Array) -> pa.Array:
    raw_texts = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    fingerprints = np.array(
        [fingerprint(text, hashing) for text in raw_texts], np.uint64
    )
    return pa.array(fingerprints.view(np.int64))


def _fingerprint_column(hashing: SimHashConfig, text_col: str) -> Column:
    return make_text_udf(partial(_compute_fingerprints, hashing), "bigint")(text_col)


def _build_tile_edges(hashing: SimHashConfig, tile: pa.Table) -> pa.Table:
    """Link near duplicates that match on the tile's band, as a spanning forest instead of all pairs."""
    tile = tile.sort_by("fingerprint")
    nodes = tile["fingerprint"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    # Rotate the band into the high bits so fingerprints that share it are adjacent in Gray order.
    mask = hashing.band_masks()[tile["band"][0].as_py()]
    rotation = 64 - mask.bit_length()
    fingerprints = fingerprints << rotation | fingerprints >> (64 - rotation) % 64
    query_rows, index_rows = get_tile_row_indices(tile)
    roots = np.arange(len(nodes))
    matches = GrayIndex(fingerprints[index_rows]).search(
        fingerprints[query_rows], hashing.max_distance, mask << rotation
    )
    for query_indices, match_indices in matches:
        roots = union_find(roots, query_rows[query_indices], index_rows[match_indices])
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _build_edges(
    distinct_df: DataFrame, num_rows: int, hashing: SimHashConfig
) -> DataFrame:
    masks = np.array(hashing.band_masks(), np.uint64).view(np.int64).tolist()
    num_shards = max(
        get_shuffle_partitions(distinct_df.sparkSession),
        ceil(2 * num_rows / hashing.shard_rows),
    )
    banded_df = distinct_df.select("*", posexplode(lit(masks)).alias("band", "mask"))
    sharded_df = banded_df.selectExpr(
        "fingerprint",
        "band",
        f"pmod(xxhash64(fingerprint & mask), {num_shards}) AS shard",
    )
    tiled_df = with_tiles(
        sharded_df, ["band", "shard"], "fingerprint", hashing.shard_rows
    )
    edge_fn = partial(_build_tile_edges, hashing)
    edges = map_groups(
        tiled_df, ["band", "shard", "tile"], edge_fn, "node bigint, root bigint"
    )
    return stage(coalesce_by_row_count(edges, num_rows * len(masks), _ROWS_PER_TASK))[0]


def _assign_groups(texts: DataFrame, hashing: SimHashConfig) -> tuple[DataFrame, int]:
    """Map ``(id, text)`` rows to ``(id, fingerprint, leader)`` and also return the row count.

    The leader is the group's smallest ``(id, fingerprint)``. Edges connect fingerprints rather than
    IDs, so two texts with the same ID do not cause their groups to merge.
    """
    fingerprint_expr = _fingerprint_column(hashing, "text").alias("fingerprint")
    fingerprints_df, metrics = stage(
        texts.select(texts["id"].cast("bigint"), fingerprint_expr), count="count(*)"
    )
    deduplicated_df = aggregate_by(
        fingerprints_df.dropna(), ["fingerprint"], {"id": "min(id)", "last": "max(id)"}
    )
    distinct_df, _ = stage(
        coalesce_by_row_count(deduplicated_df, metrics["count"], _ROWS_PER_TASK)
    )
    edges = _build_edges(distinct_df, metrics["count"], hashing)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    row_key = "struct(id, fingerprint)"
    leader_expr = f"coalesce(leader, {row_key}) AS leader"
    leaders = aggregate_by(
        distinct_df.join(components, "fingerprint"),
        ["component"],
        {"leader": f"min({row_key})"},
    )
    member_leaders = salted_join(
        components, leaders, ["component"], "inner", unique_right=True
    )
    leader_lookup = (
        distinct_df.join(member_leaders, "fingerprint", "left")
        .filter("leader IS NOT NULL OR id < last")
        .selectExpr("fingerprint", leader_expr)
    )
    # Staging gives the lookup a known size and a separate join that Spark can broadcast or split.
    leader_lookup, _ = stage(
        coalesce_by_row_count(leader_lookup, metrics["count"], _ROWS_PER_TASK)
    )
    joined_df = salted_join(
        fingerprints_df, leader_lookup, ["fingerprint"], unique_right=True
    )
    return joined_df.selectExpr("id", "fingerprint", leader_expr), metrics["count"]


def group_near_duplicates(
    documents: DataFrame,
    hashing: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer key, signed integer ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key in the row's connected component, including its own. The
    search finds every match. Null and blank texts have fingerprint zero and are matched like any
    other; texts are never truncated. Duplicate rows are preserved, and sharing a key does not link
    rows. Rows with a null key link no other rows and have a null component. Empty input returns an
    empty DataFrame. Other columns are ignored.
    """
    groups, _ = _assign_groups(
        documents.select(key_col, text_col).toDF("id", "text"), hashing
    )
    component_id = expr("IF(id IS NULL, NULL, leader.id) AS component_id")
    return groups.select(col("id").alias(key_col), "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    hashing: SimHashConfig = SimHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``group_near_duplicates`` group, unchanged.

    Duplicate rows are reduced to one. If different texts share a key, each one that is its group's
    leader is kept. Rows with a null key belong to no group and are all kept. Texts are shuffled
    only if their key is duplicated or the list of keys to drop is too large to broadcast.
    """
    groups, num_rows = _assign_groups(
        documents.select(key_col, text_col).toDF("id", "text"), hashing
    )
    is_leader = "leader = struct(id, fingerprint)"
    aggregations = {"stays": f"bool_or({is_leader})", "copies": "count(*)"}
    affected_keys = aggregate_by(groups.dropna(), ["id"], aggregations).filter(
        "NOT stays OR copies > 1"
    )
    staged_keys, metrics = stage(
        coalesce_by_row_count(affected_keys, num_rows, _ROWS_PER_TASK),
        keys="count(*)",
        repeated="count_if(stays)",
    )
    lookup_key_col = unique_column_name(documents, "listed")
    row_key_col = unique_column_name(documents, "own")

    def filter_by_keys(keys_df: DataFrame, num_keys: int, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(
            keys_df.select(col("id").alias(lookup_key_col)), num_keys * _ID_BYTES
        )
        return documents.join(lookup_df, col(key_col) == col(lookup_key_col), how)

    unaffected_df = filter_by_keys(staged_keys, metrics["keys"], "left_anti")
    if not metrics["repeated"]:
        return unaffected_df
    duplicate_key_df = filter_by_keys(
        staged_keys.filter("stays"), metrics["repeated"], "left_semi"
    )
    fingerprint_expr = _fingerprint_column(hashing, text_col).alias("fingerprint")
    keyed_df = duplicate_key_df.withColumn(
        row_key_col, struct(col(key_col).cast("bigint").alias("id"), fingerprint_expr)
    )
    leaders = (
        groups.filter(is_leader).select(col("leader").alias(row_key_col)).distinct()
    )
    deduplicated_df = keyed_df.dropDuplicates([row_key_col]).join(leaders, row_key_col)
    return unaffected_df.union(deduplicated_df.drop(row_key_col))
