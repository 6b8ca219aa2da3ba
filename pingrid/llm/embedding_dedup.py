"""Near-duplicate detection for embeddings by cosine similarity, with few exact comparisons.

Identical vectors are deduplicated and each distinct vector is quantised to a binary code. Only the
codes are shuffled into buckets, using several random-hyperplane LSH tables. Within a bucket, a pair
is a candidate if the upper confidence bound of its estimated cosine reaches the threshold. Full
vectors are then joined back only for rows with a candidate, and those pairs are verified exactly.
Pairs are never materialised as rows: each task emits a link count per vector and a single edge that
preserves connectivity.

A dense cluster of near duplicates would still take quadratic time. However, vectors within half the
threshold angle of a centroid are all linked to each other, so links within such a clique are just
counted, and its members are compared only with non-members.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import acos, ceil, comb, cos, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from pingrid.execution import stage
from pingrid.frames import aggregate_by
from pingrid.llm.batches import byte_view, from_byte_view, map_groups
from pingrid.llm.binary_codes import BinaryCodes, random_rotation
from pingrid.llm.components import connected_components, union_find
from pingrid.llm.tiles import get_tile_row_indices, with_tiles
from pingrid.llm.vectors import as_matrix, deduplicate_vectors, normalize_rows
from pingrid.operators.skew import salted_join

NUM_HYPERPLANES = 256

_TILE_KEY = ["dimensions", "dealing", "bucket", "tile"]
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_CHUNK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CosineDedupConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A pair at the threshold shares no bucket with probability at most ``miss_rate``, regardless of
    dataset size; more similar pairs are missed far less often. The upper confidence bound is
    ``confidence`` standard deviations above the estimate. ``bucket_rows`` is the target bucket
    size. Buckets larger than ``block_rows`` are split into tiles, and the centroids of clusters
    that large are detected in a sample of about ``sample_rows`` vectors. Neither ``block_rows``
    nor ``sample_rows`` affects recall.
    """

    threshold: float = 0.95
    miss_rate: float = 0.001
    confidence: float = 5.0
    bucket_rows: int = 512
    block_rows: int = 2_048
    sample_rows: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold lies in (0, 1] and the miss rate in (0, 1)")

    def dealings(self, num_vectors: int) -> np.ndarray:
        """Return, for each LSH table, the indices of the hyperplanes that form its bucket key."""
        num_bits = max(ceil(log2(max(num_vectors, 1) / self.bucket_rows)), 3)
        flip_prob = acos(self.threshold) / pi
        match_counts = range(NUM_HYPERPLANES + 1)
        match_pmf = np.array(
            [
                comb(NUM_HYPERPLANES, n)
                * (1 - flip_prob) ** n
                * flip_prob ** (NUM_HYPERPLANES - n)
                for n in match_counts
            ]
        )
        miss_probs = np.array(
            [
                1 - comb(n, num_bits) / comb(NUM_HYPERPLANES, num_bits)
                for n in match_counts
            ]
        )
        num_tables = next(
            n for n in count(1) if (match_pmf * miss_probs**n).sum() <= self.miss_rate
        )
        rng = np.random.default_rng(self.seed)
        return np.stack(
            [
                rng.choice(NUM_HYPERPLANES, num_bits, replace=False)
                for _ in range(num_tables)
            ]
        )


def _buckets(sign_bits: np.ndarray, dealings: np.ndarray) -> np.ndarray:
    """Return bucket IDs, with one row per vector and one column per LSH table."""
    buckets = np.zeros((len(sign_bits), len(dealings)), np.int64)
    for plane_indices in dealings.T:
        buckets = buckets * 2 + sign_bits[:, plane_indices]
    return buckets


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return from_byte_view(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]).cast(
        pa.binary()
    )


def _unpack_rows(column: pa.ChunkedArray) -> np.ndarray:
    return byte_view(column.combine_chunks())[0].reshape(len(column), -1)


def _find_dense_centroids(
    vectors_df: DataFrame, num_vectors: int, linking: CosineDedupConfig
) -> list[np.ndarray]:
    """Return the unit centroid of each near-duplicate cluster estimated to exceed one block."""
    sample_df = vectors_df.filter(
        f"pmod(xxhash64(id), {max(num_vectors, 1)}) < {linking.sample_rows}"
    )
    sample = (
        sample_df.select("id", "vector")
        .toArrow()
        .sort_by("id")["vector"]
        .combine_chunks()
    )
    dims = sample.value_lengths().to_numpy()
    centroids = []
    for dim in np.unique(dims):
        unit_vectors = normalize_rows(as_matrix(sample.filter(dims == dim)))
        adjacency = unit_vectors @ unit_vectors.T >= linking.threshold
        degrees = adjacency.sum(axis=0)
        while degrees.max() > max(linking.block_rows * len(sample) / num_vectors, 2):
            in_cluster = adjacency[degrees.argmax()] & (degrees > 0)
            centroids.append(
                normalize_rows(unit_vectors[in_cluster].sum(axis=0, keepdims=True))[0]
            )
            degrees = np.where(
                in_cluster, 0, degrees - adjacency[in_cluster].sum(axis=0)
            )
    return centroids


def _assign_cliques(
    unit_vectors: np.ndarray, centres: Sequence[np.ndarray], threshold: float
) -> pa.Array:
    """Return, per vector, the index of a centroid within half the threshold angle, or null."""
    cliques = np.full(len(unit_vectors), -1, np.int32)
    for clique_id, centroid in enumerate(centres):
        if len(centroid) == unit_vectors.shape[1]:
            cliques[
                unit_vectors @ centroid > cos(acos(threshold) / 2) + _ROUNDING_TOLERANCE
            ] = clique_id
    return pa.array(cliques, mask=cliques < 0)


def _encode_vectors(
    linking: CosineDedupConfig,
    dealings: np.ndarray,
    centres: Sequence[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append ``code``, ``sides`` (hyperplane sign bits), ``buckets`` and ``clique`` columns."""
    projections: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        dims = batch["dimensions"].to_numpy()
        for dim in np.unique(dims).tolist():
            if dim not in projections:
                rng = np.random.default_rng([linking.seed, dim, NUM_HYPERPLANES])
                planes = rng.standard_normal((dim, NUM_HYPERPLANES))
                projections[dim] = random_rotation(dim, linking.seed), planes
            rows = batch.filter(dims == dim)
            unit_vectors, (rotation, planes) = (
                normalize_rows(as_matrix(rows["vector"])),
                projections[dim],
            )
            codes = BinaryCodes.encode(unit_vectors @ rotation, linking.seed)
            sign_bits = unit_vectors @ planes > 0
            offsets = np.arange(len(rows) + 1) * len(dealings)
            buckets = pa.ListArray.from_arrays(
                offsets, _buckets(sign_bits, dealings).ravel()
            )
            yield (
                rows.append_column("code", _pack_rows(codes.to_bytes()))
                .append_column("sides", _pack_rows(np.packbits(sign_bits, axis=1)))
                .append_column("buckets", buckets)
                .append_column(
                    "clique", _assign_cliques(unit_vectors, centres, linking.threshold)
                )
            )


def _iter_candidate_pairs(
    linking: CosineDedupConfig, dealings: np.ndarray, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that the codes cannot rule out, ordered by left index.

    Pairs that share a clique, or a bucket in an earlier LSH table, are skipped to avoid double
    counting.
    """
    codes = BinaryCodes.from_bytes(_unpack_rows(tile["code"]))
    sign_bits = np.unpackbits(_unpack_rows(tile["sides"]), axis=1)
    earlier_buckets = _buckets(sign_bits, dealings[: tile["dealing"][0].as_py()])
    cliques = (
        tile["clique"]
        .fill_null(pa.array(~np.arange(len(tile), dtype=np.int32)))
        .to_numpy()
    )
    left_rows, right_rows = get_tile_row_indices(tile)
    for start in range(0, len(left_rows), _CHUNK_ROWS):
        left_chunk = left_rows[start : start + _CHUNK_ROWS]
        right_chunk = right_rows[start:] if left_rows is right_rows else right_rows
        left_codes = codes[left_chunk]
        right_codes = codes[right_chunk]
        margin = linking.confidence * left_codes.deviation(
            right_codes, linking.threshold
        )
        is_candidate = left_codes.estimate(right_codes) + margin >= linking.threshold
        left_pos, right_pos = np.nonzero(
            np.triu(is_candidate, 1) if left_rows is right_rows else is_candidate
        )
        left = left_chunk[left_pos]
        right = right_chunk[right_pos]
        for group_ids in (cliques, *earlier_buckets.T):
            is_new = group_ids[left] != group_ids[right]
            left, right = left[is_new], right[is_new]
        if len(left):
            yield left, right


def _screen_tile(
    linking: CosineDedupConfig, dealings: np.ndarray, tile: pa.Table
) -> pa.Table:
    """Return the rows that belong to at least one candidate pair in the tile."""
    tile = tile.sort_by("node")
    has_candidate = np.zeros(len(tile), bool)
    for left, right in _iter_candidate_pairs(linking, dealings, tile):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate).select([*_TILE_KEY, "second", "node"])


def _verify_tile(
    linking: CosineDedupConfig, dealings: np.ndarray, tile: pa.Table
) -> pa.Table:
    """Verify candidates and return each linked row's link count and smallest reachable node."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_candidate_pairs(linking, dealings, tile):
        rows, starts = np.unique(left, return_index=True)
        candidates = np.split(right, starts[1:])
        cosines = np.concatenate(
            [
                unit_vectors[idx] @ unit_vectors[row]
                for row, idx in zip(rows, candidates)
            ]
        )
        left = left[cosines >= linking.threshold]
        right = right[cosines >= linking.threshold]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_find(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _build_edges(
    encoded_df: DataFrame, linking: CosineDedupConfig, dealings: np.ndarray
) -> DataFrame:
    """Return each node's ``links`` count and a reachable ``root``, per tile or clique."""
    code_columns = ["code", "sides", "clique"]
    bucketed_df = encoded_df.selectExpr(
        "node", "dimensions", *code_columns, "posexplode(buckets) AS (dealing, bucket)"
    )
    tiled_df = with_tiles(
        bucketed_df, _TILE_KEY[:-1], "node", linking.block_rows, "clique"
    )
    candidate_schema = tiled_df.select(
        *_TILE_KEY, "second", "node"
    ).schema.simpleString()
    candidates_df = map_groups(
        tiled_df, _TILE_KEY, partial(_screen_tile, linking, dealings), candidate_schema
    )
    with_vectors_df = candidates_df.join(
        encoded_df.select("node", "copies", "vector", *code_columns), "node"
    )
    verify = partial(_verify_tile, linking, dealings)
    tile_edges_df = map_groups(
        with_vectors_df, _TILE_KEY, verify, "node bigint, root bigint, links bigint"
    )

    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques_df = broadcast(
        aggregate_by(
            encoded_df, ["clique"], {"root": "min(node)", "size": "sum(copies)"}
        )
    )
    clique_edges_df = encoded_df.join(cliques_df, "clique").selectExpr(
        "node", "root", "size - copies"
    )
    return stage(tile_edges_df.union(clique_edges_df))[0]


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    linking: CosineDedupConfig = CosineDedupConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per integer ``key``, with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found at or above the cosine threshold, computed in double
    precision; pairs below it are never linked. ``component_id`` is the smallest key in the
    connected component, and ``kept`` is true only for that row. Vectors that are null, empty or
    zero, or that contain a null or infinite element, are never linked, nor are vectors of different
    lengths. Duplicate keys count once and rows with a null key are dropped. Empty input produces
    empty output. Other columns are ignored.
    """
    digest_exprs = (
        f"xxhash64({salt}, vector) AS {name}"
        for salt, name in enumerate(_DIGEST_COLUMNS)
    )
    hashed_df, metrics = stage(
        deduplicate_vectors(embeddings, key, vector).selectExpr("*", *digest_exprs),
        usable="count(vector)",
    )
    valid_df = hashed_df.filter("vector IS NOT NULL")
    num_vectors = metrics["usable"]
    lsh_tables = linking.dealings(num_vectors)
    centroids = _find_dense_centroids(valid_df, num_vectors, linking)
    agg_exprs = {"node": "min(id)", "copies": "count(*)", "vector": "any_value(vector)"}
    distinct_df = aggregate_by(valid_df, _DIGEST_COLUMNS, agg_exprs).selectExpr(
        "*", "size(vector) AS dimensions"
    )
    code_schema = "code binary, sides binary, buckets array<bigint>, clique int"
    encode = partial(_encode_vectors, linking, lsh_tables, centroids)
    encoded_df, _ = stage(
        distinct_df.mapInArrow(encode, f"{distinct_df.schema.toDDL()}, {code_schema}")
    )

    edges_df = _build_edges(encoded_df, linking, lsh_tables)
    duplicates_df = (
        encoded_df.join(
            aggregate_by(edges_df, ["node"], {"links": "sum(links)"}), "node", "left"
        )
        .join(connected_components(edges_df.select("node", "root")), "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
        .filter("links > 0")
    )
    return salted_join(
        hashed_df.drop("vector"), duplicates_df, _DIGEST_COLUMNS, unique_right=True
    ).select(
        col("id").alias(key),
        expr("coalesce(links, 0) AS n_links"),
        expr("coalesce(component, id) AS component_id"),
        expr("coalesce(component, id) = id AS kept"),
    )
