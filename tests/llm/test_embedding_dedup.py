"""Test that binary-code cosine estimates are unbiased and deduplication matches brute force."""

from unittest.mock import patch

import numpy as np
import pytest

from pingrid.llm import embedding_dedup, queries
from pingrid.llm.binary_codes import BinaryCodes, random_rotation
from pingrid.llm.embedding_dedup import CosineDedupConfig, group_near_duplicate_vectors
from pingrid.llm.tiles import with_tiles
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    generate_vectors_at_cosine,
    find_connected_components,
    make_df,
)


def brute_force_dedup(ids, vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency))))
    )
    return [
        (id, int(n), component_ids[id], component_ids[id] == id)
        for id, n in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(("dimensions", "cosine"), [(64, 0.95), (64, 0.3), (100, -0.5)])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    base_vector = np.eye(dimensions)[:1]
    pair = np.vstack(
        [
            base_vector,
            generate_vectors_at_cosine(np.random.default_rng(0), base_vector, cosine),
        ]
    )
    errors, deviations = [], []
    for seed in range(600):
        serialized = BinaryCodes.encode(
            pair @ random_rotation(dimensions, seed), seed
        ).to_bytes()
        codes = BinaryCodes.from_bytes(serialized)
        errors.append(codes[:1].estimate(codes[1:]).item() - cosine)
        deviations.append(codes[:1].deviation(codes[1:], cosine).item())
    z_scores = np.divide(errors, deviations)
    assert (
        abs(z_scores.mean()) < 0.13
        and 0.7 < z_scores.std() < 1.1
        and np.abs(z_scores).max() < 5
    )


def test_upper_bound_prunes_nearly_all_unrelated_pairs():
    rng = np.random.default_rng(0)
    codes = BinaryCodes.encode(
        generate_vectors_at_cosine(rng, rng.standard_normal((1000, 64)), 0.0), seed=0
    )
    left, right = codes[:500], codes[500:]
    assert (
        left.estimate(right) + 5 * left.deviation(right, 0.95) >= 0.95
    ).mean() < 1e-4


@pytest.mark.parametrize("block_rows", [2_048, 60])
def test_duplicate_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((200, 48))
    chain = [rng.standard_normal((1, 48))]
    while len(chain) < 25:
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.96))
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(base[:1], 150, axis=0), rng.uniform(0.96, 1, (150, 1))
    )
    near_threshold = [
        generate_vectors_at_cosine(rng, base[10:30], 0.950001),
        generate_vectors_at_cosine(rng, base[30:50], 0.949999),
    ]
    duplicates = [np.repeat(cluster[:2], 40, axis=0), 1e30 * base[60:63]]
    vectors = np.vstack([base, *chain, cluster, *near_threshold, *duplicates])
    ids = (rng.permutation(len(vectors)) - 50).tolist()
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist()))
    result = group_near_duplicate_vectors(
        embeddings, CosineDedupConfig(miss_rate=1e-6, block_rows=block_rows)
    )
    assert_same_rows(result, brute_force_dedup(ids, vectors))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((100, 32))
    cluster = generate_vectors_at_cosine(rng, np.repeat(base[:1], 4_000, axis=0), 0.995)
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, enumerate(np.vstack([base, cluster]).tolist())
    )
    config = CosineDedupConfig(block_rows=100)
    with patch.object(
        embedding_dedup, "with_tiles", side_effect=with_tiles
    ) as with_tiles_spy:
        result = group_near_duplicate_vectors(embeddings, config)
    singletons = [(id, 0, id, True) for id in range(1, 100)]
    assert_same_rows(
        result, singletons + [(id, 4_000, 0, id == 0) for id in (0, *range(100, 4_100))]
    )
    assert with_tiles(*with_tiles_spy.call_args.args).count() <= 2 * 4_100 * len(
        config.dealings(4_100)
    )


def test_recall_at_the_threshold_with_many_buckets(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((1500, 64))
    vectors = np.vstack([base, generate_vectors_at_cosine(rng, base, 0.9501)])
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result = group_near_duplicate_vectors(embeddings, CosineDedupConfig(bucket_rows=32))
    assert (
        result.filter("n_links = 1 AND component_id = vec_id % 1500").count()
        >= 0.99 * 3000
    )


def test_invalid_vectors_are_singletons(spark):
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, start=10))
    rows = [
        *[(1, [1.0, 0.0])] * 2,
        (2, [1e300, 1.0]),
        (3, [1.0]),
        (None, [1.0, 0.0]),
        *invalid_rows,
    ]
    conflicting_columns = ("0 AS vector", "0 AS id", "0 AS kept")
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", *conflicting_columns
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(
        group_near_duplicate_vectors(embeddings),
        expected + [(id, 0, id, True) for id, _ in invalid_rows],
    )
    assert (
        group_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect()
        == []
    )


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *collect_rows(queries.read_table(spark, sample_dir, "embeddings").drop("label"))
    )
    expected = brute_force_dedup(ids, np.array(vectors))
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)
