"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random

import numpy as np
import pyarrow as pa
import pytest

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "ché", "üm")
TOXIC_WORDS = ("grobnik", "snarfwit", "dullard")

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, schema: pa.Schema, rows):
    """Create a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows)).repartition(3)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int = 120) -> str:
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def generate_toxic_text(rng: random.Random, num_words: int = 120) -> str:
    tokens = generate_prose(rng, num_words).split()
    for index in rng.sample(range(num_words), 3):
        tokens[index] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


def generate_low_quality_text(rng: random.Random, num_words: int = 120) -> str:
    tokens = words(rng, num_words)
    uppercased = (f"{word.upper()}!!" for word in tokens)
    repeated = sorted(tokens[:4] * (num_words // 4))
    return rng.choice([" | ".join(tokens), " ".join(uppercased), " ".join(repeated)])


def find_connected_components(ids, edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using label propagation."""
    labels, edges = {id: id for id in ids}, list(edges)
    while pending := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine
) -> np.ndarray:
    """For each row, generate a random unit vector with the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def assert_same_objective(objective, reference_loss, point: np.ndarray, axes) -> None:
    """Check the loss against a reference, and the gradient by finite differences along ``axes``."""
    loss, gradient = objective(point)
    assert loss == pytest.approx(reference_loss(point))
    for axis in axes:
        step = np.where(np.arange(len(point)) == axis, 1e-5, 0)
        numerical_gradient = (
            reference_loss(point + step) - reference_loss(point - step)
        ) / 2e-5
        assert gradient[axis] == pytest.approx(numerical_gradient, abs=1e-6)
