"""Grade document quality using ordinal regression with a cumulative logit link.

Each text has one latent score, the mean of its tokens' hashed feature weights. Ordered thresholds
divide the scale into grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. All grades share
the same weights, so a document's tail probabilities are always monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, xxhash64

from pingrid.llm.batches import (
    unique_column_name,
    map_text_batches,
    make_text_udf,
    with_struct_fields,
)
from pingrid.llm.fitting import SAMPLE_ROWS, log_sigmoid, minimise, sigmoid
from pingrid.llm.tokens import Tokens, bucket

FEATURE_BITS = 16
SAMPLE_CHARS = 16_000_000

# Neutral pseudo-tokens added when averaging, so scores of very short texts shrink toward zero.
_SMOOTHING_TOKENS = 20
_MAX_SHAPE_LENGTH = 12


def _feature_indices(tokens: Tokens) -> list[np.ndarray]:
    """Return three hashed feature indices per token: word, shape with length, and shape bigram.

    A shape encodes the character classes of the first and last character, and whether the word
    repeats either of the two preceding tokens.
    """
    words = tokens.hashes()
    prev_words = tokens.previous(words)
    repeat_flags = (words == prev_words) + 2 * (words == tokens.previous(prev_words))
    shape = (
        tokens.kinds[tokens.starts] * 8 + tokens.kinds[tokens.ends - 1]
    ) + 64 * repeat_flags
    shape_with_length = shape + 256 * np.minimum(
        tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH
    )
    shape_bigram = shape + 256 * tokens.previous(shape)
    features = (words, shape_with_length, shape_bigram)
    return [bucket(values, salt, FEATURE_BITS) for salt, values in enumerate(features)]


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature ``weights``, ascending ``grades``, and the ``thresholds`` between grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, grades) probability matrix. Texts with no tokens get the lowest grade."""
        tokens = Tokens(texts)
        sums = tokens.totals(
            sum(self.weights[indices] for indices in _feature_indices(tokens))
        )
        scores = np.where(
            tokens.counts, sums / (tokens.counts + _SMOOTHING_TOKENS), -np.inf
        )
        return -np.diff(
            sigmoid(scores[:, None] - self.thresholds), prepend=1.0, append=0.0
        )


def _vectorize_texts(rated: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each text as a sparse vector of feature indices (``places``) and values (``shares``)."""
    tokens = Tokens(rated["text"])
    keys = np.concatenate(
        [
            tokens.owners << FEATURE_BITS | indices
            for indices in _feature_indices(tokens)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_indices, indices = np.divmod(keys, 2**FEATURE_BITS)
    values = counts / (tokens.counts[row_indices] + _SMOOTHING_TOKENS)
    offsets = np.searchsorted(row_indices, np.arange(len(rated) + 1))
    return pa.record_batch(
        {
            "draw": rated["draw"],
            "label": rated["label"],
            "places": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
        }
    )


def _sample_training_vectors(
    rated: DataFrame, max_rows: int, max_chars: int
) -> pa.Table | None:
    valid_df = (
        rated.selectExpr("text", "int(label) AS label")
        .dropna()
        .filter(r"text RLIKE '\\S'")
    )
    hashed_df = valid_df.withColumn("draw", xxhash64("text", "label"))
    candidates = (
        hashed_df.select("draw", length("text"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    if not candidates:
        return None
    num_within_budget = np.searchsorted(
        np.cumsum([size for _, size in candidates]), max_chars, "right"
    )
    sampled_df = hashed_df.filter(
        col("draw") <= candidates[max(num_within_budget, 1) - 1].draw
    ).distinct()
    schema = "draw bigint, label int, places array<int>, shares array<float>"
    return (
        map_text_batches(sampled_df, _vectorize_texts, schema).toArrow().sort_by("draw")
    )


def _to_ordered_thresholds(unconstrained: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (first threshold, then log gaps) to ordered thresholds."""
    return np.cumsum(
        np.concatenate([unconstrained[:1], np.exp(np.minimum(unconstrained[1:], 30.0))])
    )


def fit_quality_model(
    rated: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_chars: int = SAMPLE_CHARS,
    penalty: float = 0.003,
) -> QualityModel:
    """Fit weights and thresholds by maximum likelihood to ``text`` and an integer ``label``.

    Samples at most ``max_rows`` whole texts totalling at most ``max_chars`` characters. Rows are
    deduplicated, and those with a null label or blank text are dropped. ``penalty`` is the L2
    regularization strength. If the sample has only one grade, the model always predicts it; for
    empty input that grade is 1.
    """
    sample = _sample_training_vectors(rated, max_rows, max_chars)
    num_features = 2**FEATURE_BITS
    grades, levels = np.unique(
        sample["label"].to_numpy() if sample else [1], return_inverse=True
    )
    if len(grades) == 1:
        return QualityModel(np.zeros(num_features), grades, np.zeros(0))
    index_lists = sample["places"].combine_chunks()
    indices = index_lists.flatten().to_numpy().astype(np.intp)
    row_nnz = index_lists.value_lengths().to_numpy()
    values = sample["shares"].combine_chunks().flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(row_nnz)), row_nnz)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = _to_ordered_thresholds(params[num_features:])
        scores = np.bincount(row_indices, weights[indices] * values, len(row_nnz))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = scores - bounds[levels]
        upper_margin = bounds[levels + 1] - scores
        gap_factor = np.maximum(-np.expm1(-lower_margin - upper_margin), 1e-300)
        log_likelihood = (
            log_sigmoid(lower_margin) + log_sigmoid(upper_margin) + np.log(gap_factor)
        ).sum()
        grad_lower, grad_upper = (
            sigmoid(-margin) + 1 / gap_factor - 1
            for margin in (lower_margin, upper_margin)
        )
        grad_weights = np.bincount(
            indices, np.repeat(grad_upper - grad_lower, row_nnz) * values, num_features
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] - np.bincount(levels, grad_upper)[:-1]
        )
        grad_unconstrained = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1.0], np.diff(thresholds)]
        )
        loss = penalty / 2 * (weights**2).sum() - log_likelihood
        return loss, np.concatenate(
            [grad_weights + penalty * weights, grad_unconstrained]
        )

    cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
    log_odds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
    solution = minimise(
        objective,
        np.concatenate(
            [np.zeros(num_features), log_odds[:1], np.log(np.diff(log_odds))]
        ),
    )
    return QualityModel(
        solution[:num_features], grades, _to_ordered_thresholds(solution[num_features:])
    )


def _grade_column(
    model: QualityModel, min_grade: int, min_probability: float, text: str
) -> Column:
    def grade_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.grade_probabilities(texts)
        tail_prob = probabilities[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        expected_grade = (probabilities * model.grades).sum(axis=1)
        field_names = ["expected_grade", "tail_probability", "selected"]
        return pa.StructArray.from_arrays(
            [expected_grade, tail_prob, tail_prob >= min_probability], field_names
        )

    return_type = (
        "struct<expected_grade: double, tail_probability: double, selected: boolean>"
    )
    return make_text_udf(grade_batch, return_type)(text)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``selected``.

    Each text is scored in full, independently and without a shuffle, so duplicate rows get the same
    result and empty input returns an empty result. A null or blank text gets the lowest grade with
    probability 1. The ``min_probability`` threshold is inclusive. A task needs about 45 bytes of
    memory per character of its longest text.
    """
    return with_struct_fields(
        documents, _grade_column(model, min_grade, min_probability, text)
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter to the documents that ``grade_documents`` selects, leaving their columns unchanged."""
    selected_col = unique_column_name(documents, "selected")
    is_selected = _grade_column(model, min_grade, min_probability, text)["selected"]
    return (
        documents.withColumn(selected_col, is_selected)
        .filter(selected_col)
        .drop(selected_col)
    )
