"""Shared classifier training utilities: bounded sampling of labelled texts and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from pingrid.execution import stage
from pingrid.llm.batches import coalesce_by_row_count

SAMPLE_ROWS = 20_000
TEXTS_PER_TASK = 5_000


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = SAMPLE_ROWS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents, sampled by key hash.

    Only the sampled keys are broadcast, so the corpus is scanned once and never shuffled. Rows with
    a null key, text or label are dropped. If a key has several labels or texts, the maximum is used.
    """
    labels_df = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    ).dropna()
    deduped_labels_df = labels_df.groupBy("key").agg(F.max("label").alias("label"))
    sampled_labels_df = deduped_labels_df.orderBy(xxhash64("key"), "key").limit(
        max_rows
    )
    texts_df = documents.select(
        col(key_col).alias("key"), col(text_col).alias("text")
    ).dropna()
    joined_df = texts_df.join(broadcast(sampled_labels_df), "key")
    sample_df = joined_df.groupBy("key", "label").agg(F.max("text").alias("text"))
    return stage(
        coalesce_by_row_count(
            sample_df.select("text", "label"), max_rows, TEXTS_PER_TASK
        )
    )[0]


def log_sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the log of the logistic function without overflow."""
    return -np.logaddexp(0.0, -values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(log_sigmoid(values))


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded, fixed-order dot product so models do not depend on core count."""
    return (left * right).sum()


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth ``objective``, which returns its value and gradient, using L-BFGS."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    scale = 1 / max(np.sqrt(_deterministic_dot(gradient, gradient)), 1.0)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_deterministic_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - _deterministic_dot(grad_diff, direction) / curvature
            ) * step

        for num_backtracks in range(30):
            step = direction / 2**num_backtracks
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _deterministic_dot(gradient, step):
                break
        else:
            break
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
        if (curvature := _deterministic_dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
            scale = curvature / _deterministic_dot(grad_diff, grad_diff)
    return params
