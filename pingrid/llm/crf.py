"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span.

Every text begins and ends in the outside state. The score of a tag sequence is therefore the sum of
the emission scores of its inside tokens plus one transition weight per adjacent pair of inside
tokens; the other three transition weights of a two-state chain cancel out.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pingrid.execution import stage, staging_scope
from pingrid.llm.batches import map_text_batches
from pingrid.llm.fitting import minimise
from pingrid.llm.tokens import Tokens, bucket

FEATURE_BITS = 20
STEM_LENGTHS = (5, 7)
PASSAGE_TOKENS = 12
SAMPLE_PASSAGES = 8_000

# Logits are clipped to this bound, well past the point where probabilities saturate at 0 or 1.
_MAX_LOGIT = 40.0

# Sampling strata: passages with a tagged token, with an untagged word that is tagged elsewhere
# (hard negatives), and with neither.
_STRATA = (_TAGGED, _CONTRARY, _PLAIN) = range(3)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` with ``x[-1] = 0``.

    Two steps compose into one of the same form, so the chain is halved recursively. This takes
    linear time and avoids a Python loop over tokens, regardless of text length.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(b)
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_x = x[1:-1:2]
    x[0], x[2::2] = b[0], (a[2::2] * prev_x + b[2::2]) / (c[2::2] * prev_x + 1)
    return x


def forward_backward(
    emissions: np.ndarray, transition: float, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal probability and forward odds of being inside a span.

    The forward odds depend only on the text up to the token. The sum of their ``log1p`` is the log
    partition function.
    """
    emission_odds = np.exp(np.clip(emissions, -_MAX_LOGIT, _MAX_LOGIT))
    transition_odds = np.exp(np.clip(transition, -_MAX_LOGIT, _MAX_LOGIT))

    def propagate(odds: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        return _solve_recurrence(odds * has_prev * transition_odds, odds, has_prev)

    has_prev = (~is_first).astype(float)
    forward = propagate(emission_odds, has_prev)
    marginal_odds = (
        forward
        / emission_odds
        * propagate(emission_odds[::-1], np.roll(has_prev, -1)[::-1])[::-1]
    )
    return marginal_odds / (1 + marginal_odds), forward


def _feature_indices(tokens: Tokens) -> list[np.ndarray]:
    """Return the hashed feature indices of each token's word, stems, and left and right bigrams."""
    bigrams = tokens.pair_hashes()
    hashes = [
        tokens.hashes(),
        *map(tokens.hashes, STEM_LENGTHS),
        bigrams,
        tokens.following(bigrams),
    ]
    return [bucket(values, salt, FEATURE_BITS) for salt, values in enumerate(hashes)]


@dataclass(frozen=True)
class SpanTagger:
    """A CRF with hashed emission ``weights``, a ``bias`` and an in-span ``transition`` weight."""

    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is inside a span, given its full text."""
        emissions = np.full(len(tokens), self.bias)
        for indices in _feature_indices(tokens):
            emissions += self.weights[indices]
        return forward_backward(emissions, self.transition, tokens.is_first)[0]


def extract_spans(tokens: Tokens, inside: np.ndarray, **scores: np.ndarray) -> pa.Array:
    """Return the spans of consecutive inside tokens for each text.

    Each span has ``start`` and ``end`` offsets and the maximum of each array in ``scores``.
    """
    first = np.flatnonzero(inside & ~tokens.previous(inside))
    last = np.flatnonzero(inside & ~tokens.following(inside))
    text_indices = tokens.owners[first]
    fields = {
        "start": (tokens.starts[first] - tokens.origins[text_indices]).astype(np.int32),
        "end": (tokens.ends[last] - tokens.origins[text_indices]).astype(np.int32),
    } | {
        name: np.maximum.reduceat(values * inside, first)
        for name, values in scores.items()
    }
    offsets = np.searchsorted(text_indices, np.arange(len(tokens.counts) + 1))
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, spans)


def _label_tokens(tokens: Tokens, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span in their text."""
    text_indices = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    text_starts = tokens.origins[text_indices]
    text_ends = tokens.origins[text_indices + 1]
    start, end = (
        np.clip(
            flat_spans.field(name).fill_null(0).to_numpy() + text_starts,
            text_starts,
            text_ends,
        )
        for name in ("start", "end")
    )
    start_indices = np.searchsorted(tokens.ends, start[start < end], "right")
    end_indices = np.searchsorted(tokens.starts, end[start < end])
    counts = (
        np.bincount(idx, minlength=len(tokens) + 1)
        for idx in (start_indices, end_indices)
    )
    return np.cumsum(np.subtract(*counts))[:-1] > 0


def _word_indices(tokens: Tokens) -> np.ndarray:
    """Return each token's word feature index. Cardinality is bounded by the number of weights."""
    return bucket(tokens.hashes(), 0, FEATURE_BITS)


def _extract_tagged_words(examples: pa.RecordBatch) -> pa.RecordBatch:
    tokens = Tokens(examples["text"])
    words = _word_indices(tokens)[_label_tokens(tokens, examples["spans"])]
    return pa.record_batch({"word": np.unique(words)})


def _split_passages(
    examples: pa.RecordBatch, tagged_words: np.ndarray
) -> pa.RecordBatch:
    """Split texts into short passages with token tags and a stratum, keeping spans intact."""
    tokens = Tokens(examples["text"])
    tags = _label_tokens(tokens, examples["spans"])
    position = (
        np.arange(len(tokens))
        - (np.cumsum(tokens.counts) - tokens.counts)[tokens.owners]
    )
    first = np.flatnonzero(
        (position % PASSAGE_TOKENS == 0) & ~(tags & tokens.previous(tags))
    )
    offsets = np.append(first, len(tokens))
    is_tagged_word = np.isin(_word_indices(tokens), tagged_words)
    strata = np.where(tags, _TAGGED, np.where(is_tagged_word, _CONTRARY, _PLAIN))
    bounds = zip(tokens.starts[first].tolist(), tokens.ends[offsets[1:] - 1].tolist())
    return pa.record_batch(
        {
            "text": pa.array(
                [tokens.joined[start:end] for start, end in bounds], pa.string()
            ),
            "tags": pa.ListArray.from_arrays(offsets, tags),
            "stratum": np.minimum.reduceat(strata, first),
        }
    )


def _sample_training_passages(examples: DataFrame, max_passages: int) -> pa.Table:
    """Return a stratified sample of passages, with the inverse sampling rate as ``weight``."""
    words_df = map_text_batches(
        examples, _extract_tagged_words, "word bigint"
    ).distinct()
    words = words_df.toArrow()["word"].to_numpy()
    schema = "text string, tags array<boolean>, stratum bigint"
    passages_df = map_text_batches(
        examples, lambda batch: _split_passages(batch, words), schema
    )
    count_exprs = ", ".join(f"count_if(stratum = {stratum})" for stratum in _STRATA)
    with staging_scope():
        staged_df, metrics = stage(passages_df, sizes=f"array({count_exprs})")
        tagged_df, hard_negative_df, negative_df = (
            staged_df.filter(f"stratum = {stratum}")
            .selectExpr("xxhash64(text, tags) AS draw", "text", "tags")
            .orderBy("draw")
            .limit(max_passages)
            .selectExpr("*", f"{max(size / max_passages, 1)}D AS weight")
            for stratum, size in zip(_STRATA, metrics["sizes"])
        )
        return (
            tagged_df.union(hard_negative_df)
            .union(negative_df)
            .toArrow()
            .sort_by("draw")
        )


def fit_span_tagger(
    examples: DataFrame, max_passages: int = SAMPLE_PASSAGES, l2_penalty: float = 0.1
) -> SpanTagger:
    """Fit the CRF by maximum likelihood on ``text`` and its ``spans`` of ``(start, end)``.

    Offsets are zero-based, end-exclusive character positions; a token that overlaps a span is
    labelled inside. Most text has no spans, so training uses a weighted sample of at most
    ``max_passages`` passages from each of three strata: those with a span, those with a word that
    is in a span elsewhere, and the rest. Null texts and spans are treated as empty. If there are
    no spans, the resulting model tags nothing.
    """
    sample = _sample_training_passages(examples.select("text", "spans"), max_passages)
    weight_table = np.zeros(2**FEATURE_BITS, np.float32)
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    if not tags.any():
        return SpanTagger(weight_table, -_MAX_LOGIT, 0.0)
    tokens = Tokens(sample["text"].combine_chunks())
    sample_weight = sample["weight"].to_numpy()[tokens.owners]
    continues_span = tags & tokens.previous(tags)
    active_indices, features = np.unique(
        np.stack(_feature_indices(tokens)), return_inverse=True
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        transition = params[1]
        weights = params[2:]
        emissions = np.minimum(bias + weights[features].sum(axis=0), _MAX_LOGIT)
        marginals, odds = forward_backward(emissions, transition, tokens.is_first)
        clipped_transition = min(transition, _MAX_LOGIT)
        prev_odds = tokens.previous(odds) * np.exp(clipped_transition)
        loss = (
            sample_weight
            * (np.log1p(odds) - tags * emissions - continues_span * clipped_transition)
        ).sum()
        residuals = sample_weight * (marginals - tags)
        weight_grad = sum(
            np.bincount(feature, residuals, len(active_indices)) for feature in features
        )
        transition_grad = (
            sample_weight * (marginals * prev_odds / (1 + prev_odds) - continues_span)
        ).sum()
        gradient = np.concatenate([[residuals.sum(), transition_grad], weight_grad])
        gradient[1:] += l2_penalty * params[1:]
        return loss + l2_penalty / 2 * (params[1:] ** 2).sum(), gradient

    # Diagonal preconditioning: weights shared by many tagged tokens take smaller steps, which evens
    # out the curvature.
    support = sum(
        np.bincount(feature, sample_weight * tags, len(active_indices))
        for feature in features
    )
    tagged_weight = (sample_weight * tags).sum()
    scale = 1 / np.sqrt(
        np.concatenate(
            [[tagged_weight, (sample_weight * continues_span).sum()], support]
        )
        / 50
        + 1
    )

    def scaled_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(params * scale)
        return loss, gradient * scale

    initial_params = np.zeros(len(scale))
    initial_params[0] = np.log(tagged_weight / sample_weight.sum())
    best_params = (
        minimise(scaled_objective, initial_params / scale, max_steps=60, tolerance=1e-4)
        * scale
    )
    weight_table[active_indices] = best_params[2:]
    return SpanTagger(weight_table, float(best_params[0]), float(best_params[1]))
