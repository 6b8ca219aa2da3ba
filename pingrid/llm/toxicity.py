"""Toxic span detection with a conditional random field (CRF), and document toxicity scoring.

The CRF is trained on token-level labels. When only document-level labels are available,
``infer_spans`` derives the token labels first. A document's score is a logistic function of the sum
of its token marginals and of its length, since an isolated word matters less in a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from pingrid.execution import stage
from pingrid.llm.batches import (
    unique_column_name,
    coalesce_by_row_count,
    map_text_batches,
    make_text_udf,
    with_struct_fields,
)
from pingrid.llm.crf import (
    SAMPLE_PASSAGES,
    STEM_LENGTHS,
    SpanTagger,
    fit_span_tagger,
    extract_spans,
)
from pingrid.llm.fitting import (
    SAMPLE_ROWS,
    TEXTS_PER_TASK,
    log_sigmoid,
    minimise,
    sigmoid,
)
from pingrid.llm.tokens import Tokens, mix_hash

TOXICITY_THRESHOLD = 0.7

# Marginals below this are excluded from the sum; otherwise any long enough text would be toxic.
_NEGLIGIBLE_EVIDENCE = 0.05

_NUM_BANDS = 4


@dataclass(frozen=True)
class CueRules:
    """Thresholds for selecting the words and stems (cues) that indicate a toxic document.

    A cue is at least ``min_ratio`` times more likely in toxic text than in clean text, and its
    likelihood-ratio statistic is at least ``min_evidence``. All cues in the sampled texts are used.
    """

    min_ratio: float = 15.0
    min_evidence: float = 20.0


def _compute_minhash_bands(labelled: pa.RecordBatch) -> pa.RecordBatch:
    """Compute MinHash bands over the bigrams of each text with tokens; near-duplicates share one."""
    tokens = Tokens(labelled["text"])
    bigram_hashes = tokens.pair_hashes()
    first_tokens = np.flatnonzero(tokens.is_first)
    minhashes = [
        np.minimum.reduceat(mix_hash(bigram_hashes, salt), first_tokens)
        for salt in range(2 * _NUM_BANDS)
    ]
    bands = np.concatenate(minhashes[:_NUM_BANDS]) + mix_hash(
        np.concatenate(minhashes[_NUM_BANDS:])
    )
    text_keys = labelled.select(["draw", "label"]).take(
        np.tile(tokens.owners[first_tokens], _NUM_BANDS)
    )
    return text_keys.append_column("band", pa.array(bands.view(np.int64)))


def _deduplicate_examples(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Keep one text per near-duplicate group, so its rare words are not mistaken for cues."""
    examples = labelled.selectExpr("text", "int(label > 0) AS label").dropna()
    examples = examples.withColumn("draw", xxhash64("text", "label"))
    bands = map_text_batches(
        examples, _compute_minhash_bands, "draw bigint, label int, band bigint"
    )
    band_minimums = bands.groupBy("band", "label").agg(F.min("draw").alias("draw"))
    representatives = (
        band_minimums.groupBy("draw").count().filter(f"count = {_NUM_BANDS}")
    )
    sampled_keys = representatives.select("draw").orderBy("draw").limit(max_rows)
    return coalesce_by_row_count(
        examples.join(broadcast(sampled_keys), "draw").distinct(),
        max_rows,
        TEXTS_PER_TASK,
    )


def _extract_cues(tokens: Tokens) -> list[np.ndarray]:
    """Return each token's word and stem hashes. A word within the stem length is its own stem."""
    words = tokens.hashes()
    lengths = tokens.ends - tokens.starts
    stems = (
        np.where(lengths > n, mix_hash(tokens.hashes(n)), words) for n in STEM_LENGTHS
    )
    return [cues.view(np.int64) for cues in (words, *stems)]


def _count_cues(labelled: pa.RecordBatch) -> pa.RecordBatch:
    """Count each cue's occurrences in toxic and in clean texts. A word counts once per text."""
    tokens = Tokens(labelled["text"])
    words, *stems = _extract_cues(tokens)
    _, unique_indices = np.unique(
        words ^ mix_hash(tokens.owners).view(np.int64), return_index=True
    )
    occurrences = [(words[unique_indices], unique_indices)]
    for stem in stems:
        stemmed_indices = unique_indices[stem[unique_indices] != words[unique_indices]]
        occurrences.append((stem[stemmed_indices], stemmed_indices))
    cues, token_indices = map(np.concatenate, zip(*occurrences))
    cues, cue_indices, total_counts = np.unique(
        cues, return_inverse=True, return_counts=True
    )
    is_toxic = labelled["label"].to_numpy()[tokens.owners[token_indices]] > 0
    toxic_counts = np.bincount(cue_indices[is_toxic], minlength=len(cues))
    return pa.record_batch(
        {"cue": cues, "toxic": toxic_counts, "clean": total_counts - toxic_counts}
    )


def infer_spans(
    labelled: DataFrame, rules: CueRules = CueRules(), max_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Infer toxic spans from ``text`` and a document-level ``label`` of 0 or 1.

    Returns ``text``, ``label`` and ``spans``. The spans of a toxic text are its cues; a clean text
    has none. At most ``max_rows`` texts are used, after removing duplicates, near-duplicates and
    texts with a null label or no tokens.
    """
    examples, char_counts = stage(
        _deduplicate_examples(labelled, max_rows),
        toxic="sum(label * length(text))",
        all="sum(length(text))",
    )
    toxic_fraction = ((char_counts["toxic"] or 0) + 1) / ((char_counts["all"] or 0) + 2)
    cue_counts = map_text_batches(
        examples, _count_cues, "cue bigint, toxic bigint, clean bigint"
    )
    cues = (
        cue_counts.groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            f"toxic / {toxic_fraction}D >= {rules.min_ratio}D * clean / {1 - toxic_fraction}D"
        )
        .selectExpr(
            "cue",
            f"""2 * toxic * ln(toxic / (toxic + clean) / {toxic_fraction}D)
                + 2 * clean * coalesce(ln(clean / (toxic + clean) / {1 - toxic_fraction}D), 0)
                AS evidence""",
        )
        .filter(f"evidence >= {rules.min_evidence}D")
    )
    cue_hashes = cues.select("cue").toArrow()["cue"].to_numpy()

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        return extract_spans(
            tokens, np.isin(_extract_cues(tokens), cue_hashes).any(axis=0)
        )

    spans_udf = make_text_udf(find_cue_spans, "array<struct<start: int, end: int>>")
    toxic_spans = spans_udf(expr("IF(label = 1, text, NULL)"))
    return stage(examples.select("text", "label", toxic_spans.alias("spans")))[0]


def _calibration_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, log expected toxic token count and log length."""
    expected_counts = tokens.totals(marginals * (marginals >= _NEGLIGIBLE_EVIDENCE))
    log_length = np.log((tokens.counts + 100) / 400)
    return np.stack(
        [np.ones(len(expected_counts)), np.log(expected_counts + 0.1), log_length],
        axis=1,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic token ``tagger`` and the ``calibration`` weights that map its marginals to a score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and toxic spans of each text."""
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(tokens)
        scores = sigmoid(
            (_calibration_features(tokens, marginals) * self.calibration).sum(axis=1)
        )
        spans = extract_spans(tokens, marginals >= 0.5, probability=marginals)
        return pa.StructArray.from_arrays(
            [scores * (tokens.counts > 0), spans], ["toxicity", "toxic_spans"]
        )


def fit_toxicity_model(
    examples: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_passages: int = SAMPLE_PASSAGES,
) -> ToxicityModel:
    """Fit a model to ``text``, its toxic ``spans`` and a document-level ``label`` of 0 or 1.

    The CRF is trained on at most ``3 * max_passages`` passages and the calibration on at most
    ``max_rows`` texts. If there are no toxic examples, every text scores below 0.5.
    """
    tagger = fit_span_tagger(examples, max_passages)

    def compute_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens(batch["text"])
        feature_rows = list(_calibration_features(tokens, tagger.marginals(tokens)))
        features = pa.array(feature_rows, pa.list_(pa.float64()))
        return batch.drop_columns("text").append_column("evidence", features)

    labelled = examples.select("text", "label").dropna()
    keyed_df = labelled.selectExpr(
        "text", "xxhash64(text, label) AS draw", "label > 0 AS toxic"
    )
    features_df = map_text_batches(
        keyed_df, compute_features, "draw bigint, toxic boolean, evidence array<double>"
    )
    sample = features_df.orderBy("draw").take(max_rows)
    features = np.array([row.evidence for row in sample]).reshape(-1, 3)
    signs = np.array([1.0 if row.toxic else -1.0 for row in sample])

    # With few examples the weights stay near this prior, which classifies a text as toxic from
    # about one expected toxic token.
    prior = np.array([0.0, 3.0, 0.0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (features * weights).sum(axis=1)
        likelihood_grad = (features.T * signs * sigmoid(-margins)).sum(axis=1)
        return ((weights - prior) ** 2).sum() / 2 - log_sigmoid(
            margins
        ).sum(), weights - prior - likelihood_grad

    return ToxicityModel(tagger, minimise(objective, prior))


def _toxicity_column(model: ToxicityModel, text_col: str) -> Column:
    spans_type = "array<struct<start: int, end: int, probability: double>>"
    return_type = f"struct<toxicity: double, toxic_spans: {spans_type}>"
    return make_text_udf(model.judge, return_type)(text_col)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans`` of ``(start, end, probability)``.

    A span is a run of tokens that each have a toxic probability of at least 0.5. Offsets are
    zero-based character positions with an exclusive end. Each text is scored in full, independently
    and without a shuffle, so duplicate rows are preserved and empty input gives empty output. Null
    or blank text scores 0. A task needs about 45 bytes of memory per character of its longest text.
    """
    return with_struct_fields(documents, _toxicity_column(model, text_col))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged.

    A score equal to the threshold counts as toxic.
    """
    flag_col = unique_column_name(documents, "clean")
    is_clean = _toxicity_column(model, text_col)["toxicity"] < threshold
    return documents.withColumn(flag_col, is_clean).filter(flag_col).drop(flag_col)
