"""Data selection with importance resampling (DSIR; Xie et al., NeurIPS 2023).

The source corpus and the target are each modelled as a bag of hashed n-gram features. A document's
log importance weight is the sum of its features' target-to-source log probability ratios. Taking
the top k weights after adding Gumbel noise samples without replacement in proportion to the ratio.
All values are fixed-point integers (thousandths), so summation order cannot change the sample.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    floor,
    isnull,
    left,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
)

from pingrid.execution import MEGABYTE, stage, run_concurrently
from pingrid.llm.batches import (
    unique_column_name,
    map_text_batches,
    make_text_udf,
    with_struct_fields,
)
from pingrid.llm.selection import select_kth_key, with_ranks
from pingrid.llm.words import TokenizedTexts, crc32_checksums

SCALE = 1_000

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SLICE_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class Features:
    """Word n-grams of length ``min_words`` to ``max_words``, hashed into ``buckets`` by CRC-32."""

    min_words: int = 1
    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (1 <= self.min_words <= self.max_words and self.buckets >= 1):
            raise ValueError("Features need at least one word and one bucket")

    def of(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every n-gram, including duplicates."""
        text_indices, hashes = [], []
        for ngram_size in range(self.min_words, self.max_words + 1):
            starts = tokenized.runs(ngram_size)
            text_indices.append(tokenized.owners[starts])
            if ngram_size == 1:
                hashes.append(crc32_checksums(tokenized.vocabulary)[tokenized.ids])
            else:
                hashes.append(crc32_checksums(tokenized.phrases(starts, ngram_size)))
        return np.concatenate(text_indices), (
            np.concatenate(hashes) % self.buckets
        ).astype(np.int64)

    def count(self, documents: DataFrame, text_col: str = "text") -> np.ndarray:
        """Count the features in each hash bucket across all documents."""

        def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = np.bincount(self.of(TokenizedTexts(batch["text"], _SEPARATORS))[1])
            return pa.record_batch(
                {"bucket": counts.nonzero()[0], "features": counts[counts > 0]}
            )

        texts = documents.select(col(text_col).alias("text"))
        schema = "bucket long, features long"
        counts_df = (
            map_text_batches(texts, count_batch, schema, _SLICE_BYTES)
            .groupBy("bucket")
            .sum("features")
        )
        buckets, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets] = counts
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """Scaled target-to-source log probability ratios (``gains``) per bucket of ``features``."""

    features: Features
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return the word count, feature count and log importance weight of each text."""
        tokenized = TokenizedTexts(texts, _SEPARATORS)
        text_indices, buckets = self.features.of(tokenized)
        weights = np.zeros(len(texts), np.int64)
        np.add.at(weights, text_indices, self.gains[buckets])
        arrays = [
            tokenized.counts,
            np.bincount(text_indices, minlength=len(texts)),
            weights,
        ]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_features", "weight"])


def fit_importance_model(
    documents: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit log probability ratios on all texts of both DataFrames, with add-one smoothing.

    Null texts contribute no features, and duplicates are counted each time. An empty DataFrame
    yields a uniform distribution.
    """
    counts = run_concurrently(
        documents.sparkSession,
        *(partial(features.count, df, text_col) for df in (documents, target)),
    )
    source_counts, target_counts = (bucket_counts + 1.0 for bucket_counts in counts)
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features, np.array([math.floor(SCALE * math.log(r)) for r in ratios])
    )


def add_importance_weights(
    documents: DataFrame, model: ImportanceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` columns, all 0 for null or empty text.

    Texts are not truncated, and scoring takes about 20 bytes of memory per input byte. There is no
    shuffle. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    schema = "struct<n_words: bigint, n_features: bigint, weight: bigint>"
    weight_udf = make_text_udf(model.weigh, schema, _SLICE_BYTES)
    return with_struct_fields(documents, weight_udf(text_col))


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` of documents with at least ``min_words`` words, rounded down."""

    percent: float = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent lies between 0 and 100")

    def noise(self, key: Column) -> Column:
        """Return Gumbel noise derived only from the seed and key, so retries are deterministic."""
        digest = sha2(concat_ws(":", lit(str(self.seed)), key.cast("string")), 256)
        uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
        return floor(-SCALE * ln(-ln(uniform)))


def sample_documents(
    weighted_df: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    key_col: str = "doc_id",
) -> DataFrame:
    """Add a ``score`` to every weighted row and a 1-based ``rank`` to the top-scoring rows.

    The cutoff is found by quickselect, so only sampled rows are shuffled and sorted. Ties go to the
    smaller key, with nulls last. Duplicate rows are separate candidates, so the sample size is
    exact. Empty input returns an empty DataFrame. All columns are staged once, so drop the text
    column first unless it is needed downstream.
    """
    row_id_col = unique_column_name(weighted_df, "row")
    is_eligible = f"n_words >= {config.min_words:d} AND weight IS NOT NULL"
    score = col("weight") + config.noise(col(key_col))
    scored_df = weighted_df.drop("rank").withColumns(
        {"score": score, row_id_col: monotonically_increasing_id()}
    )
    staged_df, metrics = stage(scored_df, long=f"count_if({is_eligible})")
    unranked_df = staged_df.withColumn("rank", lit(None).cast("bigint"))
    sample_size = Fraction(str(config.percent)) * metrics["long"] // 100
    if not sample_size:
        return unranked_df.drop(row_id_col)

    sort_key = struct(-col("score"), isnull(key_col), key_col, row_id_col)
    is_sampled = expr(is_eligible) & (
        sort_key <= select_kth_key(staged_df.filter(is_eligible), sort_key, sample_size)
    )
    sampled_df = with_ranks(staged_df.filter(is_sampled), sort_key, sample_size)
    return sampled_df.union(unranked_df.filter(~is_sampled.eqNullSafe(True))).drop(
        row_id_col
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    config: SamplingConfig = SamplingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the sample with the columns added by ``add_importance_weights`` and ``sample_documents``."""
    weighted_df = add_importance_weights(
        documents, fit_importance_model(documents, target, features, text_col), text_col
    )
    return sample_documents(weighted_df, config, key_col).filter("rank IS NOT NULL")
