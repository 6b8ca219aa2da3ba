"""Test importance resampling and quickselect against pure-Python and SQL references."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from pingrid.llm import queries, queries_sql
from pingrid.llm.resampling import (
    SamplingConfig,
    Features,
    sample_documents,
    fit_importance_model,
    resample,
    add_importance_weights,
)
from pingrid.llm.selection import select_kth_key, with_ranks
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, generate_prose

WEIGHTED_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "n_words", "weight"], pa.int64()))


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def noise(doc_id, seed=2024):
    hash_value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_sample(documents, targets, features, config):
    def hash_ngrams(text):
        words = split_words(text)
        sizes = range(features.min_words, features.max_words + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    source_counts, target_counts = (
        Counter(b for _, text in rows for b in hash_ngrams(text))
        for rows in (documents, targets)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in documents:
        buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, buckets))
        score = weight + noise(doc_id, config.seed)
        rows.append([doc_id, len(split_words(text)), len(buckets), weight, score, None])
    eligible = sorted(
        (row for row in rows if row[1] >= config.min_words), key=lambda r: (-r[4], r[0])
    )
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[-1] = rank
    return rows


@pytest.mark.parametrize(
    "features, draw",
    [(Features(), SamplingConfig()), (Features(2, 3, 97), SamplingConfig(100, 0, 7))],
)
def test_sample_matches_brute_force(spark, features, draw):
    rng = random.Random(3)
    edge_cases = [
        None,
        "",
        " _-",
        "ÉCOLE École_x9@Z[\x7f`\xa0\U0001f30d" * 9,
        "ha " * 800_000,
    ]
    texts = [
        *(generate_prose(rng, rng.randint(15, 60)) for _ in range(300)),
        *edge_cases,
    ]
    documents = [*enumerate(texts, -5), *enumerate(texts[:30], -5)]
    targets = [(0, None), *enumerate(texts[:9]), (1, edge_cases[3])]
    df = make_df(spark, DOCUMENTS_SCHEMA, documents)
    model = fit_importance_model(
        df, make_df(spark, DOCUMENTS_SCHEMA, targets), features
    )
    sampled = sample_documents(add_importance_weights(df, model).drop("text"), draw)
    assert_same_rows(sampled, reference_sample(documents, targets, features, draw))


@pytest.mark.parametrize(
    "pivots, place", [(1, 37), (3, 1), (3, 150), (48, 100), (48, 101)]
)
def test_quickselect_returns_kth_smallest_key(spark, pivots, place):
    rng = random.Random(place)
    keys = [(rng.randrange(9), rng.randrange(5)) for _ in range(100)] + [(9, 9)] * 50
    df = spark.createDataFrame(keys, "a int, b bigint").coalesce(2).cache()
    kth_key = select_kth_key(df, struct("a", "b"), place, pivots)
    assert tuple(spark.range(1).select(kth_key).first()[0]) == sorted(keys)[place - 1]


@pytest.mark.parametrize("place", [0, 4])
def test_quickselect_rejects_out_of_range_rank(spark, place):
    with pytest.raises(IndexError):
        select_kth_key(spark.range(3), struct("id"), place)


def test_ranks_are_consecutive_across_partitions(spark):
    ranked = with_ranks(spark.range(100), struct(-col("id")), 100, per_task=9)
    assert_same_rows(ranked, [(n, 100 - n) for n in range(100)])


def test_ties_prefer_smaller_id_and_duplicates_do_not_exceed_sample_size(spark):
    rows = [(n, 20, -noise(n)) for n in [1, *[2] * 30, *range(3, 12)]]
    sampled = sample_documents(
        make_df(spark, WEIGHTED_SCHEMA, [*rows, (None, 20, -99_000), (0, None, None)])
    )
    assert sampled.count() == 42
    assert sorted(collect_rows(sampled["rank", "doc_id"].dropna())) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_sample_resembles_target_and_preserves_conflicting_columns(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng) if n % 10 else " ".join(rng.choices("pqrs", k=30))
        for n in range(100)
    ]
    documents = make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).selectExpr(
        "*",
        "'r' AS row",
        "'p' AS position",
        "'k' AS key",
        "'x' AS rank",
        "'x' AS score",
    )
    sampled = resample(
        documents, make_df(spark, DOCUMENTS_SCHEMA, [(0, "p q r s " * 500)])
    )
    expected = [(n, texts[n], "r", "p", "k") for n in range(0, 100, 10)]
    assert_same_rows(sampled["doc_id", "text", "row", "position", "key"], expected)


def test_empty_inputs_return_empty_sample(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert resample(empty_df, empty_df).collect() == []
    assert (
        resample(make_df(spark, DOCUMENTS_SCHEMA, [(1, "a " * 30)]), empty_df).collect()
        == []
    )


def test_importance_sample_query_matches_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries_sql.IMPORTANCE_SAMPLE)
        result = queries.importance_sample(spark, sample_dir)
        assert result.dtypes == [(name, "bigint") for name in expected.columns]
        assert_same_rows(result, expected.fetchall())
