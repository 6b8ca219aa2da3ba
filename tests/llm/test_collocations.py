"""Test collocation mining against a pure-Python reference and the equivalent SQL."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from pingrid.llm import queries, queries_sql
from pingrid.llm.collocations import (
    CollocationConfig,
    merge_counts,
    mine_collocations,
    rank_collocations,
)
from pingrid.llm.phrase_counts import count_phrases
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df

TEXTS_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
COUNTS_SCHEMA = "lang string, phrase string, size int, count bigint"


def reference_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang][
                        tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, config):
    results = []
    for lang, freq in reference_counts(rows, config.max_words).items():
        candidates = {
            ngram: count
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= config.min_count
        }
        nested = {
            longer[start:end]
            for longer, count in candidates.items()
            for start in range(len(longer))
            for end in range(start + 1, len(longer) + (start > 0))
            if 100 * count >= config.nested_percent * freq[longer[start:end]]
        }
        scored = []
        for ngram in candidates.keys() - nested:
            splits = range(1, len(ngram))
            score, k = min(
                (10**6 * freq[ngram] ** 2 // (freq[ngram[:k]] * freq[ngram[k:]]), k)
                for k in splits
            )
            scored.append(
                (
                    " ".join(ngram),
                    freq[ngram],
                    freq[ngram[:k]],
                    freq[ngram[k:]],
                    freq[()],
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return results


def make_edge_case_rows():
    """Generate skewed synthetic text in which one word makes up a third of the samples.

    Some words are prefixes of others or contain characters that sort before a space.
    """
    rng = random.Random(5)
    words = ["the"] * 7 + [
        "a",
        "A",
        "a\x01",
        "ab",
        "É",
        "é",
        "\U0001d407",
        "Ｈ",
        "x\xa0y",
        "\0",
    ]
    words += ["new york", "new york city", "ad hoc", "de facto"]
    separators = [" "] * 20 + ["\t", "  ", ".", ", ", "\n", "\x0b", "\r\n", "?!"]
    rows = [
        (
            rng.choice(["en", "en", "de", "", None, "und"]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(150))
            ),
        )
        for _ in range(300)
    ]
    return [
        *rows,
        *rows[:20],
        ("fr", None),
        ("fr", ""),
        ("es", " . "),
        ("it", "ha " * 700_000),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        CollocationConfig(),
        CollocationConfig(top=7, range_rows=40),
        CollocationConfig(5, 2, 80, 10_000, 900),
    ],
    ids=["defaults", "short ranges", "long phrases"],
)
def test_collocations_match_brute_force(spark, settings):
    rows = make_edge_case_rows()
    expected = reference_collocations(rows, settings)
    assert len(expected) > 20
    assert_same_rows(
        mine_collocations(make_df(spark, TEXTS_SCHEMA, rows), settings), expected
    )


def test_phrase_counts_do_not_cross_document_boundaries(spark):
    rows = make_edge_case_rows()[:40] + [("en", "ends"), ("en", "begins")]
    expected = [
        (lang, " ".join(words), len(words), count)
        for lang, counts in reference_counts(rows, 3).items()
        for words, count in counts.items()
    ]
    assert_same_rows(count_phrases(make_df(spark, TEXTS_SCHEMA, rows), 3, 1), expected)


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(spark):
    n = 3 * 10**15
    counts = {
        "": 9 * n,
        "x": n + 1,
        "y": 4 * n,
        "z": n,
        "x y": n + 2,
        "y z": n,
        "x y z": n,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    ranked = rank_collocations(spark.createDataFrame(rows, COUNTS_SCHEMA))
    assert_same_rows(ranked, [("en", 1, "x y z", n, n + 1, n, 9 * n, 999_999)])


def test_nested_phrase_is_dropped_at_exactly_50_percent(spark):
    rows = [("en", "a b c. " * 10 + "a b. " * 10 + "b c. " * 11)]
    phrases = mine_collocations(make_df(spark, TEXTS_SCHEMA, rows)).select("phrase")
    assert_same_rows(phrases, [("a b c",), ("b c",)])


def test_counts_are_merged_without_a_join(spark, capsys):
    merge_counts(spark.createDataFrame([("en", "", 0, 1)], COUNTS_SCHEMA), 4).explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [("en", None), (None, ""), ("en", "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(make_df(spark, TEXTS_SCHEMA, rows)).collect() == []


def test_input_columns_do_not_conflict_with_internal_columns(spark):
    documents = spark.range(10).selectExpr(
        "'Ad hoc' AS body",
        "'la' AS tongue",
        "1 AS text",
        "2 AS lang",
        "3 AS bucket",
        "4 AS count",
    )
    result = mine_collocations(documents, text="body", lang="tongue")
    assert_same_rows(result, [("la", 1, "ad hoc", 10, 10, 10, 20, 1_000_000)])


def test_top_collocations_query_matches_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.TOP_COLLOCATIONS)
        result = queries.top_collocations(spark, sample_dir)
        assert result.columns == expected.columns and result.count() > 50
        assert {dtype for _, dtype in result.drop("lang", "phrase").dtypes} == {
            "bigint"
        }
        assert_same_rows(result, expected.fetchall())
