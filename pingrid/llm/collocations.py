"""Collocation mining over sorted streams of n-gram counts.

A phrase is scored from the counts of its prefixes, suffixes and extensions, without any lookups.
In prefix order, a phrase's prefixes are the most recent shorter entries before it and its
extensions follow it, so the streams for all n-gram sizes can be merged in one pass. Suffix order
does the same for suffixes (the layout from Heafield et al., ACL 2013). Each order is split into
range partitions of roughly equal size, which may divide the phrases of a frequent word. The only
state carried into a partition is the last preceding entry of each stream.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from pingrid.execution import settle, stage, staging_scope, run_concurrently
from pingrid.frames import aggregate_by
from pingrid.llm.batches import map_groups
from pingrid.llm.phrase_counts import count_phrases

# Score of a phrase whose words only ever occur together.
MAX_SCORE = 1_000_000

# Every word in a sort key ends with a space, so a phrase's key is a prefix only of its extensions.
_PREFIX_ORDER = "IF(size = 0, '', phrase || ' ')"
_SUFFIX_ORDER = "IF(size = 0, '', array_join(reverse(split(phrase, ' ')), ' ') || ' ')"


@dataclass(frozen=True)
class CollocationConfig:
    """Configuration for selecting collocations.

    Candidates have two to ``max_words`` words and occur at least ``min_count`` times. A candidate
    is dropped if a longer one containing it accounts for at least ``nested_percent`` percent of its
    occurrences. The ``top`` highest-scoring phrases are kept per language. Each task merges about
    ``range_rows`` counts; this setting does not affect the result.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2_000
    range_rows: int = 250_000

    def __post_init__(self) -> None:
        if min(self.max_words - 1, *vars(self).values()) < 1:
            raise ValueError(
                "max_words is at least 2, and the other settings are at least 1"
            )


def _merge_range(entries: pa.Table) -> pa.Table:
    """Merge the count streams of all n-gram sizes within one range partition.

    ``parts`` lists the counts of a phrase's first 0, 1, 2... words in this sort order, including
    the full phrase. An entry carried over from an earlier partition has empty ``parts`` and reports
    only the extensions found in this partition.
    """
    entries = entries.sort_by([("lang", "ascending"), ("key", "ascending")])
    sizes, counts, is_local = (
        entries[name].to_numpy() for name in ("size", "count", "own")
    )
    row_indices = np.arange(len(sizes))
    stream_ids = np.arange(sizes.max() + 1)
    cursors = np.maximum.accumulate(
        np.where(sizes[:, None] == stream_ids, row_indices[:, None], 0)
    )

    extension_counts = np.zeros_like(counts)
    phrase_rows = row_indices[is_local & (sizes > 0)]
    np.maximum.at(
        extension_counts,
        cursors[phrase_rows, sizes[phrase_rows] - 1],
        counts[phrase_rows],
    )
    prefix_mask = is_local[:, None] & (stream_ids <= sizes[:, None])
    offsets = np.append(0, prefix_mask.sum(axis=1).cumsum())
    prefix_counts = pa.ListArray.from_arrays(offsets, counts[cursors[prefix_mask]])
    column_names = ["lang", "phrase", "parts", "extension"]
    return pa.table(
        [entries["lang"], entries["phrase"], prefix_counts, extension_counts],
        column_names,
    )


def _merge_sorted_counts(counts: DataFrame, key: str, ranges: int) -> DataFrame:
    keyed_df = counts.selectExpr("lang", f"{key} AS key", "phrase", "size", "count")
    # Range boundaries are sampled, so stage the result to keep them stable across reads and retries.
    sorted_df, metrics = stage(
        keyed_df.repartitionByRange(ranges, "lang", "key")
        .sortWithinPartitions("lang", "key")
        .selectExpr("*", "spark_partition_id() AS stretch", "true AS own"),
        last="coalesce(max(stretch), 0)",
    )
    next_partition = (
        f"lead(stretch, 1, {metrics['last']}) OVER (PARTITION BY size ORDER BY stretch)"
    )
    carryover_df = (
        aggregate_by(
            sorted_df,
            ["stretch", "size"],
            {"last": "max(struct(lang, key, phrase, count))"},
        )
        .selectExpr("*", f"{next_partition} AS until")
        .filter("stretch < until")
        .selectExpr(
            "last.*",
            "size",
            "explode(sequence(stretch + 1, until)) AS stretch",
            "false AS own",
        )
    )
    schema = "lang string, phrase string, parts array<bigint>, extension bigint"
    entries_df = sorted_df.unionByName(carryover_df)
    return map_groups(entries_df, ["stretch"], _merge_range, schema, min_tasks=ranges)


def merge_counts(counts: DataFrame, ranges: int) -> DataFrame:
    """Compute the prefix, suffix and extension counts for each ``lang`` and ``phrase``.

    ``counts`` is the materialized output of ``count_phrases``. ``lefts[k]`` and ``rights[k]`` are
    the counts of the phrase's first and last ``k`` words. ``extension`` is the highest count of any
    phrase that extends it by one word at either end, or 0 if there is none.
    """
    prefix_df, suffix_df = run_concurrently(
        counts.sparkSession,
        *(
            partial(_merge_sorted_counts, counts, key, ranges)
            for key in (_PREFIX_ORDER, _SUFFIX_ORDER)
        ),
    )
    combined_df = prefix_df.withColumnRenamed("parts", "lefts").unionByName(
        suffix_df.withColumnRenamed("parts", "rights"), allowMissingColumns=True
    )
    aggregations = {name: f"max({name})" for name in ("lefts", "rights", "extension")}
    return aggregate_by(combined_df, ["lang", "phrase"], aggregations)


def _score_candidates(merged_df: DataFrame, nested_percent: int) -> DataFrame:
    """Drop nested candidates and score each remaining one by its lowest-scoring split."""

    def decimal_product(*factors: object) -> str:
        return (
            "("
            + " * ".join(f"CAST({factor} AS decimal(19))" for factor in factors)
            + ")"
        )

    split_expr = f"""named_struct(
        'score', {decimal_product(MAX_SCORE, "a", "a")} div {decimal_product("lefts[k]", "rights[words - k]")},
        'k', k, 'l', lefts[k], 'r', rights[words - k])"""
    return (
        merged_df.selectExpr(
            "*", "size(lefts) - 1 AS words", "element_at(lefts, -1) AS a"
        )
        .filter(
            f"words >= 2 AND {decimal_product(100, 'extension')} < {decimal_product(nested_percent, 'a')}"
        )
        .selectExpr(
            "*",
            f"array_min(transform(sequence(1, words - 1), k -> {split_expr})) AS cut",
        )
        .selectExpr(
            "lang", "phrase", "a", "cut.l", "cut.r", "lefts[0] AS n", "cut.score"
        )
    )


def _top_k_per_language(
    scored_df: DataFrame, num_buckets: int, config: CollocationConfig
) -> DataFrame:
    """Take the top k over progressively fewer hash buckets, so no task ranks a whole language."""
    rank_expr = "row_number() OVER (PARTITION BY lang, lane ORDER BY score DESC, a DESC, phrase)"
    while True:
        bucketed_df = scored_df.withColumn(
            "lane", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        scored_df = bucketed_df.withColumn("rank", expr(rank_expr)).filter(
            f"rank <= {config.top}"
        )
        if num_buckets == 1:
            return scored_df.withColumn("rank", col("rank").cast("bigint"))
        num_buckets = min(
            ceil(num_buckets * config.top / config.range_rows), num_buckets // 2
        )


def rank_collocations(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Rank collocations from ``count_phrases`` output. See ``mine_collocations`` for the result."""
    with staging_scope():
        staged_df, metrics = stage(counts, rows="count(*)")
        ranges = max(ceil(metrics["rows"] / config.range_rows), 1)
        scored_df = _score_candidates(
            merge_counts(staged_df, ranges), config.nested_percent
        )
        top_df = _top_k_per_language(scored_df, ranges, config)
        return settle(
            top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )[0]


def mine_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return each language's top collocations: ``lang``, 1-based ``rank``, ``phrase`` and statistics.

    ``a`` is the phrase count and ``n`` is the language's total word count. When the phrase is split
    in two, ``l`` and ``r`` are the counts of its parts, and ``score`` is the exact floor of
    ``1000000 * a * a / (l * r)``. The lowest-scoring split is used, or the first of them on a tie.
    Equal scores are ranked by ``a`` descending, then by the phrase's bytes.

    Texts are never truncated. A null text is treated as empty, a null language as ``und``, and
    duplicate rows are each counted. Empty input gives empty output. Other columns are ignored.
    """
    counts = count_phrases(documents, config.max_words, config.min_count, text, lang)
    return rank_collocations(counts, config)
