"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into disjoint shards of bounded size. Each task builds its
shard's tree once and searches it with blocks of queries. The per-shard results are then merged into
a global top-k for each query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pingrid.execution import get_shuffle_partitions, stage, run_concurrently
from pingrid.llm.vantage_tree import LEAF_ROWS, NO_NEIGHBOR_ID, VantageTree
from pingrid.llm.vectors import as_matrix, deduplicate_vectors

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)

# This sort order puts each shard's indexed vectors before its queries.
_SORT_COLUMNS = ("shard", "dimensions", "is_query")


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for the ``k``-nearest-neighbour search.

    A ``relaxation`` of 1 gives an exact search. Larger values prune more nodes at the cost of
    recall. The default loses almost no recall on any data. The higher the intrinsic dimensionality,
    the larger the factor needed to save work: about 8 for 64 dimensions. ``shard_numbers`` and
    ``block_numbers`` are the approximate maximum number of vector components per shard and per
    query block.
    """

    k: int = 20
    relaxation: float = 1.25
    leaf_rows: int = LEAF_ROWS
    min_shards: int = 8
    shard_numbers: int = 4_000_000
    block_numbers: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.k, self.relaxation, self.leaf_rows, self.min_shards) < 1:
            raise ValueError("k, relaxation, leaf_rows and min_shards are at least 1")


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector."""
    rows = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}")[:, 0]
    order = np.argsort(rows, kind="stable")
    excess = order[max_copies:][rows[order[max_copies:]] == rows[order[:-max_copies]]]
    return np.delete(np.arange(len(rows)), excess)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever the sort key changes and yield ``(key, rows)`` pairs."""
    for batch in batches:
        keys = np.stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in _SORT_COLUMNS],
            axis=1,
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield tuple(keys[start].tolist()), batch[start:end]


def _build_tree(shard: pa.Table, settings: TreeSearchConfig) -> VantageTree:
    vectors = as_matrix(shard["vector"])
    # Ties are broken by the smaller id, so later duplicates of a vector can never reach the top k.
    eligible = _limit_duplicates(vectors, settings.k + 1)
    return VantageTree(
        shard["id"].to_numpy()[eligible], vectors[eligible], settings.leaf_rows
    )


def _search_shards(
    settings: TreeSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree_key = tree = None
    for (shard, dimensions, is_query), runs in groupby(_runs(batches), itemgetter(0)):
        rows = map(itemgetter(1), runs)
        if not is_query:
            tree_key = (shard, dimensions)
            tree = _build_tree(pa.Table.from_batches(rows), settings)
        elif tree_key == (shard, dimensions):
            block_size = ceil(settings.block_numbers / dimensions)
            for block in (
                run[i : i + block_size]
                for run in rows
                for i in range(0, len(run), block_size)
            ):
                query_ids = block["id"].to_numpy()
                query_vectors = as_matrix(block["vector"])
                ids, scores = tree.search(
                    query_vectors, query_ids, settings.k, settings.relaxation
                )
                hits = np.nonzero(ids != NO_NEIGHBOR_ID)
                yield pa.record_batch(
                    [query_ids[hits[0]], ids[hits], scores[hits]], schema=_RESULT_SCHEMA
                )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    settings: TreeSearchConfig = TreeSearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, ``rank`` (1-based), ``key`` and ``score``.

    The score is the double-precision inner product of the original vectors. Results are ranked by
    descending score, with ties broken by the smaller key. A query never matches its own key, and
    returns all other embeddings if there are fewer than ``k``. Rows are skipped if the key is null
    or the vector is null, empty, zero or has a null or infinite component. Rows are deduplicated by
    key, and only vectors of the same dimension are compared. If either input is empty, the result
    is empty. Other columns are ignored.
    """

    def stage_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
        valid_df = deduplicate_vectors(df, key, vector).filter("vector IS NOT NULL")
        with_dimensions = valid_df.selectExpr("*", "size(vector) AS dimensions")
        return stage(with_dimensions, numbers="coalesce(sum(dimensions), 0)")

    spark = embeddings.sparkSession
    (index_df, index_metrics), (query_df, _) = run_concurrently(
        spark, partial(stage_vectors, embeddings), partial(stage_vectors, queries)
    )
    num_shards = max(
        ceil(index_metrics["numbers"] / settings.shard_numbers), settings.min_shards
    )
    sharded_index = index_df.selectExpr(
        "*", f"pmod(hash(id), {num_shards}) AS shard", "false AS is_query"
    )
    replicated_queries = query_df.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1}))", "true"
    )
    partitioned = sharded_index.union(replicated_queries).repartitionById(
        min(num_shards, get_shuffle_partitions(spark)), "shard"
    )
    search = partial(_search_shards, settings)
    schema = "query_id bigint, id bigint, score double"
    candidates = partitioned.sortWithinPartitions(*_SORT_COLUMNS, "id").mapInArrow(
        search, schema
    )
    rank = expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank"
    )
    ranked = candidates.select("query_id", rank, col("id").alias(key), "score")
    return ranked.filter(f"rank <= {settings.k}")
