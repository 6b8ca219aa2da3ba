"""Split skewed buckets into bounded-size tiles for all-pairs comparison without losing any pair."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pingrid.execution import prepare_lookup_table
from pingrid.frames import aggregate_by


def with_tiles(
    rows: DataFrame,
    bucket: Sequence[str],
    member: str,
    block_rows: int,
    clique: str = "NULL",
) -> DataFrame:
    """Add ``tile`` and ``second`` columns so that every pair of rows in a bucket shares a tile.

    A bucket with at most ``block_rows`` rows is a single tile. A larger one is hash-partitioned on
    its unique ``member`` column into blocks of about that size, with one tile per block and one per
    pair of blocks. In a two-block tile, ``second`` flags the rows of the higher-numbered block.

    Rows with the same integer ``clique`` value need not be compared. The largest clique in an
    oversized bucket therefore gets dedicated blocks, paired only with the blocks of the other rows.
    """
    cliques_df = rows.selectExpr(*bucket, f"int({clique}) AS apart")
    largest_clique = "max(struct(IF(apart IS NULL, 0, count) AS count, apart))"
    block_counts = (
        aggregate_by(
            cliques_df.groupBy(*cliques_df.columns).count(),
            bucket,
            {"n": "sum(count)", "top": largest_clique},
        )
        .filter(f"n > {block_rows}")
        .selectExpr(
            *bucket,
            "top.apart",
            f"ceil((n - top.count) / {block_rows}) AS mixed",
            f"ceil(top.count / {block_rows}) AS pure",
        )
    )
    in_largest_clique = f"{clique} = apart"
    member_hash = f"xxhash64({member})"
    paired_df = (
        rows.join(
            prepare_lookup_table(block_counts, str(40 + 8 * len(bucket))),
            list(bucket),
            "left",
        )
        .selectExpr(
            *rows.columns,
            f"IF({in_largest_clique}, mixed + pmod({member_hash}, pure), pmod({member_hash}, nvl(mixed, 1))) AS block",
            f"IF({in_largest_clique}, mixed, nvl(mixed + pure, 1)) AS partners",
        )
        .filter("partners > 0")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS partner")
    )
    tile_id = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return paired_df.selectExpr(
        *rows.columns, f"{tile_id} AS tile", "block > partner AS second"
    )


def get_tile_row_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two arrays of row indices to compare; the same array twice for a single-block tile."""
    first_block, second_block = divmod(tile["tile"][0].as_py(), 2**32)
    if first_block == second_block:
        return (np.arange(len(tile)),) * 2
    in_second_block = tile["second"].to_numpy()
    return np.flatnonzero(~in_second_block), np.flatnonzero(in_second_block)
