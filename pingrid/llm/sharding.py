"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the key with the child's name. Scores are scaled so
that a child is selected in proportion to its subtree weight (CRUSH straw buckets; Weil et al.,
2006). A child's score is independent of its siblings. When weights change, rows therefore move only
into or out of the changed subtrees, never between two unchanged ones.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    count,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from pingrid.execution import get_shuffle_partitions, stage
from pingrid.llm.batches import unique_column_name, with_struct_fields

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A shard's location, its relative weight, and the generation in which it was added."""

    region: int
    rack: int
    number: int
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, ...]:
        """Node names from the root to this shard. Each generation of a region is a separate node."""
        return f"{self.region}.{self.generation}", str(self.rack), str(self.number)


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. Racks are numbered per region; zero-weight shards receive no rows."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or min(weights) < 0:
            raise ValueError("No weight may be negative, and one must be positive")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Each shard needs a number of its own")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build a uniform tree with ``racks`` per region and ``shards`` per rack, numbered from 0."""
        shard_numbers = range(regions * racks * shards)
        return cls(
            [
                Shard(n // (racks * shards), n // shards % racks, n)
                for n in shard_numbers
            ]
        )

    def grown(self, region: int = 0, rack: int = 0, weight: float = 1.0) -> "ShardTree":
        """Return a copy with one shard added to any rack, so that rows move only to the new shard.

        The shard starts a new generation to guarantee this. Simply increasing its region's weight
        would also spread the region's incoming rows over its existing shards.
        """
        shard_number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            [*self.shards, Shard(region, rack, shard_number, weight, generation)]
        )

    def reweighted(self, shard_number: int, weight: float) -> "ShardTree":
        """Return a copy with the given shard's weight updated."""
        updated_shards = (
            replace(s, weight=weight) if s.number == shard_number else s
            for s in self.shards
        )
        return ShardTree(list(updated_shards))

    def place(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a key, which is hashed as a string."""
        weights: dict[tuple, float] = defaultdict(float)
        for shard in filter(lambda shard: shard.weight, self.shards):
            for depth in range(len(LEVELS) + 1):
                weights[shard.path[:depth]] += shard.weight
        node_ids = {path: node_id for node_id, path in enumerate(weights)}
        child_lists: list[list[dict]] = [[] for _ in node_ids]
        for path, node_id in list(node_ids.items())[1:]:
            name = "/".join(path)
            child_lists[node_ids[path[:-1]]].append(
                {"node": node_id, "name": name, "weight": weights[path]}
            )
        children = _array_literal(
            child_lists, "array<struct<node: int, name: string, weight: double>>"
        )
        leaves = {
            s.path: dict(zip(LEVELS, (s.region, s.rack, s.number))) for s in self.shards
        }
        locations = [leaves.get(path, {}) for path in node_ids]

        def score_child(child: Column) -> Column:
            hash_value = shiftrightunsigned(
                xxhash64(key.cast("string"), child["name"]), 11
            )
            score = ln((hash_value + 1) / 2.0**53) / child["weight"]
            return struct(score.alias("length"), child["node"].alias("node"))

        def select_child(parent_id: Column, _level: Column) -> Column:
            return array_max(transform(children[parent_id], score_child))["node"]

        leaf_id = aggregate(lit(list(LEVELS)), lit(node_ids[()]), select_child)
        return _array_literal(locations, "struct<region: int, rack: int, shard: int>")[
            leaf_id
        ]


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, determined only by the key and the tree.

    There is no shuffle, and only the key column is read. Rows with equal keys share a shard, as do
    rows with null keys; use the text as the key to co-locate identical texts. Empty input returns
    an empty DataFrame.
    """
    return with_struct_fields(df, tree.place(col(key_col)))


def assign_slots(sharded_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous 0-based row index within each ``shard``, in hash order.

    Rows with equal or null IDs get consecutive slots, however many there are. To avoid sending a
    whole shard or ID to a single task, rows are range-partitioned evenly, sorted and staged. A
    row's slot is its position among the shard's rows in its partition plus the shard's row count in
    earlier partitions. These offsets are broadcast and number at most partitions plus shards.
    """
    temp_names = ("draw", "origin", "stretch", "position", "shift")
    hash_col, source_partition_col, partition_col, position_col, offset_col = (
        unique_column_name(sharded_df, name) for name in temp_names
    )
    sort_cols = ["shard", hash_col, id_col, source_partition_col]
    hashed_df = sharded_df.withColumns(
        {
            hash_col: xxhash64(col(id_col).cast("string")),
            source_partition_col: spark_partition_id(),
        }
    )
    sorted_df, _ = stage(
        hashed_df.repartitionByRange(
            get_shuffle_partitions(sharded_df.sparkSession), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                partition_col: spark_partition_id(),
                position_col: monotonically_increasing_id(),
            }
        )
        .drop(hash_col, source_partition_col)
    )
    row_count = count("*")
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy("shard").orderBy(partition_col))
        - row_count
    )
    offsets_df = sorted_df.groupBy("shard", partition_col).agg(
        (preceding_count - F.min(position_col)).alias(offset_col)
    )
    joined_df = sorted_df.join(broadcast(offsets_df), ["shard", partition_col], "left")
    slotted_df = joined_df.withColumn("slot", col(position_col) + col(offset_col))
    return slotted_df.select(
        *(f"`{name}`" for name in dict.fromkeys([*sharded_df.columns, "slot"]))
    )


def write_shards(slotted_df: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by region, rack and shard, with a contiguous slot range per file.

    All rows and columns are written unchanged. Empty input produces an empty directory. The write
    fails if ``output_path`` already exists.
    """
    sort_cols = [*LEVELS, "slot"]
    sorted_df = slotted_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy(*LEVELS).parquet(output_path)
