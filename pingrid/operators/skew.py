"""Skew-resistant joins and row replication that spread hot keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.execution import MEGABYTE, broadcast_if_small, estimated_bytes, settle
from pingrid.frames import aggregate_by

# Expected number of sampled rows for a key that fills exactly one bucket.
HOT_KEY_SAMPLE_COUNT = 20

_WEIGHT_BYTES = 32


@dataclass(frozen=True)
class SaltingConfig:
    """Salting thresholds. Each key gets one salt bucket per ``bucket_rows`` rows.

    Inputs smaller than ``min_bytes`` are not sampled, since a single task can handle them.
    """

    bucket_rows: int = 20_000
    min_bytes: int = 8 * MEGABYTE


def _drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _key"


@dataclass(frozen=True)
class HotKeys:
    """Skewed equi-join keys that need multiple salt buckets on the left or right side.

    ``weights`` holds the bucket count per key hash and side, or is None if there are no hot keys.
    """

    keys: Sequence[str]
    weights: DataFrame | None

    @classmethod
    def find(
        cls,
        left: DataFrame,
        right: DataFrame | None,
        keys: Sequence[str],
        salting: SaltingConfig = SaltingConfig(),
    ) -> "HotKeys":
        """Detect hot keys by sampling both sides. Pass None for ``right`` if its keys are unique."""
        sides = {"left": left} | (
            {} if right is None else {"right": _drop_null_keys(right, keys)}
        )
        sample_fraction = min(1.0, HOT_KEY_SAMPLE_COUNT / salting.bucket_rows)
        samples = [
            df.selectExpr(_key_hash(keys), f"'{side}' AS side").sample(
                sample_fraction, seed=0
            )
            for side, df in sides.items()
            if estimated_bytes(df) >= salting.min_bytes
        ]
        if not samples:
            return cls(keys, None)
        samples_per_bucket = salting.bucket_rows * sample_fraction
        aggregations = {
            f"_{side}_buckets": f"greatest(int(ceil(count_if(side = '{side}') / {samples_per_bucket}D)), 1)"
            for side in ("left", "right")
        }
        bucket_counts = aggregate_by(
            reduce(DataFrame.union, samples), ["_key"], aggregations
        )
        weights, metrics = settle(
            bucket_counts.filter("_left_buckets + _right_buckets > 2"), keys="count(*)"
        )
        size_bytes = metrics["keys"] * _WEIGHT_BYTES
        return cls(
            keys, broadcast_if_small(weights, size_bytes) if size_bytes else None
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
        """Left- or inner-join the inputs given to ``find``, which may have added columns since."""
        right = _drop_null_keys(right, self.keys)
        if self.weights is None:
            return left.join(right, list(self.keys), how)
        salt_cols = ["_left_salt", "_right_salt"]
        left = self._salted(left, "left", "right")
        right = self._salted(right, "right", "left").withColumnRenamed(
            "_left_buckets", "_met"
        )
        # A key salted on the right always has a match, so drop left replicas that hit an empty bucket.
        joined = left.join(right, [*self.keys, *salt_cols], how)
        filtered = joined.filter("_met IS NOT NULL OR _right_buckets = 1")
        return filtered.drop("_met", "_right_buckets", *salt_cols)

    def _salted(self, rows: DataFrame, side: str, other_side: str) -> DataFrame:
        """Salt rows into this side's buckets and replicate them across the other side's buckets.

        The salt is a hash of the row's values and input partition. This spreads a burst within one
        file and, unlike a random salt, is deterministic across task retries.
        """
        hash_cols = ", ".join(
            f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
        )
        bucket = f"pmod(xxhash64({hash_cols}, _partition), _{side}_buckets)"
        return (
            rows.selectExpr(
                "*", _key_hash(self.keys), "spark_partition_id() AS _partition"
            )
            .join(self.weights, "_key", "left")
            .selectExpr(
                *(f"`{name}`" for name in rows.columns),
                f"IF(_{side}_buckets > 1, int({bucket}), 0) AS _{side}_salt",
                f"coalesce(_{other_side}_buckets, 1) AS _{other_side}_buckets",
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, _{other_side}_buckets - 1)) AS _{other_side}_salt",
            )
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    unique_right: bool = False,
    salting: SaltingConfig = SaltingConfig(),
) -> DataFrame:
    """Perform a left or inner equi-join, salting hot keys on either side across tasks.

    Adaptive query execution cannot split the right side of a left join, so hot keys are detected
    up front. Falls back to a plain join if there are none.
    """
    hot_keys = HotKeys.find(left, None if unique_right else right, keys, salting)
    return hot_keys.join(left, right, how)


def repeat_rows(rows: DataFrame, count: str, chunk_size: int = 100_000) -> DataFrame:
    """Replicate each row by the value of its ``count`` column, spreading large counts across tasks."""
    low_count_rows = rows.filter(f"{count} > 0 AND {count} <= {chunk_size}")
    chunked_rows = (
        rows.filter(f"{count} > {chunk_size}")
        .withColumn(count, expr(f"explode(sequence({count}, 1, -{chunk_size}))"))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    repeat_expr = f"explode(array_repeat(0, int(least({count}, {chunk_size}))))"
    return (
        low_count_rows.unionByName(chunked_rows)
        .withColumn(count, expr(repeat_expr))
        .drop(count)
    )
