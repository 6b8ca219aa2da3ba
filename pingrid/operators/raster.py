"""Approximate point-in-polygon lookup using integer comparisons instead of edge tests.

The map is rasterized into narrow north-south columns. Each column stores the latitude intervals
(runs) that areas cover along its central scanline, and a point is assigned the area of the run
containing its latitude. The result is exact for a point at most half a column (140 m) east or west.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pingrid.execution import MAX_BROADCAST_BYTES, settle
from pingrid.frames import aggregate_by, with_evaluated
from pingrid.functions.geometry import TICKS_PER_DEGREE
from pingrid.operators.boundaries import explode_edges
from pingrid.operators.skew import HotKeys, SaltingConfig

# Per scale, in microdegrees: maximum polygon extent, column width, and height of the blocks used
# to look up runs. Smaller polygons use narrower columns.
_SCALES = (
    (50_000, 250, 50_000),
    (2_000_000, 2_500, 500_000),
    (None, 2_500, 400_000_000),
)

_TICKS_PER_MICRODEGREE = TICKS_PER_DEGREE // 10**6
_RUN_BYTES = 64


def _scale_param_sql(param_index: int) -> str:
    return f"array({', '.join(str(scale[param_index]) for scale in _SCALES)})[scale]"


def _to_clamped_microdegrees(ticks: str) -> str:
    """Return SQL converting ticks to microdegrees, clamped to +/-200 degrees (effectively infinite)."""
    return f"least(greatest(({ticks}) / {_TICKS_PER_MICRODEGREE}, -2e8), 2e8)"


def _block_key(scale: str, column: str, block: str) -> str:
    return f"({column} * {len(_SCALES)}L + {scale}) * 10007L + {block}"


def _compute_scanline_crossings(boundaries: DataFrame) -> DataFrame:
    """Return one row per intersection of an edge and a scanline, with its latitude ``y``."""
    bbox_sides = (
        f"array_max(flatten(rings.{axis})) - array_min(flatten(rings.{axis}))"
        for axis in ("xs", "ys")
    )
    extent = f"greatest({', '.join(bbox_sides)}) * 1e6"
    scale = " + ".join(
        f"int({extent} > {max_extent})" for max_extent, *_ in _SCALES[:-1]
    )
    polygons = boundaries.selectExpr(
        "area_id", "shape_id", "posexplode(polygons) AS (part, rings)"
    )
    edge_fraction = f"(line * width * {_TICKS_PER_MICRODEGREE}D - x1) / (x2 - x1)"
    return (
        explode_edges(with_evaluated(polygons, "scale", scale))
        .selectExpr("*", f"{_scale_param_sql(1)} AS width")
        .selectExpr(
            "*",
            f"ceil({_to_clamped_microdegrees('x1')} / width) AS first",
            f"ceil({_to_clamped_microdegrees('x2')} / width) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS line")
        .selectExpr(
            "scale",
            "line",
            "area_id",
            "shape_id",
            "part",
            _to_clamped_microdegrees(f"y1 + {edge_fraction} * (y2 - y1)") + " AS y",
        )
    )


def _runs(crossings: DataFrame) -> DataFrame:
    """Return non-overlapping runs per column block, each with the lowest covering ``area_id``."""
    partition_cols = ["scale", "line", "area_id", "shape_id", "part"]
    latitude_window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY y)"
    num_partitions = crossings.sparkSession.sparkContext.defaultParallelism
    blocks = f"explode(sequence(floor(south / {_scale_param_sql(2)}), floor(north / {_scale_param_sql(2)})))"
    intervals = (
        crossings.repartition(num_partitions, "scale", "line")
        .selectExpr(
            *partition_cols,
            "floor(y) + 1 AS south",
            f"ceil(lead(y) {latitude_window}) AS north",
            f"row_number() {latitude_window} % 2 = 1 AS enters",
        )
        .filter("enters AND south < north")
        .selectExpr("*", f"{blocks} AS block")
    )
    intervals_by_block = aggregate_by(
        intervals,
        ["scale", "line", "block"],
        {"spans": "collect_list(struct(south, north, area_id))"},
    )
    min_area_id = "array_min(filter(spans, span -> span.south <= cut AND cut < span.north).area_id)"
    return (
        intervals_by_block.selectExpr(
            "*", "sort_array(array_union(spans.south, spans.north)) AS cuts"
        )
        .selectExpr("*", "posexplode(cuts) AS (place, cut)")
        .transform(with_evaluated, "_area", min_area_id)
        .filter("_area IS NOT NULL")
        .selectExpr(
            f"{_block_key('scale', 'line', 'block')} AS _block",
            "cut AS _south",
            "get(cuts, place + 1) AS _north",
            "_area",
            "scale",
        )
    )


@dataclass(frozen=True)
class AreaRaster:
    """Rasterized areas: the ``runs`` of all columns and the ``scales`` that contain runs.

    The raster is broadcast if ``is_small``. Otherwise it is joined on the block key, with hot
    blocks salted across tasks.
    """

    runs: DataFrame
    scales: Sequence[int]
    is_small: bool

    @classmethod
    def build(
        cls, boundaries: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> "AreaRaster":
        """Rasterize decoded boundaries once for reuse across point tables."""
        raw_runs = _runs(_compute_scanline_crossings(boundaries))
        runs, metrics = settle(raw_runs, count="count(*)", scales="collect_set(scale)")
        is_small = metrics["count"] * _RUN_BYTES <= max_broadcast_bytes
        return cls(runs.drop("scale"), metrics["scales"], is_small)

    def with_area(
        self, points: DataFrame, salting: SaltingConfig = SaltingConfig()
    ) -> DataFrame:
        """Add the ``area_id`` for ``(lat_e6, lng_e6)``; exact for points over 140 m from any border."""
        df = points.selectExpr("*", "bigint(NULL) AS area_id")
        for scale in sorted(self.scales):
            _, width, height = _SCALES[scale]
            block = _block_key(
                scale, f"floor(lng_e6 / {width} + 0.5)", f"floor(lat_e6 / {height})"
            )
            if self.is_small:
                join_condition = expr(
                    f"_block = {block} AND _south <= lat_e6 AND lat_e6 < _north"
                )
                df = df.join(broadcast(self.runs), join_condition, "left")
            else:
                join_key = f"{block} AS _block"
                hot_keys = HotKeys.find(
                    points.selectExpr(join_key), None, ["_block"], salting
                )
                df = self._joined_by_block(df.selectExpr("*", join_key), hot_keys)
            df = df.selectExpr(*points.columns, "least(area_id, _area) AS area_id")
        return df

    def _joined_by_block(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        aggregations = {"_runs": "collect_list(struct(_south, _north, _area))"}
        matching_runs = (
            "filter(_runs, run -> run._south <= lat_e6 AND lat_e6 < run._north)"
        )
        joined = hot_keys.join(
            df, aggregate_by(self.runs, ["_block"], aggregations).hint("merge")
        )
        return joined.selectExpr("*", f"array_min({matching_runs}._area) AS _area")
