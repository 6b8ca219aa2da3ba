"""Point-in-polygon lookup implemented as an equi-join on grid cells.

Each polygon is indexed on a grid whose resolution suits its extent and vertex count, so the number
of cells scales with vertices rather than area. For every polygon that intersects a cell, the
cell's row stores only the edges that pass through it. A point therefore joins at most one row per
grid, needs no aggregation afterwards, and is tested against only a few edges regardless of polygon
complexity. Cells fully inside a polygon need no edge tests.

Containment uses ray casting with the even-odd rule and an eastward ray. Edges east of the point's
grid column need not be stored: they form chains that start and end where the boundary exits the
column, and the ray crosses a chain an odd number of times if and only if exactly one of its ends
lies north of the point. It is therefore enough to count the *exits* north of the point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.execution import (
    MAX_BROADCAST_BYTES,
    MEGABYTE,
    broadcast_if_small,
    settle,
    stage,
)
from pingrid.frames import with_evaluated
from pingrid.functions.geometry import (
    TICKS_PER_DEGREE,
    grid_cell_index,
    point_in_ticks,
    count_ray_crossings,
)
from pingrid.functions.points import POINT_KEY
from pingrid.operators.boundaries import explode_edges
from pingrid.operators.skew import HotKeys, SaltingConfig, salted_join

# Smaller vertex counts are rounded up to this, so simple polygons do not need an extra grid level.
_MAX_SIMPLE_VERTICES = 32


@dataclass(frozen=True)
class GridConfig:
    """Resolution settings for the grid index. They affect speed and memory, but never results.

    Each grid level is ``coarsening`` times coarser than the previous one. A polygon is assigned the
    finest level at which its bounding square has at most ``cells_per_vertex`` cells per vertex.
    More cells take longer to build but mean fewer edge tests per point, which suits large loads.
    """

    finest_degrees: float = 0.006
    coarsening: int = 4
    cells_per_vertex: int = 4
    broadcast_megabytes: int = MAX_BROADCAST_BYTES // MEGABYTE

    def __post_init__(self) -> None:
        if (
            self.finest_degrees < 0.0005
            or self.coarsening < 2
            or self.cells_per_vertex < 1
        ):
            raise ValueError(
                "The least values for the grid are 0.0005 degrees, 2 and 1"
            )

    def cell_size(self, level: str) -> str:
        """Return a SQL expression for the cell side length at a grid level, in ticks."""
        finest_ticks = round(self.finest_degrees * TICKS_PER_DEGREE)
        return f"({finest_ticks}D * pow({self.coarsening:d}, {level}))"


def _cell_key(level: str, column: str, row: str) -> str:
    return f"({level} * 1000003L + {column}) * 1000003L + {row}"


def _explode_cell_range(low: str, high: str, cell_size: str) -> str:
    return f"explode(sequence({grid_cell_index(low, cell_size)}, {grid_cell_index(high, cell_size)}))"


def _assign_polygon_grids(
    boundaries: DataFrame, label: str, grid_config: GridConfig
) -> DataFrame:
    """Return one row per polygon, with its assigned ``grid`` level and that level's cell ``size``."""
    width, height = (
        f"array_max(flatten(rings.{axis})) - array_min(flatten(rings.{axis}))"
        for axis in ("xs", "ys")
    )
    max_cells = f"{grid_config.cells_per_vertex} * greatest(size(flatten(rings.xs)), {_MAX_SIMPLE_VERTICES})"
    min_cell_degrees = f"least(greatest({width}, {height}), 400D) / sqrt({max_cells})"
    level = f"log({grid_config.coarsening}, greatest({min_cell_degrees} / {grid_config.finest_degrees}D, 1D))"
    polygons = boundaries.selectExpr(
        f"{label} AS label", "shape_id", "posexplode(polygons) AS (part, rings)"
    )
    with_level = with_evaluated(polygons, "grid", f"int(ceil({level}))")
    return with_level.selectExpr("*", f"{grid_config.cell_size('grid')} AS size")


def _explode_edges_to_cells(polygons: DataFrame) -> DataFrame:
    """Return one row for each edge and each cell ``(cx, cy)`` it passes through."""

    def interpolate_y(column: str) -> str:
        return f"y1 + ({column} * size - x1) / (x2 - x1) * (y2 - y1)"

    column_segments = (
        explode_edges(polygons)
        .selectExpr(
            "*",
            f"{grid_cell_index('x1', 'size')} AS first_cx",
            f"{grid_cell_index('x2', 'size')} AS last_cx",
        )
        .selectExpr("*", "explode(sequence(first_cx, last_cx)) AS cx")
        .selectExpr(
            "*",
            f"IF(cx = first_cx, y1, {interpolate_y('cx')}) AS entry_y",
            f"IF(cx = last_cx, y2, {interpolate_y('(cx + 1)')}) AS exit_y",
        )
    )
    # Pad by one tick on each side to allow for rounding error in the interpolated y values.
    min_cy = grid_cell_index("least(entry_y, exit_y) - 1", "size")
    max_cy = grid_cell_index("greatest(entry_y, exit_y) + 1", "size")
    return column_segments.selectExpr(
        "*", f"posexplode(sequence({min_cy}, {max_cy})) AS (rise, cy)"
    ).selectExpr(
        "grid",
        "cx",
        "label",
        "shape_id",
        "part",
        "cy",
        """IF(y1 <= y2, struct(x1, y1, x2, y2),
              struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2)) AS edge""",
        "IF(cx < last_cx, y2, NULL) AS exit",
        "cx < last_cx AND rise = 0 AS passed",
    )


def _build_cell_index(edges: DataFrame) -> DataFrame:
    """Return one row per cell, with polygons fully ``covering`` it and ``pieces`` of those crossing it.

    Scanning a grid column from north to south, an odd running count of exits means the cells up to
    the next edge are inside the polygon. Both aggregations and the window operate within a grid
    column, so they share one shuffle.
    """
    partition_cols = ["grid", "cx", "label", "shape_id", "part"]
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY cy DESC)"
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    boundary_cells = (
        edges.repartition(num_partitions, "grid", "cx")
        .groupBy(*partition_cols, "cy")
        .agg(
            expr("collect_list(edge) AS edges"),
            expr("collect_list(exit) AS exits"),
            expr("count_if(passed) AS passed"),
        )
        .selectExpr(
            "*", f"sum(passed) {window} AS so_far", f"lead(cy) {window} AS next_cy"
        )
    )
    filled_cells = boundary_cells.selectExpr(
        "*", "explode(sequence(IF(so_far % 2 = 1, next_cy + 1, cy), cy)) AS row"
    )
    piece_struct = "struct(label, so_far - passed AS exits_north, exits, edges)"
    return filled_cells.groupBy("grid", "cx", "row").agg(
        expr("collect_list(IF(row != cy, label, NULL)) AS covering"),
        expr(f"collect_list(IF(row = cy, {piece_struct}, NULL)) AS pieces"),
        expr("64 + sum(IF(row = cy, 96 + 56 * size(edges), 40)) AS bytes"),
    )


@dataclass(frozen=True)
class BoundaryGrid:
    """A spatial grid index of boundaries, built once and reused across point lookups.

    ``grids`` lists the grid levels in use. ``box`` is the bounding box of all cells as west, south,
    east and north, in ticks.
    """

    cells: DataFrame
    gridding: GridConfig
    grids: Sequence[int]
    box: Sequence[float]
    is_broadcast: bool
    is_blank: bool
    salting: SaltingConfig = SaltingConfig()

    @classmethod
    def build(
        cls,
        boundaries: DataFrame,
        grid_config: GridConfig = GridConfig(),
        label: str = "area_id",
    ) -> "BoundaryGrid":
        """Index decoded boundaries. Lookups return the value of ``label`` for each matching polygon."""
        cell_size = grid_config.cell_size("grid")
        broadcast_threshold = grid_config.broadcast_megabytes * MEGABYTE
        cells, metrics = settle(
            _build_cell_index(
                _explode_edges_to_cells(
                    _assign_polygon_grids(boundaries, label, grid_config)
                )
            ),
            bytes="coalesce(sum(bytes), 0)",
            grids="collect_set(grid)",
            west=f"min(cx * {cell_size})",
            south=f"min(row * {cell_size})",
            east=f"max((cx + 1) * {cell_size})",
            north=f"max((row + 1) * {cell_size})",
        )
        join_key = _cell_key("grid", "cx", "row")
        keyed_cells = cells.selectExpr(
            f"{join_key} AS _cell", "covering AS _covering", "pieces AS _pieces"
        )
        return cls(
            broadcast_if_small(keyed_cells, metrics["bytes"], broadcast_threshold),
            grid_config,
            sorted(metrics["grids"]) or [0],
            [metrics[side] or 0.0 for side in ("west", "south", "east", "north")],
            is_broadcast=metrics["bytes"] <= broadcast_threshold,
            is_blank=not metrics["grids"],
        )

    def with_labels(self, points: DataFrame) -> DataFrame:
        """Add the ``labels`` of the polygons that strictly contain ``(lat_e6, lng_e6)``.

        When the index is broadcast, the points are not shuffled, so hot keys cannot cause skew.
        """
        return (
            self._probe(points)
            if self.is_broadcast
            else self.with_labels_by_point(points)
        )

    def with_labels_by_point(self, points: DataFrame) -> DataFrame:
        """Like ``with_labels``, but look up only distinct points and join the results back."""
        points, _ = stage(points)
        distinct_points, _ = stage(points.select(POINT_KEY).dropna().distinct())
        point_labels = self._probe(distinct_points)
        joined = salted_join(
            points, point_labels, POINT_KEY, unique_right=True, salting=self.salting
        )
        return joined.selectExpr(*points.columns, "coalesce(labels, array()) AS labels")

    def with_area(self, points: DataFrame) -> DataFrame:
        """Add ``area_id``, the lowest ID among the containing areas, or null if there are none."""
        return self.with_labels(points).selectExpr(
            "* EXCEPT (labels)", "array_min(labels) AS area_id"
        )

    def edges_around(
        self, points: DataFrame, half_width: str, half_height: str
    ) -> DataFrame:
        """Join each point to the ``label`` and endpoints of edges that may intersect its search box.

        ``half_width`` and ``half_height`` are SQL expressions in ticks. An edge appears once per
        cell it shares with the box. Boxes outside the index bounds are filtered out before the join.
        """
        (x, y), cell_size = point_in_ticks(), self.gridding.cell_size("_grid")
        west, south, east, north = self.box
        candidate_cells = (
            points.selectExpr(
                "*",
                f"greatest({x} - {half_width}, {west}D) AS _x_from",
                f"greatest({y} - {half_height}, {south}D) AS _y_from",
                f"least({x} + {half_width}, {east}D) AS _x_to",
                f"least({y} + {half_height}, {north}D) AS _y_to",
                f"explode(array({', '.join(map(str, self.grids))})) AS _grid",
            )
            .filter("lat_e6 IS NOT NULL AND _x_from <= _x_to AND _y_from <= _y_to")
            .selectExpr(
                "*", f"{_explode_cell_range('_x_from', '_x_to', cell_size)} AS _cx"
            )
            .selectExpr(
                "*", f"{_explode_cell_range('_y_from', '_y_to', cell_size)} AS _cy"
            )
            .selectExpr(*points.columns, f"{_cell_key('_grid', '_cx', '_cy')} AS _cell")
        )
        return (
            self._crowded_cells(candidate_cells)
            .join(candidate_cells, self.cells, "inner")
            .selectExpr(*points.columns, "explode(_pieces) AS _piece")
            .selectExpr(*points.columns, "_piece.label", "inline(_piece.edges)")
        )

    def _crowded_cells(self, point_cells: DataFrame) -> HotKeys:
        """Find the skewed cell keys that need salting. Broadcast joins need none."""
        if self.is_broadcast:
            return HotKeys(["_cell"], None)
        return HotKeys.find(point_cells, None, ["_cell"], self.salting)

    def _probe(self, points: DataFrame) -> DataFrame:
        crossings = count_ray_crossings("piece.edges", "_x", "_y")
        exits_north = "piece.exits_north + size(filter(piece.exits, y -> y > _y))"
        containing_labels = f"_covering || filter(_pieces, piece -> ({exits_north} + {crossings}) % 2 = 1).label"
        x, y = point_in_ticks()
        result = points_xy = points.selectExpr("*", f"{x} AS _x", f"{y} AS _y")
        for level in map(str, self.grids):
            cell_size = self.gridding.cell_size(level)
            join_key = _cell_key(
                level, f"floor(_x / {cell_size})", f"floor(_y / {cell_size})"
            )
            result = (
                self._crowded_cells(points_xy.selectExpr(f"{join_key} AS _cell"))
                .join(result.selectExpr("*", f"{join_key} AS _cell"), self.cells)
                .selectExpr(
                    "* EXCEPT (_cell, _covering, _pieces)",
                    f"{containing_labels} AS _found{level}",
                )
            )
        all_labels = " || ".join(
            f"coalesce(_found{level}, array())" for level in self.grids
        )
        return with_evaluated(result, "labels", all_labels).select(
            *points.columns, "labels"
        )
