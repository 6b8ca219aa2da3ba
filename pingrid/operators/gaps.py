"""Find map coverage gaps by clustering points outside all boundaries into connected components."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.frames import aggregate_by

# Pickle the grouped map function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_MICRODEGREES = 10_000

# Cell ids are assigned in row-major order on a square grid that covers the globe with padding.
_GRID_SIDE = 1 << 16
_GRID_OFFSET = _GRID_SIDE // 2

# Tile side length, in cells, for each successive pass of component merging.
TILE_SIDES = (256, 4096, _GRID_SIDE)

_TOTAL_COLUMNS = ["cell_count", "hit_count", "latitude_sum", "longitude_sum"]


def _merge_tile_components(tile: pd.DataFrame, tile_side: int) -> pd.DataFrame:
    """Merge adjacent components within one tile using union-find.

    Returns each component's root (its lowest cell id), which holds the totals, and its cells on the
    tile border. Only components with border cells stay ``open`` for the next, larger tile.
    """
    if not tile["open"].any():
        return tile
    tile = tile.sort_values("cell", ignore_index=True)
    cells = tile["cell"].to_numpy()
    # Link each cell to its component's root and to its eastern and northern neighbours.
    linked_cells = np.stack(
        [
            tile["patch"],
            *(
                cells + offset
                for offset in (1, _GRID_SIDE - 1, _GRID_SIDE, _GRID_SIDE + 1)
            ),
        ]
    )
    indices = np.searchsorted(cells, linked_cells).clip(max=len(cells) - 1)
    exists = cells[indices] == linked_cells
    edges = np.stack([exists.nonzero()[1], indices[exists]])

    # Attach each edge's higher root to its lower root and compress paths, until convergence.
    root = np.arange(len(cells))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]

    is_root = root == np.arange(len(cells))
    is_border = np.isin(
        np.stack(np.divmod(cells, _GRID_SIDE)) % tile_side, (0, tile_side - 1)
    ).any(axis=0)
    tile[_TOTAL_COLUMNS] = (
        tile[_TOTAL_COLUMNS].groupby(root).transform("sum").mul(is_root, axis=0)
    )
    return tile.assign(patch=cells[root], open=np.isin(root, root[is_border]))[
        is_root | is_border
    ]


def _merge_components_by_tile(cells: DataFrame, tile_side: int) -> DataFrame:
    """Merge open components per tile; closed ones stay distributed across the smallest tiles."""
    tile_side_sql = f"IF(open, {tile_side}, {TILE_SIDES[0]})"
    tile_keys = [
        f"cell DIV {_GRID_SIDE} DIV {tile_side_sql} AS row",
        f"cell % {_GRID_SIDE} DIV {tile_side_sql} AS col",
    ]
    return cells.groupBy("open", *map(expr, tile_keys)).applyInPandas(
        lambda tile: _merge_tile_components(tile, tile_side), cells.schema
    )


def cluster_points(points: DataFrame) -> DataFrame:
    """Cluster points into connected components of grid cells, each identified by its lowest cell.

    Cells are adjacent if they share a side or corner. Components of any size are found in three
    passes over progressively larger tiles. Only border cells carry over to the next pass, which
    bounds each group at roughly a million rows regardless of the number of points.
    """
    row, column = (
        f"floor({axis} / {CELL_MICRODEGREES})" for axis in ("lat_e6", "lng_e6")
    )
    cell_id = f"({row} + {_GRID_OFFSET}) * {_GRID_SIDE} + {column} + {_GRID_OFFSET}"
    aggregations = dict(
        zip(_TOTAL_COLUMNS, ("1L", "count(*)", "sum(latitude)", "sum(longitude)"))
    )
    cells = aggregate_by(
        points.selectExpr("*", f"{cell_id} AS cell"), ["cell"], aggregations
    ).selectExpr("*", "cell AS patch", "true AS open")
    for tile_side in TILE_SIDES:
        cells = _merge_components_by_tile(cells, tile_side)
    return cells.where("cell = patch").selectExpr(
        f"int(cell DIV {_GRID_SIDE} - {_GRID_OFFSET}) AS cell_y",
        f"int(cell % {_GRID_SIDE} - {_GRID_OFFSET}) AS cell_x",
        "cell_count",
        "hit_count",
        "latitude_sum / hit_count AS mean_latitude",
        "longitude_sum / hit_count AS mean_longitude",
    )
