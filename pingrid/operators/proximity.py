"""Compute distances in metres from points outside all boundaries to nearby boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pingrid.execution import stage
from pingrid.functions.geometry import (
    distance_to_segment,
    metres_per_tick,
    point_in_ticks,
)
from pingrid.functions.points import POINT_KEY
from pingrid.operators.containment import BoundaryGrid
from pingrid.operators.skew import salted_join

# Broadcast the nearest-area results (about 50 bytes each) for up to this many unmatched points.
MAX_BROADCAST_POINTS = 1_000_000

# Areas within this tolerance of the minimum distance are treated as tied.
TIE_TOLERANCE_METRES = 0.001

IS_UNMATCHED = "area_id IS NULL AND lat_e6 IS NOT NULL"


def find_nearby_areas(
    points: DataFrame, grid: BoundaryGrid, radius_m: float
) -> DataFrame:
    """Return points within the radius of an area, adding sorted ``nearby`` candidates.

    ``nearby`` holds ``(distance_m, area_id)`` in ascending order, and ``points`` must have one row
    per point. Distances are measured to an area's nearest edge on the plane tangent to the
    ellipsoid at the point, which is suitable for radii of a few kilometres.
    """
    east_scale, north_scale = metres_per_tick("lat_e6 / 1e6")
    x, y = point_in_ticks()
    scaled_points = points.selectExpr(
        "*", f"{east_scale} AS _east", f"{north_scale} AS _north"
    )
    search_radius = f"{radius_m + TIE_TOLERANCE_METRES}D"
    return (
        grid.edges_around(
            scaled_points, f"{search_radius} / _east", f"{search_radius} / _north"
        )
        .selectExpr(
            *points.columns,
            "label AS area_id",
            f"(x1 - {x}) * _east AS x",
            f"(y1 - {y}) * _north AS y",
            "(x2 - x1) * _east AS dx",
            "(y2 - y1) * _north AS dy",
        )
        .groupBy(*points.columns, "area_id")
        .agg(expr(f"min({distance_to_segment('x', 'y', 'dx', 'dy')}) AS distance_m"))
        .filter(f"distance_m <= {float(radius_m)}D")
        .groupBy(*points.columns)
        .agg(expr("sort_array(collect_list(struct(distance_m, area_id))) AS nearby"))
    )


def mark_exact_matches(containment_df: DataFrame) -> DataFrame:
    """Add ``match_type`` and ``distance_m`` for rows that were matched by containment alone."""
    return containment_df.selectExpr(
        "*",
        "IF(area_id IS NULL, NULL, 'exact') AS match_type",
        "IF(area_id IS NULL, NULL, 0D) AS distance_m",
    )


def with_nearest_area(
    containment_df: DataFrame, grid: BoundaryGrid, radius_m: float
) -> DataFrame:
    """Fill a null ``area_id`` with the nearest area within the radius; ties go to the lowest id.

    Adds ``match_type`` (``exact``, ``buffer`` or null) and ``distance_m``. Distances are computed
    only for distinct unmatched points, and rows that already have an area are not shuffled.
    """
    flagged_df = containment_df.selectExpr("*", f"{IS_UNMATCHED} AS is_miss")
    containment_df, metrics = stage(flagged_df, "is_miss", misses="count_if(is_miss)")
    unmatched_df = containment_df.filter("is_miss")
    tied_areas = f"filter(nearby, near -> near.distance_m <= nearby[0].distance_m + {TIE_TOLERANCE_METRES}D)"
    nearest_df = find_nearby_areas(
        unmatched_df.select(POINT_KEY).distinct(), grid, radius_m
    ).selectExpr(
        *POINT_KEY,
        f"array_min({tied_areas}.area_id) AS _nearest",
        "nearby[0].distance_m AS _metres",
    )
    if metrics["misses"] <= MAX_BROADCAST_POINTS:
        joined_df = containment_df.join(broadcast(nearest_df), POINT_KEY, "left")
    else:
        joined_df = salted_join(
            unmatched_df, nearest_df, POINT_KEY, unique_right=True
        ).unionByName(containment_df.filter("NOT is_miss"), allowMissingColumns=True)
    return joined_df.selectExpr(
        "* EXCEPT (area_id, is_miss, _nearest, _metres)",
        "coalesce(area_id, _nearest) AS area_id",
        """CASE WHEN area_id IS NOT NULL THEN 'exact'
                WHEN _nearest IS NOT NULL THEN 'buffer' END AS match_type""",
        "IF(area_id IS NOT NULL, 0D, _metres) AS distance_m",
    )
