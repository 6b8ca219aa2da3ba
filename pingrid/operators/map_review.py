"""Traffic-based map diagnostics: overlaps, boundary changes, fallback radii and district flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.execution import settle
from pingrid.frames import aggregate_by, with_evaluated
from pingrid.functions.points import POINT_KEY, is_valid_point, point_key
from pingrid.functions.text import is_valid_report_name, extract_report_pincode
from pingrid.functions.time import Calendar
from pingrid.operators.containment import BoundaryGrid
from pingrid.operators.enrichment import Atlas
from pingrid.operators.proximity import IS_UNMATCHED, find_nearby_areas
from pingrid.vocabulary import GEOGRAPHY


def count_points(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per distinct valid point, rounded to microdegrees."""
    points = df.filter(is_valid_point()).selectExpr(*point_key())
    return aggregate_by(points, POINT_KEY, {"row_count": "count(*)"})


def find_overlapping_areas(hits: DataFrame, grid: BoundaryGrid) -> DataFrame:
    """Return pairs of areas that contain the same hit, with counts of shared hits and points.

    Points are first aggregated to one row per set of containing areas, so pairs are generated once
    per set rather than once per hit.
    """
    labelled = grid.with_labels(hits.selectExpr(*point_key()))
    point_areas = labelled.selectExpr(
        *POINT_KEY, "sort_array(array_distinct(labels)) AS areas"
    )
    area_set_counts = aggregate_by(
        point_areas.filter("size(areas) > 1"),
        ["areas"],
        {"hits": "count(*)", "points": f"count(DISTINCT {', '.join(POINT_KEY)})"},
    )
    pairs = area_set_counts.selectExpr(
        "*", "posexplode(areas) AS (place, low_area_id)"
    ).selectExpr("*", "explode(slice(areas, place + 2, size(areas))) AS high_area_id")
    aggregations = {"hit_count": "sum(hits)", "point_count": "sum(points)"}
    return aggregate_by(pairs, ["low_area_id", "high_area_id"], aggregations)


def boundary_change_impact(
    hits: DataFrame, boundary_history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count hits whose area as of the hit date differs from their current area.

    ``boundary_history`` comes from ``build_boundary_history``. All boundary versions share one
    grid, so a single lookup returns both areas.
    """
    grid = BoundaryGrid.build(
        boundary_history, label="struct(area_id, valid_from, valid_to)"
    )
    points = hits.filter("created_at IS NOT NULL").selectExpr(
        *point_key(), f"{calendar.day('created_at')} AS day"
    )
    is_valid_on_day = (
        "coalesce(v.valid_from <= day, true) AND coalesce(day < v.valid_to, true)"
    )
    area_matches = grid.with_labels(points).selectExpr(
        f"array_min(filter(labels, v -> {is_valid_on_day}).area_id) AS former_area_id",
        "array_min(filter(labels, v -> v.valid_to IS NULL).area_id) AS current_area_id",
    )
    changed_df = area_matches.filter("NOT former_area_id <=> current_area_id")
    return aggregate_by(changed_df, area_matches.columns, {"hit_count": "count(*)"})


def fallback_radius_sweep(
    points: DataFrame, grid: BoundaryGrid, radii_m: Sequence[int]
) -> DataFrame:
    """Count the rows each fallback radius recovers, and how many have multiple candidate areas.

    ``points`` comes from ``count_points``. Distances are computed once, up to the largest radius.
    """
    containment_df, metrics = settle(
        grid.with_area(points),
        missed_rows=f"coalesce(sum(IF({IS_UNMATCHED}, row_count, 0)), 0)",
        exact_rows=f"coalesce(sum(IF({IS_UNMATCHED}, 0, row_count)), 0)",
    )
    unmatched_df = containment_df.filter(IS_UNMATCHED).drop("area_id")

    def count_within_radius_sql(radius: int, rank: int) -> str:
        is_within_radius = (
            f"{radius} > 0 AND get(nearby, {rank}).distance_m <= {radius}"
        )
        return f"coalesce(sum(IF({is_within_radius}, row_count, 0)), 0)"

    radius_structs = ", ".join(
        f"struct({radius:d} AS radius_m, {count_within_radius_sql(radius, 0)} AS buffer_rows, "
        f"{count_within_radius_sql(radius, 1)} AS ambiguous_rows)"
        for radius in radii_m
    )
    return (
        find_nearby_areas(unmatched_df, grid, max(radii_m))
        .agg(expr(f"array({radius_structs}) AS sweep"))
        .selectExpr("inline(sweep)")
        .selectExpr(
            "radius_m",
            f"{metrics['exact_rows']}L AS exact_rows",
            "buffer_rows",
            "ambiguous_rows",
            f"{metrics['missed_rows']}L - buffer_rows AS unmatched_rows",
        )
    )


def district_flows(trips: DataFrame, atlas: Atlas) -> DataFrame:
    """Count requests per pair of districts, from ``origin_point`` to ``destination_point``."""
    trip_ends = with_evaluated(trips, "ends", "struct(origin_point, destination_point)")
    df = trip_ends.select("ends.*").dropna()
    for end in ("origin", "destination"):
        passthrough_columns = [name for name in df.columns if name != f"{end}_point"]
        df = atlas.locate(df.select(*passthrough_columns, f"{end}_point.*")).selectExpr(
            *passthrough_columns,
            f"place.state AS {end}_state",
            f"place.district AS {end}_district",
        )
    return aggregate_by(df, df.columns, {"request_count": "count(*)"})


def detect_swapped_axes(kept_df: DataFrame, atlas: Atlas) -> DataFrame:
    """Count kept rows with likely swapped coordinates, per endpoint and ``point_source``.

    A row counts as swapped if its point matches an area only after latitude and longitude are
    swapped. It is also recoverable if reports exclude it now but would include it once corrected.
    """
    pincode, district, state = (f"coalesce(place.{name}, {name})" for name in GEOGRAPHY)
    is_reported = f"""{extract_report_pincode(pincode)} IS NOT NULL
                      AND {is_valid_report_name(district)} AND {is_valid_report_name(state)}"""
    swapped_df = atlas.locate(kept_df).selectExpr(
        "api_type",
        "point_source",
        *GEOGRAPHY,
        "area_id IS NULL AS is_unmatched",
        f"{is_reported} AS was_reported",
        "IF(area_id IS NULL, longitude, NULL) AS latitude",
        "IF(area_id IS NULL, latitude, NULL) AS longitude",
    )
    aggregations = {
        "kept_rows": "count(*)",
        "unmatched_rows": "count_if(is_unmatched)",
        "swapped_rows": "count(area_id)",
        "recoverable_rows": f"count_if(area_id IS NOT NULL AND NOT was_reported AND {is_reported})",
    }
    return aggregate_by(
        atlas.locate(swapped_df), ["api_type", "point_source"], aggregations
    )
