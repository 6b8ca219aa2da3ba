"""Generate draft boundaries for unmapped areas from the hits that carry their pincode."""

import math

from pyspark.sql import DataFrame

from pingrid.execution import prepare_lookup_table, settle
from pingrid.frames import aggregate_by
from pingrid.functions.points import is_valid_point, point_key
from pingrid.functions.text import clean_pincode
from pingrid.operators.enrichment import Atlas


def _remove_outliers(points: DataFrame, outlier_factor: float) -> DataFrame:
    """Keep points within ``outlier_factor`` times the median distance from their pincode's median point."""
    centres = aggregate_by(
        points,
        ["pincode"],
        {
            f"mid_{axis}": f"percentile_approx({axis}, 0.5)"
            for axis in ("latitude", "longitude")
        },
    )
    with_distance = points.join(
        prepare_lookup_table(centres, "64"), "pincode"
    ).selectExpr(
        "*", "hypot(latitude - mid_latitude, longitude - mid_longitude) AS distance"
    )
    median_distances = aggregate_by(
        with_distance, ["pincode"], {"usual": "percentile_approx(distance, 0.5)"}
    )
    joined = with_distance.join(prepare_lookup_table(median_distances, "48"), "pincode")
    return joined.filter(f"distance <= {outlier_factor} * usual")


def _build_bounding_polygons(
    points: DataFrame, num_sides: int, margin_degrees: float
) -> DataFrame:
    """Build the tightest bounding polygon with fixed side directions per pincode, plus a margin.

    Unlike a convex hull, this needs only the maximum projection in each direction, so it is a plain
    aggregation and never collects all of a pincode's points in one task.
    """
    angle_step = 2 * math.pi / num_sides
    max_projections = ", ".join(
        f"max(longitude * {math.cos(k * angle_step)}D + latitude * {math.sin(k * angle_step)}D)"
        for k in range(num_sides)
    )
    current_offset, next_offset = (
        f"(reach[(k + {step}) % {num_sides}] + {margin_degrees}D) / {math.sin(angle_step)}D"
        for step in (0, 1)
    )
    vertex = f"""format_string('%.6f %.6f',
        {current_offset} * sin((k + 1) * {angle_step}D) - {next_offset} * sin(k * {angle_step}D),
        {next_offset} * cos(k * {angle_step}D) - {current_offset} * cos((k + 1) * {angle_step}D))"""
    ring = f"array_join(transform(sequence(0, {num_sides - 1}) || array(0), k -> {vertex}), ', ')"
    aggregations = {"points_enclosed": "count(*)", "hits_enclosed": "sum(hits)"}
    return aggregate_by(
        points, ["pincode"], {**aggregations, "reach": f"array({max_projections})"}
    ).selectExpr("* EXCEPT (reach)", f"'POLYGON((' || {ring} || '))' AS geom")


def propose_boundaries(
    hits: DataFrame,
    atlas: Atlas,
    boundaries: DataFrame,
    num_sides: int = 16,
    margin_degrees: float = 0.001,
    outlier_factor: float = 3.0,
    min_points: int = 5,
) -> DataFrame:
    """Return a draft WKT polygon for each pincode area missing from the active ``boundaries``.

    Drafts use the hits that carry the area's pincode and fall outside every existing boundary,
    since a hit inside another area is not evidence for this one. Points are deduplicated so that a
    repeated location, such as a default map centre, cannot bias the polygon. ``status`` is
    ``drafted``, ``few_points`` below ``min_points``, or ``no_hits`` or ``no_pincode`` when no
    polygon can be built.
    """
    unmapped_areas = atlas.places.join(boundaries, "area_id", "left_anti")
    unmapped_pincodes = prepare_lookup_table(
        unmapped_areas.select("area_id", "place.pincode"), "48"
    )
    candidate_hits = (
        hits.filter(is_valid_point())
        .selectExpr(f"{clean_pincode('pincode')} AS pincode", *point_key())
        .join(unmapped_pincodes, "pincode", "left_semi")
    )
    points = aggregate_by(candidate_hits, candidate_hits.columns, {"hits": "count(*)"})
    unmatched_points, _ = settle(
        atlas.grid.with_area(points)
        .filter("area_id IS NULL")
        .selectExpr(
            "pincode", "hits", "lat_e6 / 1e6 AS latitude", "lng_e6 / 1e6 AS longitude"
        )
    )
    drafts = _build_bounding_polygons(
        _remove_outliers(unmatched_points, outlier_factor), num_sides, margin_degrees
    )
    return drafts.join(unmapped_pincodes, "pincode", "right").selectExpr(
        "area_id",
        "pincode",
        f"""CASE WHEN pincode IS NULL THEN 'no_pincode'
                 WHEN geom IS NULL THEN 'no_hits'
                 WHEN points_enclosed < {min_points:d} THEN 'few_points'
                 ELSE 'drafted' END AS status""",
        "coalesce(points_enclosed, 0) AS points_enclosed",
        "coalesce(hits_enclosed, 0) AS hits_enclosed",
        "geom",
    )
