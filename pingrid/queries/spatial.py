"""Spatial queries: match points to pincode boundaries and audit the boundary data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import repartition_if_small
from pingrid.functions.points import POINT_KEY, is_valid_point, point_key
from pingrid.functions.urls import is_directions_url
from pingrid.operators import boundaries, drafts, gaps, map_review, quality
from pingrid.operators.classification import IS_KEPT
from pingrid.operators.containment import GridConfig
from pingrid.operators.enrichment import current_grid, match_areas
from pingrid.operators.extraction import parse_request_urls
from pingrid.operators.raster import AreaRaster
from pingrid.plans import Dataflow
from pingrid.queries.context import CALENDAR
from pingrid.queries.extraction import request_texts, text_points

SEARCH_RADII_M = (0, 100, 250, 500, 1000, 2000)


def _valid_search_points(flow: Dataflow) -> DataFrame:
    searches = repartition_if_small(flow.inputs["session_activities"]).selectExpr(
        "id", "searched_latitude AS latitude", "searched_longitude AS longitude"
    )
    return searches.filter(is_valid_point()).selectExpr("*", *point_key())


def match_hits_to_areas(flow: Dataflow) -> DataFrame:
    """Return stored hits with valid coordinates, adding the containing ``area_id``."""
    valid_hits = repartition_if_small(flow.stored_hits()).filter(is_valid_point())
    return flow.grid.with_area(
        valid_hits.selectExpr("latitude", "longitude", *point_key())
    )


def active_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and bounding box of every usable, current pincode boundary."""
    flow = Dataflow.from_folder(spark, data_dir)
    return boundaries.describe_shapes(boundaries.current_shapes(*flow.map_tables()))


def boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boundary data quality issues that leave points unmatched or ambiguous."""
    return boundaries.audit_boundaries(
        *Dataflow.from_folder(spark, data_dir).map_tables()
    )


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pincode area that contains each search point."""
    flow = Dataflow.from_folder(spark, data_dir)
    matched = flow.grid.with_area(_valid_search_points(flow))
    return matched.select("id", "latitude", "longitude", "area_id")


def lookup_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stored hit's area using the strategy for maps too large to broadcast.

    Each distinct rounded point is looked up once and the result is joined back to the hits.
    """
    flow = Dataflow.from_folder(spark, data_dir)
    grid = current_grid(*flow.map_tables(), GridConfig(broadcast_megabytes=0))
    hits = flow.stored_hits().selectExpr(
        "created_at", "latitude", "longitude", *point_key()
    )
    return grid.with_area(hits).drop(*POINT_KEY)


def approx_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match search points to areas by raster: cheaper per point, exact beyond 140 m of borders."""
    flow = Dataflow.from_folder(spark, data_dir)
    raster = AreaRaster.build(boundaries.active_boundaries(*flow.map_tables()))
    return raster.with_area(_valid_search_points(flow)).select("id", "area_id")


def nearest_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct submission point to its containing area, or the nearest within 500 m."""
    flow = Dataflow.from_folder(spark, data_dir)
    points = map_review.count_points(text_points(spark, data_dir))
    return match_areas(points, flow.grid, flow.fallback_m).selectExpr(
        *POINT_KEY,
        "row_count",
        "area_id",
        "match_type",
        "round(distance_m, 3) AS distance_m"
    )


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per load window by match type: containment, distance or unmatched."""
    flow = Dataflow.from_folder(spark, data_dir)
    points = flow.submission_points().selectExpr("server_created_at", *point_key())
    return quality.match_counts(
        match_areas(points, flow.grid, flow.fallback_m), CALENDAR
    )


def fallback_radius_sweep(
    spark: SparkSession, data_dir: str, radii_m: Sequence[int] = SEARCH_RADII_M
) -> DataFrame:
    """Count the submissions each fallback radius would recover, and how many are ambiguous."""
    points = map_review.count_points(text_points(spark, data_dir))
    grid = Dataflow.from_folder(spark, data_dir).grid
    return map_review.fallback_radius_sweep(points, grid, radii_m)


def contested_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping areas and the stored hits whose match depends on the tie-break."""
    flow = Dataflow.from_folder(spark, data_dir)
    return map_review.find_overlapping_areas(
        repartition_if_small(flow.stored_hits()), flow.grid
    )


def boundary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored hits whose current area differs from their area as of the event date."""
    flow = Dataflow.from_folder(spark, data_dir)
    history = boundaries.build_boundary_history(*flow.map_tables())
    return map_review.boundary_change_impact(
        repartition_if_small(flow.stored_hits()), history, CALENDAR
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directions requests by origin and destination district."""
    trips = parse_request_urls(
        request_texts(spark, data_dir).filter(is_directions_url("request_text"))
    )
    return map_review.district_flows(trips, Dataflow.from_folder(spark, data_dir).atlas)


def swapped_axes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits unmatched due to swapped latitude and longitude, by endpoint and point source."""
    flow = Dataflow.from_folder(spark, data_dir)
    return map_review.detect_swapped_axes(flow.classified().filter(IS_KEPT), flow.atlas)


def coverage_gap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored hits that fall outside every boundary into connected clusters."""
    matched = match_hits_to_areas(Dataflow.from_folder(spark, data_dir))
    return gaps.cluster_points(matched.filter("area_id IS NULL"))


def propose_missing_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build draft boundaries for pincode areas that lack one, using hits with that pincode."""
    flow = Dataflow.from_folder(spark, data_dir)
    existing_boundaries = boundaries.active_boundaries(*flow.map_tables())
    return drafts.propose_boundaries(
        flow.stored_hits(), flow.atlas, existing_boundaries
    )
