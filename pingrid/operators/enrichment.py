"""Enrich points with pincode, district and state, and build the output rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pingrid import schemas
from pingrid.execution import (
    prepare_dimension_table,
    prepare_lookup_table,
    run_concurrently,
)
from pingrid.frames import blank_to_null, conform_to_schema
from pingrid.functions.points import point_key
from pingrid.functions.time import Calendar
from pingrid.operators.boundaries import active_boundaries, current_shapes
from pingrid.operators.classification import IS_KEPT
from pingrid.operators.containment import BoundaryGrid, GridConfig
from pingrid.operators.extraction import clean_geography
from pingrid.operators.hierarchy import PLACE_BYTES, flatten_hierarchy
from pingrid.operators.proximity import mark_exact_matches, with_nearest_area
from pingrid.vocabulary import GEOGRAPHY

# Maximum distance from a boundary at which a submission is still matched to that area.
FALLBACK_METRES = 500.0

IS_UNRESOLVED = "coalesce(pincode, district, state) IS NULL"


class UnusableBoundariesError(ValueError):
    """Raised when boundaries exist but none can be parsed, which would leave all points unmatched."""


def current_grid(
    areas: DataFrame, shapes: DataFrame, gridding: GridConfig = GridConfig()
) -> BoundaryGrid:
    """Build the grid index of the current pincode boundaries."""
    return BoundaryGrid.build(active_boundaries(areas, shapes), gridding)


def build_validated_grid(
    areas: DataFrame, shapes: DataFrame, gridding: GridConfig = GridConfig()
) -> BoundaryGrid:
    """Like ``current_grid``, but raise an error if current shapes exist and none is valid."""
    grid = current_grid(areas, shapes, gridding)
    if grid.is_blank and not current_shapes(areas, shapes).isEmpty():
        raise UnusableBoundariesError(
            "No current shape is a polygon in well-known text or binary"
        )
    return grid


def match_areas(
    points: DataFrame, grid: BoundaryGrid, fallback_m: float = 0
) -> DataFrame:
    """Add ``area_id``, ``match_type`` and ``distance_m`` for ``(lat_e6, lng_e6)``.

    A point exactly on a boundary is in neither area, so it matches only if ``fallback_m`` is positive.
    """
    with_area_id = grid.with_area(points)
    if fallback_m > 0:
        return with_nearest_area(with_area_id, grid, fallback_m)
    return mark_exact_matches(with_area_id)


@dataclass(frozen=True)
class Atlas:
    """The boundary index and area name lookup table. Build once and reuse across batches."""

    grid: BoundaryGrid
    places: DataFrame

    @classmethod
    def build(
        cls, areas: DataFrame, shapes: DataFrame, gridding: GridConfig = GridConfig()
    ) -> "Atlas":
        """Build the boundary index and flatten the area hierarchy concurrently."""
        grid, places = run_concurrently(
            areas.sparkSession,
            lambda: build_validated_grid(areas, shapes, gridding),
            lambda: prepare_lookup_table(flatten_hierarchy(areas), PLACE_BYTES),
        )
        return cls(
            grid,
            places.selectExpr("area_id", "struct(pincode, district, state) AS place"),
        )

    def locate(self, df: DataFrame, fallback_m: float = 0) -> DataFrame:
        """Match ``latitude`` and ``longitude`` to an area and add its names as a ``place`` struct."""
        matched = match_areas(df.selectExpr("*", *point_key()), self.grid, fallback_m)
        return matched.join(self.places, "area_id", "left")


def coalesce_geography(located: DataFrame) -> DataFrame:
    """Take each geography field from the matched area, falling back to the payload value if null."""
    return located.selectExpr(
        f"* EXCEPT ({', '.join(GEOGRAPHY)})",
        *(f"coalesce(place.{name}, {name}) AS {name}" for name in GEOGRAPHY),
    )


def enrich_activity(
    classified: DataFrame, atlas: Atlas, *, also: Sequence[str] = ()
) -> DataFrame:
    """Resolve the geography of classified rows and select the columns needed downstream.

    Request and session IDs are large, so they are retained only for rejected or unresolved rows.
    """
    needs_ids = f"NOT {IS_KEPT} OR {IS_UNRESOLVED}"
    id_exprs = (
        f"IF({needs_ids}, {name}, NULL) AS {name}"
        for name in ("requestid", "session_id")
    )
    enriched = coalesce_geography(atlas.locate(classified))
    output_cols = (
        *schemas.HITS,
        "feed",
        "id",
        *id_exprs,
        "answered",
        "disposition",
        *also,
    )
    return blank_to_null(enriched.selectExpr(*output_cols))


def select_hits(enriched: DataFrame, *, also: Sequence[str] = ()) -> DataFrame:
    """Return one hit per kept row. Identical hits are separate calls and are not deduplicated."""
    return enriched.filter(IS_KEPT).select(*schemas.HITS, *also)


def select_rejects(
    classified: DataFrame, calendar: Calendar, *, also: Sequence[str] = ()
) -> DataFrame:
    """Return each dropped row's first non-empty ID (session, request, row), reason and load window."""
    return classified.filter(f"NOT {IS_KEPT}").selectExpr(
        "coalesce(nullif(session_id, ''), nullif(requestid, ''), string(id)) AS reject_id",
        "disposition AS reason",
        f"{calendar.window_start('created_at')} AS window_start",
        "created_at",
        *also,
    )


def select_unresolved(
    enriched: DataFrame, time: str = "created_at", *, also: Sequence[str] = ()
) -> DataFrame:
    """Return the hits or submissions that have a point but no pincode, district or state."""
    unresolved = enriched.filter(f"latitude IS NOT NULL AND {IS_UNRESOLVED}")
    renamed = unresolved.withColumnsRenamed(
        {"latitude": "lat", "longitude": "lng", time: "created_at"}
    )
    return conform_to_schema(
        renamed,
        schemas.UNRESOLVED | {name: dict(unresolved.dtypes)[name] for name in also},
    )


def attach_surveys(submissions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Left join surveys to add ``name``, ``bunit_id`` as a string, and a ``survey_matched`` flag."""
    survey_attributes = surveys.selectExpr(
        "id AS survey_id",
        "name",
        "string(bunit_id) AS bunit_id",
        "true AS survey_matched",
    )
    survey_dim = prepare_dimension_table(
        survey_attributes, "80 + coalesce(octet_length(name), 0)"
    )
    return submissions.join(survey_dim, "survey_id", "left").fillna(
        {"survey_matched": False}
    )


def locate_submissions(
    points: DataFrame, atlas: Atlas, fallback_m: float = FALLBACK_METRES
) -> DataFrame:
    """Add pincode, district and state, allowing up to ``fallback_m`` metres of GPS drift."""
    return atlas.locate(points, fallback_m).selectExpr("* EXCEPT (place)", "place.*")


def reenrich_hits(hits: DataFrame, atlas: Atlas) -> DataFrame:
    """Clean and recompute the geography of stored hits, adding a ``changed`` flag."""
    geography_struct = f"struct({', '.join(GEOGRAPHY)})"
    cleaned = clean_geography(hits.selectExpr("*", f"{geography_struct} AS _stored"))
    return coalesce_geography(atlas.locate(cleaned)).selectExpr(
        *hits.columns, f"NOT ({geography_struct} <=> _stored) AS changed"
    )
