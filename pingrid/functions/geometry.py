"""SQL expressions for WKT polygon parsing, point-in-polygon tests and point-to-edge distances.

Edges use fixed-point coordinates in ticks of 1e-12 degree. A coordinate with up to twelve decimals
is then an integer that a double represents exactly, so rounding error cannot move a point off an
edge that it lies on.
"""

from pingrid.functions.text import literal, matches
from pingrid.vocabulary import DECIMAL_PATTERN

TICKS_PER_DEGREE = 10**12

# The WGS84 ellipsoid: equatorial radius in metres and squared eccentricity.
EQUATORIAL_RADIUS_M = 6378137.0
ECCENTRICITY_SQUARED = 0.00669437999014


def _list_pattern(item: str) -> str:
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_POLYGON = _list_pattern(_list_pattern(rf"{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}"))
_WKT_GEOMETRY = rf"\s*+(?:(?i:POLYGON)\s*+{_POLYGON}|(?i:MULTIPOLYGON)\s*+{_list_pattern(_POLYGON)})\s*+"
_POLYGON_SEPARATOR = literal(r"\)\s*+\)\s*+,")
_RING = literal(r"\([^()]++\)")
_LONGITUDE = literal(r"[(,]\s*+(\S++)")
_LATITUDE = literal(r"\s([^\s,)]++)\s*+[,)]")


def wkt_polygons(text: str) -> str:
    """Parse a ``POLYGON`` or ``MULTIPOLYGON`` into arrays of ``(xs, ys)`` rings; null if malformed."""
    ring = f"""named_struct(
        'xs', CAST(regexp_extract_all(ring, {_LONGITUDE}) AS array<double>),
        'ys', CAST(regexp_extract_all(ring, {_LATITUDE}) AS array<double>))"""
    rings = f"transform(regexp_extract_all(polygon || ')', {_RING}, 0), ring -> {ring})"
    polygons = f"transform(split({text}, {_POLYGON_SEPARATOR}), polygon -> {rings})"
    return f"IF({matches(text, _WKT_GEOMETRY)}, {polygons}, NULL)"


def is_valid_geometry(polygons: str) -> str:
    """Check that every ring is finite, closed and has at least four vertices. Never null."""
    return f"""coalesce(forall(flatten({polygons}), ring ->
        size(ring.xs) >= 4
        AND ring.xs[0] = element_at(ring.xs, -1) AND ring.ys[0] = element_at(ring.ys, -1)
        AND array_min(ring.xs || ring.ys) > double('-Infinity')
        AND array_max(ring.xs || ring.ys) < double('Infinity')), false)"""


def degrees_to_ticks(degrees: str) -> str:
    """Convert degrees to the nearest whole number of ticks."""
    return f"rint({degrees} * {TICKS_PER_DEGREE}D)"


def point_in_ticks() -> tuple[str, str]:
    """Return ``x`` and ``y`` in ticks for the rounded point ``(lat_e6, lng_e6)``."""
    return tuple(
        f"({axis} * {TICKS_PER_DEGREE // 10**6}D)" for axis in ("lng_e6", "lat_e6")
    )


def grid_cell_index(position: str, cell_size: str) -> str:
    """Return the grid row or column of a position in ticks, clamped to the outermost cells."""
    limit = f"{200 * TICKS_PER_DEGREE}D"
    return f"floor(least(greatest({position}, -{limit}), {limit}) / {cell_size})"


def count_ray_crossings(edges: str, x: str, y: str) -> str:
    """Count the south-to-north edges an eastward ray crosses; null if the point is on an edge."""
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    return f"""aggregate(
        filter({edges}, e -> e.y1 <= {y} AND {y} <= e.y2), 0,
        (crossed, e) -> CASE
            WHEN {cross_product} > 0 AND {y} < e.y2 THEN crossed + 1
            WHEN {cross_product} != 0 OR ({x} - e.x1) * ({x} - e.x2) > 0 THEN crossed END)"""


def metres_per_tick(latitude: str) -> tuple[str, str]:
    """Return the eastward and northward metres per tick on the tangent plane at ``latitude``."""
    curvature_term = f"(1 - {ECCENTRICITY_SQUARED}D * pow(sin(radians({latitude})), 2))"
    prime_vertical_radius = f"{EQUATORIAL_RADIUS_M}D / sqrt({curvature_term})"
    meridional_radius = f"{EQUATORIAL_RADIUS_M * (1 - ECCENTRICITY_SQUARED)}D / pow({curvature_term}, 1.5D)"
    return (
        f"radians({prime_vertical_radius} * cos(radians({latitude}))) / {TICKS_PER_DEGREE}D",
        f"radians({meridional_radius}) / {TICKS_PER_DEGREE}D",
    )


def distance_to_segment(x: str, y: str, dx: str, dy: str) -> str:
    """Return the distance from the origin to the segment from ``(x, y)`` to ``(x + dx, y + dy)``."""
    projection = f"coalesce(try_divide(-({x} * {dx} + {y} * {dy}), {dx} * {dx} + {dy} * {dy}), 0D)"
    clamped = f"least(greatest({projection}, 0D), 1D)"
    return f"sqrt(pow({x} + {clamped} * {dx}, 2) + pow({y} + {clamped} * {dy}, 2))"
