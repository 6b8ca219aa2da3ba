"""Coordinate parsing, validation and rounding. A point is a struct of latitude and longitude."""

from pingrid.functions.text import literal
from pingrid.vocabulary import (
    UNSIGNED_NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    COORDINATE_PAIR_PATTERN,
    WKT_POINT_PATTERN,
)

# A route's coordinate pair, separated by a comma or whitespace. A plus sign counts as whitespace.
_ROUTE_NUMBER = rf"(-?(?<![0-9]){UNSIGNED_NUMBER_PATTERN}(?:[eE]-?[0-9]++)?)"
_ROUTE_SEPARATOR = f"[+{WHITESPACE_PATTERN}]"
ROUTE_PAIR = rf"{_ROUTE_NUMBER}(?:{_ROUTE_SEPARATOR}*+,{_ROUTE_SEPARATOR}*+|{_ROUTE_SEPARATOR}++){_ROUTE_NUMBER}"

# Key columns for a point rounded to microdegrees.
POINT_KEY = ["lat_e6", "lng_e6"]


def point(latitude: str, longitude: str) -> str:
    """Build a point struct so that latitude and longitude are always selected together."""
    return f"named_struct('latitude', {latitude}, 'longitude', {longitude})"


def in_range(latitude: str, longitude: str) -> str:
    """Check that both coordinates are in range. NaN fails, as Spark orders it above all numbers."""
    return f"({latitude} >= -90 AND {latitude} <= 90 AND {longitude} >= -180 AND {longitude} <= 180)"


def is_valid_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that both coordinates are in range and non-zero. Clients send zero for 'unknown'."""
    return f"({in_range(latitude, longitude)} AND {latitude} != 0 AND {longitude} != 0)"


def point_or_null(latitude: str, longitude: str) -> str:
    """Return the point if it is valid, otherwise null."""
    return (
        f"IF({is_valid_point(latitude, longitude)}, {point(latitude, longitude)}, NULL)"
    )


def verdict(latitude: str, longitude: str) -> str:
    """Return the point's validation status: ``valid``, or the first failure reason."""
    return f"""CASE
        WHEN {latitude} IS NULL OR {longitude} IS NULL THEN 'missing'
        WHEN greatest(abs({latitude}), abs({longitude})) >= double('Infinity') THEN 'not_finite'
        WHEN NOT {in_range(latitude, longitude)} THEN 'out_of_range'
        WHEN {latitude} = 0 OR {longitude} = 0 THEN 'zero'
        ELSE 'valid' END"""


def to_microdegrees(degrees: str) -> str:
    """Convert degrees to microdegrees, rounding half away from zero.

    Only values near a tie use the slower decimal rounding; the rest use floating-point arithmetic.
    """
    scaled = f"({degrees} * 1e6)"
    not_near_tie = f"abs({scaled} - rint({scaled})) < 0.499999D"
    return f"bigint(rint(IF({not_near_tie}, {scaled}, round({degrees}, 6) * 1e6)))"


def point_key(latitude: str = "latitude", longitude: str = "longitude") -> list[str]:
    """Return expressions for the ``POINT_KEY`` columns; both are null for an invalid point."""
    is_valid = is_valid_point(latitude, longitude)
    return [
        f"IF({is_valid}, {to_microdegrees(coordinate)}, NULL) AS {name}"
        for coordinate, name in zip((latitude, longitude), POINT_KEY)
    ]


def _extract_number(text: str, pattern: str, group: int) -> str:
    """Extract a regex group as a double. Unlike ``nullif``, ``array_remove`` runs the regex once."""
    extracted = f"regexp_extract({text}, {literal(pattern)}, {group})"
    return f"double(get(array_remove(array({extracted}), ''), 0))"


def extract_text_point(text: str) -> str:
    """Extract the first ``latitude, longitude`` pair from free text, without validation."""
    return point(
        _extract_number(text, COORDINATE_PAIR_PATTERN, 1),
        _extract_number(text, COORDINATE_PAIR_PATTERN, 2),
    )


def extract_route_point(text: str) -> str:
    """Extract the first pair from a route such as ``12.9,77.6|13,78``, without validation."""
    return point(
        _extract_number(text, ROUTE_PAIR, 1), _extract_number(text, ROUTE_PAIR, 2)
    )


def extract_wkt_point(text: str) -> str:
    """Extract the first ``POINT(longitude latitude)`` anywhere in the text, without validation."""
    return point(
        _extract_number(text, WKT_POINT_PATTERN, 2),
        _extract_number(text, WKT_POINT_PATTERN, 1),
    )
