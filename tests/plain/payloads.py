"""Reference parsers for URLs, response bodies and text, written for clarity rather than speed."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import parse_qsl

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"
PLACEHOLDER_VALUES = ("", "yes", "no", "true", "false", "null", "none", "n/a", "na")
FIELDS = ("pincode", "district", "state", "address")

# JSON keys and query parameter names accepted for each coordinate axis and field.
KEYS_BY_ROLE = {
    "y": ("lat", "latitude"),
    "x": ("lng", "lon", "long", "longitude"),
    "pincode": ("pincode", "pin_code", "postal_code", "zip", "zipcode"),
    "district": ("district",),
    "state": ("state",),
    "address": ("address", "formatted_address", "display_name"),
}
ROLE_BY_KEY = {name: role for role, names in KEYS_BY_ROLE.items() for name in names}


def valid(point):
    """Return whether a ``(latitude, longitude)`` is present, with non-zero, in-range coordinates."""
    return bool(point and all(point) and abs(point[0]) <= 90 and abs(point[1]) <= 180)


def round_point(point):
    """Convert a point to integer microdegrees, rounding half up."""
    return tuple(
        int(Decimal(repr(v)).scaleb(6).to_integral_value(ROUND_HALF_UP)) for v in point
    )


def clean_field(field, text):
    """Return the cleaned field value, or None if it is invalid or a placeholder."""
    text = (text or "").strip(WHITESPACE_CHARS)
    if field == "pincode":
        return (
            text[:6]
            if re.fullmatch(
                f"[0-9]{{6}}({WHITESPACE_PATTERN}*[-–]{WHITESPACE_PATTERN}*[^\n]*)?",
                text,
            )
            else None
        )
    return None if text.lower() in PLACEHOLDER_VALUES else text


def number(value):
    """Parse a JSON scalar or query parameter as a float, returning None if it is not numeric."""
    if isinstance(value, (int, float)):
        return float(Decimal(value))
    pattern = r"[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|nan|inf|infinity)"
    if isinstance(value, str) and re.fullmatch(
        pattern, value.strip(WHITESPACE_CHARS), re.I | re.A
    ):
        return float(value.strip(WHITESPACE_CHARS))
    return None


def _extract_floats(pattern, text, flags=0):
    match = re.search(pattern, text or "", flags | re.A)
    return match and tuple(map(float, match.groups()))


def parse_text_pair(text):
    return _extract_floats(r"(-?\d{1,2}\.\d+),\s*(-?\d{1,3}\.\d+)", text)


def parse_wkt_point(text):
    number_pattern = r"([-+]?\d*\.?\d+(?:e[-+]?\d+)?)"
    lon_lat = _extract_floats(
        rf"point{WHITESPACE_PATTERN}*\({WHITESPACE_PATTERN}*{number_pattern}{WHITESPACE_PATTERN}+{number_pattern}{WHITESPACE_PATTERN}*\)",
        text,
        re.I,
    )
    return lon_lat and lon_lat[::-1]


def route_pair(text):
    number_pattern = r"(-?\d*\.?\d+(?:[eE]-?\d+)?)"
    waypoints = text.replace("+", " ").replace(";", "|").split("|")
    pairs = (
        _extract_floats(
            rf"{number_pattern}{WHITESPACE_PATTERN}*[,{WHITESPACE_CHARS}]{WHITESPACE_PATTERN}*{number_pattern}",
            waypoint,
        )
        for waypoint in waypoints
    )
    return next(filter(None, pairs), None)


def _extract_fields(members):
    candidates = [(ROLE_BY_KEY.get(key.lower()), value) for key, value in members]
    return tuple(
        next(
            filter(
                None, (clean_field(field, v) for role, v in candidates if role == field)
            ),
            None,
        )
        for field in FIELDS
    )


class ParsedUrl:
    """Query parameters, coordinates and address fields parsed from a request URL."""

    def __init__(self, text):
        path, _, query = text.partition("#")[0].partition("?")
        self.params = parse_qsl(query)
        self.is_directions = path.lower().rstrip("/").endswith("/directions.json")
        first_values = {key: self.values(key)[0] for key, _ in self.params}
        self.fields = _extract_fields(first_values.items())

        routes = [
            (k, route_pair(first_values.get(k, "")))
            for k in ("origins", "origin", "source", "path")
        ]
        self.route = next(((key, *pair) for key, pair in routes if valid(pair)), None)
        axes = {
            ROLE_BY_KEY.get(key.lower()): number(value)
            for key, value in first_values.items()
        }
        explicit_point = axes.get("y"), axes.get("x")
        candidate = (
            (self.route and self.route[1:])
            if None in explicit_point
            else explicit_point
        )
        self.point = candidate if valid(candidate) else None

        origins = map(route_pair, self.values("origin") + self.values("origins"))
        self.origin = next(filter(valid, origins), None) if self.is_directions else None
        self.destination = next(
            filter(valid, [route_pair(first_values.get("destination", ""))]), None
        )

    def values(self, param_name):
        return [value for key, value in self.params if key == param_name]


def walk_members(node, depth=1):
    """Yield ``(name, value, depth)`` for every JSON object member, in document order."""
    if isinstance(node, (dict, list)):
        for name, value in node.items() if isinstance(node, dict) else enumerate(node):
            if isinstance(name, str):
                yield name, value, depth
            yield from walk_members(value, depth + 1)


def _iter_candidate_points(node, is_array_element=False):
    """Yield candidate points from a JSON node in depth-first search order."""
    if isinstance(node, list):
        if is_array_element and len(node) >= 2:
            yield from filter(valid, [tuple(map(number, node[:2]))])
        for element in node:
            yield from _iter_candidate_points(element, True)
    if isinstance(node, dict):
        coordinates = {"y": None, "x": None}
        for name, value in node.items():
            role = ROLE_BY_KEY.get(name.lower())
            if role in coordinates and isinstance(value, (str, int, float)):
                coordinates[role] = number(value)
            elif isinstance(value, str) and set(coordinates.values()) == {None}:
                yield from filter(None, [parse_wkt_point(value)])
        yield from filter(valid, [tuple(coordinates.values())])
        for value in node.values():
            yield from _iter_candidate_points(value)


class ParsedBody:
    """Coordinates, address fields and error status parsed from a JSON response body."""

    def __init__(self, text):
        try:
            self.document = json.loads(text or "", parse_constant=int)
        except ValueError:
            self.document = None
        candidate = next(_iter_candidate_points(self.document), None)
        self.point = candidate if valid(candidate) else None
        members = list(walk_members(self.document))
        self.fields = _extract_fields(
            (name, str(value))
            for name, value, _ in members
            if type(value) is str
            or type(value) is int
            and ROLE_BY_KEY.get(name.lower()) == "pincode"
        )
        self.is_error = any(
            str(value).strip(WHITESPACE_CHARS).lower()
            in ("failure", "failed", "error", "err")
            for name, value, depth in members
            if (name, depth) == ("status", 1)
        )
