"""Reference geometry without a grid index: exact containment, edge distances and area hierarchy."""

import json
import math
import re
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from tests.plain.payloads import WHITESPACE_CHARS, clean_field


def _to_microdegrees(text):
    microdegrees = Fraction(Decimal(text)) * 10**6
    return int(microdegrees) if microdegrees.denominator == 1 else microdegrees


@cache
def polygons_of(text):
    """Parse WKT into polygons, each a list of ``(x, y)`` rings in microdegrees; None if invalid."""
    wkt_match = re.fullmatch(
        r"\s*(multi)?polygon\s*(\(.*\))\s*", text or "", re.I | re.S
    )
    if not wkt_match:
        return None
    quoted = re.sub(
        r"[^(),\s][^(),]*", lambda position: json.dumps(position[0]), wkt_match[2]
    )
    try:
        nested = json.loads(quoted.replace("(", "[").replace(")", "]"))
        polygons = [
            [
                [tuple(map(_to_microdegrees, position.split())) for position in ring]
                for ring in rings
            ]
            for rings in (nested if wkt_match[1] else [nested])
        ]
    except (ValueError, ArithmeticError, AttributeError):
        return None
    rings = [ring for polygon in polygons for ring in polygon]
    rings_valid = all(
        len(r) >= 4 and r[0] == r[-1] and {len(p) for p in r} == {2} for r in rings
    )
    return polygons if rings and rings_valid else None


def is_strictly_inside(rings, x, y):
    inside = False
    for (ax, ay), (bx, by) in (edge for ring in rings for edge in pairwise(ring)):
        if ay <= y <= by or by <= y <= ay:
            if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(
                ax, bx
            ):
                return False
            if (ay > y) != (by > y) and x < ax + Fraction((y - ay) * (bx - ax)) / (
                by - ay
            ):
                inside = not inside
    return inside


class Shapes:
    """Spatial lookup over ``(label, WKT)`` pairs. Points are ``(y, x)`` in integer microdegrees."""

    def __init__(self, labelled_shapes):
        self.parts = [
            (label, rings)
            for label, text in labelled_shapes
            for rings in polygons_of(text) or ()
        ]
        self.edges = [
            np.array([(*a, *b) for ring in rings for a, b in pairwise(ring)], float)
            for _, rings in self.parts
        ]
        bounds = [(*edges[:, :2].min(0), *edges[:, :2].max(0)) for edges in self.edges]
        self.boxes = np.array(bounds).reshape(-1, 4).T
        self.containing = cache(self._containing)
        self.distances = cache(self._distances)

    def _around(self, y, x, pad_y, pad_x):
        west, south, east, north = self.boxes
        in_bbox = (
            (west - pad_x <= x)
            & (x <= east + pad_x)
            & (south - pad_y <= y)
            & (y <= north + pad_y)
        )
        return in_bbox.nonzero()[0]

    def _containing(self, point):
        y, x = point
        candidates = (self.parts[index] for index in self._around(y, x, 1, 1))
        return {label for label, rings in candidates if is_strictly_inside(rings, x, y)}

    def _distances(self, point):
        """Return the distance in metres to each label's nearest edge, for shapes within about 5 km."""
        y, x = point
        latitude = math.radians(y / 1e6)
        flattening = 1 / 298.257223563
        e2 = flattening * (2 - flattening)
        normal_radius = 6378137 / math.sqrt(1 - e2 * math.sin(latitude) ** 2)
        scale = (
            np.radians(
                [
                    normal_radius * math.cos(latitude),
                    normal_radius**3 * (1 - e2) / 6378137**2,
                ]
            )
            / 1e6
        )
        distances = {}
        for index in self._around(y, x, 5000 / scale[1], 5000 / scale[0]):
            a, b = (
                (endpoints - (x, y)) * scale
                for endpoints in np.hsplit(self.edges[index], 2)
            )
            projection = (a * (a - b)).sum(1) / np.maximum(
                ((a - b) ** 2).sum(1), 1e-300
            )
            min_distance = np.hypot(
                *(a + projection.clip(0, 1)[:, None] * (b - a)).T
            ).min()
            label = self.parts[index][0]
            distances[label] = min(distances.get(label, math.inf), float(min_distance))
        return distances

    def area(self, point):
        return min(self.containing(point), default=None)

    def match(self, point, radius=500):
        """Return ``(area, match type, metres)`` for the containing area or the nearest in range."""
        if self.containing(point):
            return self.area(point), "exact", 0.0
        nearby = {
            label: metres
            for label, metres in self.distances(point).items()
            if metres <= radius
        }
        if not nearby:
            return None, None, None
        min_distance = min(nearby.values())
        return (
            min(label for label in nearby if nearby[label] <= min_distance + 0.001),
            "buffer",
            min_distance,
        )


def clean_area_name(text):
    text = (text or "").strip(WHITESPACE_CHARS)
    if re.match("[0-9]{6}", text):
        text = text[6:].lstrip(WHITESPACE_CHARS)
        text = text[text.startswith(("-", "–")) :].lstrip(WHITESPACE_CHARS)
    return text or None


def get_ancestor_chain(area_id, areas_by_id):
    """Return up to 10 rows from the area up through its ancestors, stopping at an inactive one."""
    chain = []
    while (
        len(chain) < 10
        and area_id in areas_by_id
        and areas_by_id[area_id].to_date is None
    ):
        chain.append(areas_by_id[area_id])
        area_id = areas_by_id[area_id].aa_in_aa_id
    return chain


def resolve_area_names(nodes):
    district = None
    for node in nodes:
        level = node.aa_order if node.aa_order is not None else 9 if district else 8
        if level == 9:
            return district, clean_area_name(node.display_name)
        if level == 8:
            district = district or clean_area_name(node.display_name)
    return district, None


def resolve_geography(chain):
    """Return ``(pincode, district, state)`` for an ancestor chain."""
    for depth, node in enumerate(chain, start=1):
        words = (
            re.findall(r"\w+", node.display_name or "") if node.aa_order == 55 else []
        )
        pincodes = [
            clean_field("pincode", text) for text in (node.display_name, *words)
        ]
        if any(pincodes):
            return next(filter(None, pincodes)), *resolve_area_names(chain[depth:])
    return None, None, None
