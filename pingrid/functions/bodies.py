"""Arrow functions for field extraction and member profiling on JSON bodies of unknown schema.

The point extracted from a body depends on member order at every depth. Spark's variant type sorts
members and ``from_json`` needs a schema, so bodies are parsed in Python, one Arrow batch at a time.
Duplicate bodies within a batch are parsed once.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from pingrid.vocabulary import (
    DECIMAL_PATTERN,
    FAILURE_STATUSES,
    FIELDS,
    FIELD_KEYS,
    LATITUDE_KEYS,
    LONGITUDE_KEYS,
    NON_FINITE_PATTERN,
    PINCODE_PATTERN,
    PLACEHOLDER_VALUES,
    WHITESPACE_CHARS,
    WKT_POINT_PATTERN,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSED_BODY_TYPE = pa.struct(
    {"is_error": pa.bool_(), "latitude": pa.float64(), "longitude": pa.float64()}
    | dict.fromkeys(FIELDS, pa.string())
)
_MEMBER_STATS_ARROW_SCHEMA = pa.schema(
    {
        "member_name": pa.string(),
        "value_type": pa.string(),
        "member_count": pa.int64(),
        "body_count": pa.int64(),
        "max_depth": pa.int32(),
    }
)
MEMBER_STATS_SCHEMA = from_arrow_schema(_MEMBER_STATS_ARROW_SCHEMA)

_KEY_TO_FIELD = (
    dict.fromkeys(LATITUDE_KEYS, "latitude")
    | dict.fromkeys(LONGITUDE_KEYS, "longitude")
    | {key: field for field, keys in FIELD_KEYS.items() for key in keys}
)
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_CONTAINER_TYPES = frozenset({dict, list})
_OPENED_BY = {"{": dict, "[": list}
_CLOSED_BY = {dict: "}", list: "]"}
_JSON_WHITESPACE = re.compile(r"[ \t\r\n]*")
_NUMBER = re.compile(f"{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}", re.ASCII)
_WKT_POINT = re.compile(WKT_POINT_PATTERN, re.ASCII)
_PINCODE = re.compile(PINCODE_PATTERN)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _decode_iteratively(text: str, decode: Callable) -> tuple[object, int]:
    """Like ``decode``, but with an explicit stack, for bodies that exceed the recursion limit."""

    def consume(token: str, pos: int) -> int:
        if not text.startswith(token, pos):
            raise ValueError(f"Expected {token} at {pos}")
        return _JSON_WHITESPACE.match(text, pos + len(token)).end()

    document, pos = [], 0
    stack = [document]
    while True:
        if type(stack[-1]) is dict:
            consume('"', pos)
            name, pos = decode(text, pos)
            pos = consume(":", consume("", pos))
        container_type = _OPENED_BY.get(text[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1) if container_type else decode(text, pos)
        )
        pos = consume("", pos)
        if type(stack[-1]) is dict:
            stack[-1][name] = value
        else:
            stack[-1].append(value)
        if container_type:
            stack.append(value)
            if not text.startswith(_CLOSED_BY[container_type], pos):
                continue
        while len(stack) > 1 and not text.startswith(",", pos):
            pos = consume(_CLOSED_BY[type(stack.pop())], pos)
        if len(stack) == 1:
            return document[0], pos
        pos = consume(",", pos)


def _parse_json_bodies(bodies: pa.Array) -> Iterator:
    """Yield each parsed body, or None if it is not strict JSON. Integers become ``Decimal``."""
    decode = json.JSONDecoder(
        parse_int=Decimal, parse_constant=_reject_json_constant
    ).raw_decode
    for body in bodies.fill_null("").to_numpy(zero_copy_only=False):
        text = body.strip(" \t\r\n")
        try:
            try:
                document, end = decode(text)
            except RecursionError:
                document, end = _decode_iteratively(text, decode)
        except ValueError:
            document, end = None, 0
        yield document if end == len(text) else None


def _replace_lone_surrogates(text: str) -> str:
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def _parse_coordinate(value) -> float | None:
    if type(value) is str:
        text = value.strip(WHITESPACE_CHARS)
        return float(text) if _NUMBER.fullmatch(text) else None
    return None if value is None or type(value) in _CONTAINER_TYPES else float(value)


def _point_if_valid(
    latitude: float | None = None, longitude: float | None = None
) -> tuple | None:
    is_valid = (
        latitude and longitude and -90 <= latitude <= 90 and -180 <= longitude <= 180
    )
    return (latitude, longitude) if is_valid else None


def _clean_field_value(field: str, value) -> str | None:
    if field == "pincode" and type(value) in (str, Decimal):
        match = _PINCODE.fullmatch(str(value).strip(WHITESPACE_CHARS))
        return match and match[1]
    text = value.strip(WHITESPACE_CHARS) if type(value) is str else ""
    return (
        None if text.lower() in PLACEHOLDER_VALUES else _replace_lone_surrogates(text)
    )


def _scan_object(members: dict) -> tuple[tuple | None, list]:
    """Return an object's own point and, in order, its members that are containers or known fields.

    A WKT point takes precedence if it appears before any coordinate. Otherwise the point comes
    from the object's latitude and longitude members.
    """
    wkt_match, coordinates, children = None, {}, []
    for name, value in members.items():
        if type(value) in _CONTAINER_TYPES:
            children.append(("member", value))
        elif (field := _KEY_TO_FIELD.get(name.lower())) in ("latitude", "longitude"):
            if value is not None:
                coordinates[field] = _parse_coordinate(value)
        else:
            if field:
                children.append((field, value))
            if (
                type(value) is str
                and "(" in value
                and set(coordinates.values()) <= {None}
            ):
                wkt_match = wkt_match or _WKT_POINT.search(value)
    if wkt_match:
        return (float(wkt_match[2]), float(wkt_match[1])), children
    return (_point_if_valid(**coordinates) if coordinates else None), children


def _extract_fields(document) -> tuple:
    """Extract the error flag, first point and first valid value per field in one depth-first pass."""
    first_point = None
    field_values = dict.fromkeys(FIELDS)
    stack = [("member", document)] if type(document) in _CONTAINER_TYPES else []
    while stack:
        role, value = stack.pop()
        if type(value) is dict:
            object_point, children = _scan_object(value)
            first_point = first_point or object_point
            stack += children[::-1]
        elif type(value) is list:
            if not first_point and role == "element" and len(value) > 1:
                first_point = _point_if_valid(
                    _parse_coordinate(value[0]), _parse_coordinate(value[1])
                )
            stack += [
                ("element", item)
                for item in value[::-1]
                if type(item) in _CONTAINER_TYPES
            ]
        elif not field_values[role]:
            field_values[role] = _clean_field_value(role, value)
    status = document.get("status") if type(document) is dict else None
    is_error = (
        type(status) is str
        and status.strip(WHITESPACE_CHARS).lower() in FAILURE_STATUSES
    )
    latitude, longitude = (first_point and _point_if_valid(*first_point)) or (
        None,
        None,
    )
    return is_error, latitude, longitude, *field_values.values()


def digest_bodies(bodies: pa.Array) -> pa.Array:
    """Extract the fields of each body. This is the Arrow UDF behind ``parse_body``."""
    encoded = bodies.dictionary_encode(null_encoding="encode")
    parsed = pa.array(
        list(map(_extract_fields, _parse_json_bodies(encoded.dictionary))),
        _PARSED_BODY_TYPE,
    )
    return parsed.take(encoded.indices)


def parse_body(body: Column | str) -> Column:
    """Parse a JSON body into ``is_error``, a valid point, pincode, district, state and address."""
    return arrow_udf(digest_bodies, from_arrow_type(_PARSED_BODY_TYPE))(body)


def _iter_members(document) -> Iterator[tuple[str, type, int]]:
    """Yield the name, type and depth of every object member, breadth first."""
    level, depth = [document], 1
    while level := [node for node in level if type(node) in _CONTAINER_TYPES]:
        next_level = []
        for node in level:
            if type(node) is dict:
                yield from zip(node, map(type, node.values()), repeat(depth))
            next_level += node.values() if type(node) is dict else node
        level, depth = next_level, depth + 1


def count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of bodies into counts per member name and type, for ``mapInArrow``."""
    for batch in batches:
        shape_counts = Counter(
            tuple(_iter_members(document))
            for document in _parse_json_bodies(batch.column(0))
        )
        member_counts, body_counts, max_depths = Counter(), Counter(), Counter()
        for shape, occurrences in shape_counts.items():
            seen = set()
            for name, value_type, depth in shape:
                key = _replace_lone_surrogates(name), _TYPE_NAMES.get(
                    value_type, "number"
                )
                member_counts[key] += occurrences
                body_counts[key] += 0 if key in seen else occurrences
                max_depths[key] = max(max_depths[key], depth)
                seen.add(key)
        rows = [
            (*key, count, body_counts[key], max_depths[key])
            for key, count in member_counts.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_MEMBER_STATS_ARROW_SCHEMA))
        )
