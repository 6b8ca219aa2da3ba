"""Parse polygons from well-known binary (WKB) or extended WKB (EWKB) with an SRID."""

import io
import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Geometry type codes, the flag indicating that an SRID follows the type, and the lon/lat SRID.
POLYGON, MULTIPOLYGON = 3, 6
EWKB_SRID_FLAG = 0x20000000
WGS84_SRID = 4326

_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}
_POLYGONS_TYPE = pa.list_(
    pa.list_(pa.struct(dict.fromkeys(("xs", "ys"), pa.list_(pa.float64()))))
)


def _read_polygons(stream: io.BytesIO, outermost: bool = True) -> list[list[dict]]:
    byte_order = _BYTE_ORDERS[stream.read(1)]

    def read_uint32() -> int:
        return struct.unpack(f"{byte_order}I", stream.read(4))[0]

    def read_ring(num_points: int) -> dict:
        coords = struct.unpack(
            f"{byte_order}{2 * num_points}d", stream.read(16 * num_points)
        )
        return {"xs": coords[0::2], "ys": coords[1::2]}

    geometry_type = read_uint32()
    if geometry_type & EWKB_SRID_FLAG and read_uint32() not in (0, WGS84_SRID):
        raise ValueError("The coordinates are not degrees")
    geometry_type = geometry_type & ~EWKB_SRID_FLAG
    count = read_uint32()
    if count and geometry_type == POLYGON:
        return [[read_ring(read_uint32()) for _ in range(count)]]
    if count and geometry_type == MULTIPOLYGON and outermost:
        return [_read_polygons(stream, outermost=False)[0] for _ in range(count)]
    raise ValueError("The shape is empty or no two-dimensional polygon")


def _parse_wkb(shape: bytes | None) -> list[list[dict]] | None:
    stream = io.BytesIO(shape or b"")
    try:
        polygons = _read_polygons(stream)
    except (KeyError, ValueError, struct.error):
        return None
    return None if stream.read(1) else polygons


def _decode_wkb_batch(shapes: pa.Array) -> pa.Array:
    return pa.array(map(_parse_wkb, shapes.to_pylist()), _POLYGONS_TYPE)


def wkb_polygons(shape: Column | str) -> Column:
    """Parse a WKB polygon or multipolygon into an array of polygons, or null if malformed.

    Each polygon is an array of rings, and each ring is an ``(xs, ys)`` struct.
    """
    return arrow_udf(_decode_wkb_batch, from_arrow_type(_POLYGONS_TYPE))(shape)
