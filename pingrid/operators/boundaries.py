"""Select, decode and audit pincode area boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid import schemas
from pingrid.execution import repartition_if_small
from pingrid.frames import conform_to_schema, with_evaluated
from pingrid.functions.geometry import is_valid_geometry, degrees_to_ticks, wkt_polygons
from pingrid.functions.wkb import wkb_polygons
from pingrid.operators.hierarchy import filter_current, filter_pincode_level
from pingrid.vocabulary import PINCODE_LEVEL


def _geom_type(shapes: DataFrame) -> str:
    return dict(shapes.dtypes)["geom"]


def _decode_polygons(shapes: DataFrame) -> DataFrame:
    """Add ``polygons`` by parsing ``geom`` as WKT or WKB, depending on its column type."""
    decode = wkb_polygons if _geom_type(shapes) == "binary" else wkt_polygons
    return with_evaluated(shapes, "polygons", decode("geom"))


def _conform_shapes(shapes: DataFrame) -> DataFrame:
    return conform_to_schema(shapes, schemas.SHAPES | {"geom": _geom_type(shapes)})


def current_shapes(areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``area_id`` and ``geom`` for the current pincode shapes of current pincode areas."""
    pincode_areas = filter_pincode_level(filter_current(areas)).selectExpr(
        "id AS area_id"
    )
    pincode_shapes = filter_pincode_level(filter_current(shapes)).selectExpr(
        "aa_id AS area_id", "geom"
    )
    return pincode_shapes.join(pincode_areas, "area_id", "left_semi")


def decode_boundaries(shapes: DataFrame) -> DataFrame:
    """Return the distinct valid shapes, replacing ``geom`` with ``shape_id`` and ``polygons``."""
    num_partitions = shapes.sparkSession.sparkContext.defaultParallelism
    return (
        _decode_polygons(shapes.repartition(num_partitions, *shapes.columns).distinct())
        .filter(is_valid_geometry("polygons"))
        .selectExpr("* EXCEPT (geom)", "xxhash64(geom) AS shape_id")
    )


def active_boundaries(areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the decoded boundaries currently used to match points."""
    return decode_boundaries(current_shapes(areas, shapes))


def build_boundary_history(areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return every pincode boundary version with its ``valid_from`` and ``valid_to`` dates.

    A version starts on the end date of the area's previous version and ends on the earlier of its
    own end date and the area's. A null bound means the interval is open-ended.
    """
    pincode_areas = conform_to_schema(
        filter_pincode_level(areas), schemas.AREAS
    ).selectExpr("id AS area_id", "to_date AS area_end")
    pincode_shapes = _conform_shapes(filter_pincode_level(shapes)).selectExpr(
        "aa_id AS area_id", "to_date", "geom"
    )
    previous_end = """max(to_date) OVER (
        PARTITION BY area_id ORDER BY coalesce(bigint(unix_date(to_date)), 1L << 32)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return decode_boundaries(pincode_shapes.join(pincode_areas, "area_id")).selectExpr(
        "area_id",
        f"{previous_end} AS valid_from",
        "least(to_date, area_end) AS valid_to",
        "shape_id",
        "polygons",
    )


def describe_shapes(shapes: DataFrame) -> DataFrame:
    """Return part, hole and vertex counts and the bounding box per valid shape, keeping duplicates."""
    valid_shapes = _decode_polygons(repartition_if_small(shapes)).filter(
        is_valid_geometry("polygons")
    )
    xs = "flatten(flatten(polygons).xs)"
    ys = "flatten(flatten(polygons).ys)"
    return valid_shapes.selectExpr(
        "* EXCEPT (geom, polygons)",
        "size(polygons) AS part_count",
        "size(flatten(polygons)) - size(polygons) AS hole_count",
        f"size({xs}) AS vertex_count",
        f"array_min({xs}) AS min_longitude",
        f"array_min({ys}) AS min_latitude",
        f"array_max({xs}) AS max_longitude",
        f"array_max({ys}) AS max_latitude",
    )


def explode_edges(df: DataFrame) -> DataFrame:
    """Explode ``rings`` into edges running west to east from ``(x1, y1)`` to ``(x2, y2)``, in ticks."""
    endpoint_slices = ", ".join(
        f"slice(_ring.{axis}, {start}, size(_ring.xs) - 1)"
        for start in (1, 2)
        for axis in ("xs", "ys")
    )
    return (
        df.selectExpr("* EXCEPT (rings)", "explode(rings) AS _ring")
        .selectExpr(
            "* EXCEPT (_ring)",
            f"inline(arrays_zip({endpoint_slices})) AS (_ax, _ay, _bx, _by)",
        )
        .selectExpr(
            "* EXCEPT (_ax, _ay, _bx, _by)",
            f"{degrees_to_ticks('least(_ax, _bx)')} AS x1",
            f"{degrees_to_ticks('IF(_ax <= _bx, _ay, _by)')} AS y1",
            f"{degrees_to_ticks('greatest(_ax, _bx)')} AS x2",
            f"{degrees_to_ticks('IF(_ax <= _bx, _by, _ay)')} AS y2",
        )
    )


def audit_boundaries(areas: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return one row per area and data quality issue that causes missing or ambiguous matches."""
    has_levels = "aa_order" in shapes.columns
    shape_counts = (
        _decode_polygons(repartition_if_small(_conform_shapes(filter_current(shapes))))
        .selectExpr(
            "aa_id AS area_id", "aa_order", f"{is_valid_geometry('polygons')} AS usable"
        )
        .groupBy("area_id", "aa_order", "usable")
        .count()
    )
    area_status = conform_to_schema(areas, schemas.AREAS).selectExpr(
        "id AS area_id", "aa_order AS area_level", "to_date IS NOT NULL AS retired"
    )
    same_level = "aa_order <=> area_level" if has_levels else "true"
    issue_conditions = {
        "unknown_area": "retired IS NULL",
        "retired_area": "retired",
        "level_mismatch": f"retired IS NOT NULL AND NOT ({same_level})",
        "unusable_shape": "NOT usable",
    }
    area_stats = (
        shape_counts.join(area_status, "area_id", "full")
        .groupBy("area_id")
        .agg(
            expr(f"any(area_level = {PINCODE_LEVEL} AND NOT retired) AS needs_one"),
            expr(f"sum(IF(usable AND {same_level}, count, 0)) AS active"),
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in issue_conditions.items()
            ),
        )
    )
    issue_rows = [
        "'no_boundary', active, needs_one AND active = 0",
        "'several_boundaries', active, needs_one AND active > 1",
        *(f"'{name}', {name}, {name} > 0" for name in issue_conditions),
    ]
    unpivot_expr = f"stack({len(issue_rows)}, {', '.join(issue_rows)}) AS (issue, shape_rows, applies)"
    return (
        area_stats.selectExpr("area_id", unpivot_expr).filter("applies").drop("applies")
    )
