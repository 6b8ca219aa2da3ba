"""Extract points and place names from request URLs, response bodies and free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pingrid.frames import with_evaluated
from pingrid.functions import bodies, urls
from pingrid.functions.points import (
    is_valid_point,
    extract_text_point,
    point_or_null,
    extract_wkt_point,
)
from pingrid.functions.text import (
    case_insensitive_pattern,
    clean_field,
    clean_name,
    clean_pincode,
    literal,
    number,
)
from pingrid.vocabulary import (
    DESTINATION_KEY,
    FAILURE_STATUSES,
    FIELDS,
    GEOGRAPHY,
    LATITUDE_KEYS,
    LONGITUDE_KEYS,
    ORIGIN_KEYS,
    ROUTE_KEYS,
)


def _with_query_string(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{urls.extract_query_string('request_text')} AS _query")


def explode_parameters(df: DataFrame) -> DataFrame:
    """Explode the ``request_text`` query into ``pos`` (1-based), ``param_key`` and ``param_value``."""
    explode_expr = (
        f"posexplode({urls.extract_raw_parameters('_query')}) AS (_place, _param)"
    )
    key = "substring_index(_param, '=', 1)"
    value = "substring(_param, instr(_param, '=') + 1)"
    return (
        _with_query_string(df)
        .selectExpr(*df.columns, explode_expr)
        .selectExpr(
            *df.columns, "_place + 1 AS pos", f"{key} AS _key", f"{value} AS _value"
        )
        .selectExpr(
            "* EXCEPT (_key, _value)",
            f"{urls.decoded('_key')} AS param_key",
            f"{urls.decoded('_value')} AS param_value",
        )
    )


def parse_request_urls(df: DataFrame) -> DataFrame:
    """Add the location columns parsed from ``request_text``. Spark prunes any that are unused.

    ``request_point``
        The point from the latitude and longitude parameters. Falls back to the start of the route
        only if either parameter is missing or non-numeric.
    ``route_start``
        ``key`` and ``point`` of the first route parameter that starts with a valid coordinate pair.
    ``origin_point``, ``destination_point``
        The origin and destination of a directions request.
    ``url_pincode``, ``url_district``, ``url_state``, ``url_address``
        The location fields supplied by the caller.
    """
    params = urls.QueryParameters("_keys", "_values")
    origin = params.first_pair(ORIGIN_KEYS, repeats=True)
    parsed = (
        _with_query_string(df)
        .selectExpr(
            *df.columns,
            f"{urls.extract_key_list('_query')} AS _keys",
            f"{urls.extract_raw_values('_query')} AS _values",
        )
        .withColumn("_keys", expr(urls.decoded("_keys")))
        .selectExpr(
            "* EXCEPT (_keys, _values)",
            f"{params.last_spelled(LATITUDE_KEYS)} AS _lat",
            f"{params.last_spelled(LONGITUDE_KEYS)} AS _lng",
            f"{params.first_pair(ROUTE_KEYS)} AS route_start",
            f"IF({urls.is_directions_url('request_text')}, {origin}.point, NULL) AS origin_point",
            f"{params.first_pair([DESTINATION_KEY])}.point AS destination_point",
            *(f"{params.first_usable(field)} AS url_{field}" for field in FIELDS),
        )
    )
    for transform in (urls.decoded, number):
        parsed = parsed.withColumns(
            {axis: expr(transform(axis)) for axis in ("_lat", "_lng")}
        )
    explicit_point = point_or_null("_lat", "_lng")
    return parsed.selectExpr(
        "* EXCEPT (_lat, _lng)",
        f"IF(_lat IS NULL OR _lng IS NULL, route_start.point, {explicit_point}) AS request_point",
    )


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Replace the JSON string ``data`` with ``body``, a small struct of the extracted fields."""
    return with_evaluated(responses, "body", bodies.parse_body("data")).drop("data")


def flag_errors(responses: DataFrame) -> DataFrame:
    """Add ``is_error``, parsing only bodies that contain a failure status or Unicode-escaped letter."""
    prefilter_pattern = literal(
        case_insensitive_pattern(FAILURE_STATUSES) + r"|\\u00[4-7]"
    )
    parsed_body = bodies.parse_body(
        expr(f"IF(data RLIKE {prefilter_pattern}, data, NULL)")
    )
    return responses.withColumn("is_error", parsed_body["is_error"])


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Return the occurrence count, body count and maximum depth per JSON key and value type."""
    return (
        responses.select("data")
        .mapInArrow(bodies.count_members, bodies.MEMBER_STATS_SCHEMA)
        .groupBy("member_name", "value_type")
        .agg(
            F.sum("member_count").alias("member_count"),
            F.sum("body_count").alias("body_count"),
            F.max("max_depth").alias("max_depth"),
        )
    )


def _expand_point(df: DataFrame, point_expr: str) -> DataFrame:
    return with_evaluated(df, "_point", point_expr).selectExpr(
        "* EXCEPT (_point)", "_point.*"
    )


def extract_text_points(submissions: DataFrame) -> DataFrame:
    """Replace ``content`` with its first coordinate pair, keeping only rows where that pair is valid."""
    return (
        _expand_point(submissions, extract_text_point("content"))
        .drop("content")
        .filter(is_valid_point())
    )


def extract_wkt_points(df: DataFrame, text_col: str) -> DataFrame:
    """Keep rows with a WKT point in ``text_col`` and add its coordinates, with the axes as written."""
    return _expand_point(df, extract_wkt_point(text_col)).filter("latitude IS NOT NULL")


def clean_geography(df: DataFrame) -> DataFrame:
    """Normalise pincodes to six digits and replace placeholder districts and states with null."""
    return df.withColumns(
        {field: expr(clean_field(field, field)) for field in GEOGRAPHY}
    )


def profile_geo_fields(df: DataFrame) -> DataFrame:
    """Return each distinct pincode, district, state and address with its cleaned value and row count."""
    clean_value = f"IF(field = 'pincode', {clean_pincode('raw_value')}, {clean_name('raw_value')})"
    return (
        df.unpivot([], list(FIELDS), "field", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field", "raw_value")
        .count()
        .selectExpr(
            "field", "raw_value", f"{clean_value} AS clean_value", "count AS row_count"
        )
    )
