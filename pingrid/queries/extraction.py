"""Queries that extract location data from URLs, response bodies and submissions."""

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import repartition_if_small
from pingrid.frames import with_evaluated
from pingrid.functions.urls import REQUEST_TEXT, is_directions_url
from pingrid.operators import extraction
from pingrid.queries.context import read
from pingrid.vocabulary import FIELDS


def request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``id`` and ``request_text`` of every logged request."""
    requests = read(spark, data_dir, "request_logs")
    return repartition_if_small(
        requests.selectExpr("id", f"{REQUEST_TEXT} AS request_text")
    )


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = extraction.parse_response_bodies(
        repartition_if_small(read(spark, data_dir, "response_logs"))
    )
    return responses.select("requestid", "created_at", "body.*")


def request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's decoded query parameters in their original order."""
    return extraction.explode_parameters(request_texts(spark, data_dir)).drop(
        "request_text"
    )


def request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's latitude and longitude, falling back to the start of its route."""
    return extraction.parse_request_urls(request_texts(spark, data_dir)).select(
        "id", "request_point.*"
    )


def route_start_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start point and its source parameter for each request with a route."""
    routes = extraction.parse_request_urls(request_texts(spark, data_dir))
    start_points = with_evaluated(routes, "start", "route_start").filter(
        "start IS NOT NULL"
    )
    return start_points.selectExpr("id", "start.key AS param_key", "start.point.*")


def directions_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first valid origin from each directions request."""
    directions = request_texts(spark, data_dir).filter(
        is_directions_url("request_text")
    )
    return extraction.parse_request_urls(directions).select("id", "origin_point.*")


def request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pincode, district, state and address from URLs, dropping requests with none."""
    fields_sql = ", ".join(f"url_{field} AS {field}" for field in FIELDS)
    urls = extraction.parse_request_urls(request_texts(spark, data_dir))
    geo_fields = with_evaluated(urls, "fields", f"struct({fields_sql})").select(
        "id", "fields.*"
    )
    return geo_fields.dropna(how="all", subset=list(FIELDS))


def text_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a valid coordinate pair from submission free text, dropping rows without one."""
    return extraction.extract_text_points(
        repartition_if_small(read(spark, data_dir, "submissions"))
    )


def wkt_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first WKT ``POINT(longitude latitude)`` from each response body that has one."""
    return extraction.extract_wkt_points(
        read(spark, data_dir, "response_logs"), "data"
    ).drop("data")


def response_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first point from each JSON response body, regardless of schema or nesting."""
    return _load_parsed_responses(spark, data_dir).select(
        "requestid", "created_at", "latitude", "longitude"
    )


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first valid pincode, district, state and address from each JSON response body."""
    return _load_parsed_responses(spark, data_dir).select(
        "requestid", "created_at", *FIELDS
    )


def flag_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag responses whose body reports an error."""
    return extraction.flag_errors(
        repartition_if_small(read(spark, data_dir, "response_logs"))
    ).drop("data")


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and value types in response bodies to find unhandled location keys."""
    return extraction.profile_json_keys(
        repartition_if_small(read(spark, data_dir, "response_logs"))
    )


def normalize_geo_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored pincode and place name with its normalized value."""
    return extraction.profile_geo_fields(read(spark, data_dir, "stored_hits"))
