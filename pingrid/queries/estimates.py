"""Approximate aggregations and ML models over the stored hits and logs."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import settle
from pingrid.functions.time import timestamp_literal
from pingrid.operators import centres, districts, forecast, sketches
from pingrid.operators.activity import attach_responses
from pingrid.operators.map_review import count_points
from pingrid.plans import Dataflow
from pingrid.queries.context import CALENDAR
from pingrid.queries.spatial import match_hits_to_areas

log = logging.getLogger(__name__)

# Default train/test cutoffs: models are trained on earlier hits and evaluated on the rest.
DISTRICT_HOLDOUT_START = datetime.fromisoformat("2026-10-01T00:00+05:30")
FORECAST_START = date(2026, 10, 7)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hit locations per state, by month and overall."""
    hits = Dataflow.from_folder(spark, data_dir).stored_hits()
    return sketches.estimate_distinct_locations(hits, CALENDAR)


def approx_response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response latency per endpoint, which indicates how long a load should wait."""
    flow = Dataflow.from_folder(spark, data_dir)
    return sketches.estimate_response_latency(
        attach_responses(flow.requests(), flow.inputs["response_logs"])
    )


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent points, such as default map centres and depots, that inflate pincode counts."""
    return sketches.find_frequent_locations(
        Dataflow.from_folder(spark, data_dir).stored_hits()
    )


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster area-matched hits into 20 demand centres, ignoring administrative boundaries."""
    matched = match_hits_to_areas(Dataflow.from_folder(spark, data_dir))
    return centres.find_demand_centres(matched.filter("area_id IS NOT NULL"))


def predict_district(
    spark: SparkSession, data_dir: str, holdout: datetime = DISTRICT_HOLDOUT_START
) -> DataFrame:
    """Predict district and state for points from ``holdout`` onwards, training on earlier hits.

    Holdout accuracy is logged and stored under ``accuracy`` in the metadata of the
    ``predicted_district`` column.
    """
    hits = Dataflow.from_folder(spark, data_dir).stored_hits()
    train_hits, test_hits = (
        hits.filter(f"created_at {op} {timestamp_literal(holdout)}")
        for op in ("<", ">=")
    )
    model = districts.train_district_model(
        districts.select_labelled_points(train_hits, CALENDAR)
    )
    predictions, _ = settle(districts.predict_districts(count_points(test_hits), model))
    accuracy = districts.prediction_accuracy(
        predictions, districts.select_labelled_points(test_hits, CALENDAR)
    )
    log.info("District accuracy on the labelled hits from %s on: %s", holdout, accuracy)
    return predictions.withMetadata("predicted_district", {"accuracy": accuracy})


def forecast_state_hits(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily hits per state for the two weeks from ``start``."""
    hits = Dataflow.from_folder(spark, data_dir).stored_hits()
    return forecast.forecast_state_hits(hits, CALENDAR, start)
