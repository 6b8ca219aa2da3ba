"""Data quality queries for dropped rows, missing locations and missing responses."""

from pyspark.sql import DataFrame, SparkSession

from pingrid.operators import quality
from pingrid.operators.classification import IS_KEPT
from pingrid.plans import Dataflow
from pingrid.queries.context import CALENDAR
from pingrid.settings import DEFAULT_JOB


def disposition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped log rows per endpoint."""
    return quality.disposition_counts(
        Dataflow.from_folder(spark, data_dir).classified()
    )


def completeness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits with complete, partial and missing geo fields per load window."""
    enriched = Dataflow.from_folder(spark, data_dir).enriched_activity()
    return quality.completeness_counts(enriched, CALENDAR)


def pincode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the payload pincode matches the reverse-geocoded one, per endpoint."""
    flow = Dataflow.from_folder(spark, data_dir)
    return quality.pincode_agreement(
        flow.atlas.locate(flow.classified().filter(IS_KEPT))
    )


def orphan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions with coordinates but no survey, sampling 10 survey IDs per load window."""
    flow = Dataflow.from_folder(spark, data_dir)
    return quality.orphan_submissions(
        flow.submission_points(), flow.inputs["surveys"], CALENDAR
    )


def response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per endpoint with missing, multiple or late (past window end) responses."""
    flow = Dataflow.from_folder(spark, data_dir)
    return quality.response_coverage(
        flow.requests(), flow.inputs["response_logs"], CALENDAR
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-run summary metrics for every load window."""
    flow = Dataflow.from_folder(spark, data_dir)
    summaries = quality.window_summaries(
        flow.classified(), flow.submission_points(), CALENDAR
    )
    return summaries.selectExpr(f"'{DEFAULT_JOB}' AS job_name", "*")


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts per endpoint, flagging spikes and drops."""
    requests = Dataflow.from_folder(spark, data_dir).requests()
    return quality.detect_daily_volume_anomalies(requests, CALENDAR)


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 20 rejected rows per endpoint and reason for manual review."""
    return quality.sample_rejects(Dataflow.from_folder(spark, data_dir).classified())
