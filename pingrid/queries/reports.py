"""Monthly reports and related queries over the stored hits and submissions."""

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import run_concurrently
from pingrid.frames import aggregate_by
from pingrid.operators import reports, usage
from pingrid.plans import Dataflow
from pingrid.queries.context import CALENDAR


def _hit_counts(flow: Dataflow) -> DataFrame:
    return reports.hit_counts(
        flow.stored_hits(), flow.inputs["report_segments"], CALENDAR
    )


def _submission_counts(flow: Dataflow) -> DataFrame:
    return reports.submission_counts(flow.stored_submissions(), CALENDAR)


def reportable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits eligible for reporting, with their month and six-digit pincode."""
    return reports.filter_reportable_rows(
        Dataflow.from_folder(spark, data_dir).stored_hits(), CALENDAR
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reportable hits by month, location and customer."""
    return reports.monthly_counts(
        Dataflow.from_folder(spark, data_dir).stored_hits(), CALENDAR
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's stored hit count, with one row per report it belongs to."""
    flow = Dataflow.from_folder(spark, data_dir)
    customers = aggregate_by(
        flow.stored_hits(), ["bunit_id", "tenant_id"], {"hit_count": "count(*)"}
    )
    return reports.assign_segments(customers, flow.inputs["report_segments"])


def rollup_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly hits to pincode, district and state level for every report."""
    return reports.roll_up_levels(_hit_counts(Dataflow.from_folder(spark, data_dir)))


def rollup_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly submissions to pincode, district and state level.

    The result is empty if the submissions table or one of its columns is missing.
    """
    return reports.roll_up_levels(
        _submission_counts(Dataflow.from_folder(spark, data_dir))
    )


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked monthly reports with both hit and submission counts."""
    flow = Dataflow.from_folder(spark, data_dir)
    tables = run_concurrently(
        spark,
        flow.stored_hits,
        flow.stored_submissions,
        lambda: flow.inputs["report_segments"],
    )
    return reports.monthly_report(*tables, CALENDAR)


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows by month and outcome: either reported or the exclusion reason."""
    flow = Dataflow.from_folder(spark, data_dir)
    hits = reports.exclusion_counts(flow.stored_hits(), CALENDAR)
    submissions = reports.exclusion_counts(
        flow.stored_submissions(), CALENDAR, "server_created_at"
    )
    return hits.selectExpr("'hits' AS source", "*").union(
        submissions.selectExpr("'submissions'", "*")
    )


def top_pincodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five pincodes per month and report, with their share of its hits."""
    return usage.top_pincodes(_hit_counts(Dataflow.from_folder(spark, data_dir)))


def district_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare district hits month over month, including districts absent from one of the months."""
    hits = Dataflow.from_folder(spark, data_dir).stored_hits()
    return usage.district_month_change(hits, CALENDAR)


def customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hit volume and geographic coverage per business unit."""
    return usage.customer_usage(
        Dataflow.from_folder(spark, data_dir).stored_hits(), CALENDAR
    )
