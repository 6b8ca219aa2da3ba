"""Shared helpers for the built-in queries: the default calendar and scratch warehouse setup."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from pingrid.execution import scratch_folder
from pingrid.functions.time import Calendar
from pingrid.plans import Jobs
from pingrid.settings import Settings
from pingrid.sinks import Table
from pingrid.sinks.reports import ReportStore
from pingrid.sources import Inputs, folder_sources

CALENDAR = Calendar()

# Default reference time for determining which windows have ended.
AS_OF = datetime.fromisoformat("2026-12-01T00:00+05:30")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return Inputs.from_folder(spark, data_dir)[table_name]


def row_count(table: Table | ReportStore) -> Column:
    """Return the table's current row count as a scalar subquery column."""
    return table.read().selectExpr("count(*)").scalar()


def create_scratch_jobs(
    spark: SparkSession, data_dir: str, *history_tables: str, **settings
) -> Jobs:
    """Create jobs for ``data_dir`` with a new scratch warehouse seeded from ``history_tables``."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    jobs = Jobs(spark, Settings(folder_sources(data_dir), warehouse_dir, **settings))
    if history_tables:
        jobs.stages().import_history(history_tables)
    return jobs
