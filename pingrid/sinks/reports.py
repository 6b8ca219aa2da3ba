"""Publish and withdraw monthly reports, one whole month at a time.

A month consists of many directories, one per report and level, and users keep links to them. Each
publication is therefore a new immutable edition, and a pointer table with one row per month
identifies the current one::

    reports/edition=20261102T013000000000-1f3a9c2e/month=2026-10-01/report=overall/level=state/
    report_editions/month=2026-10-01/
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pingrid import schemas
from pingrid.files import Folder
from pingrid.frames import conform_to_schema, create_literal_df
from pingrid.functions.time import Calendar, Span
from pingrid.sinks.partitions import (
    PartitionedDataset,
    get_format_options,
    generate_timestamped_name,
)

log = logging.getLogger(__name__)

# Report paths, keyed by month (its first day, in ascending order) and then by report name.
Published = dict[str, dict[str, str]]

_EDITIONS_SCHEMA = {"edition": "string", "format": "string", "month": "date"}


class ReportStore:
    """Versioned report storage under ``root``. New editions are written in the given ``format``."""

    def __init__(
        self, spark: SparkSession, root: str, calendar: Calendar, format: str
    ) -> None:
        self.spark, self.path = spark, f"{root}/reports"
        self._calendar, self._format = calendar, format
        partition_rule = f"months at {calendar.zone}"
        self.editions = PartitionedDataset(
            spark,
            f"{root}/report_editions",
            _EDITIONS_SCHEMA,
            ["month"],
            partition_rule,
            one_writer=True,
        )

    def publish(
        self, report_df: DataFrame, months: Collection[date] | None = None
    ) -> Published:
        """Publish a new edition of the given months, or all. Months with no rows become empty."""
        edition = generate_timestamped_name()
        df = conform_to_schema(report_df, schemas.REPORT)
        edition_path = f"{self.path}/edition={edition}"
        if months is not None:
            df = df.filter(col("month").isin(list(months)))
        writer = df.write.format(self._format).options(
            **get_format_options(self._format)
        )
        writer.partitionBy("month", "report", "level").save(edition_path)

        published: Published = {}
        for partition in Folder(self.spark, edition_path).names("month=*/report=*"):
            month, report_name = (
                unquote(part.partition("=")[2]) for part in partition.split("/")
            )
            published.setdefault(month, {})[report_name] = f"{edition_path}/{partition}"
        replaced_months = self.editions.names() if months is None else map(str, months)
        self._name(dict.fromkeys(replaced_months) | dict.fromkeys(published, edition))
        log.info("Published %s", published)
        return published

    def withdraw(self, months: Collection[date]) -> None:
        """Unpublish the given months without deleting their files."""
        if months:
            self._name(dict.fromkeys(map(str, months)))
            log.info(
                "Withdrew the reports of %s",
                ", ".join(f"{month:%B %Y}" for month in months),
            )

    def read(self, span: Span | None = None) -> DataFrame:
        """Read the current edition of every month, or of the months that overlap ``span``."""
        months = span and list(map(str, self._calendar.months(span)))
        paths_by_format = defaultdict(list)
        for edition, format, month in self.editions.read(months).dropna().collect():
            paths_by_format[format].append(
                f"{self.path}/edition={edition}/month={month}"
            )
        scans = (
            self.spark.read.options(basePath=self.path, **get_format_options(format))
            .schema(schemas.to_ddl(schemas.REPORT))
            .load(paths, format)
            .select(*schemas.REPORT)
            for format, paths in paths_by_format.items()
        )
        df = reduce(
            DataFrame.union, scans, create_literal_df(self.spark, [], schemas.REPORT)
        )
        # Spark writes empty strings and nulls to the same default partition.
        return df.fillna("", ["report"])

    def superseded_folders(self) -> list[str]:
        """List month partitions of old or incomplete editions, for lifecycle policies to expire."""
        current_editions = {
            f"month={row.month}": row.edition for row in self.editions.read().collect()
        }
        latest_edition = (
            f"edition={max(filter(None, current_editions.values()), default='')}"
        )
        partitions = Folder(self.spark, self.path).names("edition=*/month=*")
        return [
            f"{self.path}/{edition}/{month}"
            for edition, month in (partition.split("/") for partition in partitions)
            if edition <= latest_edition
            and edition != f"edition={current_editions.get(month)}"
        ]

    def _name(self, edition_by_month: Mapping[str, str | None]) -> None:
        rows = (
            {"edition": edition, "format": self._format, "month": month}
            for month, edition in edition_by_month.items()
        )
        self.editions.recover()
        self.editions.overwrite(create_literal_df(self.spark, rows, _EDITIONS_SCHEMA))
