"""Log archive partitioned by day, so a load scans only its window instead of the full history::

request_logs/log_day=2026-10-30/delivery=monday/part-....parquet
"""

import re
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pingrid.execution import run_concurrently
from pingrid.frames import create_literal_df
from pingrid.functions.time import Calendar
from pingrid.sinks.partitions import Journal, PartitionedDataset
from pingrid.sinks.response_index import ResponseIndex
from pingrid.sources import Inputs, Source
from pingrid.sources.inputs import EVENT_TIME_COLUMNS, SCHEMAS

DAY, DELIVERY = "log_day", "delivery"


class Archive:
    """Stores requests, responses, searches and submissions in separate folders under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, calendar: Calendar = Calendar()
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.calendar = calendar
        self.response_index = ResponseIndex(spark, f"{self.root}/response_index")
        self.deliveries = Journal(
            spark, f"{self.root}/deliveries", {"archived_at": "timestamp"}
        )

    @property
    def sources(self) -> dict[str, Source]:
        """The archived logs as job input sources."""
        return {
            name: Source(
                f"{self.root}/{name}",
                day_column=DAY,
                zone=self.calendar.zone,
                declared_types=True,
            )
            for name in EVENT_TIME_COLUMNS
        }

    def take(self, delivery: str, logs: Mapping[str, DataFrame]) -> bool:
        """Archive all rows and columns of the given logs, and update the response index.

        Rows with no event time go to the null partition. Return False without writing if
        ``delivery`` is already archived. Retrying an interrupted one overwrites its partial output.
        """
        if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
            raise ValueError(
                f"A delivery is named by letters, digits and ._-, not {delivery!r}"
            )
        if unknown := sorted(logs.keys() - EVENT_TIME_COLUMNS.keys()):
            raise ValueError(
                f"The archive keeps {list(EVENT_TIME_COLUMNS)}, not {unknown}"
            )
        if delivery in self.deliveries.entries():
            return False
        tasks = (
            partial(self._store, name, logs.get(name), delivery)
            for name in EVENT_TIME_COLUMNS
        )
        run_concurrently(self.spark, *tasks)
        self.response_index.extend(Inputs(self.spark, self.sources))
        self.deliveries.add([{"archived_at": datetime.now(UTC)}], delivery)
        return True

    def _store(self, name: str, df: DataFrame | None, delivery: str) -> None:
        if df is None:
            df = create_literal_df(self.spark, [], SCHEMAS[name])
        day = expr(self.calendar.day(EVENT_TIME_COLUMNS[name]))
        schema = {**SCHEMAS[name], DAY: "date", DELIVERY: "string"}
        rule = f"days at {self.calendar.zone}"
        dataset = PartitionedDataset(
            self.spark, f"{self.root}/{name}", schema, [DAY, DELIVERY], rule
        )
        dataset.overwrite(df.withColumns({DAY: day, DELIVERY: lit(delivery)}))
