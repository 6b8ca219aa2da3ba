"""An output table with one partition directory per load window::

    hits/load_window=2026-10-30/part-....parquet

Reloading a window overwrites its partition. Each row also records the ``batch`` that wrote it,
which makes writes idempotent: a replayed batch replaces the rows it wrote before.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pingrid.files import Folder
from pingrid.frames import conform_to_schema, create_literal_df
from pingrid.functions.text import literal
from pingrid.functions.time import MICROSECOND, Calendar, Span
from pingrid.schemas import Schema
from pingrid.sinks.partitions import PartitionedDataset

WINDOW, BATCH = "load_window", "batch"

# Batch name for rows written without an explicit batch.
_DEFAULT_BATCH_NAME = "load"


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and file format.

    ``time`` is the event time column that determines a row's window; rows without an event time
    share one partition. ``folders`` lists additional partition columns, whose values must not be
    null or empty. A ``sparse`` table has few rows relative to the input and is rebalanced by its
    partition columns, so that tasks do not each write tiny files.
    """

    schema: Schema
    time: str | None = None
    folders: Sequence[str] = ()
    format: str = "parquet"
    sparse: bool = False


@dataclass(frozen=True)
class Batch:
    """The name of a batch of appended rows, and whether the batch may be a replay."""

    name: str
    may_repeat: bool = field(default=True, compare=False)

    @property
    def owns(self) -> str:
        """SQL predicate matching the rows written by this batch."""
        return f"{BATCH} = {literal(self.name)}"


class Table:
    """A file-based, single-writer table. It reads as empty until its first load.

    If ``view`` is set, a SQL view of that name exposes the layout's columns and the current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        calendar: Calendar = Calendar(),
        view: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.calendar = calendar
        self.view = view
        self._time = layout.time or "timestamp(NULL)"
        # CSV files contain only the layout's columns, so the batch becomes a partition column.
        partition_by = [WINDOW, *layout.folders, *[BATCH] * (layout.format == "csv")]
        storage_schema = {**layout.schema, BATCH: "string", WINDOW: "date"}
        rule = f"{calendar.window_days} days from {calendar.anchor}, dated at {calendar.zone}"
        self._files = PartitionedDataset(
            spark,
            self.path,
            storage_schema,
            partition_by,
            rule,
            layout.format,
            one_writer=True,
        )
        self._name_view()

    def read(self, span: Span | None = None, *, with_batch: bool = False) -> DataFrame:
        """Read all rows, or those within ``span``. Columns added later are null in older rows.

        The result references the current files, so materialize it before they are overwritten.
        """
        df = self._files.read(self._windows(span))
        if span:
            df = df.filter(span.holds(self._time))
        return df.select(*self.layout.schema, *[BATCH] * with_batch)

    def read_windows(self, span: Span | None = None) -> DataFrame:
        """Read all rows of the windows that overlap ``span``, including the batch column."""
        return self._files.read(self._windows(span)).drop(WINDOW)

    def has_windows(self, span: Span | None = None) -> bool:
        """Return whether any stored window overlaps ``span``, without opening any files."""
        return bool(self._windows(span))

    def recover(self) -> None:
        """Complete an interrupted commit. Every write calls this first.

        A read-modify-write job must call this before reading. Other readers see the complete
        change without recovery, so they do not need write permission.
        """
        self._files.recover()

    def append(
        self, df: DataFrame, batch: Batch | None = None, span: Span | None = None
    ) -> None:
        """Append rows, replacing any left by an earlier full or partial write of ``batch``.

        If all attempts at the batch fall within a known ``span``, only its windows are scanned.
        """
        self.recover()
        dataset = self._files
        new_df = self._filed(
            df.drop(BATCH), batch.name if batch else _DEFAULT_BATCH_NAME
        )
        if batch and batch.may_repeat and (windows := self._windows(span)):
            if batch_windows := dataset.names_in(
                dataset.read(windows).filter(batch.owns)
            ):
                retained_df = dataset.read(batch_windows).filter(f"NOT {batch.owns}")
                dataset.overwrite(
                    self._gathered(
                        new_df.filter(dataset.among(batch_windows)).union(retained_df)
                    ),
                    batch_windows,
                )
                new_df = new_df.filter(~dataset.among(batch_windows))
        dataset.append(self._gathered(new_df))
        self._name_view()

    def replace(self, df: DataFrame, span: Span | None = None) -> None:
        """Overwrite ``span``, or the whole table, with ``df``, even if ``df`` is empty.

        Only overlapping windows are written. Partly covered windows keep rows outside the span.
        """
        self.recover()
        windows = self._windows(span)
        new_df = self._filed(df)
        if span:
            new_df = new_df.filter(span.holds(self._time))
            boundary_windows = {
                self._window_at(span.start - MICROSECOND),
                self._window_at(span.end),
            }
            if partial_windows := boundary_windows.intersection(windows):
                new_df = new_df.union(
                    self._files.read(partial_windows).filter(
                        f"NOT {span.holds(self._time)}"
                    )
                )
        self._files.overwrite(self._gathered(new_df), windows)
        self._name_view()

    def replace_batches(
        self, df: DataFrame, batch_windows_df: DataFrame, span: Span
    ) -> None:
        """Within ``span``, replace rows matching ``batch_windows_df`` with ``df``; keep the rest.

        Each (``batch``, ``window_start``) pair identifies the rows one batch wrote to one window.
        The new rows carry their batch name, so the batch can still be replayed.
        """
        self.recover()
        keys_df = batch_windows_df.selectExpr(
            BATCH, f"{self.calendar.day('window_start')} AS {WINDOW}"
        )
        retained_df = self._filed(self.read(span, with_batch=True)).join(
            keys_df, [BATCH, WINDOW], "anti"
        )
        self.replace(retained_df.unionByName(self._filed(df)), span)

    def replace_times(
        self, df: DataFrame, event_times_df: DataFrame, span: Span
    ) -> None:
        """Within ``span``, replace rows matching ``event_times_df`` with ``df``; keep the rest."""
        self.recover()
        retained_df = self.read(span, with_batch=True).join(
            event_times_df, self._time, "anti"
        )
        self.replace(self._filed(retained_df).union(self._filed(df)), span)

    def clear(self, span: Span | None = None) -> None:
        """Delete all rows, or those within ``span``."""
        self.recover()
        if self.has_windows(span):
            self.replace(create_literal_df(self.spark, [], self.layout.schema), span)

    def replace_windows(self, df: DataFrame) -> None:
        """Overwrite only the windows that have rows in ``df`` (dynamic partition overwrite)."""
        self.recover()
        self._files.overwrite(self._gathered(self._filed(df)))
        self._name_view()

    def compact(self, span: Span | None = None) -> None:
        """Compact the span's windows into fewer, larger files. Run after many small batches."""
        self._files.compact(self._windows(span))

    def superseded_folders(self) -> list[str]:
        """List directories that retain rows which were deleted, or replaced during recovery."""
        return self._files.superseded_folders()

    def _window_at(self, timestamp: datetime) -> str:
        return self.calendar.date_of(
            self.calendar.window_of(timestamp).start
        ).isoformat()

    def _windows(self, span: Span | None) -> list[str]:
        """List the stored windows that overlap ``span``."""
        if not span:
            return self._files.names()
        first = self._window_at(span.start)
        last = self._window_at(span.end - MICROSECOND)
        return [window for window in self._files.names() if first <= window <= last]

    def _filed(self, df: DataFrame, batch_name: str = _DEFAULT_BATCH_NAME) -> DataFrame:
        """Conform ``df`` to the storage schema, preserving any existing batch names."""
        return conform_to_schema(
            df, {**self.layout.schema, BATCH: "string"}
        ).selectExpr(
            *self.layout.schema,
            f"coalesce({BATCH}, {literal(batch_name)}) AS {BATCH}",
            f"{self.calendar.day(self.calendar.window_start(self._time))} AS {WINDOW}",
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self._files.by) if self.layout.sparse else df

    def _name_view(self) -> None:
        """Register the view. Each query relists the files, so it changes only with the schema."""
        if not self.view:
            return
        schema, stored_columns, source = self.layout.schema, [], "range(0)"
        folder = Folder(self.spark, self.path)
        if folder.names(f"{WINDOW}=*"):
            source = f"parquet.`{folder.address}`"
            if schema.keys() - set(
                stored_columns := self.spark.sql(f"SELECT * FROM {source}").columns
            ):
                source += " WITH ('mergeSchema' = 'true')"
                stored_columns = self.spark.sql(f"SELECT * FROM {source}").columns
        select_list = ", ".join(
            f"CAST({name if name in stored_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {select_list} FROM {source}"
        )
