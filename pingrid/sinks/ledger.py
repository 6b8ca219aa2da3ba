"""The persisted run ledger, with one row per job and load window."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from pingrid import schemas
from pingrid.frames import collect_spans
from pingrid.functions.text import literal
from pingrid.functions.time import MICROSECOND, Calendar, Span, split_span
from pingrid.operators.merging import get_latest_per_key
from pingrid.operators.windows import (
    SUCCESS,
    WINDOW_KEY,
    latest_successful_windows,
    next_windows,
)
from pingrid.sinks.partitions import Journal

# Journal entry name for rows imported from a legacy system. It sorts before every update.
_IMPORTED_VERSION = "0-imported"


@dataclass(frozen=True)
class Window:
    """A load window and its cursor, the highest request id loaded for it."""

    span: Span
    last_processed_id: int = 0

    def advanced_to(self, last_id: int | None) -> "Window":
        """Return the window with its cursor at ``last_id``, or unchanged if None (no requests)."""
        return self if last_id is None else Window(self.span, last_id)


def _get_single_window(windows: DataFrame) -> Window | None:
    """Collect a single job's only row as a Window, or return None if there is no row."""
    return next(
        (Window(*row) for row in collect_spans(windows, "last_processed_id")), None
    )


class Ledger:
    """Append-only run ledger. Updates add a new row version, so a crash cannot corrupt it."""

    def __init__(self, versions: Journal, calendar: Calendar) -> None:
        self._versions = versions
        self._calendar = calendar

    def read(self, job_name: str | None = None) -> DataFrame:
        """Return the latest version of each row, optionally filtered to one job."""
        versions = self._versions.read(with_entry=True)
        if job_name is not None:
            versions = versions.filter(f"job_name = {literal(job_name)}")
        return get_latest_per_key(versions, WINDOW_KEY, ["entry"]).drop("entry")

    def take_over(self, legacy_ledger: DataFrame) -> None:
        """Import a legacy system's ledger as the initial state."""
        self._versions.add(legacy_ledger, _IMPORTED_VERSION)

    def record(self, job_name: str, status: str, windows: Sequence[Window]) -> None:
        """Atomically upsert the rows for the given windows."""
        now = datetime.now(UTC)
        rows = (
            (
                job_name,
                window.span.start,
                window.span.end,
                window.last_processed_id,
                status,
                now,
            )
            for window in windows
        )
        self._versions.add([dict(zip(schemas.LEDGER, row)) for row in rows])

    def next_window(self, job_name: str) -> Window | None:
        """Return the job's unfinished window or the one after its latest; None for a new job."""
        upcoming = next_windows(
            self.read(job_name), {}, self._calendar, datetime.now(UTC)
        )
        return _get_single_window(upcoming)

    def latest_successful_window(self, job_name: str) -> Window | None:
        """Return the job's latest successfully loaded window, if any."""
        return _get_single_window(latest_successful_windows(self.read(job_name)))

    def close_gap(self, job_name: str, gap: Window) -> None:
        """Mark a gap, and every unfinished window within it, as successfully loaded.

        A window that extends past the gap is left unchanged, since it may be the job's next. If it
        starts with the gap, the gap is recorded one microsecond earlier to avoid a key collision.
        """
        span = gap.span
        valid_df = self.read(job_name).filter("window_start < window_end")
        windows = [
            window
            for (window,) in collect_spans(valid_df.filter(span.holds("window_start")))
        ]
        reserved_starts = {window.start for window in windows if window.end > span.end}
        if span.start in reserved_starts:
            span = Span(span.start - MICROSECOND, span.end)
        bounds = {
            bound for window in windows for bound in (window.start, window.end)
        } - reserved_starts
        subwindows = [
            Window(subspan, gap.last_processed_id)
            for subspan in split_span(span, bounds)
        ]
        self.record(job_name, SUCCESS, subwindows)
