"""Time ranges and helpers for bucketing events by day, month and load window.

All timestamps are instants. Day and month boundaries use the calendar's time zone, never the Spark
session time zone.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta, tzinfo
from itertools import pairwise
from zoneinfo import ZoneInfo

from pingrid.functions.text import literal

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_DAY = 86_400


def timestamp_literal(instant: datetime) -> str:
    """Format a timezone-aware datetime as a SQL timestamp expression."""
    return f"timestamp_micros({(instant - _EPOCH) // MICROSECOND}L)"


def from_micros(micros: int) -> datetime:
    """Convert a Spark ``unix_micros`` value to a UTC datetime."""
    return _EPOCH + micros * MICROSECOND


def epoch_day(time: str) -> str:
    """Return SQL for the number of whole days between the Unix epoch and a timestamp."""
    return f"int(floor(unix_seconds({time}) / {SECONDS_PER_DAY}))"


@dataclass(frozen=True, order=True)
class Span:
    """A half-open time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("The bounds of a time range need a zone")
        if self.start >= self.end:
            raise ValueError(f"The start {self.start} is not before the end {self.end}")

    def __str__(self) -> str:
        return f"{self.start.isoformat()} to {self.end.isoformat()}"

    @classmethod
    def parse(cls, start: str, end: str) -> "Span":
        """Parse a span from two ISO-8601 timestamps."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    def holds(self, time: str) -> str:
        """Return a SQL predicate, eligible for pushdown, that tests if a timestamp is in range."""
        return f"({time} >= {timestamp_literal(self.start)} AND {time} < {timestamp_literal(self.end)})"


def split_span(span: Span, split_points: Iterable[datetime]) -> list[Span]:
    """Split the span into consecutive spans, ignoring split points that are not inside it."""
    inner_points = {point for point in split_points if span.start < point < span.end}
    return [
        Span(*bounds)
        for bounds in pairwise([span.start, *sorted(inner_points), span.end])
    ]


def extent(spans: Sequence[Span]) -> Span | None:
    """Return the smallest span that covers all the spans, or None if the input is empty."""
    return (
        Span(min(s.start for s in spans), max(s.end for s in spans)) if spans else None
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and span.start <= merged[-1].end:
            merged[-1] = Span(merged[-1].start, max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


@dataclass(frozen=True)
class Calendar:
    """The reporting time zone and the tumbling load windows before and after ``anchor``."""

    zone: str = "+05:30"
    anchor: datetime = datetime.fromisoformat("2026-08-01T00:00+05:30")
    window_days: int = 3

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("A load window lasts at least one day")
        object.__setattr__(self, "anchor", self.localize(self.anchor))

    @property
    def timezone(self) -> tzinfo:
        """The time zone, parsed from an offset (``+05:30``) or an IANA name (``Asia/Kolkata``)."""
        if re.fullmatch(r"[-+]\d\d:\d\d", self.zone):
            return datetime.strptime(self.zone, "%z").tzinfo
        return ZoneInfo(self.zone)

    @property
    def window_length(self) -> timedelta:
        """The duration of a load window, counting each day as 24 hours."""
        return timedelta(days=self.window_days)

    def localize(self, dt: datetime) -> datetime:
        """Convert a datetime to UTC, interpreting a naive one in the calendar's time zone."""
        local_tz = self.timezone
        return dt.replace(tzinfo=dt.tzinfo or local_tz).astimezone(UTC)

    def day(self, time: str) -> str:
        """Return SQL for the local date of a timestamp."""
        local_time = f"from_utc_timestamp({time}, {literal(self.zone)})"
        return f"date_from_unix_date({epoch_day(local_time)})"

    def month(self, time: str) -> str:
        """Return SQL for the first day of a timestamp's local month."""
        return f"trunc({self.day(time)}, 'MONTH')"

    def midnight(self, day: str) -> str:
        """Return SQL for the instant at which a local date begins."""
        utc_midnight = f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"
        return f"to_utc_timestamp({utc_midnight}, {literal(self.zone)})"

    def window_start(self, time: str) -> str:
        """Return SQL for the start of the load window that contains a timestamp."""
        elapsed = f"unix_micros({time}) - unix_micros({timestamp_literal(self.anchor)})"
        window_offset = f"pmod({elapsed}, {self.window_length // MICROSECOND}L)"
        return f"timestamp_micros(unix_micros({time}) - {window_offset})"

    def window_end(self, start: str = "window_start") -> str:
        """Return SQL for the end of the load window that begins at ``start``."""
        return f"timestamp_micros(unix_micros({start}) + {self.window_length // MICROSECOND}L)"

    def date_of(self, instant: datetime) -> date:
        """Return the local date of an instant."""
        return instant.astimezone(self.timezone).date()

    def window_of(self, instant: datetime) -> Span:
        """Return the load window that contains an instant."""
        start = (
            self.anchor
            + (instant - self.anchor) // self.window_length * self.window_length
        )
        return Span(start, start + self.window_length)

    def months(self, *spans: Span) -> list[date]:
        """Return the first day of each local month that overlaps the spans, in sorted order."""
        month_starts = set()
        for span in spans:
            cursor = span.start
            while cursor < span.end:
                month_starts.add(month := self.date_of(cursor).replace(day=1))
                cursor = self.month_span(month).end
        return sorted(month_starts)

    def month_span(self, day: date) -> Span:
        """Return the span of the local month that contains a date."""
        month_start = datetime(day.year, day.month, 1)
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        return Span(self.localize(month_start), self.localize(next_month_start))

    def whole_months(self, span: Span) -> Span:
        """Expand the span to local month boundaries."""
        first, last = (
            t.astimezone(self.timezone) for t in (span.start, span.end - MICROSECOND)
        )
        return Span(self.month_span(first).start, self.month_span(last).end)
