"""Operators on the load window ledger: scheduling, progress tracking and gap detection."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.execution import broadcast_if_small, prepare_lookup_table, settle
from pingrid.frames import create_literal_df, aggregate_by
from pingrid.functions.text import literal
from pingrid.functions.time import (
    SECONDS_PER_DAY,
    Calendar,
    epoch_day,
    from_micros,
    timestamp_literal,
)
from pingrid.operators.merging import get_latest_per_key

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
WINDOW_KEY = ["job_name", "window_start"]

_IS_SUCCESSFUL = f"status = '{SUCCESS}'"
_WINDOW_ORDER_COLUMNS = ["window_end", "window_start"]
_DAY_BUCKET = "floor(day / 32)"
_MONTH_NAMES = """'january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                  'september', 'october', 'november', 'december'"""


def assign_windows(
    rows: DataFrame, calendar: Calendar, time: str = "created_at"
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the load window containing each row's timestamp."""
    with_start = rows.selectExpr("*", f"{calendar.window_start(time)} AS window_start")
    return with_start.selectExpr("*", f"{calendar.window_end()} AS window_end")


def latest_successful_windows(ledger: DataFrame) -> DataFrame:
    """Return the latest successfully loaded window for each job."""
    return get_latest_per_key(
        ledger.filter(_IS_SUCCESSFUL).drop("status"),
        ["job_name"],
        _WINDOW_ORDER_COLUMNS,
    )


def get_initial_start(
    requests: DataFrame, calendar: Calendar, now: datetime
) -> datetime:
    """Return a job's default start: the earliest request, or one window before ``now`` if none exist."""
    (earliest,) = requests.selectExpr("unix_micros(min(created_at))").first()
    return now - calendar.window_length if earliest is None else from_micros(earliest)


def next_windows(
    ledger: DataFrame,
    initial_starts: Mapping[str, datetime],
    calendar: Calendar,
    now: datetime,
) -> DataFrame:
    """Return the next window to load for each job, and whether it has ended by ``now``.

    This is the job's latest window if it is unfinished, and otherwise the following one. A job that
    appears only in ``initial_starts`` begins at the time given there.
    """
    if initial_starts:
        seed_rows = create_literal_df(
            ledger.sparkSession,
            (
                {"job_name": name, "window_end": start}
                for name, start in initial_starts.items()
            ),
            {"job_name": "string", "window_end": "timestamp"},
        )
        ledger = ledger.unionByName(seed_rows, allowMissingColumns=True)
    latest = get_latest_per_key(
        ledger, ["job_name"], ["status IS NOT NULL", *_WINDOW_ORDER_COLUMNS]
    )
    is_unfinished = f"coalesce(status IN ('{RUNNING}', '{FAILED}'), false)"
    return latest.selectExpr(
        "job_name",
        f"IF({is_unfinished}, window_start, window_end) AS window_start",
        f"IF({is_unfinished}, window_end, {calendar.window_end('window_end')}) AS window_end",
        f"IF({is_unfinished}, last_processed_id, 0L) AS last_processed_id",
        f"{is_unfinished} AS is_resume",
    ).selectExpr("*", f"window_end <= {timestamp_literal(now)} AS is_due")


def explode_window_months(windows: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per window and month it overlaps, flagging whether it reaches the month's end."""
    first_month = calendar.month("window_start")
    last_month = calendar.month("timestamp_micros(unix_micros(window_end) - 1)")
    max_month_offset = f"int(months_between({last_month}, {first_month}))"
    return (
        windows.filter(f"{first_month} <= {last_month}")
        .selectExpr("*", f"explode(sequence(0, {max_month_offset})) AS _later")
        .selectExpr("* EXCEPT (_later)", f"add_months({first_month}, _later) AS month")
        .selectExpr(
            "*",
            f"elt(month(month), {_MONTH_NAMES}) || '_' || year(month) AS month_label",
            f"window_end >= {calendar.midnight('add_months(month, 1)')} AS closes_month",
        )
    )


def find_expired_months(
    reports: DataFrame, ledger: DataFrame, job_name: str, calendar: Calendar
) -> DataFrame:
    """Return published months whose following month is both loaded through its end and published."""
    published = reports.select("month").distinct()
    loaded = ledger.filter(f"job_name = {literal(job_name)} AND {_IS_SUCCESSFUL}")
    closed = published.join(
        explode_window_months(loaded, calendar).filter("closes_month"), "month", "semi"
    )
    return published.join(
        closed.selectExpr("add_months(month, -1) AS month"), "month", "semi"
    )


def join_windows(
    rows: DataFrame, windows: DataFrame, time: str = "created_at"
) -> DataFrame:
    """Join each row to every window containing its timestamp. Windows may overlap.

    A plain range join would compare every row with every window. Exploding each window into the
    days it covers turns this into an equi-join.
    """
    days = f"sequence({epoch_day('window_start')}, {epoch_day('window_end')})"
    windows_by_day = windows.filter("window_start < window_end").selectExpr(
        "*", f"explode({days}) AS _day"
    )
    return (
        rows.selectExpr("*", f"{epoch_day(time)} AS _day")
        .join(
            prepare_lookup_table(windows_by_day, "128 + octet_length(job_name)"), "_day"
        )
        .filter(f"{time} >= window_start AND {time} < window_end")
        .drop("_day")
    )


def count_in_windows(
    windows: DataFrame, rows: DataFrame, **conditions: str
) -> DataFrame:
    """Add one column per named condition, counting the matching rows created in each window."""
    counts = (
        join_windows(rows, windows)
        .groupBy(*WINDOW_KEY)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return windows.join(counts, WINDOW_KEY, "left").fillna(0, list(conditions))


def pending_requests(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window's requests past its cursor. Late requests are assigned by timestamp, not id."""
    return join_windows(requests, windows).filter("id > last_processed_id")


def window_progress(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each window's total and processed requests. An empty window is 100% complete."""
    counts = count_in_windows(
        ledger, requests, total_rows="true", done_rows="id <= last_processed_id"
    )
    return counts.selectExpr(
        *WINDOW_KEY,
        "status",
        "total_rows",
        "done_rows",
        "coalesce(try_divide(100D * done_rows, total_rows), 100D) AS percent_done",
    )


def with_first_request(windows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``first_id`` and ``first_created_at`` of the first request at or after each window's start.

    The timeline is split at every midnight and window start, and one pass finds the first request
    in each slice. The slices are then scanned in reverse, partitioned by blocks of days. Each block
    also receives the earliest request from all later blocks, as a fallback if it has none.
    """
    starts = windows.selectExpr(
        "window_start AS since", f"{epoch_day('window_start')} AS day"
    )
    split_points, metrics = settle(
        aggregate_by(starts, ["day"], {"cuts": "collect_set(since)"}),
        size="sum(48 + 8 * size(cuts))",
        first_block=f"coalesce(min({_DAY_BUCKET}), 0)",
    )
    slice_start = f"""coalesce(array_max(filter(cuts, cut -> cut <= created_at)),
                               timestamp_seconds(day * {SECONDS_PER_DAY}L))"""
    slices = (
        requests.selectExpr("id", "created_at", f"{epoch_day('created_at')} AS day")
        .filter(f"{_DAY_BUCKET} >= {metrics['first_block']}")
        .join(broadcast_if_small(split_points, metrics["size"]), "day", "left")
        .groupBy("day", expr(f"{slice_start} AS since"))
        .agg(expr("min(struct(created_at, id)) AS first"))
        .selectExpr(
            "*", f"explode(sequence({metrics['first_block']}, {_DAY_BUCKET})) AS block"
        )
        .groupBy("block", expr(f"IF(block = {_DAY_BUCKET}, since, NULL) AS since"))
        .agg(expr("min(first) AS first"))
    )
    start_markers = split_points.selectExpr(
        f"{_DAY_BUCKET} AS block", "explode(cuts) AS since"
    )
    descending_window = "OVER (PARTITION BY block ORDER BY since DESC NULLS FIRST)"
    first_requests = (
        slices.unionByName(start_markers, allowMissingColumns=True)
        .selectExpr("*", f"min(first) {descending_window} AS next")
        .filter("first IS NULL")
        .selectExpr(
            "since AS window_start",
            "next.id AS first_id",
            "next.created_at AS first_created_at",
        )
    )
    return windows.join(first_requests, "window_start")


def count_rows_missed_by_seek(
    windows: DataFrame, all_requests: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add each window's first request and ``missed_rows``, the count of its requests with a lower id.

    Ids increase in arrival order rather than event-time order, so seeking by id skips these rows.
    """
    windows_with_first, _ = settle(with_first_request(windows, all_requests))
    return count_in_windows(windows_with_first, requests, missed_rows="id < first_id")


def find_ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Return the maximal ranges within each job's span that no successful window covers."""
    coverage_delta = f"int({_IS_SUCCESSFUL})"
    time_window = "OVER (PARTITION BY job_name ORDER BY moment)"
    boundaries = (
        ledger.filter("window_start < window_end")
        .selectExpr(
            "job_name",
            f"stack(2, window_start, {coverage_delta}, window_end, -{coverage_delta}) AS (moment, change)",
        )
        .groupBy("job_name", "moment")
        .agg(expr("sum(change) AS change"))
        .selectExpr(
            "*",
            f"sum(change) {time_window} = 0 AND lead(moment) {time_window} IS NOT NULL AS uncovered",
        )
    )
    return (
        boundaries.selectExpr(
            "*", f"uncovered != lag(uncovered, 1, false) {time_window} AS turns"
        )
        .filter("turns")
        .selectExpr("*", f"lead(moment) {time_window} AS window_end")
        .filter("uncovered")
        .selectExpr("job_name", "moment AS window_start", "window_end")
    )
