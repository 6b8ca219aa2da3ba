"""Detect data that needs reloading: ranges and batches with late responses, and ledger gaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.execution import MEGABYTE, broadcast_if_small, settle
from pingrid.frames import aggregate_by
from pingrid.functions.time import Calendar, Span, timestamp_literal
from pingrid.operators.skew import salted_join
from pingrid.operators.windows import (
    assign_windows,
    count_in_windows,
    join_windows,
    find_ledger_gaps,
)

RANGE_COLUMNS = ["window_start", "window_end"]
ARRIVAL_KEY = ["feed", "id"]
WINDOW_BATCH_KEY = ["window_start", "batch"]
SCHEDULED = "scheduled"
NO_LOGS = "no_logs"
LOADED = "loaded"

# Broadcast up to a million changed timestamps to avoid shuffling the stored rows.
_TIME_BYTES = 32
_BROADCAST_TIMES_BYTES = 32 * MEGABYTE


def response_marks(
    classified: DataFrame, calendar: Calendar, span: Span | None
) -> DataFrame:
    """Return a load's request and response counts per window, with windows clipped to ``span``.

    ``requests`` counts distinct requests and ``answered_rows`` counts request-response pairs.
    Unlike timestamps, these counts also reveal responses that are backdated or have no timestamp.
    """
    df = assign_windows(classified.filter("feed = 'request'"), calendar)
    if span:
        start = expr(f"greatest(window_start, {timestamp_literal(span.start)})")
        end = expr(f"least(window_end, {timestamp_literal(span.end)})")
        df = df.withColumns({"window_start": start, "window_end": end})
    aggregations = {
        "requests": "count(DISTINCT id)",
        "answered_rows": "count_if(answered)",
    }
    return aggregate_by(df, RANGE_COLUMNS, aggregations)


def _with_response_count(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each request's response count as ``answers`` (null if it has no responses)."""
    response_counts = aggregate_by(responses, ["requestid"], {"answers": "count(*)"})
    return salted_join(requests, response_counts, ["requestid"], unique_right=True)


def count_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's key, timestamp and response count (``answers``, null if none)."""
    request_keys = requests.select("requestid", *ARRIVAL_KEY, "created_at")
    return _with_response_count(request_keys, responses).drop("requestid")


def outgrown_marks(
    marks: DataFrame, requests: DataFrame, responses: DataFrame | None = None
) -> DataFrame:
    """Return updated marks for ranges that have ``gained`` responses since they were loaded.

    Ranges that have lost requests are excluded, since reloading would drop those requests' hits.
    Omit ``responses`` if ``requests`` is the output of ``count_responses``.
    """
    response_counts = requests
    if responses is not None:
        response_counts = _with_response_count(
            requests.select("requestid", "created_at"), responses
        )
    current_marks = aggregate_by(
        join_windows(
            response_counts, marks.selectExpr(*RANGE_COLUMNS, "'' AS job_name")
        ),
        RANGE_COLUMNS,
        {"requests": "count(*)", "answered_rows": "sum(answers)"},
    )
    previous_marks = marks.withColumnsRenamed(
        {"requests": "requests_then", "answered_rows": "seen"}
    )
    return (
        current_marks.join(previous_marks, RANGE_COLUMNS)
        .filter("answered_rows > seen AND requests >= requests_then")
        .selectExpr(*current_marks.columns, "answered_rows - seen AS gained")
    )


def find_changed_timestamps(
    loaded: DataFrame, response_counts: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each ``created_at`` where the logs differ from the loaded rows, broadcast if small.

    ``response_counts`` is the output of ``count_responses``. Hits store no id, so only the timestamp
    links them to a request or search that was added, was removed or has a different response count.
    """
    key_cols = [*ARRIVAL_KEY, "created_at"]
    signed_counts = (
        loaded.selectExpr(
            *key_cols, "-1L AS copies", "IF(answered, -1L, 0L) AS answers"
        )
        .union(
            response_counts.selectExpr(
                *key_cols, "coalesce(answers, 1L)", "coalesce(answers, 0L)"
            )
        )
        .union(sessions.selectExpr(*key_cols, "1L", "0L"))
    )
    diff = aggregate_by(
        signed_counts, key_cols, {"differs": "(sum(copies) != 0 OR sum(answers) != 0)"}
    )
    changed = diff.filter("differs").select("created_at").distinct()
    timestamps, metrics = settle(changed, times="count(*)")
    return broadcast_if_small(
        timestamps, metrics["times"] * _TIME_BYTES, _BROADCAST_TIMES_BYTES
    )


def select_arrivals(classified: DataFrame) -> DataFrame:
    """Return the requests and searches in a micro-batch with their response counts (``answers``).

    Per-window counts are not sufficient because the log also contains rows not yet streamed.
    """
    return aggregate_by(
        classified, [*ARRIVAL_KEY, "created_at"], {"answers": "count_if(answered)"}
    )


def recount_arrivals(
    arrivals: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    sessions: DataFrame | None,
) -> DataFrame:
    """Return the arrivals with their current response count (``answers``) and its delta (``gained``).

    Both are null for rows that are no longer in the source log.
    """
    current_counts = _with_response_count(
        requests.select("requestid", "id"), responses
    ).selectExpr("'request' AS feed", "id", "coalesce(answers, 0) AS answers")
    if sessions is not None:
        current_counts = current_counts.union(sessions.selectExpr("feed", "id", "0L"))
    recounted = arrivals.withColumnRenamed("answers", "seen").join(
        current_counts, ARRIVAL_KEY, "left"
    )
    return recounted.selectExpr("* EXCEPT (seen)", "answers - seen AS gained")


def find_stale_window_batches(recounted: DataFrame) -> DataFrame:
    """Return the (window, batch) pairs that have ``gained`` responses.

    Pairs that have lost a row or a response are excluded, since reloading them would drop hits.
    """
    aggregations = {
        "gained": "sum(gained)",
        "has_lost": "any(gained IS NULL OR gained < 0)",
    }
    window_batches = aggregate_by(
        recounted, [*WINDOW_BATCH_KEY, "window_end"], aggregations
    )
    return window_batches.filter("gained > 0 AND NOT has_lost").drop("has_lost")


def classify_ledger_gaps(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Label each gap from ``find_ledger_gaps`` with its backfill ``outcome``.

    A gap at the end of the job's span is ``scheduled`` and left to the next run. A gap that has no
    requests, or starts before the earliest request, is ``no_logs``: its hits cannot be rebuilt.
    """
    gaps = count_in_windows(find_ledger_gaps(ledger), requests, request_rows="true")
    valid_windows = ledger.filter("window_start < window_end")
    with_span_end = gaps.join(
        aggregate_by(valid_windows, ["job_name"], {"span_end": "max(window_end)"}),
        "job_name",
    )
    logs_start = requests.selectExpr("min(created_at)").scalar()
    return with_span_end.withColumn("logs_start", logs_start).selectExpr(
        "job_name",
        *RANGE_COLUMNS,
        f"""CASE WHEN window_end >= span_end THEN '{SCHEDULED}'
                 WHEN request_rows = 0 OR window_start < logs_start THEN '{NO_LOGS}'
                 ELSE '{LOADED}' END AS outcome""",
    )
