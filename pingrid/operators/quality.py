"""Data quality metrics that track dropped rows and missing locations and responses."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from pingrid.execution import settle, stage
from pingrid.frames import aggregate_by
from pingrid.functions.points import POINT_KEY
from pingrid.functions.time import Calendar
from pingrid.operators.classification import DISPOSITION_COUNTS, IS_KEPT
from pingrid.operators.enrichment import IS_UNRESOLVED
from pingrid.operators.merging import count_changes
from pingrid.operators.skew import salted_join
from pingrid.operators.windows import assign_windows

_IS_COMPLETE = "pincode IS NOT NULL AND district IS NOT NULL AND state IS NOT NULL"

# Aggregations keyed by output column, for enriched activity and matched submissions respectively.
COMPLETENESS_COUNTS = {
    "complete_rows": f"count_if({IS_KEPT} AND {_IS_COMPLETE})",
    "partial_rows": f"count_if({IS_KEPT} AND NOT ({_IS_COMPLETE} OR {IS_UNRESOLVED}))",
    "unresolved_rows": f"count_if({IS_KEPT} AND {IS_UNRESOLVED})",
}
MATCH_COUNTS = {
    "exact_rows": "count_if(match_type = 'exact')",
    "buffer_rows": "count_if(match_type = 'buffer')",
    "unmatched_rows": "count_if(match_type IS NULL)",
}


def disposition_counts(classified_df: DataFrame) -> DataFrame:
    """Count kept and dropped rows per endpoint."""
    kept_on_error = f"count_if({IS_KEPT} AND was_error)"
    aggregations = {
        "total_rows": "count(*)",
        **DISPOSITION_COUNTS,
        "kept_on_error": kept_on_error,
    }
    return aggregate_by(classified_df, ["feed", "api_type"], aggregations)


def completeness_counts(enriched_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Count hits with all, some or none of pincode, district and state, per load window."""
    hits = assign_windows(enriched_df.filter(IS_KEPT), calendar)
    return aggregate_by(
        hits, ["window_start"], {"total_rows": "count(*)", **COMPLETENESS_COUNTS}
    )


def match_counts(matched_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Count submissions matched by containment, matched by distance or unmatched, per load window."""
    distinct_points = f"count(DISTINCT {', '.join(POINT_KEY)})"
    return aggregate_by(
        assign_windows(matched_df, calendar, "server_created_at"),
        ["window_start"],
        {"total_rows": "count(*)", **MATCH_COUNTS, "distinct_points": distinct_points},
    )


def monthly_row_counts(df: DataFrame, calendar: Calendar, time: str) -> DataFrame:
    """Count all rows and rows with a pincode per month. Null timestamps get a null month."""
    with_month = df.selectExpr(f"{calendar.month(time)} AS month", "pincode")
    return aggregate_by(
        with_month,
        ["month"],
        {"row_count": "count(*)", "pincode_rows": "count(pincode)"},
    )


def pincode_agreement(located_df: DataFrame) -> DataFrame:
    """Compare the payload pincode with the boundary-derived pincode, per endpoint."""
    conditions = {
        "agree_rows": "pincode = place.pincode",
        "differ_rows": "pincode != place.pincode",
        "payload_only_rows": "pincode IS NOT NULL AND place.pincode IS NULL",
        "boundary_only_rows": "pincode IS NULL AND place.pincode IS NOT NULL",
        "neither_rows": "pincode IS NULL AND place.pincode IS NULL",
    }
    return aggregate_by(
        located_df,
        ["api_type"],
        {name: f"count_if({condition})" for name, condition in conditions.items()},
    )


def window_summaries(
    classified_df: DataFrame, submissions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count rows by disposition, and located submissions, per load window."""
    submission_events = submissions.selectExpr(
        "server_created_at AS created_at", "'submission' AS disposition"
    )
    events = (
        classified_df.select(submission_events.columns)
        .union(submission_events)
        .filter("created_at IS NOT NULL")
    )
    return aggregate_by(
        assign_windows(events, calendar),
        ["window_start", "window_end"],
        {
            **DISPOSITION_COUNTS,
            "submission_rows": "count_if(disposition = 'submission')",
        },
    )


def orphan_submissions(
    submissions: DataFrame,
    surveys: DataFrame,
    calendar: Calendar,
    sample_size: int = 10,
) -> DataFrame:
    """Count submissions with no matching survey per load window, listing the lowest survey ids."""
    orphans = (
        assign_windows(submissions, calendar, "server_created_at")
        .groupBy("window_start", "survey_id")
        .count()
        .join(surveys.selectExpr("id AS survey_id"), "survey_id", "left_anti")
    )
    counts_by_survey, _ = settle(orphans.filter("window_start IS NOT NULL"))
    rank = "row_number() OVER (PARTITION BY window_start ORDER BY survey_id)"
    repeated_ids = f"flatten(collect_list(array_repeat(survey_id, int(least(count, {sample_size})))))"
    sample_ids = aggregate_by(
        counts_by_survey.dropna()
        .selectExpr("*", f"{rank} AS place")
        .filter(f"place <= {sample_size}"),
        ["window_start"],
        {"ids": f"slice(sort_array({repeated_ids}), 1, {sample_size})"},
    )
    return (
        aggregate_by(counts_by_survey, ["window_start"], {"orphan_count": "sum(count)"})
        .join(sample_ids, "window_start", "left")
        .selectExpr(
            "window_start",
            "orphan_count",
            "coalesce(ids, array()) AS sample_survey_ids",
        )
    )


def _with_response_stats(
    requests: DataFrame, responses: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add each request's load window, response count (``answers``) and ``is_late`` flag."""
    response_stats = aggregate_by(
        responses, ["requestid"], {"answers": "count(*)", "last": "max(created_at)"}
    )
    joined_df = salted_join(requests, response_stats, ["requestid"], unique_right=True)
    return assign_windows(joined_df, calendar).selectExpr(
        "*", "last >= window_end AS is_late"
    )


def find_late_windows(
    requests: DataFrame, responses: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return load windows with ``late_requests``: requests with a response after the window ended."""
    late_requests = _with_response_stats(requests, responses, calendar).filter(
        "is_late"
    )
    return aggregate_by(late_requests, ["window_start"], {"late_requests": "count(*)"})


def repair_summary(
    late_windows: DataFrame,
    hits: tuple[DataFrame, DataFrame],
    rejects: tuple[DataFrame, DataFrame],
    calendar: Calendar,
) -> DataFrame:
    """Summarize late requests, and hits and rejects before and after a repair, per load window.

    ``late_windows`` comes from ``find_late_windows``. Each table is read once, because diffing the
    hits also counts them.
    """
    count_dfs = (
        late_windows.selectExpr("window_start AS created_at", "late_requests"),
        count_changes(*hits, with_copies=True).selectExpr(
            "created_at",
            "copies - change AS hits_before",
            "copies AS hits_after",
            "greatest(change, 0) AS hits_added",
            "greatest(-change, 0) AS hits_removed",
        ),
        rejects[0].selectExpr("created_at", "1L AS rejects_before"),
        rejects[1].selectExpr("created_at", "1L AS rejects_after"),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    aggregations = {
        name: f"sum(coalesce({name}, 0))"
        for name in combined_df.drop("created_at").columns
    }
    return aggregate_by(
        assign_windows(combined_df, calendar), ["window_start"], aggregations
    )


def response_coverage(
    requests: DataFrame, responses: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count requests with missing, single, multiple or late responses, per endpoint."""
    aggregations = {
        "request_rows": "count(*)",
        "unanswered_rows": "count_if(answers IS NULL)",
        "single_rows": "count_if(answers = 1)",
        "multiple_rows": "count_if(answers > 1)",
        "pair_rows": "sum(coalesce(answers, 1))",
        "late_rows": "count_if(is_late)",
    }
    return aggregate_by(
        _with_response_stats(requests, responses, calendar), ["api_type"], aggregations
    )


def detect_daily_volume_anomalies(
    requests: DataFrame, calendar: Calendar, factor: int = 3
) -> DataFrame:
    """Compare each endpoint's daily request count with the median of the previous seven days.

    A day is a ``spike`` or a ``drop`` if it deviates by more than a multiple of ``factor``. Days
    without requests are zero-filled so that outages are detected.
    """
    request_days = requests.selectExpr(
        "api_type", f"unix_date({calendar.day('created_at')}) AS day"
    )
    daily_counts, metrics = settle(
        request_days.groupBy("api_type", "day").count(),
        first="coalesce(min(day), 0)",
        last="coalesce(max(day), 0)",
    )
    date_spine = f"explode(sequence({metrics['first']}, {metrics['last']})) AS day"
    zero_counts = (
        daily_counts.select("api_type")
        .distinct()
        .selectExpr("api_type", date_spine, "0L AS count")
    )
    trailing_week = (
        "PARTITION BY api_type ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING"
    )
    return (
        aggregate_by(
            daily_counts.union(zero_counts),
            ["api_type", "day"],
            {"request_count": "sum(count)"},
        )
        .selectExpr(
            "*",
            f"sort_array(collect_list(request_count) OVER ({trailing_week})) AS week",
        )
        .filter("size(week) = 7")
        .selectExpr(
            "api_type",
            "date_from_unix_date(day) AS day",
            "request_count",
            "week[3] AS baseline",
            f"""CASE WHEN week[3] = 0 THEN 'normal'
                     WHEN request_count > {factor} * week[3] THEN 'spike'
                     WHEN {factor} * request_count < week[3] THEN 'drop'
                     ELSE 'normal' END AS verdict""",
        )
    )


def sample_rejects(
    classified_df: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of dropped ids per endpoint and reason, independent of row order.

    The ids with the lowest hashes are selected. Spark keeps only ``size`` rows per group and task
    before the shuffle, so a skewed group costs no more than any other.
    """
    group_columns = ["feed", "api_type", "disposition"]
    rejects, _ = stage(
        classified_df.filter(f"NOT {IS_KEPT}")
        .select(*group_columns, "id", "request_text")
        .distinct()
    )
    group_keys_sql = ", ".join(group_columns)
    sample_rank = f"row_number() OVER (PARTITION BY {group_keys_sql} ORDER BY xxhash64({seed:d}, {group_keys_sql}, id), id)"
    return (
        rejects.selectExpr("*", f"{sample_rank} AS draw")
        .filter(f"draw <= {size:d}")
        .join(
            aggregate_by(rejects, group_columns, {"group_size": "count(*)"}),
            group_columns,
        )
        .select(*group_columns, "draw", "group_size", "id", "request_text")
    )
