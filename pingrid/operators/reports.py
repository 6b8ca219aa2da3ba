"""Monthly counts by pincode, district and state, overall and for each customer segment.

Rows are pre-aggregated before the first shuffle, so downstream data volume is bounded by the number
of months, customers and locations rather than by traffic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.execution import prepare_dimension_table
from pingrid.frames import aggregate_by, with_evaluated
from pingrid.functions.text import is_valid_report_name, literal, extract_report_pincode
from pingrid.functions.time import Calendar
from pingrid.vocabulary import GEOGRAPHY

OVERALL = "overall"


def filter_reportable_rows(
    df: DataFrame, calendar: Calendar, time: str = "created_at"
) -> DataFrame:
    """Keep rows with a timestamp and valid geography, add ``month`` and extract the six-digit ``pincode``.

    A row missing its pincode, district or state is excluded from every level so that totals match.
    """
    is_valid = f"{time} IS NOT NULL AND {is_valid_report_name('district')} AND {is_valid_report_name('state')}"
    return (
        with_evaluated(
            df.filter(is_valid), "pincode", extract_report_pincode("pincode")
        )
        .filter("pincode IS NOT NULL")
        .selectExpr(f"{calendar.month(time)} AS month", "*")
    )


def exclusion_counts(
    df: DataFrame, calendar: Calendar, time: str = "created_at"
) -> DataFrame:
    """Count rows per month and ``outcome``: either ``reported`` or the first exclusion reason."""
    outcome = f"""CASE
        WHEN {time} IS NULL THEN 'no_time'
        WHEN {extract_report_pincode("pincode")} IS NULL THEN 'bad_pincode'
        WHEN NOT {is_valid_report_name("district")} THEN 'bad_district'
        WHEN NOT {is_valid_report_name("state")} THEN 'bad_state'
        ELSE 'reported' END"""
    outcomes = df.selectExpr(
        f"{calendar.month(time)} AS month", f"{outcome} AS outcome"
    )
    return outcomes.groupBy("month", "outcome").agg(expr("count(*) AS row_count"))


def monthly_counts(hits: DataFrame, calendar: Calendar) -> DataFrame:
    """Count reportable hits per month, geography and customer."""
    return (
        filter_reportable_rows(hits, calendar)
        .groupBy("month", *GEOGRAPHY, "bunit_id", "tenant_id")
        .agg(expr("count(*) AS hit_count"))
    )


def assign_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Emit each row once per ``report``: overall, plus every segment containing its unit or tenant."""
    members = """coalesce(transform(bunit_ids, id -> 'unit ' || id), array())
              || coalesce(transform(tenant_ids, id -> 'tenant ' || id), array())"""
    customer_segments = segments.filter(f"name != {literal(OVERALL)}")
    memberships = customer_segments.selectExpr("name", f"explode({members}) AS _member")
    segment_lookup = prepare_dimension_table(
        aggregate_by(memberships, ["_member"], {"_names": "collect_set(name)"}),
        "64 + octet_length(_member || array_join(_names, repeat(' ', 16)))",
    )
    segment_names = (
        "array_union(coalesce(unit._names, array()), coalesce(tenant._names, array()))"
    )
    return (
        df.join(
            segment_lookup.alias("unit"),
            expr("unit._member = 'unit ' || bunit_id"),
            "left",
        )
        .join(
            segment_lookup.alias("tenant"),
            expr("tenant._member = 'tenant ' || tenant_id"),
            "left",
        )
        .selectExpr(
            f"explode(array({literal(OVERALL)}) || {segment_names}) AS report",
            *df.columns,
        )
    )


def hit_counts(hits: DataFrame, segments: DataFrame, calendar: Calendar) -> DataFrame:
    """Count reportable hits per month, report, pincode, district and state."""
    per_customer = assign_segments(monthly_counts(hits, calendar), segments)
    return aggregate_by(
        per_customer, ["month", "report", *GEOGRAPHY], {"hit_count": "sum(hit_count)"}
    )


def submission_counts(submissions: DataFrame, calendar: Calendar) -> DataFrame:
    """Count reportable submissions per month, pincode, district and state."""
    return (
        filter_reportable_rows(submissions, calendar, "server_created_at")
        .groupBy("month", *GEOGRAPHY)
        .agg(expr("count(*) AS submission_count"))
    )


def combine_counts(hits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union hit and submission counts for aggregation. Only the overall report has submissions.

    Summing the union replaces a full outer join and needs no shuffle beyond the rollup's.
    """
    overall = literal(OVERALL)
    return hits.selectExpr(
        "*", f"IF(report = {overall}, 0L, NULL) AS submission_count"
    ).unionByName(
        submissions.selectExpr("*", f"{overall} AS report", "0L AS hit_count")
    )


def roll_up_levels(counts: DataFrame) -> DataFrame:
    """Sum the ``*_count`` columns by pincode, district and state; rolled-up columns are null."""
    measures = [name for name in counts.columns if name.endswith("_count")]
    group_cols = [
        name for name in counts.columns if name not in (*GEOGRAPHY, *measures)
    ]
    grouping_sets = [[*group_cols, *GEOGRAPHY[i:]] for i in range(len(GEOGRAPHY))]
    level = """CASE WHEN grouping(pincode) = 0 THEN 'pincode'
                    WHEN grouping(district) = 0 THEN 'district' ELSE 'state' END AS level"""
    return (
        counts.groupingSets(grouping_sets, *group_cols, *GEOGRAPHY)
        .agg(expr(level), *(expr(f"sum({name}) AS {name}") for name in measures))
        .select(*group_cols, "level", *GEOGRAPHY, *measures)
    )


def order_report(report: DataFrame) -> DataFrame:
    """Add ``position``, ranking rows by descending hit count within each month, report and level.

    Each group stays in one partition so that it is written as a single sorted file.
    """
    num_partitions = report.sparkSession.sparkContext.defaultParallelism
    return report.repartition(num_partitions, "month", "report", "level").selectExpr(
        "*",
        """row_number() OVER (
               PARTITION BY month, report, level
               ORDER BY hit_count DESC, submission_count DESC, pincode, district, state
           ) AS position""",
    )


def build_report_from_counts(
    hits: DataFrame, submissions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build the final reports from the output of ``monthly_counts`` and ``submission_counts``."""
    per_report = assign_segments(hits, segments).select(
        "month", "report", *GEOGRAPHY, "hit_count"
    )
    return order_report(roll_up_levels(combine_counts(per_report, submissions)))


def monthly_report(
    hits: DataFrame, submissions: DataFrame, segments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the final reports for every month in the stored hits and submissions."""
    counts = monthly_counts(hits, calendar), submission_counts(submissions, calendar)
    return build_report_from_counts(*counts, segments)
