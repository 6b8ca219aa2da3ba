"""Usage analytics on stored hits: rankings, month-over-month changes and customer coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pingrid.functions.time import Calendar
from pingrid.operators.reports import filter_reportable_rows


def top_pincodes(counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's top pincodes from ``hit_counts``, with their share of the state's hits."""
    state_partition = "PARTITION BY month, report, state"
    return counts.selectExpr(
        "month",
        "report",
        "state",
        f"row_number() OVER ({state_partition} ORDER BY hit_count DESC, pincode, district) AS position",
        "pincode",
        "district",
        "hit_count",
        f"hit_count / sum(hit_count) OVER ({state_partition}) AS state_share",
    ).filter(f"position <= {top_n:d}")


def district_month_change(hits: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the month-over-month change in hits per district, where both months have any hits.

    Each count is emitted for both its own month and the next, which handles districts present in
    only one of the two without an outer join.
    """
    stacked_counts = """stack(2, month, count, 0L, add_months(month, 1), 0L, count)
                    AS (month, hit_count, previous_count)"""
    month_window = "OVER (PARTITION BY month)"
    return (
        filter_reportable_rows(hits, calendar)
        .groupBy("month", "district", "state")
        .count()
        .selectExpr("district", "state", stacked_counts)
        .groupBy("month", "district", "state")
        .agg(
            expr("sum(hit_count) AS hit_count"),
            expr("sum(previous_count) AS previous_count"),
        )
        .selectExpr(
            "*",
            "hit_count - previous_count AS hit_change",
            "try_divide(hit_count - previous_count, previous_count) AS growth",
            f"max(hit_count) {month_window} > 0 AND max(previous_count) {month_window} > 0 AS comparable",
        )
        .filter("comparable")
        .drop("comparable")
    )


def customer_usage(hits: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each business unit's monthly hit, endpoint, pincode and district counts and top state.

    Each dimension is first aggregated in its own grouping set, which spreads a skewed customer
    across tasks; the second aggregation only counts those groups.
    """
    group_cols = ["month", "bunit_id"]
    dimensions = [["api_type"], ["pincode"], ["district", "state"], ["state"]]
    is_state_level = "state IS NOT NULL AND district IS NULL"
    return (
        filter_reportable_rows(hits, calendar)
        .groupingSets(
            [group_cols + cols for cols in dimensions],
            *group_cols,
            "api_type",
            "pincode",
            "district",
            "state",
        )
        .agg(expr("count(*) AS hits"))
        .groupBy(*group_cols)
        .agg(
            expr(f"sum(hits) FILTER (WHERE {is_state_level}) AS hit_count"),
            expr("count(api_type) AS api_count"),
            expr("count(pincode) AS pincode_count"),
            expr("count(district) AS district_count"),
            expr(
                f"min(struct(-hits AS rank, state, hits)) FILTER (WHERE {is_state_level}) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.state AS top_state", "top.hits AS top_state_hits"
        )
    )
