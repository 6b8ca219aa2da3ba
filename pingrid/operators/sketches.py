"""Single-pass approximate aggregations that shuffle only mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pingrid.frames import aggregate_by
from pingrid.functions.points import is_valid_point, to_microdegrees
from pingrid.functions.time import Calendar
from pingrid.operators.reports import filter_reportable_rows

# Pack a rounded point into one bigint: latitude in the high 32 bits, and longitude, offset to be
# non-negative, in the low 32 bits.
_LONGITUDE_SHIFT = 180_000_000
_LOCATION_KEY = f"shiftleft({to_microdegrees('latitude')}, 32) + {to_microdegrees('longitude')} + {_LONGITUDE_SHIFT}"


def estimate_distinct_locations(
    hits: DataFrame, calendar: Calendar, precision: int = 14
) -> DataFrame:
    """Count hits and estimate distinct points per state and month, plus a total per state.

    The total row has a null month and merges the monthly HyperLogLog sketches. The standard error
    is ``1.04 / sqrt(2 ** precision)``, 0.8% by default.
    """
    monthly_sketches = aggregate_by(
        filter_reportable_rows(hits.filter(is_valid_point()), calendar),
        ["state", "month"],
        {
            "hits": "count(*)",
            "sketch": f"hll_sketch_agg({_LOCATION_KEY}, {precision:d})",
        },
    )
    return monthly_sketches.groupingSets(
        [["state", "month"], ["state"]], "state", "month"
    ).agg(
        expr("sum(hits) AS hit_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS location_estimate"),
    )


def estimate_response_latency(
    pairs: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate request-to-response latency percentiles per endpoint, in microseconds."""
    latencies = pairs.filter("response_created_at IS NOT NULL").selectExpr(
        "api_type",
        "unix_micros(response_created_at) - unix_micros(created_at) AS delay",
    )
    quantiles = (
        f"percentile_approx(delay, array(0.5, 0.95, 0.99), {math.ceil(1 / rank_error)})"
    )
    aggregations = {
        "pair_count": "count(*)",
        "at": quantiles,
        "max_delay_us": "max(delay)",
    }
    return aggregate_by(latencies, ["api_type"], aggregations).selectExpr(
        "api_type",
        "pair_count",
        "at[0] AS p50_us",
        "at[1] AS p95_us",
        "at[2] AS p99_us",
        "max_delay_us",
    )


def find_frequent_locations(
    hits: DataFrame, share: float = 0.0015, num_merge_groups: int = 256
) -> DataFrame:
    """Return points estimated to account for at least ``share`` of all hits with valid coordinates.

    A frequent-items sketch with ``15 / share`` counters has an error below ``share / 4``. Per-task
    sketches are first merged into ``num_merge_groups`` groups so that no task receives them all.
    """
    num_counters = math.ceil(15 / share)
    locations = hits.filter(is_valid_point()).selectExpr(
        f"{_LOCATION_KEY} AS location",
        f"spark_partition_id() % {num_merge_groups:d} AS merge_group",
    )
    sketches = aggregate_by(
        locations,
        ["merge_group"],
        {
            "hits": "count(*)",
            "sketch": f"approx_top_k_accumulate(location, {num_counters})",
        },
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    return (
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(hits) AS total_hits"),
        )
        .selectExpr(
            "total_hits",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))",
        )
        .filter(f"count >= {share}D * total_hits")
        .selectExpr(
            "shiftright(item, 32) AS lat_e6",
            f"(item & {2**32 - 1}L) - {_LONGITUDE_SHIFT} AS lng_e6",
            "count AS hit_estimate",
            "total_hits",
        )
    )
