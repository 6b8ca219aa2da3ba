"""Split load windows into time ranges with roughly equal row counts, even for skewed traffic."""

from pyspark.sql import DataFrame

from pingrid.execution import prepare_lookup_table, stage
from pingrid.frames import aggregate_by
from pingrid.functions.time import Calendar

# Each sort is limited to the distinct timestamps in one slot of this length.
_SLOT_SECONDS = 60


def split_into_bounded_ranges(
    df: DataFrame, time: str, rows_per_range: int, calendar: Calendar
) -> DataFrame:
    """Split each load window into time ranges of about ``rows_per_range`` rows.

    Returns ``window_start``, ``piece`` (1-based), ``range_start``, ``range_end`` and ``row_count``.
    A window is split after every ``rows_per_range`` rows in timestamp order. Its ranges are
    non-empty and cover it without gaps or overlaps. Rows with the same timestamp stay together,
    which is the only way a range can exceed the limit. Null timestamps and empty windows are skipped.

    Windows are never sorted in full. A timestamp's row offset is its offset within its minute plus
    the row count of all earlier minutes. The input is read only once.
    """
    if rows_per_range < 1:
        raise ValueError("A piece holds at least one row")
    timestamps = df.selectExpr(f"{time} AS moment").dropna()
    timestamp_counts, _ = stage(
        aggregate_by(timestamps, ["moment"], {"alike": "count(*)"})
    )
    slotted_counts = timestamp_counts.selectExpr(
        "*",
        f"{calendar.window_start('moment')} AS window_start",
        f"unix_seconds(moment) div {_SLOT_SECONDS} AS slot",
    )
    slot_offsets = aggregate_by(
        slotted_counts, ["window_start", "slot"], {"held": "sum(alike)"}
    ).selectExpr(
        "window_start",
        "slot",
        "sum(held) OVER (PARTITION BY window_start ORDER BY slot) - held AS before_slot",
        "sum(held) OVER (PARTITION BY window_start) AS window_rows",
    )
    offset_in_slot = (
        "sum(alike) OVER (PARTITION BY window_start, slot ORDER BY moment) - alike"
    )
    split_points = (
        slotted_counts.join(
            prepare_lookup_table(slot_offsets, "64"), ["window_start", "slot"]
        )
        .selectExpr("*", f"before_slot + {offset_in_slot} AS earlier")
        .filter(f"pmod(-earlier, {rows_per_range:d}) < alike")
    )
    window_spec = "OVER (PARTITION BY window_start ORDER BY moment)"
    return split_points.selectExpr(
        "window_start",
        f"row_number() {window_spec} AS piece",
        "IF(earlier = 0, window_start, moment) AS range_start",
        f"coalesce(lead(moment) {window_spec}, {calendar.window_end()}) AS range_end",
        f"coalesce(lead(earlier) {window_spec}, window_rows) - earlier AS row_count",
    )
