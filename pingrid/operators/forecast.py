"""Daily hit forecasts, used to project totals for an incomplete month."""

from datetime import date

from pyspark.sql import DataFrame

from pingrid.execution import settle
from pingrid.frames import aggregate_by
from pingrid.functions.time import Calendar
from pingrid.operators.reports import filter_reportable_rows

_STATE_WINDOW = "OVER (PARTITION BY state)"
_WEEKDAY_WINDOW = "OVER (PARTITION BY state, pmod(ahead, 7))"
_NEARBY_WEEKS_WINDOW = """OVER (PARTITION BY state, pmod(ahead, 7) ORDER BY ahead
                         RANGE BETWEEN 35 PRECEDING AND 35 FOLLOWING)"""


def _weighted_mean(value: str, weight: str, window: str) -> str:
    return f"try_divide(sum({weight} * {value}) {window}, sum({weight}) {window})"


def forecast_state_hits(
    hits: DataFrame,
    calendar: Calendar,
    start: date,
    days: int = 14,
    half_life_days: float = 56,
) -> DataFrame:
    """Forecast daily hits per state from ``start`` onward, training only on earlier days.

    The model is a linear trend times a weekday factor, fitted with exponentially decaying weights
    that halve every ``half_life_days``. Outliers, such as crawler traffic, are first replaced with
    the median of the same weekday in the surrounding weeks. Days with no hits in any state are
    treated as missing data rather than zero demand. ``actual_hits`` and ``naive_hits`` (the same
    weekday of the last training week) are included for comparison.
    """
    start_date_sql = f"DATE'{start.isoformat()}'"
    offsets = filter_reportable_rows(hits, calendar).selectExpr(
        "state", f"datediff({calendar.day('created_at')}, {start_date_sql}) AS ahead"
    )
    daily_hits, metrics = settle(
        aggregate_by(
            offsets.filter(f"ahead < {days:d}"),
            ["state", "ahead"],
            {"hits": "count(*)"},
        ),
        logged="collect_set(IF(ahead < 0, ahead, NULL))",
    )
    observed_offsets = metrics["logged"] or [-1]
    offsets_sql = ", ".join(map(str, sorted({*observed_offsets, *range(-7, days)})))
    known_states = daily_hits.filter("ahead < 0").select("state").distinct()
    series = (
        known_states.selectExpr("state", f"explode(array({offsets_sql})) AS ahead")
        .join(daily_hits, ["state", "ahead"], "left")
        .fillna({"hits": 0})
        .selectExpr(
            "*",
            f"IF(ahead IN ({', '.join(map(str, observed_offsets))}), hits, NULL) AS seen",
        )
    )
    median = (
        "(get(near, int((size(near) - 1) / 2)) + get(near, int(size(near) / 2))) / 2"
    )
    is_outlier = "abs(seen - usual) > 3 * sqrt(usual + 1) + usual / 3"
    weight = f"IF(seen IS NULL, NULL, pow(0.5D, ({max(observed_offsets)} - ahead) / {half_life_days}D))"
    weekday_mean, overall_mean = (
        _weighted_mean("known", "weight", window)
        for window in (_WEEKDAY_WINDOW, _STATE_WINDOW)
    )
    slope_denominator = f"sum(weight * factor * since * since) {_STATE_WINDOW} + 1"
    fitted = (
        series.repartition("state")
        .selectExpr(
            "*", f"sort_array(collect_list(seen) {_NEARBY_WEEKS_WINDOW}) AS near"
        )
        .selectExpr(
            "*",
            f"max(IF(ahead BETWEEN -7 AND -1, hits, NULL)) {_WEEKDAY_WINDOW} AS naive_hits",
        )
        .selectExpr("*", f"{median} AS usual", f"{weight} AS weight")
        .selectExpr("*", f"IF({is_outlier}, usual, seen) AS known")
        .selectExpr(
            "*", f"coalesce(({weekday_mean} + 1) / ({overall_mean} + 1), 1) AS factor"
        )
        .selectExpr(
            "*",
            f"{_weighted_mean('known / factor', 'weight * factor', _STATE_WINDOW)} AS level",
            f"ahead - {_weighted_mean('ahead', 'weight * factor', _STATE_WINDOW)} AS since",
        )
        .selectExpr(
            "*",
            f"sum(weight * known * since) {_STATE_WINDOW} / ({slope_denominator}) AS slope",
        )
    )
    return fitted.filter("ahead >= 0").selectExpr(
        "state",
        f"date_add({start_date_sql}, ahead) AS day",
        "hits AS actual_hits",
        "naive_hits",
        "round(greatest((level + slope * since) * factor, 0D), 6) AS forecast_hits",
    )
