"""Predict district and state from coordinates for points that boundaries cannot resolve."""

from pyspark.sql import DataFrame

from pingrid.execution import prepare_lookup_table
from pingrid.frames import aggregate_by
from pingrid.functions.points import POINT_KEY, is_valid_point, point_key
from pingrid.functions.time import Calendar
from pingrid.operators.reports import filter_reportable_rows
from pingrid.operators.skew import salted_join

# Voting grids as (cell size, offset) in units of 1/192 degree: five sizes from 1/64 to 4 degrees,
# each at three offsets to reduce cell boundary effects, plus a single global cell as a fallback.
_CELLS_PER_DEGREE = 192
_VOTING_GRIDS = [
    (3 * 4**scale, shift * 4**scale) for scale in range(5) for shift in range(3)
]
_VOTING_GRIDS.append((720 * _CELLS_PER_DEGREE, 360 * _CELLS_PER_DEGREE))
_FINE_CELL = [
    f"floor(lat_e6 * {_CELLS_PER_DEGREE} / 1e6) AS y",
    f"floor(lng_e6 * {_CELLS_PER_DEGREE} / 1e6) AS x",
]
_GRID_CELL = ["grid", "grid_y", "grid_x"]
_GRID_CELLS = "stack({}, {}) AS ({})".format(
    len(_VOTING_GRIDS),
    ", ".join(
        f"{grid}, floor((y + {offset}) / {size}), floor((x + {offset}) / {size})"
        for grid, (size, offset) in enumerate(_VOTING_GRIDS)
    ),
    ", ".join(_GRID_CELL),
)


def select_labelled_points(hits: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the rounded point, district and state of each reportable hit that has all three."""
    reportable_hits = filter_reportable_rows(hits.filter(is_valid_point()), calendar)
    return reportable_hits.selectExpr(*point_key(), "district", "state")


def train_district_model(labelled_points: DataFrame) -> DataFrame:
    """Return the most frequent label and its vote weight for each non-empty voting grid cell.

    The weight increases with the label's share of the cell and decreases with cell size, so nearby
    training points dominate and coarser grids provide a fallback where there are none.
    """
    label_cols = ["district", "state"]
    fine_counts = aggregate_by(
        labelled_points.selectExpr(*_FINE_CELL, *label_cols),
        ["y", "x", *label_cols],
        {"hits": "count(*)"},
    )
    label_counts = aggregate_by(
        fine_counts.selectExpr("*", _GRID_CELLS),
        _GRID_CELL + label_cols,
        {"hits": "sum(hits)"},
    )
    cell_sizes = ", ".join(str(size) for size, _ in _VOTING_GRIDS)
    aggregations = {
        "best": "min(struct(-hits AS rank, district, state))",
        "vote": f"max(hits) / (sum(hits) + 2) / array({cell_sizes})[grid]",
    }
    return aggregate_by(label_counts, _GRID_CELL, aggregations).selectExpr(
        *_GRID_CELL, "best.district", "best.state", "bigint(vote * 1e15) AS vote"
    )


def predict_districts(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_district`` and ``predicted_state`` by weighted vote across the grids."""
    point_cells = points.selectExpr("*", *_FINE_CELL)
    model_lookup = prepare_lookup_table(
        model, "80 + octet_length(district) + octet_length(state)"
    )
    fine_cells = point_cells.select("y", "x").distinct()
    votes = fine_cells.selectExpr("*", _GRID_CELLS).join(model_lookup, _GRID_CELL)
    cell_predictions = aggregate_by(
        aggregate_by(votes, ["y", "x", "district", "state"], {"votes": "sum(vote)"}),
        ["y", "x"],
        {"winner": "min(struct(-votes AS rank, district, state))"},
    )
    prediction_lookup = prepare_lookup_table(
        cell_predictions, "96 + octet_length(winner.district || winner.state)"
    )
    return point_cells.join(prediction_lookup, ["y", "x"], "left").selectExpr(
        *points.columns,
        "winner.district AS predicted_district",
        "winner.state AS predicted_state",
    )


def prediction_accuracy(
    predictions: DataFrame, labelled_points: DataFrame
) -> float | None:
    """Return the fraction of hits with the correct district and state, or None if none are labelled."""
    label_counts = labelled_points.groupBy(*labelled_points.columns).count()
    is_correct = "district = predicted_district AND state = predicted_state"
    joined = salted_join(label_counts, predictions, POINT_KEY, unique_right=True)
    return joined.selectExpr(f"sum(IF({is_correct}, count, 0)) / sum(count)").first()[0]
