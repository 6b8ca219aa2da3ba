"""Sketches, samples and models: error bounds against brute force, and accuracy on held-out rows."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from pingrid import schemas
from pingrid.functions.time import Calendar
from pingrid.operators import boundaries, centres, drafts, forecast, quality, sketches
from pingrid.plans import Dataflow
from pingrid.queries import estimates, spatial
from pingrid.queries.quality import sample_rejects
from tests import world
from tests.compare import assert_same_rows, collect_rows
from tests.plain import guarantees
from tests.plain.answers import Answers
from tests.plain.facts import Hit, local
from tests.plain.land import Shapes
from tests.world import make_df

ERROR_BOUNDED_QUERIES = [
    estimates.approx_distinct_locations,
    estimates.approx_response_delays,
    estimates.approx_hot_locations,
    spatial.approx_area_lookup,
    spatial.propose_missing_boundaries,
    sample_rejects,
]
ML_QUERIES = [
    estimates.demand_centres,
    estimates.predict_district,
    estimates.forecast_state_hits,
]
SAMPLE_HIT = Hit(
    1,
    "t",
    "/a",
    "v1",
    12.0,
    77.0,
    "Northland",
    "Hill",
    "010001",
    None,
    local(2026, 9, 1),
)
POINT = {"latitude": "double", "longitude": "double"}


@pytest.mark.parametrize(
    "query", ERROR_BOUNDED_QUERIES, ids=lambda query: query.__name__
)
def test_estimate_is_within_error_bounds(spark, world_dir, answers, query):
    getattr(guarantees, query.__name__)(collect_rows(query(spark, world_dir)), answers)


@pytest.mark.parametrize("query", ML_QUERIES, ids=lambda query: query.__name__)
def test_model_beats_baseline(spark, sample_dir, query):
    getattr(guarantees, query.__name__)(
        collect_rows(query(spark, sample_dir)), Answers(sample_dir)
    )


@pytest.mark.parametrize(
    "query", [estimates.approx_hot_locations, *ML_QUERIES], ids=lambda q: q.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, world.write(tmp_path, {})).count() == 0


def test_sketches_stay_accurate_at_high_cardinality(spark):
    hits_df = spark.range(300_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, -5D, IF(id % 400 = 1, 6D, 10 + id / 1e5)) AS latitude",
        "-70.5D AS longitude",
        "'010001' AS pincode",
        "'Hill' AS district",
        "'Northland' AS state",
        "timestamp'2026-09-15 00:00:00Z' AS created_at",
    )
    frequencies = {
        row[:2]: row[2]
        for row in collect_rows(sketches.find_frequent_locations(hits_df, share=0.001))
    }
    assert frequencies == pytest.approx(
        {(-5_000_000, -70_500_000): 100_000, (6_000_000, -70_500_000): 500}, abs=75
    )
    distinct_counts = [
        row[3]
        for row in collect_rows(
            sketches.estimate_distinct_locations(hits_df, Calendar())
        )
    ]
    assert distinct_counts == pytest.approx([199_502] * 2, rel=0.03)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 2.0)] * 5 + [(1.0, 1.0), (-3.0, 9.0)],
        [(12 + step * 1e-7, 77.0) for step in range(25)] + [(-60.0, -170.0)],
    ],
    ids=["fewer points than centres", "all but one in the same spot"],
)
def test_every_centre_has_hits(spark, points):
    guarantees.assert_consistent_centres(
        collect_rows(centres.find_demand_centres(make_df(spark, POINT, points))), points
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    held_out_hit = SAMPLE_HIT._replace(created_at=local(2026, 10, 1), district="Leak")
    hits = [
        SAMPLE_HIT,
        *[held_out_hit] * 9,
        held_out_hit._replace(latitude=-89.0, longitude=-179.0),
    ]
    predictions_df = estimates.predict_district(
        spark, world.write(tmp_path, {"stored_hits": hits})
    )
    assert_same_rows(
        predictions_df.select("row_count", "predicted_district"),
        [(9, "Hill"), (1, "Hill")],
    )


def test_forecast_ignores_outliers_and_future_data(spark):
    start = date(2026, 10, 7)
    seasonal_counts = {
        offset: 10 if offset % 7 in (3, 4) else 40 for offset in range(-56, 14)
    }
    observed_counts = seasonal_counts | {-3: 400, -9: 0} | dict.fromkeys(range(14), 100)
    hits = [
        SAMPLE_HIT._replace(created_at=local(2026, 10, 7) + timedelta(n))
        for n in Counter(observed_counts).elements()
    ]
    forecast_df = forecast.forecast_state_hits(
        make_df(spark, schemas.HITS, hits), Calendar(), start
    )
    predictions = {(row[1] - start).days: row[4] for row in collect_rows(forecast_df)}
    assert predictions == pytest.approx(
        {offset: seasonal_counts[offset] for offset in range(14)}, abs=1
    )


def test_forecast_uses_oldest_days_but_ignores_outlier_timestamp(spark):
    def compute_mean_forecast(daily_counts):
        offsets = Counter(daily_counts).elements()
        hits = [
            SAMPLE_HIT._replace(created_at=local(2026, 10, 7) + timedelta(n))
            for n in offsets
        ]
        hits_df = make_df(spark, schemas.HITS, hits)
        forecast_df = forecast.forecast_state_hits(
            hits_df, Calendar(), date(2026, 10, 7)
        )
        return sum(row[4] for row in collect_rows(forecast_df)) / 14

    constant_counts = dict.fromkeys(range(-67, 0), 40)
    assert compute_mean_forecast(constant_counts | {-20_000: 1}) == pytest.approx(
        40, abs=0.01
    )
    assert (
        compute_mean_forecast(constant_counts | dict.fromkeys(range(-67, -63), 25)) > 41
    )


def test_prediction_metadata_includes_accuracy(spark, sample_dir):
    predictions_df = estimates.predict_district(spark, sample_dir)
    accuracy, _ = guarantees.predict_district(
        collect_rows(predictions_df), Answers(sample_dir)
    )
    assert predictions_df.schema["predicted_district"].metadata == {
        "accuracy": pytest.approx(accuracy)
    }


def test_sample_is_uniform_and_independent_of_row_order(spark):
    rejects_df = spark.range(20_000).selectExpr(
        "'request' AS feed",
        "string(id % 100) AS api_type",
        "'dropped_error' AS disposition",
        "id",
        "'' AS request_text",
    )
    sample = collect_rows(quality.sample_rejects(rejects_df))
    shuffled_with_duplicates_df = rejects_df.union(
        rejects_df.filter("id < 5000")
    ).repartition(5)
    assert_same_rows(quality.sample_rejects(shuffled_with_duplicates_df), sample)
    assert list(Counter(row[5] // 5000 for row in sample).values()) == pytest.approx(
        [500] * 4, abs=70
    )


def test_proposed_boundary_covers_held_out_hits_and_excludes_outliers(spark, world_dir):
    rng = random.Random(4)
    inliers = [(13 + rng.random() / 10, 79 + rng.random() / 20) for _ in range(400)]
    outliers = [(15.0, 74.0)] * 1000 + [
        (rng.uniform(5, 10), rng.uniform(60, 70)) for _ in range(30)
    ]
    hits = [
        SAMPLE_HIT._replace(latitude=y, longitude=x, pincode="010009")
        for y, x in inliers[:200] + outliers
    ]
    flow = Dataflow.from_folder(spark, world_dir)
    active_df = boundaries.active_boundaries(*flow.map_tables())
    proposed_df = drafts.propose_boundaries(
        make_df(spark, schemas.HITS, hits), flow.atlas, active_df
    )
    draft_shapes = Shapes(
        collect_rows(proposed_df.filter("status = 'drafted'").select("area_id", "geom"))
    )

    def count_covered(points):
        return sum(
            draft_shapes.area((round(y * 1e6), round(x * 1e6))) == 108
            for y, x in points
        )

    assert count_covered(inliers[200:]) >= 190
    assert count_covered([*outliers, (13.05, 79.06), (12.99, 79.02)]) == 0
