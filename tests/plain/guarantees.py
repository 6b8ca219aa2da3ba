"""Accuracy checks for approximate queries. Each check takes result rows and reference data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np

from tests.plain import land
from tests.plain.facts import (
    to_local_date,
    group_by,
    local,
    truncate_to_month,
    point_of,
    filter_reportable,
    get_request_text,
)
from tests.plain.payloads import clean_field, round_point


def approx_distinct_locations(rows, facts):
    hits = filter_reportable(facts.located_hits)
    groups = group_by(hits, lambda hit: (hit.state, truncate_to_month(hit.created_at)))
    groups |= group_by(hits, lambda hit: (hit.state, None))
    assert Counter(row[:3] for row in rows) == Counter(
        (*key, len(g)) for key, g in groups.items()
    )
    for state, month, _, estimate in rows:
        exact = len({round_point(point_of(hit)) for hit in groups[state, month]})
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def approx_response_delays(rows, facts):
    pairs = group_by(
        [row for row in facts.attach_responses() if row[6]], lambda row: row[2]
    )
    assert sorted(row[0] for row in rows) == sorted(pairs)
    for endpoint, count, *quantiles, max_delay in rows:
        delays = sorted(
            (row[6] - row[3]) // timedelta(microseconds=1) for row in pairs[endpoint]
        )
        assert (count, max_delay) == (len(delays), delays[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = (rank for rank, delay in enumerate(delays, 1) if delay == value)
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def approx_hot_locations(rows, facts):
    exact = Counter(round_point(point_of(hit)) for hit in facts.located_hits)
    total = exact.total()
    reported = {row[:2] for row in rows}
    assert (
        len(reported) == len(rows)
        and {p for p, n in exact.items() if n > 0.002 * total} <= reported
    )
    for y, x, estimate, reported_total in rows:
        assert (
            reported_total == total
            and abs(estimate - exact[y, x]) <= 0.001 * total <= exact[y, x]
        )


def approx_area_lookup(rows, facts):
    exact = {
        row[0]: (round_point(row[1:3]), row[3]) for row in facts.point_in_polygon()
    }
    assert sorted(row[0] for row in rows) == sorted(exact)
    mismatches = [(exact[key][0], area) for key, area in rows if area != exact[key][1]]
    assert len(mismatches) <= 0.1 * len(rows)
    for point, area in mismatches:
        nearby = {
            other
            for other, metres in facts.map.distances(point).items()
            if metres <= 250
        }
        assert nearby and area in {None} | nearby | facts.map.containing(point)


def sample_rejects(rows, facts):
    dropped = (row for row in facts.activity if not row.point)
    groups = group_by(dropped, lambda row: (row.feed, row.api_type, row.disposition))
    samples = group_by(rows, lambda row: row[:3])
    assert samples.keys() == groups.keys()
    for key, sample in samples.items():
        population = {(row.id, get_request_text(row)) for row in groups[key]}
        expected_ranks = [
            (i + 1, len(population)) for i in range(min(20, len(population)))
        ]
        assert sorted(row[3:5] for row in sample) == expected_ranks
        assert len({row[5:] for row in sample} & population) == len(expected_ranks)


def assert_consistent_centres(rows, points):
    """Assert that centres are numbered in order, with hits and cost matching their assigned points."""
    rows = sorted(rows)
    centres = [row[1:3] for row in rows]
    assert centres == sorted(set(centres)) and len(centres) == min(20, len(set(points)))
    for index, (centre_id, _, _, hit_count, cost, total) in enumerate(rows):
        squared_distances = ((np.array(points)[:, None] - np.array(centres)) ** 2).sum(
            2
        )
        cluster_costs = squared_distances[squared_distances.argmin(1) == index, index]
        assert (centre_id, hit_count, total) == (
            index + 1,
            len(cluster_costs),
            len(points),
        ) and hit_count > 0
        assert math.isclose(cost, cluster_costs.sum(), abs_tol=1e-12)


def demand_centres(rows, facts):
    points = [
        point for point in map(point_of, facts.located_hits) if facts.area_at(point)
    ]
    assert_consistent_centres(rows, points)
    origin = np.min(points, axis=0)
    extent = np.ptp(points, axis=0)
    cells = group_by(
        points, lambda point: tuple(np.minimum((point - origin) / extent * 4, 3) // 1)
    )
    grid_cost = sum(np.var(cell, axis=0).sum() * len(cell) for cell in cells.values())
    ratio = sum(row[4] for row in rows) / grid_cost
    assert ratio <= 0.6
    return ratio


def predict_district(rows, facts):
    def get_grid_cell(hit):
        return math.floor(hit.latitude * 4), math.floor(hit.longitude * 4)

    timestamped_hits = [hit for hit in facts.located_hits if hit.created_at]
    splits = group_by(
        timestamped_hits, lambda hit: hit.created_at >= local(2026, 10, 1)
    )
    train_hits = filter_reportable(splits[False])
    test_hits = filter_reportable(splits[True])
    point_counts = Counter(round_point(point_of(hit)) for hit in splits[True])
    assert sorted(row[:3] for row in rows) == sorted(
        (*point, n) for point, n in point_counts.items()
    )
    predictions = {row[:2]: row[3:] for row in rows}
    assert set(predictions.values()) <= {
        (hit.district, hit.state) for hit in train_hits
    }

    majority_labels = {
        cell: Counter(sorted((hit.district, hit.state) for hit in hits)).most_common(1)[
            0
        ][0]
        for cell, hits in group_by(train_hits, get_grid_cell).items()
    }
    model_correct = sum(
        predictions[round_point(point_of(hit))] == (hit.district, hit.state)
        for hit in test_hits
    )
    baseline_correct = sum(
        majority_labels.get(get_grid_cell(hit)) == (hit.district, hit.state)
        for hit in test_hits
    )
    assert model_correct >= baseline_correct
    return model_correct / len(test_hits), baseline_correct / len(test_hits)


def forecast_state_hits(rows, facts):
    start = date(2026, 10, 7)
    daily_counts = Counter(
        (hit.state, to_local_date(hit.created_at))
        for hit in filter_reportable(facts.table("stored_hits"))
    )
    assert sorted(row[:4] for row in rows) == sorted(
        (
            state,
            day,
            daily_counts[state, day],
            daily_counts[state, start + timedelta(offset % 7 - 7)],
        )
        for state in {state for state, day in daily_counts if day < start}
        for offset in range(14)
        for day in [start + timedelta(offset)]
    )
    assert all(0 <= row[4] < math.inf for row in rows)
    baseline_sse, model_sse = (
        sum((row[column] - row[2]) ** 2 for row in rows) for column in (3, 4)
    )
    assert model_sse <= baseline_sse
    return model_sse / baseline_sse


def propose_missing_boundaries(rows, facts):
    unmapped_areas = set(facts.chains) - {shape.aa_id for shape in facts.active}
    assert sorted(row[:2] for row in rows) == sorted(
        (area, facts.places[area][0]) for area in unmapped_areas
    )
    unmatched_hits = [
        hit for hit in facts.located_hits if not facts.area_at(point_of(hit))
    ]
    hits_by_pincode = group_by(
        unmatched_hits, lambda hit: clean_field("pincode", hit.pincode)
    )
    for _, pincode, status, enclosed_count, _, boundary_wkt in rows:
        points = (
            {round_point(point_of(hit)) for hit in hits_by_pincode[pincode]}
            if pincode
            else set()
        )
        assert (
            bool(points) == bool(boundary_wkt) == (status in ("drafted", "few_points"))
        )
        if boundary_wkt:
            (rings,) = land.polygons_of(boundary_wkt)
            assert (
                sum(land.is_strictly_inside(rings, x, y) for y, x in points)
                >= enclosed_count
                >= len(points) / 2
            )
