"""Expected results of each query for a dataset directory, computed by brute force in Python."""

import hashlib
import re
import struct
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise
from math import isfinite
from statistics import fmean

from tests.plain import land
from tests.plain.facts import (
    ANCHOR,
    JOB_NAME,
    NOW,
    NULL_POINT,
    WINDOW_LENGTH,
    ReferenceData,
    count_by_key,
    to_local_date,
    count_dispositions,
    group_by,
    local,
    merge_rows,
    add_months,
    truncate_to_month,
    month_start,
    months_between,
    outcome,
    point_of,
    filter_reportable,
    get_request_text,
    window_of,
    filter_time_range,
)
from tests.plain.payloads import (
    FIELDS,
    clean_field,
    walk_members,
    round_point,
    valid,
    parse_wkt_point,
)


def to_wkb(wkt, extended):
    """Encode a valid geometry as little-endian EWKB with an SRID, or as plain big-endian WKB."""
    byte_order = "<" if extended else ">"
    is_multi = "multi" in wkt.lower()
    polygons = land.polygons_of(wkt)

    def pack(format_char, *values):
        return struct.pack(byte_order + format_char * len(values), *values)

    def encode_rings(polygon):
        flat_rings = (
            [float(Fraction(n) / 10**6) for vertex in ring for n in vertex]
            for ring in polygon
        )
        rings = (
            pack("I", len(coords) // 2) + pack("d", *coords) for coords in flat_rings
        )
        return pack("I", len(polygon)) + b"".join(rings)

    geom_type = 6 if is_multi else 3
    header = bytes([extended]) + (
        pack("I", geom_type + 2**29, 4326) if extended else pack("I", geom_type)
    )
    parts = (
        bytes([extended]) + pack("I", 3) + encode_rings(polygon) for polygon in polygons
    )
    body = (
        pack("I", len(polygons)) + b"".join(parts)
        if is_multi
        else encode_rings(*polygons)
    )
    return header + body


class PayloadAnswers(ReferenceData):
    def request_params(self):
        return [
            (i, n, *p)
            for i, url in self.urls.items()
            for n, p in enumerate(url.params, 1)
        ]

    def request_points(self):
        return [(i, *(url.point or NULL_POINT)) for i, url in self.urls.items()]

    def route_start_points(self):
        return [(i, *url.route) for i, url in self.urls.items() if url.route]

    def directions_origins(self):
        return [
            (i, *(url.origin or NULL_POINT))
            for i, url in self.urls.items()
            if url.is_directions
        ]

    def request_fields(self):
        return [(i, *url.fields) for i, url in self.urls.items() if any(url.fields)]

    def text_points(self):
        return [
            (survey_id, time, *point) for survey_id, time, point in self.form_points
        ]

    def wkt_points(self):
        parsed = (
            (row, parse_wkt_point(row.data)) for row in self.table("response_logs")
        )
        return [
            (row.requestid, row.created_at, *point) for row, point in parsed if point
        ]

    def response_points(self):
        return [
            (r.requestid, r.created_at, *(body.point or NULL_POINT))
            for r, body in self.bodies
        ]

    def response_fields(self):
        return [(r.requestid, r.created_at, *body.fields) for r, body in self.bodies]

    def flag_errors(self):
        return [(r.requestid, r.created_at, body.is_error) for r, body in self.bodies]

    def payload_key_census(self):
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        members = [
            (name, json_types.get(type(value), "number"), body_index, depth)
            for body_index, (_, body) in enumerate(self.bodies)
            for name, value, depth in walk_members(body.document)
        ]
        return [
            (
                *key,
                len(rows),
                len({row[2] for row in rows}),
                max(row[3] for row in rows),
            )
            for key, rows in group_by(members, lambda row: row[:2]).items()
        ]

    def normalize_geo_fields(self):
        raw_values = (
            (field, getattr(row, field))
            for row in self.table("stored_hits")
            for field in FIELDS
        )
        return count_by_key(
            (field, text, clean_field(field, text))
            for field, text in raw_values
            if text is not None
        )


class ActivityAnswers(ReferenceData):
    def read_mapped_requests(self):
        return self.table("request_logs")

    def scan_requests(self):
        return [
            (*r[:6], get_request_text(r), r.created_at, start, start + WINDOW_LENGTH)
            for r in self.listed
            for start in [window_of(r.created_at)]
        ]

    def scan_submissions(self):
        timestamped = (row for row in self.table("submissions") if row[-1])
        return [
            (*row, window_of(row[-1]), window_of(row[-1]) + WINDOW_LENGTH)
            for row in timestamped
        ]

    def attach_surveys(self):
        survey_ids = {row.id for row in self.table("surveys")}
        timestamped = (row for row in self.form_points if row[1])
        return [
            (s, t, *p, *form[:2], s in survey_ids)
            for (s, t, p), form in zip(timestamped, self.forms)
        ]

    def attach_responses(self):
        return [
            (row.id, row.requestid, row.api_type, row.created_at, *response)
            for row in self.listed
            for response in [
                (True, r.data, r.created_at) for r in self.responses[row.requestid]
            ]
            or [(False, None, None)]
        ]

    def scan_sessions(self):
        return [
            (r.id, r.session_id, r.api_type, r.api_version, r.bunit_id)
            + (*(r.point or NULL_POINT), r.created_at)
            for r in self.searches
        ]

    def union_activity(self):
        return [
            (
                r.feed,
                r.id,
                r.requestid,
                r.session_id,
                r.api_type,
                r.api_version,
                r.bunit_id,
            )
            + (r.tenant_id, get_request_text(r), r.data, r.created_at)
            for r in self.activity
        ]

    def classify_rows(self):
        return [
            (
                r.feed,
                r.id,
                r.disposition,
                r.was_error,
                r.source,
                *(r.point or NULL_POINT),
            )
            for r in self.activity
        ]

    def merge_fields(self):
        return [(r.feed, r.id, *r.point, *r.fields) for r in self.activity if r.point]

    def validate_session_points(self):
        def classify_point(lat, lon):
            if lat is None or lon is None:
                return "missing"
            if not (isfinite(lat) and isfinite(lon)):
                return "not_finite"
            return (
                "out_of_range"
                if abs(lat) > 90 or abs(lon) > 180
                else "valid" if lat and lon else "zero"
            )

        rows = self.table("session_activities")
        return [
            (row.id, classify_point(row.searched_latitude, row.searched_longitude))
            for row in rows
        ]


class AreaAnswers(ReferenceData):
    def clean_area_names(self):
        return [
            (area.id, land.clean_area_name(area.display_name))
            for area in self.areas.values()
        ]

    def ancestor_chains(self):
        return [
            (area_id, depth, node.id, node.display_name, node.aa_order)
            for area_id, chain in self.chains.items()
            for depth, node in enumerate(chain, 1)
        ]

    def flatten_hierarchy(self):
        return [(area_id, *self.places[area_id]) for area_id in self.chains]

    def hierarchy_audit(self):
        def get_stop_reason(chain):
            parent_id = chain[-1].aa_in_aa_id
            if len(set(chain)) < len(chain):
                return "cycle"
            if parent_id not in self.areas:
                return "root" if parent_id is None else "missing_parent"
            return "retired_parent" if self.areas[parent_id].to_date else "too_deep"

        return [
            (
                area_id,
                len(chain),
                chain[-1].id,
                get_stop_reason(chain),
                all(self.places[area_id]),
            )
            for area_id, chain in self.chains.items()
        ]

    def lookup_by_pincode(self):
        ids_with_boundary = {
            shape.aa_id for shape in self.table("area_geoms") if shape.to_date is None
        }
        named_areas = [
            a
            for a in self.areas.values()
            if a.id in ids_with_boundary and a.display_name and not a.to_date
        ]
        rows = []
        for pincode in {
            clean_field("pincode", row.pincode) for row in self.table("stored_hits")
        } - {None}:
            pattern = rf"\s*{pincode}(\s*[-–]|\Z)"
            candidates = (a for a in named_areas if pincode in a.display_name)
            area_id = min(
                (a.id for a in candidates if re.match(pattern, a.display_name, re.A)),
                default=None,
            )
            rows.append(
                (
                    pincode,
                    area_id,
                    *land.resolve_area_names(
                        land.get_ancestor_chain(area_id, self.areas)
                    ),
                )
            )
        return rows

    def fill_from_pincode(self):
        names_by_pincode = {row[0]: row[2:] for row in self.lookup_by_pincode()}
        rows = []
        for row in self.table("stored_hits"):
            pincode, *names = (
                clean_field(field, getattr(row, field)) for field in FIELDS[:3]
            )
            if pincode and not all(names):
                names = [
                    existing or fallback
                    for existing, fallback in zip(names, names_by_pincode[pincode])
                ]
                rows.append(
                    (
                        row.bunit_id,
                        *point_of(row),
                        row.created_at,
                        pincode,
                        *names,
                        all(names),
                    )
                )
        return rows

    def area_subtree_hits(self):
        direct_hits = Counter(self.area_at(point_of(row)) for row in self.located_hits)
        subtree_hits = Counter(
            n for area in direct_hits.elements() for n in set(self.chains.get(area, ()))
        )
        return [
            (node.id, node.aa_order, direct_hits[node.id], count)
            for node, count in subtree_hits.items()
        ]


class SpatialAnswers(ReferenceData):
    def active_boundaries(self):
        rows = []
        for shape in self.active:
            polygons = land.polygons_of(shape.geom)
            rings = [ring for polygon in polygons for ring in polygon]
            xs, ys = zip(*(vertex for ring in rings for vertex in ring))
            bbox = (
                float(bound / 10**6) for bound in (min(xs), min(ys), max(xs), max(ys))
            )
            rows.append(
                (shape.aa_id, len(polygons), len(rings) - len(polygons), len(xs), *bbox)
            )
        return rows

    def import_binary_boundaries(self):
        hit_counts = Counter(self.area_at(point_of(hit)) for hit in self.located_hits)
        digests = (
            hashlib.sha256(to_wkb(s.geom, s.aa_id % 2 == 0)) for s in self.active
        )
        boundaries = zip(self.active_boundaries(), digests)
        return [
            (*row[:4], digest.hexdigest(), hit_counts[row[0]])
            for row, digest in boundaries
        ]

    def swapped_axes_audit(self):
        def compute_counts(rows):
            unmatched = [row for row in rows if self.area_at(row.point) is None]
            swapped = [
                row for row in unmatched if self.area_at(row.point[::-1]) is not None
            ]
            excluded = [row for row in swapped if outcome(row.hit) != "reported"]
            corrected = [
                r.hit._replace(**self.overlaid(r.point[::-1], r.fields))
                for r in excluded
            ]
            return map(len, (rows, unmatched, swapped, filter_reportable(corrected)))

        groups = group_by(self.kept, lambda row: (row.api_type, row.source))
        return [(*key, *compute_counts(rows)) for key, rows in groups.items()]

    def boundary_audit(self):
        def run_checks(shape):
            area = self.areas.get(shape.aa_id)
            yield "unknown_area", area is None
            yield "retired_area", area and area.to_date
            yield "level_mismatch", area and area.aa_order != shape.aa_order
            yield "unusable_shape", not land.polygons_of(shape.geom)

        shapes = [shape for shape in self.table("area_geoms") if shape.to_date is None]
        boundary_counts = Counter(shape.aa_id for shape in self.active)
        return count_by_key(
            (s.aa_id, issue)
            for s in shapes
            for issue, failed in run_checks(s)
            if failed
        ) + [
            (
                area_id,
                "several_boundaries" if boundary_counts[area_id] else "no_boundary",
                boundary_counts[area_id],
            )
            for area_id in self.chains
            if boundary_counts[area_id] != 1
        ]

    def point_in_polygon(self):
        rows = self.table("session_activities")
        points = (
            (row.id, (row.searched_latitude, row.searched_longitude)) for row in rows
        )
        return [(i, *point, self.area_at(point)) for i, point in points if valid(point)]

    def lookup_distinct_points(self):
        hits = self.table("stored_hits")
        return [
            (row.created_at, *point_of(row), self.area_at(point_of(row)))
            for row in hits
        ]

    def nearest_polygon(self):
        rows = []
        for point, count in Counter(
            round_point(point) for *_, point in self.form_points
        ).items():
            area_id, match_type, distance_m = self.map.match(point)
            rows.append(
                (
                    *point,
                    count,
                    area_id,
                    match_type,
                    distance_m and round(distance_m, 3),
                )
            )
        return rows

    def match_counts(self):
        rows = []
        for window, submissions in group_by(
            self.forms, lambda form: window_of(form[-1])
        ).items():
            points = [round_point(point_of(form)) for form in submissions]
            match_types = Counter(self.map.match(point)[1] for point in points)
            counts = match_types["exact"], match_types["buffer"], match_types[None]
            rows.append((window, len(points), *counts, len(set(points))))
        return rows

    def fallback_radius_sweep(self):
        points = [round_point(point) for *_, point in self.form_points]
        unmatched = [
            self.map.distances(p).values() for p in points if not self.map.containing(p)
        ]
        rows = []
        for radius in (0, 100, 250, 500, 1000, 2000):
            candidate_counts = [
                sum(radius > 0 and d <= radius for d in distances)
                for distances in unmatched
            ]
            recovered = sum(n > 0 for n in candidate_counts)
            ambiguous = sum(n > 1 for n in candidate_counts)
            rows.append(
                (
                    radius,
                    len(points) - len(unmatched),
                    recovered,
                    ambiguous,
                    len(unmatched) - recovered,
                )
            )
        return rows

    def contested_boundaries(self):
        points = [round_point(point_of(row)) for row in self.located_hits]
        overlaps = [
            (pair, p)
            for p in points
            for pair in combinations(sorted(self.map.containing(p)), 2)
        ]
        by_pair = group_by(overlaps, lambda overlap: overlap[0])
        return [(*pair, len(rows), len(set(rows))) for pair, rows in by_pair.items()]

    def boundary_change_impact(self):
        history = land.Shapes(
            ((s.aa_id, s.to_date or date.max), s.geom) for s in self.pincode_shapes
        )
        versions = group_by(self.pincode_shapes, lambda shape: shape.aa_id)

        def is_effective(area_id, end_date, day):
            end_dates = [shape.to_date or date.max for shape in versions[area_id]]
            is_active = (self.areas[area_id].to_date or date.max) > day
            return is_active and end_date == min(
                (other for other in end_dates if other > day), default=None
            )

        def get_historical_area(row):
            matches = history.containing(round_point(point_of(row)))
            day = to_local_date(row.created_at)
            return min(
                (
                    area_id
                    for area_id, end in matches
                    if is_effective(area_id, end, day)
                ),
                default=None,
            )

        area_pairs = (
            (get_historical_area(r), self.area_at(point_of(r)))
            for r in self.located_hits
            if r.created_at
        )
        return count_by_key(pair for pair in area_pairs if pair[0] != pair[1])

    def district_flows(self):
        def get_state_district(point):
            return self.places[self.area_at(point)][:0:-1]

        trips = (url for url in self.urls.values() if url.origin and url.destination)
        return count_by_key(
            get_state_district(url.origin) + get_state_district(url.destination)
            for url in trips
        )

    def coverage_gap_clusters(self):
        points = map(point_of, self.located_hits)
        return cluster_points(
            [point for point in points if self.area_at(point) is None]
        )


def cluster_points(points):
    cells = group_by(
        points, lambda point: tuple(axis // 10_000 for axis in round_point(point))
    )
    rows, unvisited = [], set(cells)
    for seed_cell in sorted(cells):
        if seed_cell in unvisited:
            component = [seed_cell]
            unvisited.remove(seed_cell)
            for y, x in component:
                neighbors = unvisited & {
                    (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
                }
                unvisited -= neighbors
                component += neighbors
            members = [point for cell in component for point in cells[cell]]
            rows.append(
                (*seed_cell, len(component), len(members), *map(fmean, zip(*members)))
            )
    return rows


class ReportAnswers(ReferenceData):
    def reportable_rows(self):
        return [
            (truncate_to_month(row.created_at), *row)
            for row in filter_reportable(self.table("stored_hits"))
        ]

    def monthly_counts(self):
        return count_by_key(
            (
                truncate_to_month(r.created_at),
                r.pincode,
                r.district,
                r.state,
                r.bunit_id,
                r.tenant_id,
            )
            for r in filter_reportable(self.table("stored_hits"))
        )

    def assign_segments(self):
        hits = self.table("stored_hits")
        return count_by_key(
            (name, r.bunit_id, r.tenant_id) for r in hits for name in self.reports_of(r)
        )

    def rollup_hits(self):
        return [row[:7] for row in self.report(self.table("stored_hits"), [])]

    def rollup_submissions(self):
        return [
            (r[0], *r[2:6], r[7])
            for r in self.report([], self.table("stored_submissions"))
        ]

    def monthly_report(self):
        return self.report(self.table("stored_hits"), self.table("stored_submissions"))

    def report_exclusions(self):
        return count_by_key(
            (source, truncate_to_month(row[-1]), outcome(row))
            for source in ("hits", "submissions")
            for row in self.table(f"stored_{source}")
        )

    def top_pincodes(self):
        pincodes = [row for row in self.rollup_hits() if row[2] == "pincode"]
        return [
            (*key, rank, r[3], r[4], r[6], r[6] / sum(row[6] for row in rows))
            for key, rows in group_by(pincodes, lambda r: (r[0], r[1], r[5])).items()
            for rank, r in enumerate(
                sorted(rows, key=lambda r: (-r[6], r[3], r[4]))[:5], 1
            )
        ]

    def district_month_change(self):
        hits = filter_reportable(self.table("stored_hits"))
        counts_by_month = {
            month: Counter((row.district, row.state) for row in rows)
            for month, rows in group_by(
                hits, lambda row: truncate_to_month(row.created_at)
            ).items()
        }
        return [
            (month, *key, current[key], previous[key], current[key] - previous[key])
            + (current[key] / previous[key] - 1 if previous[key] else None,)
            for month, current in counts_by_month.items()
            if (previous := counts_by_month.get(add_months(month, -1)))
            for key in current | previous
        ]

    def customer_usage(self):
        groups = group_by(
            filter_reportable(self.table("stored_hits")),
            lambda r: (truncate_to_month(r[-1]), r.bunit_id),
        )
        return [
            (
                *key,
                len(rows),
                len({row.api_type for row in rows} - {None}),
                len({row.pincode for row in rows}),
                len({(row.district, row.state) for row in rows}),
                *min(
                    Counter(row.state for row in rows).items(),
                    key=lambda s: (-s[1], s[0]),
                ),
            )
            for key, rows in groups.items()
        ]


class WindowAnswers(ReferenceData):
    def _latest(self, *statuses):
        rows = sorted(
            self.table("run_ledger"), key=lambda row: (row.window_end, row.window_start)
        )
        return {
            row.job_name: row for row in rows if not statuses or row.status in statuses
        }

    def next_window(self):
        times = [row.created_at for row in self.table("request_logs") if row.created_at]
        starts = {
            JOB_NAME: ANCHOR,
            "fresh_dated": ANCHOR,
            "fresh_undated": min(times or [NOW - WINDOW_LENGTH]),
        }
        starts |= {job: row.window_end for job, row in self._latest().items()}
        windows = {
            job: (start, start + WINDOW_LENGTH, 0, False)
            for job, start in starts.items()
        }
        for job, row in self._latest().items():
            if row.status in ("RUNNING", "FAILED"):
                windows[job] = (
                    row.window_start,
                    row.window_end,
                    row.last_processed_id,
                    True,
                )
        return [(job, *window, window[1] <= NOW) for job, window in windows.items()]

    def pending_requests(self):
        return [
            (job, row.id, start, row.requestid, row.api_type, row.created_at)
            for job, start, end, cursor, *_ in self.next_window()
            for row in self.listed_in(start, end)
            if row.id > cursor
        ]

    def latest_successful_window(self):
        return [(*row[:4], row.updated_at) for row in self._latest("SUCCESS").values()]

    def touched_months(self):
        return [
            (
                job,
                start,
                month,
                f"{month:%B_%Y}".lower(),
                end >= month_start(add_months(month)),
            )
            for job, start, end, *_ in self.table("run_ledger")
            for month in months_between(start, end)
        ]

    def window_progress(self):
        rows = []
        for job, start, end, cursor, status, _ in self.table("run_ledger"):
            processed = [row.id <= cursor for row in self.listed_in(start, end)]
            rows.append(
                (
                    job,
                    start,
                    status,
                    len(processed),
                    sum(processed),
                    100 * fmean(processed or [1]),
                )
            )
        return rows

    def window_volumes(self):
        starts = [
            (name, window_of(row[-1] if name == "submissions" else row.created_at))
            for name in (
                "request_logs",
                "response_logs",
                "session_activities",
                "submissions",
            )
            for row in self.table(name)
        ]
        return count_by_key(
            (name, start, start and start + WINDOW_LENGTH) for name, start in starts
        )

    def window_first_requests(self):
        requests = sorted(
            (r.created_at, r.id) for r in self.table("request_logs") if r.created_at
        )
        rows = []
        for job, start, end, *_ in self.table("run_ledger"):
            first_time, first_id = next(
                (row for row in requests if row[0] >= start), NULL_POINT
            )
            missed_count = sum(row.id < first_id for row in self.listed_in(start, end))
            rows.append((job, start, first_id, first_time, missed_count))
        return rows

    def ledger_gaps(self):
        valid_runs = [
            row for row in self.table("run_ledger") if row.window_start < row.window_end
        ]
        gaps = []
        for job, rows in group_by(valid_runs, lambda row: row.job_name).items():
            for start, end in pairwise(
                sorted({bound for row in rows for bound in row[1:3]})
            ):
                if not any(
                    r.status == "SUCCESS" and r[1] <= start < r[2] for r in rows
                ):
                    is_contiguous = gaps and (gaps[-1][0], gaps[-1][2]) == (job, start)
                    gaps.append((job, gaps.pop()[1] if is_contiguous else start, end))
        return [
            (job, start, end, len(self.listed_in(start, end)))
            for job, start, end in gaps
        ]


class QualityAnswers(ReferenceData):
    def disposition_counts(self):
        return [
            (
                *key,
                len(rows),
                *count_dispositions(rows),
                sum(r.was_error for r in rows if r.point),
            )
            for key, rows in group_by(
                self.activity, lambda row: (row.feed, row.api_type)
            ).items()
        ]

    def completeness_counts(self):
        rows = []
        for window, window_rows in group_by(
            self.kept, lambda row: window_of(row.created_at)
        ).items():
            null_counts = Counter(row.hit[6:9].count(None) for row in window_rows)
            rows.append(
                (
                    window,
                    len(window_rows),
                    null_counts[0],
                    null_counts[1] + null_counts[2],
                    null_counts[3],
                )
            )
        return rows

    def pincode_agreement(self):
        def classify_agreement(row):
            extracted = row.fields[0]
            geocoded = self.places[self.area_at(row.point)][0]
            return (
                int(extracted != geocoded)
                if extracted and geocoded
                else 2 if extracted else 3 if geocoded else 4
            )

        by_endpoint = group_by(self.kept, lambda row: row.api_type)
        categories = {
            endpoint: list(map(classify_agreement, rows))
            for endpoint, rows in by_endpoint.items()
        }
        return [
            (endpoint, *map(codes.count, range(5)))
            for endpoint, codes in categories.items()
        ]

    def orphan_submissions(self):
        survey_ids = {row.id for row in self.table("surveys")}
        orphans = [
            row for row in self.form_points if row[1] and row[0] not in survey_ids
        ]
        return [
            (
                window,
                len(rows),
                sorted(row[0] for row in rows if row[0] is not None)[:10],
            )
            for window, rows in group_by(orphans, lambda row: window_of(row[1])).items()
        ]

    def response_coverage(self):
        def has_late_response(row):
            times = filter(
                None,
                (response.created_at for response in self.responses[row.requestid]),
            )
            return any(
                time >= window_of(row.created_at) + WINDOW_LENGTH for time in times
            )

        rows = []
        for endpoint, requests in group_by(
            self.listed, lambda row: row.api_type
        ).items():
            response_counts = [len(self.responses[row.requestid]) for row in requests]
            buckets = (
                response_counts.count(0),
                response_counts.count(1),
                sum(n > 1 for n in response_counts),
            )
            late_count = sum(map(has_late_response, requests))
            rows.append(
                (
                    endpoint,
                    len(response_counts),
                    *buckets,
                    sum(response_counts) + buckets[0],
                    late_count,
                )
            )
        return rows

    def run_summaries(self):
        by_window = group_by(self.activity, lambda row: window_of(row.created_at))
        submission_counts = Counter(
            window_of(time) for _, time, _ in self.form_points if time
        )
        return [
            (
                JOB_NAME,
                start,
                start + WINDOW_LENGTH,
                *count_dispositions(by_window[start]),
                submission_counts[start],
            )
            for start in {*by_window, *submission_counts}
        ]

    def daily_volume_anomalies(self):
        counts = Counter(
            (row.api_type, to_local_date(row.created_at).toordinal())
            for row in self.listed
        )
        days = [day for _, day in counts]
        rows = []
        for endpoint in {endpoint for endpoint, _ in counts}:
            for day in range(min(days) + 7, max(days) + 1):
                volume = counts[endpoint, day]
                median = sorted(counts[endpoint, day - lag] for lag in range(1, 8))[3]
                is_spike = volume > 3 * median > 0
                is_drop = 3 * volume < median
                status = "spike" if is_spike else "drop" if is_drop else "normal"
                rows.append((endpoint, date.fromordinal(day), volume, median, status))
        return rows


class LoadAnswers(WindowAnswers, ReportAnswers):
    @cached_property
    def upcoming(self):
        """Start, end and cursor of the main job's next window."""
        return next(row[1:4] for row in self.next_window() if row[0] == JOB_NAME)

    def tables_after(self, start, end):
        stored_hits = self.table("stored_hits")
        outside_window = [
            row for row in stored_hits if not filter_time_range([row], start, end)
        ]
        submissions = merge_rows(
            self.table("stored_submissions"), filter_time_range(self.forms, start, end)
        )
        return (
            outside_window + filter_time_range(self.enrich_api_logs(), start, end),
            submissions,
        )

    def _dispositions_in(self, start, end):
        return count_dispositions(
            row for row in self.activity if start <= row.created_at < end
        )

    def enrich_api_logs(self):
        return [row.hit for row in self.kept]

    def enrich_submissions(self):
        return merge_rows([], self.forms)

    def rebuild_reports_from_logs(self):
        return self.report(self.enrich_api_logs(), self.enrich_submissions())

    def run_next_window(self):
        """Return the expected run summary, excluding the duration and path columns."""
        start, end, _ = self.upcoming
        hits, submissions = self.tables_after(start, end)
        table_counts = (
            len(hits),
            len(submissions),
            len(self.report(hits, submissions, months_between(start, end))),
        )
        run_counts = *self._dispositions_in(start, end), len(
            filter_time_range(self.forms, start, end)
        )
        return [(JOB_NAME, start, end, "SUCCESS", *run_counts, *table_counts)] * (
            end <= NOW
        )

    def catch_up_windows(self):
        """Return the ledger entries and row counts after catch-up, excluding update timestamps."""
        ledger = {row[:2]: row[:5] for row in self.table("run_ledger")}
        start, end, cursor = self.upcoming
        while end <= NOW:
            cursor = max((row.id for row in self.listed_in(start, end)), default=cursor)
            ledger[JOB_NAME, start] = JOB_NAME, start, end, cursor, "SUCCESS"
            start, end, cursor = end, end + WINDOW_LENGTH, 0
        tables = self.tables_after(self.upcoming[0], start)
        return [
            (*row, *(len(filter_time_range(t, *row[1:3])) for t in tables))
            for row in ledger.values()
        ]

    def gaps_of(self, job):
        """Return the start, end and backfill outcome of each of the job's ledger gaps."""
        valid_runs = [
            r for r in self.table("run_ledger") if r.job_name == job and r[1] < r[2]
        ]
        gaps = []
        for _, start, end, request_count in (
            gap for gap in self.ledger_gaps() if gap[0] == job
        ):
            if end == max(row.window_end for row in valid_runs):
                gaps.append((start, end, "scheduled"))
            elif not request_count or all(
                start < row.created_at for row in self.listed
            ):
                gaps.append((start, end, "no_logs"))
            else:
                gaps.append((start, end, "loaded"))
        return gaps

    def backfilled(self, job):
        """Return the hits and submissions after backfilling the job's ledger gaps."""
        hits, submissions = self.table("stored_hits"), self.table("stored_submissions")
        for start, end, status in self.gaps_of(job):
            if status == "loaded":
                hits = [row for row in hits if not filter_time_range([row], start, end)]
                hits += filter_time_range(self.enrich_api_logs(), start, end)
                submissions = merge_rows(
                    submissions, filter_time_range(self.forms, start, end)
                )
        return hits, submissions

    def backfill_ledger_gaps(self):
        hits, submissions = self.backfilled("api_geo_daily")
        tables = (
            self.table("stored_hits"),
            hits,
            self.table("stored_submissions"),
            submissions,
        )
        state_rows = [
            row
            for row in self.report(hits, submissions)
            if row[1:3] == ("overall", "state")
        ]
        return [
            (*gap, status, *(len(filter_time_range(rows, *gap)) for rows in tables))
            + (sum(row[6] for row in state_rows if row[0] in months_between(*gap)),)
            for *gap, status in self.gaps_of("api_geo_daily")
        ]

    def archive_and_seek_logs(self):
        start, end, _ = self.upcoming
        requests = self.listed_in(start, end)
        request_ids = {row.requestid for row in requests} - {None}
        search_ids = {row.id for row in self.searches if start <= row.created_at < end}
        log_specs = {
            "request_logs": ("created_at", "path", set(requests).__contains__),
            "response_logs": (
                "created_at",
                "data",
                lambda row: row.requestid in request_ids,
            ),
            "session_activities": (
                "created_at",
                "path",
                lambda row: row.id in search_ids,
            ),
            "submissions": (
                "server_created_at",
                "content",
                lambda row: filter_time_range([row], start, end),
            ),
        }
        rows = []
        for name, (time_col, payload_col, is_fetched) in log_specs.items():
            by_day = group_by(
                self.table(name), lambda row: to_local_date(getattr(row, time_col))
            )
            for day, archived in by_day.items():
                payloads = [
                    getattr(row, payload_col) or ""
                    for row in archived
                    if is_fetched(row)
                ]
                rows.append(
                    (
                        name,
                        day,
                        len(archived),
                        len(payloads),
                        len("".join(payloads).encode()),
                    )
                )
        return rows

    def plan_bounded_reads(self, chunk_size=100):
        times_by_table = {
            "request_logs": [row.created_at for row in self.listed],
            "submissions": [row[-1] for row in self.table("submissions") if row[-1]],
        }
        rows = []
        for name, all_times in times_by_table.items():
            for start, times in group_by(sorted(all_times), window_of).items():
                split_points = sorted(set(times[chunk_size::chunk_size]) - {times[0]})
                for chunk, (lower, upper) in enumerate(
                    pairwise([start, *split_points, start + WINDOW_LENGTH]), 1
                ):
                    row_count = sum(lower <= time < upper for time in times)
                    rows.append((name, start, chunk, lower, upper, row_count))
        return rows

    def resume_interrupted_window(self):
        return filter_time_range(self.enrich_api_logs(), *self.upcoming[:2])

    def retry_failed_window(self):
        """Return the failed attempt and its successful retry, excluding the error message."""
        window = self.upcoming[:2]
        hits = self.resume_interrupted_window()
        submissions = filter_time_range(self.enrich_submissions(), *window)
        return [
            (1, *window, "FAILED", "submissions geo-enrichment", 0, 0, 0, len(hits), 0),
            (
                2,
                *window,
                "SUCCESS",
                None,
                *self._dispositions_in(*window),
                len(hits),
                len(submissions),
            ),
        ]

    def export_latest_submissions(self):
        if JOB_NAME not in self._latest("SUCCESS"):
            return []
        window = self._latest("SUCCESS")[JOB_NAME][1:3]
        submissions = merge_rows(
            self.table("stored_submissions"), filter_time_range(self.forms, *window)
        )
        return self.report(
            self.table("stored_hits"), submissions, months_between(*window)
        )

    def backfill_submissions(self):
        return merge_rows(
            self.table("stored_submissions"),
            filter_time_range(self.forms, ANCHOR, local(2027, 1, 1)),
        )

    def refresh_monthly_reports(self):
        months = date(2026, 8, 1), date(2026, 9, 1)
        initial_rows = self.report(self.table("stored_hits"), [])
        refreshed_rows = [row for row in self.monthly_report() if row[0] in months]
        return [row for row in initial_rows if row[0] not in months] + refreshed_rows

    def retain_reports(self):
        rows = self.monthly_report()
        successful_runs = [
            r
            for r in self.table("run_ledger")
            if (r.job_name, r.status) == (JOB_NAME, "SUCCESS")
        ]
        closed_months = {
            month
            for month in {row[0] for row in rows}
            if any(
                r.window_start < month_start(add_months(month)) <= r.window_end
                for r in successful_runs
            )
        }
        return [row for row in rows if add_months(row[0]) not in closed_months]

    def write_rejects(self):
        return [
            (
                r.session_id or r.requestid or str(r.id),
                r.disposition,
                window_of(r.created_at),
            )
            for r in self.activity
            if not r.point
        ]

    def write_unresolved(self):
        return [
            (r.requestid or None, r.api_type, *r.point, r.created_at)
            for r in self.kept
            if not any(r.hit[6:9])
        ] + [(None, None, *point_of(f), f[-1]) for f in self.forms if not any(f[4:7])]

    def bulk_load_hits(self):
        located = (
            row for row in self.table("stored_hits") if None not in point_of(row)
        )
        return [
            tuple(None if value == "" else value for value in row) for row in located
        ]

    def upsert_responses(self):
        rows = []
        for request_id, changes in self.responses.items():
            timestamped = [
                (row.created_at, row.data) for row in changes if row.created_at
            ]
            if times := [time for time, _ in timestamped]:
                _, data = max(
                    (row for row in timestamped if row[1] is not None),
                    default=NULL_POINT,
                )
                rows.append((request_id, data, min(times), max(times)))
        return rows

    def reenrich_stored_hits(self):
        rows = []
        for row in self.table("stored_hits"):
            stored_fields = [
                clean_field(field, getattr(row, field)) for field in FIELDS[:3]
            ]
            corrected = row._replace(**self.overlaid(point_of(row), stored_fields))
            rows.append((*corrected, corrected[6:9] != row[6:9]))
        return rows

    def extract_at_source(self):
        start, end, cursor = self.upcoming
        return [
            (*row, *response_values)
            for row in self.listed_in(start, end)
            if row.id > cursor
            for response_values in [
                response[1:] for response in self.responses[row.requestid]
            ]
            or [NULL_POINT]
        ]

    def publish_current_tables(self):
        correction_start = local(2026, 8, 31)
        deletion_start = local(2026, 9, 30)
        stored_hits = self.table("stored_hits")
        hits = [
            row
            for row in stored_hits
            if not filter_time_range([row], correction_start, local(2026, 10, 3))
        ]
        hits += filter_time_range(
            [row[:-1] for row in self.reenrich_stored_hits()],
            correction_start,
            deletion_start,
        )
        hit_rows = [
            ("hits", None, None if bunit_id is None else str(bunit_id), *rest)
            for bunit_id, *rest in hits
        ]
        return hit_rows + [
            ("submissions", *form[:2], None, None, None, *form[2:7], None, form[7])
            for form in self.table("stored_submissions")
        ]

    def repair_late_responses(self):
        rows = []
        for start, repaired in group_by(
            self.activity, lambda row: window_of(row.created_at)
        ).items():
            end, snapshot = start + WINDOW_LENGTH, self.as_loaded(
                start, start + WINDOW_LENGTH
            )
            request_ids = [row.requestid for row in snapshot.listed]
            late_count = sum(
                self.responses[key] != snapshot.responses[key] for key in request_ids
            )
            old = Counter(row.hit for row in snapshot.kept)
            new = Counter(filter_time_range(self.enrich_api_logs(), start, end))
            hit_counts = (counts.total() for counts in (old, new, new - old, old - new))
            reject_counts = (
                sum(not row.point for row in activity)
                for activity in (snapshot.activity, repaired)
            )
            rows.append((start, late_count, *hit_counts, *reject_counts))
        return rows

    def evolve_stored_schema(self):
        return [
            (source, month, len(rows), sum(row.pincode is not None for row in rows))
            for source in ("hits", "submissions")
            for month, rows in group_by(
                self.table(f"stored_{source}"), lambda r: truncate_to_month(r[-1])
            ).items()
        ]


class StreamAnswers(LoadAnswers):
    def stream_hits(self):
        return [row.hit for row in self.kept if row.feed == "request"]

    def stream_submissions(self):
        return self.enrich_submissions()

    def stream_monthly_report(self):
        return self.monthly_report()

    def stream_logs_to_reports(self):
        submissions = merge_rows(self.table("stored_submissions"), self.forms)
        return self.report(
            self.table("stored_hits") + self.enrich_api_logs(), submissions
        )

    def stream_window_dispositions(self):
        requests = [row for row in self.activity if row.feed == "request"]
        return [
            (
                start,
                start + WINDOW_LENGTH,
                *count_dispositions(rows),
                max(row.id for row in rows),
            )
            for start, rows in group_by(
                requests, lambda row: window_of(row.created_at)
            ).items()
        ]

    def stream_request_responses(self):
        def match_responses(row):
            timestamped = (r for r in self.responses[row.requestid] if r.created_at)
            min_delay = -timedelta(minutes=1)
            return [
                r[1:]
                for r in timestamped
                if min_delay <= r.created_at - row.created_at <= WINDOW_LENGTH
            ]

        return [
            (row.id, row.requestid, row.api_type, row.created_at, *response)
            for row in self.listed
            for response in match_responses(row) or [NULL_POINT]
        ]

    def stream_search_sessions(self):
        valid_searches = [row for row in self.searches if row.point and row.session_id]
        visits = []
        for row in sorted(
            valid_searches, key=lambda row: (row.session_id, row.created_at, row.id)
        ):
            same_session = visits and visits[-1][-1].session_id == row.session_id
            if not same_session or row.created_at - visits[-1][
                -1
            ].created_at > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(row)
        return [
            (v[0].session_id, v[0].created_at, v[-1].created_at, len(v), *v[0].point)
            for v in visits
        ]


class Answers(
    PayloadAnswers,
    ActivityAnswers,
    AreaAnswers,
    SpatialAnswers,
    QualityAnswers,
    StreamAnswers,
):
    """Expected results for all queries, with one method named after each query."""
