"""Load a dataset's tables as Python rows and derive shared reference data by brute force."""

import re
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, date, datetime, timedelta, timezone
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.plain import land
from tests.plain.payloads import (
    FIELDS,
    PLACEHOLDER_VALUES,
    ParsedBody,
    ParsedUrl,
    round_point,
    parse_text_pair,
    valid,
)

LOCAL_TZ = timezone(timedelta(hours=5, minutes=30))
ANCHOR = datetime(2026, 8, 1, tzinfo=LOCAL_TZ)
NOW = datetime(2026, 12, 1, tzinfo=LOCAL_TZ)
WINDOW_LENGTH = timedelta(days=3)
JOB_NAME = "api_geo"
NULL_POINT = (None, None)
DISPOSITIONS = ("kept", "dropped_error", "dropped_no_latlong")

Hit = namedtuple(
    "Hit",
    "bunit_id tenant_id api_type api_version latitude longitude state district pincode address "
    "created_at",
)
Form = namedtuple(
    "Form", "name bunit_id latitude longitude state district pincode server_created_at"
)


def local(*parts):
    return datetime(*parts, tzinfo=LOCAL_TZ)


def window_of(time):
    return time and (
        ANCHOR + (time - ANCHOR) // WINDOW_LENGTH * WINDOW_LENGTH
    ).astimezone(UTC)


def to_local_date(time):
    return time and time.astimezone(LOCAL_TZ).date()


def truncate_to_month(time):
    return time and to_local_date(time).replace(day=1)


def add_months(month, num_months=1):
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


def month_start(month):
    return local(month.year, month.month, 1)


def months_between(start, end):
    months = [truncate_to_month(start)]
    while month_start(months[-1]) < end:
        months.append(add_months(months[-1]))
    return months[:-1]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def count_by_key(keys):
    return [(*key, count) for key, count in Counter(keys).items()]


def filter_time_range(rows, start, end):
    """Return the hits or submissions with a timestamp in ``[start, end)``."""
    return [row for row in rows if row[-1] and start <= row[-1] < end]


def point_of(row):
    return row.latitude, row.longitude


def get_request_text(row):
    return row.path or row.query_string or ""


def outcome(row):
    """Return the exclusion reason for a stored hit or submission, or ``reported`` if none."""
    if row[-1] is None:
        return "no_time"
    if not re.match(r"\s*\d{6}", row.pincode or "", re.A):
        return "bad_pincode"
    invalid_fields = [
        f
        for f in FIELDS[1:3]
        if (getattr(row, f) or "").strip(" ").lower() in PLACEHOLDER_VALUES
    ]
    return f"bad_{invalid_fields[0]}" if invalid_fields else "reported"


def filter_reportable(rows):
    return [
        row._replace(pincode=row.pincode.strip()[:6])
        for row in rows
        if outcome(row) == "reported"
    ]


def get_rollup_keys(row):
    return [
        ("pincode", row.pincode, row.district, row.state),
        ("district", None, row.district, row.state),
        ("state", None, None, row.state),
    ]


def merge_rows(stored, incoming):
    deduplicated = Counter(
        {row: n if None in row else 1 for row, n in Counter(incoming).items()}
    )
    return list((Counter(stored) | deduplicated).elements())


def count_dispositions(rows):
    counts = Counter(row.disposition for row in rows)
    return tuple(counts[name] for name in DISPOSITIONS)


class ReferenceData:
    """A dataset's tables and the derived data shared by the expected query results."""

    def __init__(self, folder):
        self.folder = folder
        self.table = cache(self._table)

    def _table(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    def as_loaded(self, start, end):
        """Return a snapshot of one window as of its end, excluding late-arriving responses."""
        logs = {
            name: [
                row
                for row in self.table(name)
                if start <= (row.created_at or end) < end
            ]
            for name in ("request_logs", "session_activities")
        }
        responses = self.table("response_logs")
        logs["response_logs"] = [
            row for row in responses if (row.created_at or start) < end
        ]
        snapshot = ReferenceData(self.folder)
        snapshot.table, snapshot.map = (
            lambda name: logs.get(name, self.table(name)),
            self.map,
        )
        return snapshot

    def _of_feed(self, table_name, feed):
        api_types = {
            row.api_type for row in self.table("api_types") if row.feed == feed
        }
        return [
            row
            for row in self.table(table_name)
            if row.created_at and row.api_type in api_types
        ]

    @cached_property
    def listed(self):
        return self._of_feed("request_logs", "request")

    def listed_in(self, start, end):
        return [row for row in self.listed if start <= row.created_at < end]

    @cached_property
    def urls(self):
        return {
            row.id: ParsedUrl(get_request_text(row))
            for row in self.table("request_logs")
        }

    @cached_property
    def bodies(self):
        return [(row, ParsedBody(row.data)) for row in self.table("response_logs")]

    @cached_property
    def responses(self):
        keyed_rows = (
            row for row in self.table("response_logs") if row.requestid is not None
        )
        return group_by(keyed_rows, lambda row: row.requestid)

    @cached_property
    def searches(self):
        rows = []
        for row in self._of_feed("session_activities", "session"):
            point = row.searched_latitude, row.searched_longitude
            brand_ids = re.findall(r"/brands/([0-9]+)(?=[/.?]|\Z)", row.path or "")
            versions = re.findall(r"/(v[0-9]+\.[0-9]+)", row.api_type)
            derived_fields = {
                "feed": "session",
                "point": point if valid(point) else None,
                "bunit_id": (
                    int(brand_ids[0])
                    if brand_ids and int(brand_ids[0]) < 2**63
                    else None
                ),
                "api_version": versions[0] if versions else None,
            }
            null_fields = dict.fromkeys(("requestid", "tenant_id", "data"))
            rows += [
                SimpleNamespace(**row._asdict(), **derived_fields, **null_fields)
            ] * all(point)
        return rows

    @cached_property
    def activity(self):
        rows = [
            SimpleNamespace(
                **row._asdict(), feed="request", session_id=None, data=data, point=None
            )
            for row in self.listed
            for data in [response.data for response in self.responses[row.requestid]]
            or [None]
        ]
        for row in rows + self.searches:
            url, body = ParsedUrl(get_request_text(row)), ParsedBody(row.data)
            row.was_error = body.is_error
            body = ParsedBody(None) if body.is_error else body
            candidates = {"response": body.point, "request": url.point}
            if row.api_type.lower().endswith("/directions.json"):
                candidates = {
                    "origin": url.origin,
                    "request": url.point,
                    "response": body.point,
                }
            if row.feed == "session":
                candidates = {"session": row.point}
            row.source = next(
                (source for source in candidates if candidates[source]), None
            )
            row.point = candidates.get(row.source)
            row.fields = tuple(a or b for a, b in zip(body.fields, url.fields))
            row.disposition = DISPOSITIONS[
                0 if row.point else 1 if row.was_error else 2
            ]
        return rows + self.searches

    @cached_property
    def areas(self):
        return {row.id: row for row in self.table("admin_areas")}

    @cached_property
    def chains(self):
        area_ids = (
            a.id for a in self.areas.values() if a.aa_order == 55 and a.to_date is None
        )
        return {
            area_id: land.get_ancestor_chain(area_id, self.areas)
            for area_id in area_ids
        }

    @cached_property
    def places(self):
        return {None: (None,) * 3} | {
            a: land.resolve_geography(chain) for a, chain in self.chains.items()
        }

    @cached_property
    def pincode_shapes(self):
        shapes = self.table("area_geoms")
        candidates = (
            s
            for s in shapes
            if s.aa_id in self.areas and self.areas[s.aa_id].aa_order == 55
        )
        return [s for s in candidates if s.aa_order == 55 and land.polygons_of(s.geom)]

    @cached_property
    def active(self):
        return [
            s
            for s in self.pincode_shapes
            if s.to_date is None and s.aa_id in self.chains
        ]

    @cached_property
    def map(self):
        return land.Shapes((shape.aa_id, shape.geom) for shape in self.active)

    def area_at(self, point):
        return self.map.area(round_point(point)) if valid(point) else None

    def overlaid(self, point, fallback_fields):
        geocoded_fields = self.places[self.area_at(point)]
        return dict(
            zip(FIELDS, (a or b for a, b in zip(geocoded_fields, fallback_fields)))
        )

    @cached_property
    def kept(self):
        """Activity rows with a valid point, each with its enriched record attached as ``hit``."""
        rows = [row for row in self.activity if row.point]
        for row in rows:
            text_fields = (
                text or None for text in (row.tenant_id, row.api_type, row.api_version)
            )
            geo_fields = self.overlaid(row.point, row.fields) | {
                "address": row.fields[3]
            }
            row.hit = Hit(
                row.bunit_id,
                *text_fields,
                *row.point,
                **geo_fields,
                created_at=row.created_at,
            )
        return rows

    @cached_property
    def located_hits(self):
        return [row for row in self.table("stored_hits") if valid(point_of(row))]

    @cached_property
    def form_points(self):
        """``(survey_id, timestamp, point)`` for each submission with a valid point."""
        rows = self.table("submissions")
        parsed = (
            (row.survey_id, row.server_created_at, parse_text_pair(row.content))
            for row in rows
        )
        return [row for row in parsed if valid(row[2])]

    @cached_property
    def forms(self):
        """Submissions with a timestamp and a point, in the stored schema, including duplicates."""
        surveys = {
            row.id: (row.name, None if row.bunit_id is None else str(row.bunit_id))
            for row in self.table("surveys")
        }
        return [
            Form(
                *surveys.get(survey_id, NULL_POINT),
                *point,
                *self.places[self.map.match(round_point(point))[0]][::-1],
                time,
            )
            for survey_id, time, point in self.form_points
            if time
        ]

    def reports_of(self, row):
        return {"overall"} | {
            segment.name
            for segment in self.table("report_segments")
            if (
                row.bunit_id is not None
                and str(row.bunit_id) in (segment.bunit_ids or ())
            )
            or (
                row.tenant_id is not None
                and row.tenant_id in (segment.tenant_ids or ())
            )
        }

    def report(self, hits, submissions, months=None):
        totals = defaultdict(lambda: [0, 0])
        for source_index, rows in enumerate((hits, submissions)):
            for row in filter_reportable(rows):
                for report_name in (
                    ["overall"] if source_index else self.reports_of(row)
                ):
                    for rollup_key in get_rollup_keys(row):
                        totals[truncate_to_month(row[-1]), report_name, *rollup_key][
                            source_index
                        ] += 1
        rows = [
            (*key, *counts)
            for key, counts in totals.items()
            if not months or key[0] in months
        ]
        return [
            (*row[:7], row[7] if row[1] == "overall" else None, rank)
            for partition in group_by(rows, lambda row: row[:3]).values()
            for rank, row in enumerate(
                sorted(partition, key=lambda r: (-r[6], -r[7], r[3:6])), 1
            )
        ]
