"""Synthetic test data for a small region and its API traffic, with edge cases in every table."""

import math
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pingrid.sources.inputs import SCHEMAS
from tests.plain.facts import local

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a mapping of column names to types."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write(output_dir, rows_by_table):
    """Write each source table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_wkt_ring(west, south, east, north):
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return "(" + ", ".join(f"{x} {y}" for x, y in corners) + ")"


RETIREMENT_DATE = date(2026, 9, 10)
AREAS = [
    (1, None, "Northland", 9, None),
    (2, 999, " Southland ", 9, None),
    (10, 1, "Hill", 8, None),
    (11, 2, "Hill", 8, None),
    (12, 1, "Gone", 8, RETIREMENT_DATE),
    (13, 14, "  ", None, None),
    (14, 15, "Vale", None, None),
    (15, None, "N/A", None, None),
    (100, 10, "010001 - Square", 55, None),
    (101, 11, "010002–Ring", 55, None),
    (102, 13, "Zone 010003", 55, None),
    (103, 12, "010004", 55, None),
    (104, 104, "010005 - Loop", 55, None),
    (105, 100, "x010006", 55, None),
    (106, 10, "010007 - Retired", 55, RETIREMENT_DATE),
    (107, 200, "010008 - Deep", 55, None),
    (108, 10, "010009 - Unmapped", 55, None),
    (109, None, None, 55, None),
    (110, 11, "010001", 55, None),
    *((level, level + 1, f"Level {level}", 7, None) for level in range(200, 212)),
]
SHAPES = [
    *[(100, f"POLYGON({make_wkt_ring(77, 12, 77.1, 12.1)})", 55, None)] * 2,
    (100, f"POLYGON({make_wkt_ring(77, 12, 77.15, 12.1)})", 55, date(2026, 8, 20)),
    (100, "POLYGON EMPTY", 55, date(2026, 9, 1)),
    (100, f"POLYGON({make_wkt_ring(70, 5, 85, 20)})", 55, RETIREMENT_DATE),
    (
        101,
        f"polygon ( {make_wkt_ring(77.1, 12, 77.2, 12.1)} , {make_wkt_ring(77.13, 12.03, 77.17, 12.07)} )",
        55,
        None,
    ),
    (102, "POLYGON((77 12.1, 77.1 12.1, 77 12.2, 77 12.1))", 55, None),
    (
        103,
        f"MULTIPOLYGON(({make_wkt_ring(77.1, 12.1, 77.15, 12.15)}),({make_wkt_ring(77.18, 12.18, 77.2, 12.2)}))",
        55,
        None,
    ),
    (104, f"POLYGON({make_wkt_ring(77.05, 12.05, 77.12, 12.12)})", 55, None),
    (104, f"POLYGON({make_wkt_ring(77.153, 12.1, 77.2, 12.15)})", 55, None),
    (105, f"POLYGON({make_wkt_ring(77.06, 12.06, 77.09, 12.19)})", 55, None),
    (106, f"POLYGON({make_wkt_ring(77.1, 12.15, 77.17, 12.2)})", 55, None),
    (107, "POLYGON((77 12, 78 12, 78 13, 77 13))", 55, None),
    (109, None, 55, None),
    (110, f"POLYGON({make_wkt_ring(77, 12, 78, 13)})", None, None),
    (10, f"POLYGON({make_wkt_ring(77, 12, 78, 13)})", 55, None),
    (None, "POINT(77 12)", 55, None),
    (555, f"POLYGON({make_wkt_ring(77, 12, 78, 13)})", 55, None),
]
ENDPOINTS = [
    ("/v2/lookup.json", "request"),
    ("/v2/lookup.json", "request"),
    ("/v2/Directions.json", "request"),
    ("/v2.10/brands/:id/near", "session"),
    ("/v3/brands/:id/near", "session"),
]
SEGMENTS = [
    ("fleet", ["1", "2", "2", None], ["007"]),
    ("a/b = c%", ["02", "3"], None),
    ("overall", ["3"], []),
]

# URL, body and text templates, some deliberately malformed. Y and X are lat/lng placeholders.
URL_TEMPLATES = [
    "/v2/lookup.json?lat=Y&lng=X",
    "/v2/lookup.json?LAT=Y&lon=X&zip=010002+x&PIN_CODE=010003%20%E2%80%93%20y&state=N%2FA",
    "/v2/lookup.json?lat=0&lng=0&origin=Y,X&address=caf%E9+%2C+100%",
    "/v2/lookup.json?origins=0,0;Y,X&path=Y%2CX%7C1,2&district=+Own+#lat=1&lng=1",
    "https://maps.example/v2/directions.json/?origin=0,0&origin=Y,X&destination=12.15,77.02",
    "/v2/directions.json?origins=Y+X&destination=Y,X&lat=13&lng=78",
    "lat=Y&lng=X",
    "",
    None,
]
SWAPPED_AXES_URLS = [
    "/?lat=77.01&lng=12.01",
    "/?lat=77.01&lng=12.01&zip=010009&district=Own&state=Own",
    "/?lat=77.19&lng=12.19",
]
BODY_TEMPLATES = [
    '{"status": "ok", "data": [{"place": {"lat": Y, "lng": "X"}}], "address": "1, \\"A\\"\\nRoad"}',
    '{"status": " Failed ", "lat": Y, "lng": X, "state": "Ignored"}',
    '{"shape": "POINT(X Y)", "r": {"zip": 560001, "district": "none"}, "State": "Stated"}',
    '{"line": [[Y, X], [1, 2]]}',
    '{"status": "error"}',
    '{"lat": Y, "lng": X',
    "<html>",
    "",
    None,
]
TEXT_TEMPLATES = [
    "seen at Y, X",
    '{"at": "Y,X"}',
    "1Y,\nX",
    "95.0,77.5 then Y,X",
    "no point",
    None,
]


def tables(seed=7):
    """Generate rows keyed by table name, in the column order of the library's schemas."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_point():
        edge_offset = choice([0, 0, 0.0000004, 0.0000005, 0.002, 0.0043])
        return tuple(
            round(base + rng.randint(-1, 22) / 100 + edge_offset, 7)
            for base in (12, 77)
        )

    def random_point_or_outlier():
        invalid_points = [
            (None, 77.0),
            (0.0, 77.0),
            (12.0, -0.0),
            (95.0, 77.0),
            (math.nan, math.inf),
        ]
        return (
            choice([*invalid_points, (-33.3, -70.7)])
            if rng.random() < 0.2
            else random_point()
        )

    def fill_template(templates):
        template, (y, x) = choice(templates), random_point()
        return template and template.replace("Y", str(y)).replace("X", str(x))

    def random_timestamp(start=local(2026, 10, 27), days=10):
        offset_seconds = choice(
            [0, -1e-6, 1800, 3600, 5400.000001, rng.random() * 86400]
        )
        return choice(
            [None] + [start + timedelta(rng.randrange(days), offset_seconds)] * 15
        )

    def random_customer():
        return choice([1, 2, 3, 4, None]), choice(["007", "7", "", None])

    def random_location():
        return (
            choice(["Northland"] * 6 + ["northland", "Southland ", "\t", " NA ", None]),
            choice(["Hill"] * 6 + ["Vale", "Ｈill", "\U0001d407ill", "", None]),
            choice(
                [
                    "010001",
                    "010002 - x",
                    " 0100034",
                    "010004",
                    "010009",
                    "01000",
                    "999999",
                    None,
                ]
            ),
        )

    def random_endpoint():
        return choice([name for name, _ in ENDPOINTS] * 2 + ["/V2/LOOKUP.JSON", None])

    request_ids = [f"r{i}" for i in range(150)] + ["", None] * 3
    requests = [
        (
            row_id,
            choice(request_ids),
            random_endpoint(),
            choice(["v2", "", None]),
            *random_customer(),
        )
        + (
            fill_template(URL_TEMPLATES),
            fill_template(URL_TEMPLATES),
            random_timestamp(),
            "error",
        )
        for row_id in range(1, 300)
    ]
    delays = [
        timedelta(seconds=s) for s in (0, 1, -60, -60.000001, 259_200, 259_200.000001)
    ]
    responses = [
        (row[1], fill_template(BODY_TEMPLATES), row[8] and row[8] + choice(delays))
        for row in rng.sample(requests, 150)
    ]
    brand_urls = [
        "/brands/12/near?zip=010001",
        "/brands/1x/brands/3",
        f"/brands/{10**19}.json",
        "",
        None,
    ]
    sessions = [
        (
            row_id,
            choice(["a", "a", "A", "", None]),
            random_endpoint(),
            choice(brand_urls),
            "?state=Own",
        )
        + (*random_point_or_outlier(), random_timestamp(days=5))
        for row_id in range(1, 250)
    ]
    submissions = [
        (
            choice([1, 2, 3, 8, 9, None]),
            fill_template(TEXT_TEMPLATES),
            random_timestamp(),
        )
        for _ in range(250)
    ]
    addresses = ['a, "b"\\', "two\r\nlines", " padded ", "null", "", None]
    hits = [
        (
            *random_customer(),
            random_endpoint(),
            "v2",
            *random_point_or_outlier(),
            *random_location(),
            choice(addresses),
        )
        + (random_timestamp(local(2026, 8, 1), 92),)
        for _ in range(400)
    ]
    stored_submissions = [
        (
            choice(["Shelves", None]),
            "1",
            *random_point_or_outlier(),
            *random_location(),
            random_timestamp(local(2026, 7, 25), 90),
        )
        for _ in range(60)
    ]
    ledger = [
        (
            job,
            local(2026, *start),
            local(2026, *end),
            cursor,
            status,
            local(2026, 11, 2),
        )
        for job, start, end, cursor, status in [
            ("api_geo", (9, 30), (10, 3), 0, "SUCCESS"),
            ("api_geo", (10, 24), (10, 27), 5, "FAILED"),
            ("api_geo", (10, 27), (10, 30), 150, "SUCCESS"),
            ("api_geo", (10, 30), (11, 2), 100, "RUNNING"),
            ("API_GEO", (8, 15), (11, 1), 200, "SUCCESS"),
            ("API_GEO", (10, 29), (11, 1), 7, "success"),
            ("api_geo_daily", (9, 1), (9, 5), 0, "FAILED"),
            ("api_geo_daily", (9, 5), (10, 26), 0, "SUCCESS"),
            ("api_geo_daily", (10, 28), (10, 29), 0, "SUCCESS"),
            ("api_geo_daily", (10, 29), (10, 30), 9, "FAILED"),
            ("api_geo_daily", (10, 31), (11, 1), 0, "RUNNING"),
            ("api_geo_daily", (11, 3), (11, 4), 0, "SUCCESS"),
            ("api_geo_daily", (11, 4), (11, 5), 0, "FAILED"),
            ("reversed", (11, 9), (11, 5), 0, "FAILED"),
            ("ahead", (12, 30), (12, 31), 0, "SUCCESS"),
        ]
    ]
    swapped_axes_requests = [
        (
            row_id,
            None,
            "/v2/lookup.json",
            "v2",
            1,
            "7",
            url,
            None,
            local(2026, 11, 4),
            "ok",
        )
        for row_id, url in enumerate(SWAPPED_AXES_URLS, start=300)
    ]
    return {
        "request_logs": requests + swapped_axes_requests,
        "response_logs": responses + responses[:9] + [("stray", "{}", None)],
        "session_activities": sessions,
        "submissions": submissions + submissions[:40],
        "surveys": [(1, "Shelves", 1), (2, "", 2), (3, None, None)],
        "admin_areas": AREAS,
        "area_geoms": SHAPES,
        "api_types": ENDPOINTS,
        "report_segments": SEGMENTS,
        "stored_hits": hits + hits[:30],
        "stored_submissions": stored_submissions + stored_submissions[:10],
        "run_ledger": ledger,
    }
