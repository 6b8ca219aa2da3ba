"""Test URL, body and free-text parsing against fixed examples and a reference implementation.

All payloads are synthetic, and many are intentionally malformed.
"""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingrid.functions.bodies import count_members, digest_bodies
from pingrid.operators import extraction
from tests.compare import assert_same_rows, collect_rows
from tests.plain.payloads import FIELDS, ParsedBody, ParsedUrl
from tests.world import make_df

NULL_POINT = (None, None)

URL_POINT_CASES = {
    "/a?LAT=12.9&lon=77.6": (12.9, 77.6),
    "lat=12.9&lng=77.6": NULL_POINT,
    "/a#?lat=12.9&lng=77.6": NULL_POINT,
    "/a?lat=&lat=12.9&lat=13&lng=77.6": (12.9, 77.6),
    "/a?lat=12.9&latitude=13&lat=14&lng=77.6": (13, 77.6),
    "/a?lat=12.9&latitude=x&lng=77.6": NULL_POINT,
    "/a?%6Cat=%2012.9+&lng=7.76e1": (12.9, 77.6),
    "/a?x,lat=1&x%2Clng=2&x%26lng=3": NULL_POINT,
    "/a?lat=90&lng=-180": (90, -180),
    "/a?lat=0&lng=77.6&origin=12.9,77.6": NULL_POINT,
    "/a?lat=-NaN&lng=77.6&origin=12.9,77.6": NULL_POINT,
    "/a?lat=1.5d&lng=70&origin=12.9,77.6": (12.9, 77.6),
    "/a?origins=12.9%2C77.6%7C13,78": (12.9, 77.6),
    "/a?origins=0,0;13,78&source=14+79": (14, 79),
}
BODY_POINT_CASES = {
    '{"z":{"lat":1,"lng":2},"a":{"lat":3,"lng":4}}': (1, 2),
    '{"r":{"lat":1,"lng":2},"lat":"3","lng":4}': (3, 4),
    '{"lat":0,"lng":0,"r":{"lat":1,"lng":2}}': (1, 2),
    '{"lat":1,"latitude":null,"lng":2,"lat":5}': (5, 2),
    '{"g":"point(77.6 12.9)","lat":3,"lng":4}': (12.9, 77.6),
    '{"lat":3,"g":"POINT(77.6 12.9)","lng":4}': (3, 4),
    '{"address":"POINT(77.6 12.9)"}': (12.9, 77.6),
    '{"g":"POINT(0 0)","r":{"lat":1,"lng":2}}': NULL_POINT,
    '{"c":[12.9,77.6]}': NULL_POINT,
    '["POINT(77.6 12.9)"]': NULL_POINT,
    '{"c":[[77.6,12.9]]}': (77.6, 12.9),
    '{"lat":true,"lng":2}': (1, 2),
    '{"lat":1,"lng":2,"x":NaN}': NULL_POINT,
    '{"lat":1,"lng":2} x': NULL_POINT,
    '{"n":' + "9" * 5000 + ',"lat":1,"lng":2}': (1, 2),
    '{"a":[' * 300 + '{"lat":1,"lng":2}' + "]}" * 300: (1, 2),
}
TEXT_POINT_CASES = {
    "at -12.97, 77.59": (-12.97, 77.59),
    "112.97,\n77.59": (12.97, 77.59),
    "note " * 20_000 + "12.9,77.6": (12.9, 77.6),
    "95.0,77.5 then 12.9,77.6": None,
    "12, 77": None,
    "12.9 ,77.6": None,
    "१२.९, ७७.६": None,
}


def digest(text):
    return digest_bodies(pa.array([text], pa.string()))[0].as_py()


def urls(spark, texts):
    return make_df(
        spark, {"request_text": "string"}, [(text,) for text in texts]
    ).repartition(4)


def test_extracts_points_from_urls(spark):
    points_df = extraction.parse_request_urls(urls(spark, URL_POINT_CASES)).select(
        "request_text", "request_point.*"
    )
    assert {
        text: (lat, lng) for text, lat, lng in collect_rows(points_df)
    } == URL_POINT_CASES


def test_generated_urls_match_reference_parser(spark):
    rng = random.Random(1)
    keys = """lat LAT latitude %6cat lng Long origin origins Origin source path destination zip ZIP
        pin%5Fcode state district address display_name a,b % x+y""".split() + [
        ""
    ]
    tokens = """12.9 77.6 -3 .5 1e1 1E-1 95 0 , , %2C + %2B %20 %C2%A0 %0A | ; . - = % %4 %zz %25 %26
        %E0%A4 %FF %ED%A0%80 %ed %9F %B0 %F0 é nan Infinity 010001 %E2%80%93 n/a None x""".split()

    def generate_value():
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 1, 2, 3, 3, 6])))

    def generate_url():
        pairs = (
            rng.choice(keys) + rng.choice("====&") + generate_value()
            for _ in range(rng.randint(0, 9))
        )
        path = rng.choice(
            ["/a?", "/v2/DIRECTIONS.json//?", "/directions.json?", "/a?b?", "/a#"]
        )
        return path + "&".join(pairs) + rng.choice(["", "", "#x&lat=1"])

    parsed_urls = {
        text: ParsedUrl(text) for text in (generate_url() for _ in range(20_000))
    }
    urls_df = urls(spark, parsed_urls)
    point_columns = ("request_point.*", "origin_point.*", "destination_point.*")
    assert_same_rows(
        extraction.parse_request_urls(urls_df).select(
            "request_text",
            "route_start.key",
            "route_start.point.*",
            *point_columns,
            *(f"url_{field}" for field in FIELDS),
        ),
        [
            (
                text,
                *(url.route or (None,) * 3),
                *(url.point or NULL_POINT),
                *(url.origin or NULL_POINT),
            )
            + (*(url.destination or NULL_POINT), *url.fields)
            for text, url in parsed_urls.items()
        ],
    )
    assert_same_rows(
        extraction.explode_parameters(urls_df),
        [
            (text, pos, *pair)
            for text, url in parsed_urls.items()
            for pos, pair in enumerate(url.params, 1)
        ],
    )


def test_parses_long_urls_without_truncation(spark):
    long_urls = [
        "/a?" + "k=v&" * 50_000 + "lat=1&lng=2",
        "/a?path=" + "7" * 200_000 + "|1,2",
    ]
    assert (
        collect_rows(
            extraction.parse_request_urls(urls(spark, long_urls)).select(
                "request_point.*"
            )
        )
        == [(1, 2)] * 2
    )


@pytest.mark.parametrize("text", BODY_POINT_CASES, ids=lambda text: text[:50])
def test_extracts_points_from_bodies(text):
    assert (digest(text)["latitude"], digest(text)["longitude"]) == BODY_POINT_CASES[
        text
    ]


@pytest.mark.parametrize(
    ("text", "stated"),
    [
        ('{"r":{"state":"A"},"state":"B"}', {"state": "A"}),
        ('{"state":"N/A","district":7,"r":{"STATE":" B "}}', {"state": "B"}),
        ('{"zip":560001}', {"pincode": "560001"}),
        ('{"pincode":"060001 – East"}', {"pincode": "060001"}),
        ('{"zip":560001.0,"pincode":"560001 East","r":"{\\"state\\":\\"A\\"}"}', {}),
        ('{"address":"a\\ud800b"}', {"address": "a�b"}),
    ],
)
def test_extracts_fields_from_bodies(text, stated):
    assert {
        field: digest(text)[field] for field in FIELDS if digest(text)[field]
    } == stated


JSON_KEYS = st.sampled_from(
    "lat LAT latitude lng lon zip state District address status x y".split()
)
JSON_SCALARS = st.sampled_from(
    [
        None,
        True,
        False,
        0,
        12,
        95.5,
        77.25,
        560001,
        " 13 ",
        "nan",
        "x",
        "n/a",
        "Error",
        "010001-a",
    ]
    + ["POINT(77 12)", "multipoint (0 1)"]
)
JSON_DOCUMENTS = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children),
    max_leaves=20,
)


@given(JSON_DOCUMENTS)
@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
def test_generated_bodies_match_reference_parser(document):
    text = json.dumps(document)
    expected = ParsedBody(text)
    assert tuple(digest(text).values()) == (
        expected.is_error,
        *(expected.point or NULL_POINT),
        *expected.fields,
    )


@pytest.mark.parametrize(("opening", "closing"), [("[ ", "]"), ('{"in" :', " }")])
def test_parses_deeply_nested_bodies(opening, closing):
    depth = 50_000
    inner_json = '{"lat": 12.5, "lng": 77.5, "zip": 291004, "none": [{}, [], null]}'
    text = f'{{"deep": {opening * depth}{inner_json}{closing * depth} , "status": "error"}}'
    assert tuple(digest(text).values()) == (
        True,
        12.5,
        77.5,
        "291004",
        None,
        None,
        None,
    )
    (member_stats,) = count_members([pa.record_batch({"data": [text]})])
    max_depths = {
        row["member_name"]: row["max_depth"] for row in member_stats.to_pylist()
    }
    assert (max_depths["status"], max_depths["zip"]) == (1, depth + 2)

    mutations = {
        inner_json: f"{inner_json},",
        "null]": "null}",
        "null": "NaN",
        '"zip":': "7:",
        ", []": "[]",
    }
    mutated_bodies = (text.replace(*mutation) for mutation in mutations.items())
    for malformed_body in (
        text[:-1],
        text[: len(text) // 2],
        f"{text}]",
        *mutated_bodies,
    ):
        assert not any(digest(malformed_body).values())


@given(JSON_DOCUMENTS)
@settings(max_examples=30, deadline=None, derandomize=True, database=None)
def test_nesting_depth_does_not_affect_extracted_values(document):
    shallow, deep = (
        "[" * depth + json.dumps(document, indent=1) + "]" * depth
        for depth in (2, 15_000)
    )
    assert digest(deep) == digest(shallow)


def test_flags_only_top_level_failure_status_as_error(spark):
    cases = {
        '{"status":"\\u00a0FAILED\\t"}': True,
        '{"st\\u0061tus":"\\u0065\\u0072\\u0072"}': True,
        '{"status":"ok","status":"err"}': True,
        '{"status":"err","status":"ok"}': False,
        '{"Status":"error"}': False,
        '{"r":{"status":"error"}}': False,
        '[{"status":"error"}]': False,
        '{"status":"error"': False,
        "{'status':'error'}": False,
        None: False,
    }
    bodies_df = make_df(spark, {"data": "string"}, [(text,) for text in cases])
    assert dict(collect_rows(extraction.flag_errors(bodies_df))) == cases


def test_extracts_points_from_free_text(spark):
    texts_df = make_df(
        spark, {"key": "int", "content": "string"}, enumerate(TEXT_POINT_CASES)
    )
    expected = [
        (key, *point) for key, point in enumerate(TEXT_POINT_CASES.values()) if point
    ]
    assert_same_rows(extraction.extract_text_points(texts_df), expected)
