"""Test that WARC revisits get the latest earlier response's payload when they validate it.

All records are synthetic.
"""

import gzip
import hashlib
import os
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pingrid.llm.queries import revisit_digests
from pingrid.llm.revisits import canonical_url, resolve_revisits
from pingrid.llm.warc import parse_records, read_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df

PROFILE_BASE_URL = "http://netpreserve.org/warc/1.1/revisit"
IDENTICAL_DIGEST_HEADER = f"WARC-Profile: {PROFILE_BASE_URL}/identical-payload-digest"
MONDAY, FRIDAY = (
    f"Last-Modified: {day} Jan 2026 10:00:00 GMT" for day in ("Mon, 05", "Fri, 09")
)


def record(record_type, record_id, url, timestamp, block, *fields):
    date = (
        None
        if timestamp is None
        else f"{datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    headers = {
        "Type": record_type,
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
    }
    header_lines = [
        f"WARC-{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = [
        "WARC/1.1",
        *header_lines,
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, payload=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status} Said", *headers, "", ""]).encode("latin-1")
        + payload
    )


def response(
    record_id, url, timestamp, headers=(), payload=b"body", *fields, status=200
):
    return record(
        "response",
        record_id,
        url,
        timestamp,
        make_http_response(status, headers, payload),
        *fields,
    )


def revisit(record_id, url, timestamp, headers=(), *fields):
    profile = f"WARC-Profile: {PROFILE_BASE_URL}/server-not-modified"
    block = b"" if headers is None else make_http_response(304, headers)
    return record("revisit", record_id, url, timestamp, block, profile, *fields)


def parse_raw_records(spark, records):
    return parse_records(
        make_df(spark, pa.schema({"record": pa.binary()}), [(r,) for r in records])
    )


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "<HTTP://Example.COM:80?b=2&utm_source=x&a=1#top>": "http://example.com/?a=1&b=2",
        " https://example.com:443/Path/?": "https://example.com/Path/",
        "https://example.com:80/a?gclid=1": "https://example.com:80/a",
        "dns:example.com": None,
        None: None,
    }
    urls = make_df(spark, pa.schema({"url": pa.string()}), [(url,) for url in expected])
    assert_same_rows(urls.select("url", canonical_url(col("url"))), expected.items())


def test_validators_determine_outcome(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "validator_mismatch"),
        (['ETag: "1"', MONDAY], [MONDAY], "resolved"),
        ([MONDAY], [FRIDAY], "validator_mismatch"),
        ([MONDAY], ['ETag: "1"'], "no_shared_validator"),
        ([], [], "resolved"),
        ([], None, "resolved"),
    ]
    records, expected = [], []
    for n, (stored_headers, revisit_headers, outcome) in enumerate(cases):
        records.append(response(f"o{n}", f"http://a/{n}", 1, stored_headers))
        records.append(revisit(f"r{n}", f"http://A/{n}#x", 2, revisit_headers))
        expected.append(
            (f"r{n}", f"o{n}", outcome, b"body" if outcome == "resolved" else None)
        )
    records += [
        response(
            "digested", "http://d/", 1, [], b"body", "WARC-Payload-Digest: sha1:AA"
        ),
        revisit("differs", "http://d/", 2, [], "WARC-Payload-Digest: sha1:BB"),
        response(
            "plain 304",
            "http://d/",
            3,
            [],
            b"",
            "WARC-Payload-Digest: sha1:EE",
            status=304,
        ),
        revisit("same second", "http://d/", 1),
        revisit("no url", None, 2),
        revisit("no time", "http://d/", None),
        response("cut", "http://c/", 1, [], b"bo", "WARC-Truncated: length"),
        response("short", "http://c/", 1)[:-6],
        response("error", "http://c/", 1, status=500),
        response("timeless", "http://c/", None),
        revisit("after cut", "http://c/", 2),
        record("revisit", "other", "http://d/", 2, b"", IDENTICAL_DIGEST_HEADER),
        *[None, b"", b"\xff\xfe not a record"],
    ]
    expected.append(("differs", "digested", "digest_mismatch", None))
    expected.append(("plain 304", "digested", "resolved", b"body"))
    expected += [
        (id, None, "no_earlier_response", None) for id in ("same second", "after cut")
    ]
    expected += [(id, None, "unplaceable", None) for id in ("no url", "no time")]
    resolved = resolve_revisits(parse_raw_records(spark, records))
    assert_same_rows(
        resolved["record_id", "original_record_id", "outcome", "payload"], expected
    )


def test_merges_allowed_headers_and_restores_binary_payload(spark):
    stored_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "set-cookie: b",
        "X-Hop: old",
    ]
    stored_headers += ["Server: caf\xe9\r\n\tbar"]
    revisit_headers = [
        "SET-COOKIE: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    revisit_headers += ["Age: 1:2"]
    payload = bytes(range(256)) * 20_000 + b"\r\n\r\n"
    url = "http://a/"
    records = [
        response(None, url, 1, stored_headers, payload),
        revisit(None, url, 2, revisit_headers),
    ] * 2
    conflicting_df = parse_raw_records(spark, records).selectExpr(
        "*", "0 AS url", "0 AS slice", "0 AS outcome"
    )
    first, second = resolve_revisits(conflicting_df).collect()
    assert first == second and (first.status, first.payload) == (200, payload)
    expected_headers = [
        "Content-Length: 9",
        "X-Hop: old",
        "Server: café bar",
        "SET-COOKIE: c",
        "Age: 1:2",
    ]
    assert [f"{name}: {value}" for name, value in first.headers] == expected_headers


@pytest.mark.parametrize("slices", [1, 23])
def test_skewed_url_across_slices_matches_brute_force(spark, slices):
    rng = random.Random(0)
    urls = ["http://hot/"] * 30 + [f"http://cold/{n}" for n in range(30)]
    captures = [
        (f"c{timestamp}", rng.choice(urls), timestamp) for timestamp in range(900)
    ]
    originals = rng.sample(captures, 40)
    revisits = [*captures, *[("burst", "http://hot/", 800)] * 300]
    records = [response(*capture, [], capture[0].encode()) for capture in originals]
    records += [revisit(*capture) for capture in revisits]

    def get_expected_payload(url, timestamp):
        earlier = [
            (ts, id)
            for id, original_url, ts in originals
            if original_url == url and ts < timestamp
        ]
        return max(earlier)[1].encode() if earlier else None

    resolved = resolve_revisits(parse_raw_records(spark, records), slices)
    assert_same_rows(
        resolved["record_id", "payload"],
        [(id, get_expected_payload(*key)) for id, *key in revisits],
    )


def test_revisit_digests_query_uses_latest_earlier_response(spark, tmp_path):
    rng = random.Random(1)
    captures = [
        (f"c{timestamp}", f"http://a/{rng.randrange(6)}", timestamp)
        for timestamp in range(200)
    ]
    originals = rng.sample(captures, 30)
    records = [response(*capture, [], capture[0].encode()) for capture in originals]
    records += [revisit(*capture) for capture in captures]
    for n in range(3):
        (tmp_path / f"{n}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records[n::3]))
        )

    def get_expected_id_and_digest(url, timestamp):
        earlier = [
            (ts, id)
            for id, original_url, ts in originals
            if original_url == url and ts < timestamp
        ]
        _, latest_id = max(earlier, default=(0, None))
        return latest_id, latest_id and hashlib.sha256(latest_id.encode()).hexdigest()

    digests = revisit_digests(spark, str(tmp_path))
    result = digests["record_id", "original_record_id", "payload_sha256"]
    assert_same_rows(
        result, [(id, *get_expected_id_and_digest(*key)) for id, *key in captures]
    )


def test_timestamp_ties_are_broken_deterministically(spark):
    records = [response(id, "http://a/", 1, [], id.encode()) for id in "abcd"]
    records += [revisit("r", "http://a/", 2)] * 2
    results = (
        resolve_revisits(parse_raw_records(spark, records[::step]), 2 + step)
        for step in (1, -1)
    )
    rows = [
        row
        for result in results
        for row in collect_rows(result["original_record_id", "payload"])
    ]
    assert rows == [(rows[0][0], rows[0][0].encode())] * 4


def test_streams_file_larger_than_2gb(spark, tmp_path):
    payload_size = 64 << 20
    header = response("o", "http://a/", 1, [], bytes(payload_size))[: -payload_size - 4]
    # Seek past the payloads to create a sparse file that uses almost no disk space.
    with open(tmp_path / "large.warc", "wb") as file:
        for _ in range(33):
            file.write(header)
            file.seek(payload_size, os.SEEK_CUR)
            file.write(b"\r\n\r\n")
    assert read_records(spark, str(tmp_path)).count() == 33


@pytest.mark.parametrize("stream", [True, False])
def test_reads_uncompressed_and_gzipped_files(spark, tmp_path, stream):
    nested = response("o", "http://a/", 1, [], b"\r\nWARC/1.1\r\n")
    (tmp_path / "it's 100% é.warc").write_bytes(nested + response("p", "http://b/", 1))
    members = (gzip.compress(revisit(id, "http://a/", 2)) for id in "rs")
    (tmp_path / "b.warc.gz").write_bytes(b"".join(members))
    records = parse_records(read_records(spark, str(tmp_path), stream=stream))
    assert sorted(collect_rows(records["record_id", "status", "payload"])) == [
        ("o", 200, b"\r\nWARC/1.1\r\n"),
        ("p", 200, b"body"),
        ("r", 304, b""),
        ("s", 304, b""),
    ]


def test_incomplete_files_and_wrong_content_length_mark_records_truncated(
    spark, tmp_path
):
    # These files are deliberately corrupted for the test.
    payload = random.Random(0).randbytes(50_000)
    intact, truncated, uncompressed = (
        response(id, "http://a/", 1, [], payload) for id in "wcp"
    )
    bad_length_record = response("b", "http://a/", 1).replace(
        b"Length: ", b"Length: 999999999999999"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        (gzip.compress(intact) + gzip.compress(truncated))[:-500]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(bad_length_record))
    (tmp_path / "c.warc").write_bytes(uncompressed[:-500])
    records = parse_records(read_records(spark, str(tmp_path)))
    expected = [("w", False), ("c", True), ("b", True), ("p", True)]
    assert_same_rows(records["record_id", "truncated"], expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
