"""Test data skipping for window reads: response index, partition pruning, ranges and archive."""

import os
from datetime import UTC, timedelta
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from pingrid import cli, schemas
from pingrid.functions.time import Calendar, Span
from pingrid.plans import Dataflow
from pingrid.queries.seeking import plan_bounded_reads
from pingrid.sinks import Warehouse, response_index
from pingrid.sinks.archive import Archive
from pingrid.sinks.response_index import ResponseIndex
from pingrid.sources import Inputs, Source, SourceError, folder_sources
from tests.compare import (
    assert_same_rows,
    simulate_crash_during_commit,
    collect_rows,
    list_data_files,
    unreadable,
)
from tests.plain.facts import LOCAL_TZ, local, merge_rows, filter_time_range
from tests.world import make_arrow_table, make_df

WINDOW = Span(local(2026, 10, 30), local(2026, 11, 2))
RESPONSE_BODY = '{"lat": 12.05, "lng": 77.05}'


def noon_on_day(day):
    return local(2026, 8, 1, 12) + timedelta(day)


@pytest.fixture
def logged(spark, tmp_path, world_dir):
    """Return an indexed dataflow over nine days of requests and a helper to write response files."""
    request_specs = [
        (f"{day}-{n}", noon_on_day(day)) for day in range(9) for n in range(5)
    ]
    requests = [
        (row_id, key, "/v2/lookup.json", *[None] * 5, ts, None)
        for row_id, (key, ts) in enumerate(request_specs)
    ]
    pq.write_table(make_arrow_table(schemas.REQUESTS, requests), tmp_path / "requests")
    (responses_dir := tmp_path / "it's 100% é").mkdir()
    sources = folder_sources(world_dir) | {
        "request_logs": Source(str(tmp_path / "requests")),
        "response_logs": Source(str(responses_dir), declared_types=True),
    }

    def write_responses(name, rows):
        pq.write_table(
            make_arrow_table(schemas.RESPONSES, rows), responses_dir / f"{name}.parquet"
        )
        return responses_dir / f"{name}.parquet"

    index = ResponseIndex(spark, str(tmp_path / "index"))
    return Dataflow(Inputs(spark, sources), response_index=index), write_responses


@pytest.mark.parametrize("history", [9, 90])
def test_later_window_reads_only_new_and_matching_files(logged, history, monkeypatch):
    monkeypatch.setattr(response_index, "FILES_PER_STEP", 50)
    flow, write_responses = logged
    files = [
        write_responses(
            day,
            [
                (f"{day}-{n}", RESPONSE_BODY, noon_on_day(day) if n else None)
                for n in range(4)
            ],
        )
        for day in range(history)
    ]
    assert (
        flow.responses_to(flow.requests(Calendar().window_of(noon_on_day(0)))).count()
        == 12
    )

    write_responses(
        "strays",
        [
            ("3-4", RESPONSE_BODY, noon_on_day(400)),
            ("5-4", RESPONSE_BODY, noon_on_day(-400)),
            ("8-4", RESPONSE_BODY, None),
        ],
    )
    second_window = Calendar().window_of(noon_on_day(3))
    with unreadable(files[:3] + files[6:]):
        classified_rows = collect_rows(flow.classified(second_window))
    expected_df = flow.classified().filter(second_window.holds("created_at"))
    assert_same_rows(classified_rows, expected_df)
    assert expected_df.filter("answered").count() == 14


def test_index_tracks_rewritten_and_expired_files_and_recovers_from_crash(
    logged, tmp_path
):
    flow, write_responses = logged

    def get_matched_ids():
        return sorted(
            key for key, *_ in collect_rows(flow.responses_to(flow.requests()))
        )

    assert get_matched_ids() == []
    expiring_file = write_responses("a", [("0-0", RESPONSE_BODY, noon_on_day(0))])
    write_responses("b", [("1-0", RESPONSE_BODY, noon_on_day(1))])
    (blocking_file := tmp_path / "index" / "files").parent.mkdir()
    blocking_file.write_text("a file in the way")
    with pytest.raises(Exception, match="index/files"):
        get_matched_ids()
    blocking_file.unlink()
    assert get_matched_ids() == ["0-0", "1-0"]

    expiring_file.unlink()
    write_responses(
        "b",
        [
            ("1-0", RESPONSE_BODY, noon_on_day(1)),
            ("2-0", RESPONSE_BODY, noon_on_day(7)),
        ],
    )
    assert get_matched_ids() == ["1-0", "2-0"]
    files_before = list_data_files(tmp_path / "index")
    assert (
        get_matched_ids() == ["1-0", "2-0"]
        and list_data_files(tmp_path / "index") == files_before
    )

    simulate_crash_during_commit(
        entries_dir := tmp_path / "index" / "entries", entries_dir
    )
    assert get_matched_ids() == ["1-0", "2-0"]


def test_compacted_index_drops_expired_files_and_reindexes_restored_file(
    logged, tmp_path
):
    flow, write_responses = logged
    index = ResponseIndex(flow.inputs.spark, str(tmp_path / "index"))
    files = [
        write_responses(
            day, [(f"{day}-{n}", RESPONSE_BODY, noon_on_day(day)) for n in range(3)]
        )
        for day in range(4)
    ]
    index.compact(flow.inputs)
    assert flow.responses_to(flow.requests()).count() == 12

    moved_files = [file.rename(tmp_path / file.name) for file in files[:3]]
    with unreadable(files[3:]):
        index.compact(flow.inputs)
    assert (index.entries.read().count(), index.files.read().count()) == (3, 1)
    files[3].unlink()
    index.compact(flow.inputs)
    assert index.entries.read().isEmpty() and len(index.superseded_folders()) == 2

    moved_files[0].rename(files[0])
    assert flow.responses_to(flow.requests()).count() == 3


@pytest.mark.parametrize(
    "zone, days",
    [
        ("UTC", ["10-29", "10-30", "10-31", "11-01"]),
        ("+05:30", ["10-30", "10-31", "11-01"]),
    ],
)
def test_prunes_day_partitions_outside_window(
    spark, tmp_path, world_dir, capsys, zone, days
):
    baseline_flow = Dataflow.from_folder(spark, world_dir)
    local_day_expr = Calendar(zone).day("created_at")
    dated_df = baseline_flow.inputs["request_logs"].selectExpr(
        "*", f"{local_day_expr} AS dt"
    )
    dated_df.write.partitionBy("dt").parquet(requests_dir := str(tmp_path / "requests"))

    def read_requests(span, **source_kwargs):
        source = Source(**{"day_column": "dt", "zone": zone} | source_kwargs)
        inputs = Inputs(spark, folder_sources(world_dir) | {"request_logs": source})
        return Dataflow(inputs).requests(span)

    partitions = {
        file.split("/")[-2]
        for file in read_requests(WINDOW, path=requests_dir).inputFiles()
    }
    assert sorted(partitions) == [f"dt=2026-{day}" for day in days]
    for source_kwargs in (
        {"path": requests_dir},
        {"query": f"SELECT * FROM parquet.`{requests_dir}`"},
    ):
        assert_same_rows(
            requests_df := read_requests(WINDOW, **source_kwargs),
            baseline_flow.requests(WINDOW),
        )
        requests_df.explain("formatted")
        (filters,) = (
            line
            for line in capsys.readouterr().out.splitlines()
            if "PartitionFilters" in line
        )
        assert f">= 2026-{days[0]}" in filters and f"<= 2026-{days[-1]}" in filters
    assert read_requests(
        Span(noon_on_day(0), noon_on_day(1)), path=requests_dir
    ).isEmpty()
    with pytest.raises(SourceError, match="no day column"):
        read_requests(WINDOW, path=requests_dir, day_column="day")


@pytest.mark.parametrize("size", [1, 7])
def test_ranges_match_reference_with_tied_timestamps(spark, answers, size):
    ranges_df = plan_bounded_reads(spark, answers.folder, size)
    assert_same_rows(ranges_df, answers.plan_bounded_reads(size))


def test_jdbc_predicates_are_disjoint_and_cover_window(spark, answers):
    baseline_flow = Dataflow.from_folder(spark, answers.folder)
    # The URL is a placeholder; no database is contacted.
    options = {"url": "jdbc:postgresql://db.invalid/logs", "fetchsize": 1000}
    source_kwargs = {
        "columns": {"created_at": "logged"},
        "zone": "+05:30",
        "piece_rows": 5,
    }
    source = Source(
        table="logs.requests", format="jdbc", options=options, **source_kwargs
    )
    flow = Dataflow(
        Inputs(spark, folder_sources(answers.folder) | {"request_logs": source})
    )
    source_df = baseline_flow.inputs["request_logs"].withColumnRenamed(
        "created_at", "logged"
    )
    with patch.object(DataFrameReader, "jdbc", return_value=source_df) as mock_jdbc:
        assert_same_rows(flow.requests(WINDOW), baseline_flow.requests(WINDOW))
    assert mock_jdbc.call_args.args == (options["url"], "logs.requests")
    assert mock_jdbc.call_args.kwargs["properties"] == {"fetchsize": "1000"}

    expected_requests = answers.listed_in(WINDOW.start, WINDOW.end)
    with duckdb.connect() as conn:
        values_sql = ", ".join(
            f"({row.id}, TIMESTAMP '{row.created_at.astimezone(LOCAL_TZ).replace(tzinfo=None)}')"
            for row in expected_requests
        )
        relation = conn.sql(f"FROM (VALUES {values_sql}) AS requests (id, logged)")
        probe_reads, range_reads = (
            [
                relation.filter(predicate).project("id").fetchall()
                for predicate in call.kwargs["predicates"]
            ]
            for call in mock_jdbc.call_args_list
        )
    for reads in (probe_reads, range_reads):
        assert sorted(row_id for rows in reads for (row_id,) in rows) == sorted(
            row.id for row in expected_requests
        )
    expected_ranges = [
        r
        for r in answers.plan_bounded_reads(5)
        if r[:2] == ("request_logs", WINDOW.start)
    ]
    assert len(probe_reads) == 8 and list(map(len, range_reads)) == [
        row[-1] for row in expected_ranges
    ]


@pytest.fixture
def in_database(spark, world_dir):
    """Yield a factory that returns a DuckDB-backed dataflow and the response rows of each read.

    Both logs use custom column names and store timestamps at +05:30. DuckDB evaluates the JDBC
    predicates. The URL is a placeholder; no external database is contacted.
    """
    column_mapping = {"requestid": "ticket", "created_at": "logged"}
    options = {"url": "jdbc:none:logs"}
    table_schemas = {"requests": schemas.REQUESTS, "responses": schemas.RESPONSES}
    response_reads = []

    def fake_jdbc(_url, relation, predicates, properties):
        name = "responses" if relation == "responses" else "requests"
        schema = {
            column_mapping.get(column, column): dtype
            for column, dtype in table_schemas[name].items()
        }
        partitions = [
            conn.sql(f"FROM {relation} WHERE {predicate}").fetchall()
            for predicate in predicates
        ]
        response_reads.extend(partitions if name == "responses" else [])
        rows = [dict(zip(schema, row)) for partition in partitions for row in partition]
        for row in filter(lambda row: row["logged"], rows):
            row["logged"] = row["logged"].replace(tzinfo=LOCAL_TZ).astimezone(UTC)
        return make_df(spark, schema, [tuple(row.values()) for row in rows])

    def make_flow(requests, responses, **source_kwargs):
        for name, arrow_table in zip(table_schemas, (requests, responses)):
            local_time_expr = (
                "make_timestamp(epoch_us(created_at) + 19800000000) AS logged"
            )
            column_exprs = {
                "requestid": "requestid AS ticket",
                "created_at": local_time_expr,
            }
            projection = ", ".join(
                column_exprs.get(column, column) for column in table_schemas[name]
            )
            conn.from_arrow(arrow_table).project(projection).create_view(name)
        common_kwargs = {
            "format": "jdbc",
            "options": options,
            "columns": column_mapping,
        }
        sources = folder_sources(world_dir) | {
            "request_logs": Source(**common_kwargs, **source_kwargs),
            "response_logs": Source(table="responses", piece_rows=5, **common_kwargs),
        }
        return Dataflow(Inputs(spark, sources)), response_reads

    with duckdb.connect() as conn, patch.object(
        DataFrameReader, "jdbc", side_effect=fake_jdbc
    ):
        yield make_flow


@pytest.mark.parametrize(
    "described",
    [
        {"table": "requests", "zone": "+05:30", "clock_margin_hours": 0},
        {"query": "SELECT * FROM requests -- all", "zone": "Pacific/Honolulu"},
    ],
    ids=["table", "query in a wrong zone"],
)
def test_jdbc_window_read_matches_file_read(spark, world_dir, in_database, described):
    logs = (
        pq.read_table(f"{world_dir}/{name}_logs.parquet")
        for name in ("request", "response")
    )
    flow, response_reads = in_database(*logs, **described)
    baseline_flow = Dataflow.from_folder(spark, world_dir)
    assert_same_rows(flow.classified(WINDOW), baseline_flow.classified(WINDOW))
    assert sum(map(bool, response_reads)) > 4


@pytest.mark.parametrize("history", [9, 90])
def test_jdbc_fetches_only_window_responses_exactly_once(in_database, history):
    lookup_endpoint = "/v2/lookup.json"
    request_specs = [
        (f"{day}-{n}", lookup_endpoint, noon_on_day(day))
        for day in range(history)
        for n in range(4)
    ]
    request_specs += [
        (key, lookup_endpoint, noon_on_day(day))
        for key in ("retried", None)
        for day in (0, 3, 4, 5)
    ]
    request_specs += [
        ("unlisted", "/tiles.png", noon_on_day(3)),
        ("5-0", "/tiles.png", noon_on_day(3)),
    ]
    requests = [
        (row_id, key, endpoint, *[None] * 5, ts, None)
        for row_id, (key, endpoint, ts) in enumerate(request_specs)
    ]
    edge_case_responses = [
        *[("retried", RESPONSE_BODY, noon_on_day(0))] * 2,
        ("3-0", None, None),
        ("4-0", "", noon_on_day(400)),
    ]
    responses_by_id = {
        key: (key, RESPONSE_BODY, ts)
        for key, _, ts in request_specs
        if key != "retried"
    }
    flow, response_reads = in_database(
        make_arrow_table(schemas.REQUESTS, requests),
        make_arrow_table(
            schemas.RESPONSES, [*responses_by_id.values(), *edge_case_responses]
        ),
        table="requests",
        zone="+05:30",
        clock_margin_hours=0,
    )
    window_responses = [
        responses_by_id[f"{day}-{n}"] for day in (3, 4, 5) for n in range(4)
    ]
    assert_same_rows(
        flow.responses_to(flow.requests(Calendar().window_of(noon_on_day(3)))),
        window_responses + edge_case_responses,
    )
    assert list(map(len, response_reads)) == [7, 5, 4]
    assert flow.classified_increment(
        flow.requests(Span(noon_on_day(-9), noon_on_day(-8)))
    ).isEmpty()
    assert len(response_reads) == 3


def test_skips_filter_pushdown_when_value_needs_escaping():
    source = Source(table="requests", format="jdbc")
    (keys_query,) = source.keys_by_range(
        "requestid", "created_at", [WINDOW], api_type=["/a", "it's\\"]
    )
    assert "api_type" not in keys_query


def test_non_jdbc_source_supports_range_reads_with_bounded_parallelism(spark, answers):
    sources = folder_sources(answers.folder)
    throttled_source = Source(sources["submissions"].path, connections=2, piece_rows=20)
    inputs = Inputs(spark, sources | {"submissions": throttled_source})
    span = Span(local(2026, 10, 29, 0, 30), local(2026, 11, 1, 1))
    with patch.object(
        inputs, "in_ranges", side_effect=inputs.in_ranges
    ) as in_ranges_spy:
        submissions_df = Dataflow(inputs).submissions(span)
    assert_same_rows(
        submissions_df,
        filter_time_range(answers.table("submissions"), span.start, span.end),
    )
    name, ranges = in_ranges_spy.call_args.args
    assert (
        len(ranges) > 4 and inputs.in_ranges(name, ranges).rdd.getNumPartitions() == 2
    )


def test_archiving_is_complete_and_idempotent_after_failure(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    rows = [
        ("a", "", local(2026, 11, 1), 1),
        ("a", "", local(2026, 11, 1), 1),
        (None,) * 4,
    ]
    logs = {"response_logs": make_df(spark, schemas.RESPONSES | {"extra": "int"}, rows)}
    with patch.object(ResponseIndex, "extend", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive.take("007", logs)
    assert archive.take("007", logs)
    files_before = list_data_files(tmp_path)
    assert not archive.take("007", logs) and list_data_files(tmp_path) == files_before
    with unreadable(list_data_files(tmp_path / "response_logs")):
        assert archive.take("7", logs)

    archived_df = spark.read.parquet(str(tmp_path / "response_logs"))
    assert_same_rows(archived_df.drop("log_day", "delivery"), rows * 2)
    assert "log_day=2026-11-01" in os.listdir(tmp_path / "response_logs")
    assert Inputs(spark, archive.sources).around("submissions", WINDOW).isEmpty()
    with pytest.raises(ValueError, match="named"):
        archive.take("../elsewhere", logs)


def test_load_from_archive_reads_only_window_partitions(spark, answers, tmp_path):
    folders = {"warehouse": tmp_path / "out", "archive": tmp_path / "archive"}
    folders["source_folder"] = answers.folder
    lines = (f"{key} = '{path}'" for key, path in folders.items())
    (settings_path := tmp_path / "settings.toml").write_text("\n".join(lines))

    def run_cli(command):
        return cli.main(["--settings", str(settings_path), *command.split()], spark)

    assert run_cli("archive everything") == 0
    window_partitions = {f"log_day=2026-{day}" for day in ("10-30", "10-31", "11-01")}
    log_names = ("request_logs", "session_activities", "submissions")
    files = (
        file
        for name in log_names
        for file in list_data_files(folders["archive"] / name)
    )
    with unreadable(
        [file for file in files if window_partitions.isdisjoint(file.parts)]
    ):
        assert run_cli("rebuild --start 2026-10-30 --end 2026-11-02") == 0
    warehouse = Warehouse(spark, str(folders["warehouse"]))
    bounds = (WINDOW.start, WINDOW.end)
    assert_same_rows(
        warehouse.hits.read(), filter_time_range(answers.enrich_api_logs(), *bounds)
    )
    assert_same_rows(
        warehouse.submissions.read(),
        merge_rows([], filter_time_range(answers.forms, *bounds)),
    )
