"""End-to-end job tests covering CLI commands, exit codes, the ledger and run summaries."""

import csv
import json
import shutil
import urllib.request
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from pingrid import cli, execution, schemas
from pingrid.functions.time import Span
from pingrid.operators.repair import outgrown_marks
from pingrid.operators.windows import find_ledger_gaps
from pingrid.plans import Jobs, Stages
from pingrid.settings import Settings
from pingrid.sinks import Warehouse
from pingrid.sinks.ledger import Window
from pingrid.sinks.summaries import RunSummary, make_webhook_notifier
from pingrid.sources import Source, folder_sources
from pingrid.streaming.visits import read_visits
from tests import world
from tests.compare import assert_same_rows, collect_rows, list_data_files
from tests.plain.answers import to_wkb
from tests.plain.facts import (
    ANCHOR,
    NOW,
    local,
    merge_rows,
    months_between,
    filter_time_range,
)
from tests.plain.payloads import round_point
from tests.world import make_df


@pytest.fixture
def command(spark, tmp_path, world_dir):
    """Return a function that runs a CLI command on the test tables, with optional extra settings."""

    def run(line, *extra_settings):
        base_settings = [
            f"warehouse = '{tmp_path}/out'",
            f"source_folder = '{world_dir}'",
        ]
        (tmp_path / "settings.toml").write_text(
            "\n".join([*base_settings, *extra_settings])
        )
        return cli.main(
            ["--settings", str(tmp_path / "settings.toml"), *line.split()], spark
        )

    return run


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/out")


def list_output_files(warehouse):
    """Return the warehouse's data files, excluding run summaries and the response index."""
    excluded = (
        list_data_files(f"{warehouse.root}/{name}")
        for name in ("runs", "response_index")
    )
    return list_data_files(warehouse.root).difference(*excluded)


@pytest.mark.parametrize(
    "line",
    [
        "rebuild",
        "repair --end 2026-08-01",
        "stream hits --max-delay-days 5",
        "export",
        "export --start 2026-08-01",
        "export --start 2026-08-02 --end 2026-08-02",
        "export --start yesterday --end 2026-08-02",
        "export --latest --start 2026-08-01 --end 2026-08-02",
    ],
)
def test_invalid_range_is_rejected_before_job_starts(command, tmp_path, line):
    with pytest.raises(SystemExit, match="2"):
        command(line)
    assert not (tmp_path / "out").exists()


def test_multi_pass_catch_up_writes_rows_exactly_once(
    command, warehouse, answers, spark, tmp_path
):
    settings = "windows_per_pass = 2", "expire_reports = true"
    assert (
        command("import-history")
        == command("catch-up --now 2026-11-08T12:00", *settings)
        == 0
    )

    start = local(2026, 10, 30)
    end = local(2026, 11, 8)
    hits, submissions = answers.tables_after(start, end)
    assert_same_rows(warehouse.hits.read(), hits)
    assert_same_rows(warehouse.submissions.read(), submissions)
    assert_same_rows(
        warehouse.reports.read(),
        answers.report(hits, submissions, months_between(start, end)),
    )
    assert_same_rows(
        warehouse.rejects.read().drop("created_at"),
        filter_time_range(answers.write_rejects(), start, end),
    )
    unresolved_df = warehouse.unresolved_hits.read().union(
        warehouse.unresolved_submissions.read()
    )
    assert_same_rows(
        unresolved_df, filter_time_range(answers.write_unresolved(), start, end)
    )
    assert_same_rows(
        warehouse.runs.read().select("window_start", "window_end", "status"),
        [(start, local(2026, 11, 5), "SUCCESS"), (local(2026, 11, 5), end, "SUCCESS")],
    )

    files_before = list_output_files(warehouse)
    assert command("import-history") == command("run --now 2026-11-08T12:00") == 0
    assert list_output_files(warehouse) == files_before
    assert (
        command(f"dump hits {tmp_path}/copy --start 2026-10-30 --end 2026-11-08") == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copy"), filter_time_range(hits, start, end)
    )
    assert (
        command(f"dump hits {tmp_path}/copy") == 1
    ), "an existing folder is never overwritten"


def test_export_fails_without_a_successful_window(command, warehouse):
    assert command("export --latest") == 1
    assert not list_output_files(warehouse)
    summaries_df = warehouse.runs.read().select("status", "failed_stage")
    assert_same_rows(summaries_df, [("FAILED", "window selection")])


def test_backfill_fails_cleanly_and_is_idempotent(command, warehouse, answers):
    line = "export --start 2026-10-28T00:00+05:30 --end 2026-11-03"
    assert command(line, "sources.submissions.columns.content = 'body'") == 1
    assert not list_output_files(warehouse)
    assert command(line) == command(line) == 0
    expected = merge_rows(
        [], filter_time_range(answers.forms, local(2026, 10, 28), local(2026, 11, 3))
    )
    assert_same_rows(warehouse.submissions.read(), expected)


@pytest.mark.parametrize("which", ["--latest", "--start 2026-10-27 --end 2026-10-30"])
def test_side_output_failure_leaves_submissions_unchanged(
    command, warehouse, answers, tmp_path, which
):
    assert command("import-history") == 0
    (blocking_file := tmp_path / "out" / "unresolved_submissions").write_text(
        "a file in the way"
    )
    assert command(f"export {which}") == 1
    existing_rows = answers.table("stored_submissions")
    assert_same_rows(warehouse.submissions.read(), existing_rows)

    blocking_file.unlink()
    assert command(f"export {which}") == 0
    incoming_rows = filter_time_range(
        answers.forms, local(2026, 10, 27), local(2026, 10, 30)
    )
    assert_same_rows(
        warehouse.submissions.read(), merge_rows(existing_rows, incoming_rows)
    )


def test_run_reports_metrics_and_cleans_up_staged_files(
    spark, answers, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        execution, "scratch_folder", lambda *_: f"{scratch_dir}/{uuid4()}"
    )
    summary = Jobs(
        spark, Settings(folder_sources(answers.folder), str(tmp_path))
    ).rebuild()
    assert not list(scratch_dir.iterdir())

    completeness_counts = Counter(
        sum(map(bool, hit[6:9])) for hit in answers.enrich_api_logs()
    )
    assert summary.details["API logs processing"] == {
        **Counter(row.disposition for row in answers.activity),
        "complete_rows": completeness_counts[3],
        "partial_rows": completeness_counts[1] + completeness_counts[2],
        "unresolved_rows": completeness_counts[0],
        "last_ids": [],
    }
    survey_points = [
        (survey_id, point)
        for survey_id, timestamp, point in answers.form_points
        if timestamp
    ]
    match_counts = Counter(
        answers.map.match(round_point(point))[1] for _, point in survey_points
    )
    orphan_ids = [
        survey_id for survey_id, _ in survey_points if survey_id not in (1, 2, 3)
    ]
    assert summary.details["submissions geo-enrichment"] == {
        "submission_rows": len(survey_points),
        "exact_rows": match_counts["exact"],
        "buffer_rows": match_counts["buffer"],
        "unmatched_rows": match_counts[None],
        "orphan_rows": len(orphan_ids),
        "orphan_survey_ids": sorted(filter(None, orphan_ids))[:10],
    }


def test_rebuild_accepts_wkb_and_rejects_invalid_geometry(
    command, warehouse, answers, tmp_path
):
    def rebuild_with(encode):
        shapes = [shape._replace(geom=encode(shape.geom)) for shape in answers.active]
        shapes_table = world.make_arrow_table(
            schemas.SHAPES | {"geom": "binary"}, shapes
        )
        pq.write_table(shapes_table, path := tmp_path / "shapes.parquet")
        line = "rebuild --start 2026-10-28 --end 2026-11-01"
        return command(line, f"sources.area_geoms.path = '{path}'")

    assert rebuild_with(str.encode) == 1
    assert not list_output_files(warehouse)
    assert rebuild_with(lambda wkt: to_wkb(wkt, extended=True)) == 0
    expected = filter_time_range(
        answers.enrich_api_logs(), local(2026, 10, 28), local(2026, 11, 1)
    )
    assert_same_rows(warehouse.hits.read(), expected)


def test_repair_rewrites_only_partitions_affected_by_late_responses(
    spark, command, warehouse, answers, tmp_path, monkeypatch
):
    (request,) = (row for row in answers.table("request_logs") if row.id == 300)
    days = {"seen": (10, 28), "unloaded": (11, 1), "late": (11, 4)}
    timestamps = {name: local(2026, *day) for name, day in days.items()}
    requests = [
        request._replace(id=id, requestid=name, created_at=timestamp)
        for id, (name, timestamp) in enumerate(timestamps.items())
    ]
    logs = ("request_logs", "response_logs", "session_activities")
    settings = [f"sources.{log}.path = '{tmp_path}/{log}'" for log in logs]
    settings.append("publish.hits = 'repaired_hits'")
    pq.write_table(
        world.make_arrow_table(schemas.SESSIONS, []), tmp_path / "session_activities"
    )

    def write_responses(*request_ids):
        rows = [
            (request_id, '{"lat": 12.01, "lng": 77.01}', local(2026, 11, 5))
            for request_id in request_ids
        ]
        pq.write_table(
            world.make_arrow_table(schemas.RESPONSES, rows), tmp_path / "response_logs"
        )

    pq.write_table(
        world.make_arrow_table(schemas.REQUESTS, requests), tmp_path / "request_logs"
    )
    write_responses("seen")
    assert command("repair", *settings) == 0 and not list_output_files(warehouse)
    for range_args in (
        "--start 2026-10-27 --end 2026-10-30",
        "--start 2026-11-03 --end 2026-11-05",
    ):
        assert command(f"rebuild {range_args}", *settings) == 0
    assert_same_rows(warehouse.hits.read()[["latitude"]], [(12.01,), (77.01,)])
    files_before = list_output_files(warehouse)

    write_responses(*timestamps)
    with monkeypatch.context() as patched:
        patched.setattr(
            Stages, "refresh_changed_reports", MagicMock(side_effect=OSError)
        )
        assert command("repair", *settings) == 1
    assert command("repair --start 2026-10-24 --end 2026-11-05", *settings) == 0
    expected = [(12.01, "010001", timestamps[name]) for name in ("seen", "late")]
    assert_same_rows(
        spark.table("repaired_hits")["latitude", "pincode", "created_at"], expected
    )
    assert warehouse.reports.read().select("month").distinct().count() == 2
    files_after = list_output_files(warehouse)
    assert not any("=2026-10-" in str(file) for file in files_before ^ files_after)
    assert (
        command("repair", *settings) == 0
        and list_output_files(warehouse) == files_after
    )


def test_repair_enriches_only_changed_timestamps(spark, answers, tmp_path, monkeypatch):
    """Requests share timestamps with each other and with a search, and two are logged late."""
    (request,) = (row for row in answers.table("request_logs") if row.id == 300)
    timestamps = [
        local(2026, 11, 4) + timedelta(seconds=id // 2, microseconds=7)
        for id in range(40)
    ]
    log_sources = {
        name: Source(str(tmp_path / name)) for name in ("request_logs", "response_logs")
    }
    matched_body = '{"lat": 12.01, "lng": 77.01}'
    unmatched_body = '{"lat": -40.5, "lng": -20.5}'

    def write_logs(timestamps, bodies):
        requests = [
            request._replace(id=id, requestid=str(id), path="/", created_at=timestamp)
            for id, timestamp in enumerate(timestamps)
        ]
        responses = [(str(id), body, None) for id, body in bodies]
        pq.write_table(
            world.make_arrow_table(schemas.REQUESTS, requests),
            tmp_path / "request_logs",
        )
        pq.write_table(
            world.make_arrow_table(schemas.RESPONSES, responses),
            tmp_path / "response_logs",
        )

    repair_jobs, full_load_jobs = (
        Jobs(
            spark,
            Settings(
                folder_sources(answers.folder) | log_sources, str(tmp_path / name)
            ),
        )
        for name in ("repaired", "whole")
    )
    initial_responses = [
        (id, matched_body if id % 3 else unmatched_body) for id in range(1, 40, 2)
    ]
    (searched_at,), *_ = collect_rows(
        repair_jobs.stages().flow.sessions().selectExpr("max(created_at)")
    )
    write_logs([*timestamps, searched_at], initial_responses)
    repair_jobs.stages().load_logs()
    late_responses = [
        (0, matched_body),
        (2, unmatched_body),
        (5, "{}"),
        (40, matched_body),
    ]
    write_logs(
        [*timestamps, searched_at, searched_at, timestamps[20]],
        initial_responses + late_responses,
    )
    full_load_jobs.stages().load_logs()

    enriched_timestamps = set()
    original_stage_activity = Stages.stage_activity

    def spy_stage_activity(df, **metric_exprs):
        staged_df, metrics = original_stage_activity(df, **metric_exprs)
        enriched_timestamps.update(
            timestamp for (timestamp,) in collect_rows(staged_df.select("created_at"))
        )
        return staged_df, metrics

    monkeypatch.setattr(Stages, "stage_activity", staticmethod(spy_stage_activity))
    repair_jobs.repair()
    assert enriched_timestamps == {
        searched_at,
        *(timestamps[id] for id in (0, 2, 5, 20)),
    }
    for name in ("hits", "rejects", "unresolved_hits"):
        assert_same_rows(
            *(
                jobs.warehouse.tables[name].read()
                for jobs in (repair_jobs, full_load_jobs)
            )
        )


def test_repair_skips_ranges_with_expired_requests(spark):
    days = [local(2026, 11, day) for day in range(1, 5)]
    watermarks = [
        (days[0], days[1], 2, 0),
        (days[1], days[2], 1, 1),
        (days[2], days[3], 1, 2),
    ]
    requests_df = make_df(
        spark, {"requestid": "string", "created_at": "timestamp"}, zip("aaa", days)
    )
    responses_df = make_df(spark, {"requestid": "string"}, [("a",), ("a",), (None,)])
    stale_df = outgrown_marks(
        make_df(spark, schemas.RESPONSE_WATERMARKS, watermarks),
        requests_df,
        responses_df,
    )
    assert_same_rows(stale_df, [(days[1], days[2], 1, 2, 1)])


def test_gap_backfill_is_idempotent_and_preserves_other_windows(
    command, warehouse, answers
):
    job, ledger = "api_geo_daily", warehouse.ledger
    ((start, end),) = (
        gap for *gap, outcome in answers.gaps_of(job) if outcome == "loaded"
    )
    assert command("import-history") == 0
    ledger_rows = collect_rows(ledger.read())
    next_window = ledger.next_window(job)
    assert (
        command(
            f"--job {job} backfill-gaps", "sources.submissions.columns.content = 'x'"
        )
        == 1
    )
    assert_same_rows(ledger.read(), ledger_rows)

    assert command(f"--job {job} backfill-gaps") == 0
    hits, submissions = answers.backfilled(job)
    assert_same_rows(warehouse.hits.read(), hits)
    assert_same_rows(warehouse.submissions.read(), submissions)
    expected_report = answers.report(hits, submissions, months_between(start, end))
    assert_same_rows(warehouse.reports.read(), expected_report)
    dropped = [(row.created_at,) for row in answers.activity if not row.point]
    assert_same_rows(
        warehouse.rejects.read().select("created_at"),
        filter_time_range(dropped, start, end),
    )
    in_gap = f"job_name = '{job}' AND {Span(start, end).holds('window_start')}"
    rows_outside_gap = [
        row for row in ledger_rows if row[0] != job or not start <= row[1] < end
    ]
    assert_same_rows(ledger.read().filter(f"NOT ({in_gap})"), rows_outside_gap)
    assert_same_rows(
        ledger.read().filter(in_gap).select("status").distinct(), [("SUCCESS",)]
    )
    assert ledger.next_window(job) == next_window

    files_before = list_output_files(warehouse)
    assert (
        command(f"--job {job} backfill-gaps") == 0
        and list_output_files(warehouse) == files_before
    )


def test_close_gap_preserves_longer_window_with_same_start(warehouse):
    days = [local(2026, 11, day) for day in (1, 3, 5, 9)]
    ledger = warehouse.ledger
    failed_window = Window(Span(days[0], days[3]), 7)
    ledger.record("job", "FAILED", [failed_window])
    ledger.record("job", "SUCCESS", [Window(Span(days[1], days[2]))])
    ledger.close_gap("job", Window(Span(days[0], days[1])))
    assert ledger.next_window("job") == failed_window
    assert_same_rows(find_ledger_gaps(ledger.read()), [("job", days[2], days[3])])


def test_reenrich_updates_hits_and_reports(command, warehouse, answers):
    assert command("import-history") == command("reenrich") == 0
    assert_same_rows(
        warehouse.hits.read(), [row[:-1] for row in answers.reenrich_stored_hits()]
    )
    assert warehouse.reports.read().count() > 0


def test_rebuild_writes_sorted_csv_reports(
    command, warehouse, answers, tmp_path, capsys
):
    csv_setting = "report_format = 'csv'"
    date_range = (local(2026, 10, 28), local(2026, 11, 1))
    assert command("rebuild --start 2026-10-28 --end 2026-11-01", csv_setting) == 0
    assert command("compact") == command("refresh-reports", csv_setting) == 0
    hits, submissions = (
        filter_time_range(rows, *date_range)
        for rows in (answers.enrich_api_logs(), answers.forms)
    )
    assert_same_rows(warehouse.hits.read(), hits)

    superseded_csv, latest_csv = sorted(
        tmp_path.glob("out/reports/*/*/report=overall/level=pincode/*.csv")
    )
    report = answers.report(hits, merge_rows([], submissions))
    expected = sorted(
        (r[8], r[3], r[6]) for r in report if r[1:3] == ("overall", "pincode")
    )
    reader = csv.DictReader(latest_csv.read_text(encoding="utf-8").splitlines())
    assert [
        (int(r["position"]), r["pincode"], int(r["hit_count"])) for r in reader
    ] == expected

    assert command("superseded") == 0
    assert list(map(Path, capsys.readouterr().out.splitlines())) == [
        superseded_csv.parents[2]
    ]


def test_stream_command_processes_all_available_input(
    command, warehouse, answers, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{answers.folder}/session_activities.parquet", tmp_path / "inbox")
    assert (
        command(
            "stream visits", f"sources.session_activities.path = '{tmp_path}/inbox'"
        )
        == 0
    )
    assert_same_rows(read_visits(warehouse), answers.stream_search_sessions())


def test_window_is_retried_after_crash_during_publish(
    spark, world_dir, tmp_path, answers, monkeypatch
):
    settings = Settings(
        folder_sources(world_dir), str(tmp_path), start_at_first_request=True
    )
    start = min(
        row.created_at for row in answers.table("request_logs") if row.created_at
    )
    window = Span(start, start + timedelta(days=3))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(
            Stages, "refresh_reports", MagicMock(side_effect=KeyboardInterrupt)
        )
        Jobs(spark, settings).catch_up(window.end + timedelta(days=3))
    count_before_retry = Warehouse(spark, str(tmp_path)).hits.read().count()

    notifier = MagicMock()
    failing_notifier = MagicMock(side_effect=OSError)
    jobs = Jobs(spark, settings, [failing_notifier, notifier])
    assert collect_rows(
        jobs.warehouse.ledger.read().select("window_start", "status")
    ) == [(start, "RUNNING")]
    summary = jobs.run_next_window(NOW)
    notifier.assert_called_once_with(summary)
    assert (summary.status, summary.window_start, summary.window_end) == (
        "SUCCESS",
        start,
        window.end,
    )
    assert summary.kept == len(
        filter_time_range(answers.enrich_api_logs(), start, window.end)
    )
    assert jobs.warehouse.hits.read().count() == count_before_retry
    assert (
        spark.read.parquet(summary.report_path).select("level").distinct().count() == 3
    )
    assert jobs.next_window(NOW).span.start == window.end


def test_new_job_starts_at_anchor_and_waits_for_window_end(spark, world_dir, tmp_path):
    jobs = Jobs(spark, Settings(folder_sources(world_dir), str(tmp_path)))
    assert jobs.next_window(NOW).span.start == ANCHOR
    assert jobs.run_next_window(ANCHOR + timedelta(days=3, microseconds=-1)) is None
    assert not list(tmp_path.iterdir())


def test_webhook_posts_json_and_omits_url_from_errors(monkeypatch):
    # The URL and its signature are dummy test values.
    url = "https://hooks.invalid/post?signature=made-up"
    summary = RunSummary(
        "api_geo", "run", NOW, status="FAILED", failed_stage="API logs processing"
    )
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen := MagicMock())
    make_webhook_notifier(url)(summary)
    assert (
        "FAILED in API logs processing"
        in json.loads(mock_urlopen.call_args.args[0].data)["text"]
    )

    mock_urlopen.side_effect = OSError(f"cannot reach {url}")
    with pytest.raises(ConnectionError) as exc_info:
        make_webhook_notifier(url)(summary)
    assert (
        "signature" not in str(exc_info.value) and exc_info.value.__suppress_context__
    )
