"""Streaming results must match batch results regardless of arrival order or crashes."""

import os
import random
import re
from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pingrid import schemas
from pingrid.frames import aggregate_by
from pingrid.functions.time import Span
from pingrid.plans import Dataflow, Jobs, Stages
from pingrid.plans.batch_repair import BatchRepair
from pingrid.settings import Settings
from pingrid.sinks import Warehouse
from pingrid.sources import Inputs, Source, folder_sources
from pingrid.streaming import batches, enrichment, pairing, reports, totals, visits
from tests.compare import (
    assert_same_rows,
    collect_rows,
    count_scanned_rows,
    list_data_files,
    unreadable,
)
from tests.plain.facts import WINDOW_LENGTH, local, filter_time_range
from tests.world import make_arrow_table, make_df


@pytest.fixture
def feed(spark, tmp_path, world_dir, monkeypatch):
    """Shuffle each table into three files plus an empty one, and stream them to completion.

    Each stream crashes after processing its second batch but before Spark commits it, so that
    batch is replayed on restart.
    """

    def run(module, start_query, *table_names, num_streams=1):
        for seed, name in enumerate(table_names):
            table = pq.read_table(f"{world_dir}/{name}.parquet")
            indices = random.Random(seed).sample(range(len(table)), len(table))
            (tmp_path / name).mkdir()
            for file_index, part in enumerate(
                [*(table.take(indices[n::3]) for n in range(3)), table[:0]]
            ):
                pq.write_table(part, tmp_path / name / f"{file_index}.parquet")
        sources = folder_sources(world_dir) | {
            name: Source(str(tmp_path / name)) for name in table_names
        }
        flow = Jobs(spark, Settings(sources, str(tmp_path / "out"))).stages().flow
        batches_by_stream = {}

        def start_crashing_stream(
            stream, name, warehouse, process_batch, *args, **kwargs
        ):
            processed = batches_by_stream.setdefault(name, [])

            def process_and_crash(batch_df, batch):
                process_batch(batch_df, batch)
                processed.append(batch)
                assert len(processed) != 2, "crash on purpose"

            return batches.start_stream(
                stream, name, warehouse, process_and_crash, *args, **kwargs
            )

        def run_to_completion():
            warehouse = Warehouse(spark, str(tmp_path / "out"))
            start_query(
                Stages(flow, warehouse), batches.TriggerConfig(files_per_batch=1)
            ).awaitTermination()
            return warehouse

        monkeypatch.setattr(module, "start_stream", start_crashing_stream)
        for _ in range(num_streams):
            with pytest.raises(StreamingQueryException, match="crash on purpose"):
                run_to_completion()
        warehouse = run_to_completion()
        assert len(next(iter(batches_by_stream.values()))) == 5
        for processed in batches_by_stream.values():
            assert processed[1] == processed[2] and processed[2].may_repeat
            assert "None" not in processed[0].name
        return warehouse

    return run


def test_hits(feed, answers):
    warehouse = feed(enrichment, enrichment.stream_hits, "request_logs")
    assert_same_rows(warehouse.hits.read(), answers.stream_hits())
    rejected = [
        row for row in answers.activity if row.feed == "request" and not row.point
    ]
    assert warehouse.rejects.read().count() == len(rejected)
    unresolved = [
        hit
        for hit in answers.stream_hits()
        if not (hit.pincode or hit.district or hit.state)
    ]
    assert warehouse.unresolved_hits.read().count() == len(unresolved)


def test_submissions(feed, answers):
    warehouse = feed(enrichment, enrichment.stream_submissions, "submissions")
    assert_same_rows(warehouse.submissions.read(), answers.stream_submissions())


def test_window_totals(spark, feed, answers):
    warehouse = feed(totals, totals.stream_window_totals, "request_logs", num_streams=2)
    expected = answers.stream_window_dispositions()
    assert_same_rows(totals.window_totals(warehouse).read(), expected)
    state_df = spark.read.load(
        f"{warehouse.root}/checkpoints/window_totals", "statestore"
    )
    assert_same_rows(state_df.select("key.window.*"), [row[:2] for row in expected])


def test_window_totals_are_corrected_once_for_late_responses(
    spark, tmp_path, world_dir
):
    stream_sources = {
        name: Source(str(tmp_path / name)) for name in ("request_logs", "response_logs")
    }
    jobs = Jobs(
        spark,
        Settings(folder_sources(world_dir) | stream_sources, str(tmp_path / "out")),
    )
    success_body = '{"lat": 12.05, "lng": 77.05}'
    error_body = '{"status": "error"}'

    def write_source_file(name, schema, rows):
        (source_dir := tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(schema, rows),
            source_dir / f"{len(os.listdir(source_dir))}.parquet",
        )

    def write_requests(days_by_id):
        timestamps = {id: local(2026, 10, day) for id, day in days_by_id.items()}
        rows = [
            (id, f"r{id}", "/v2/lookup.json", *[None] * 5, timestamps[id], None)
            for id in timestamps
        ]
        write_source_file("request_logs", schemas.REQUESTS, rows)

    def write_responses(*responses):
        write_source_file(
            "response_logs",
            schemas.RESPONSES,
            [(f"r{id}", body, None) for id, body in responses],
        )

    def collect_totals():
        totals_df = totals.window_totals(jobs.warehouse).read().orderBy("window_start")
        return collect_rows(
            totals_df[
                "kept", "dropped_error", "dropped_no_latlong", "last_processed_id"
            ]
        )

    write_requests({1: 28, 2: 28, 3: 28, 4: 31})
    write_responses((4, success_body))
    totals.stream_window_totals(jobs.stages()).awaitTermination()
    assert collect_totals() == [(0, 0, 3, 3), (1, 0, 0, 4)]

    write_requests({5: 28})
    write_responses((1, success_body), (1, success_body), (5, success_body))
    with patch.object(BatchRepair, "mark_done", side_effect=OSError), pytest.raises(
        OSError
    ):
        totals.repair_window_totals(jobs.stages())
    write_responses((2, error_body))
    assert totals.repair_window_totals(jobs.stages()) == 3
    assert collect_totals() == [(2, 1, 1, 3), (1, 0, 0, 4)]
    files = list_data_files(tmp_path)
    assert (
        totals.repair_window_totals(jobs.stages()) == 0
        and list_data_files(tmp_path) == files
    )

    totals.stream_window_totals(jobs.stages()).awaitTermination()
    assert collect_totals() == [(3, 1, 1, 5), (1, 0, 0, 4)]


def test_request_responses(feed, answers):
    warehouse = feed(
        pairing, pairing.stream_request_responses, "request_logs", "response_logs"
    )
    expected = answers.stream_request_responses()
    now = local(2026, 11, 4)
    assert_same_rows(pairing.read_request_responses(warehouse), expected)
    finalized = [row for row in expected if row[5] or row[3] + WINDOW_LENGTH < now]
    assert len(finalized) < len(expected)
    assert_same_rows(pairing.read_request_responses(warehouse, now), finalized)


def test_visits(feed, answers):
    warehouse = feed(visits, visits.stream_visits, "session_activities")
    assert_same_rows(visits.read_visits(warehouse), answers.stream_search_sessions())


def test_visits_can_be_compacted_between_crash_and_replay(feed, answers):
    def compact_and_start(stages, trigger_config):
        visits.drop_old_versions(
            stages.warehouse, Span(local(2026, 1, 1), local(2026, 10, 31))
        )
        visits.drop_old_versions(stages.warehouse)
        return visits.stream_visits(stages, trigger_config)

    warehouse = feed(visits, compact_and_start, "session_activities")
    versions = visits.get_visit_versions_table(warehouse)
    count_before = versions.read().count()
    visits.drop_old_versions(warehouse)
    tombstones_df = versions.read(with_batch=True).filter("search_count = 0")
    assert (
        versions.read().count() < count_before
        and tombstones_df.select("batch").distinct().count() == 1
    )
    assert_same_rows(visits.read_visits(warehouse), answers.stream_search_sessions())


def test_reports(feed, answers):
    warehouse = feed(reports, reports.stream_reports, "stored_hits")
    assert_same_rows(warehouse.reports.read(), answers.stream_monthly_report())
    versions = os.listdir(warehouse.reports.path)
    assert (
        len(versions) == 5
    ), "at the start and after each batch with rows, the replayed one too"


@pytest.fixture
def stages(spark, tmp_path, world_dir):
    """Return stages whose warehouse already has the earlier months loaded and published."""
    stages = Stages(
        Dataflow.from_folder(spark, world_dir), Warehouse(spark, str(tmp_path / "out"))
    )
    stages.import_history()
    stages.refresh_reports()
    return stages


def test_stream_to_reports_end_to_end(feed, stages, answers):
    source_names = "request_logs", "session_activities", "submissions"
    september = stages.warehouse.calendar.month_span(date(2026, 9, 1))
    original_files = stages.warehouse.reports.read(september).inputFiles()
    warehouse = feed(enrichment, enrichment.stream_to_reports, *source_names)
    assert_same_rows(warehouse.reports.read(), answers.stream_logs_to_reports())
    assert_same_rows(
        warehouse.rejects.read().drop("created_at"), answers.write_rejects()
    )
    assert (
        sorted(warehouse.reports.read(september).inputFiles())
        == sorted(original_files)
        != []
    )


def test_restarted_stream_rewrites_batch_only_after_partial_write(stages, answers):
    """A single batch contains all rows, including null IDs, null timestamps and duplicates."""
    warehouse = stages.warehouse

    def run_to_completion():
        enrichment.stream_to_reports(stages).awaitTermination()

    def list_table_files():
        return {
            file
            for table in warehouse.tables.values()
            for file in list_data_files(table.path)
        }

    source_names = "request_logs", "session_activities", "submissions"
    stream_sources = {
        name: Source(f"{answers.folder}/{name}.*") for name in source_names
    }
    stages.flow = Dataflow(
        Inputs(warehouse.spark, folder_sources(answers.folder) | stream_sources)
    )
    for sink, method in ((warehouse.rejects, "append"), (warehouse.reports, "publish")):
        with patch.object(sink, method, side_effect=OSError(f"no {method}")):
            with pytest.raises(StreamingQueryException, match=f"no {method}"):
                run_to_completion()
    files_before = list_table_files()
    run_to_completion()
    assert list_table_files() == files_before
    assert_same_rows(warehouse.reports.read(), answers.stream_logs_to_reports())
    assert_same_rows(
        warehouse.rejects.read().drop("created_at"), answers.write_rejects()
    )


def test_republish_includes_external_writes_and_preserves_other_months(
    spark, stages, answers
):
    warehouse = stages.warehouse
    october = date(2026, 10, 1)
    hits = answers.table("stored_hits")
    submissions = answers.table("stored_submissions")
    week = Span(local(2026, 10, 1), local(2026, 10, 8))
    week_hits = filter_time_range(hits, week.start, week.end)
    week_df = make_df(spark, schemas.HITS, week_hits)
    for copies in (1, 2):
        counted_files = list_data_files(warehouse.hits.path) if copies > 1 else ()
        warehouse.hits.append(week_df)
        with unreadable(counted_files):
            reports.republish(stages, [october])
        assert_same_rows(
            warehouse.reports.read(),
            answers.report(hits + week_hits * copies, submissions),
        )
    warehouse.hits.replace(week_df, week)
    reports.republish(stages, [october])
    assert_same_rows(warehouse.reports.read(), answers.report(hits, submissions))
    with pytest.raises(ValueError, match="twice"):
        reports.stream_reports(stages)


def test_report_scans_each_stored_count_once(spark, stages, answers):
    """The stored rows include nulls and duplicates, and one of the months is empty."""
    months = [date(2026, month, 1) for month in (1, 9, 10)]
    with patch.object(stages.warehouse.reports, "publish") as mock_publish:
        for _ in range(2):
            reports.republish(stages, months)
    report_df, _ = mock_publish.call_args.args
    full_report = answers.report(
        answers.table("stored_hits"), answers.table("stored_submissions")
    )
    assert_same_rows(report_df, [row for row in full_report if row[0] in months])
    counts_df = spark.read.parquet(f"{stages.warehouse.root}/report_counts")
    assert (
        count_scanned_rows(report_df, "state")
        == counts_df.filter("file IS NULL").count()
        > 0
    )
    files_df = counts_df.filter("file IS NOT NULL")
    assert len(collect_rows(files_df)) == count_scanned_rows(files_df, "file")


def test_stored_counts_allow_hits_and_submissions_in_one_row(spark, stages, answers):
    october = date(2026, 10, 1)
    path = f"{stages.warehouse.root}/report_counts"
    hits = answers.table("stored_hits")
    submissions = answers.table("stored_submissions")
    matching_hits = [
        hits[0]._replace(
            bunit_id=None,
            tenant_id=None,
            state=submission.state,
            district=submission.district,
            pincode=submission.pincode,
            created_at=local(2026, 10, 9),
        )
        for submission in submissions
    ]
    stages.warehouse.hits.append(make_df(spark, schemas.HITS, matching_hits))
    reports.republish(stages, [october])
    counts_df = spark.read.parquet(path)
    metrics = ["hit_count", "submission_count"]
    merged_df = aggregate_by(
        counts_df, counts_df.drop(*metrics).columns, {c: f"sum({c})" for c in metrics}
    )
    assert not merged_df.dropna(subset=metrics).isEmpty()
    merged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "month"
    )
    reports.republish(stages, [october])
    assert_same_rows(
        stages.warehouse.reports.read(),
        answers.report(hits + matching_hits, submissions),
    )


@pytest.fixture
def pair_up(spark, tmp_path, world_dir, configured):
    """Write one request file and one response file per step, then run the stream-stream join.

    Each input row is a request ID and a time offset in days.
    """
    configured({"spark.sql.shuffle.partitions": "2"})
    stream_sources = {
        name: Source(str(tmp_path / name)) for name in ("request_logs", "response_logs")
    }
    jobs = Jobs(
        spark,
        Settings(folder_sources(world_dir) | stream_sources, str(tmp_path / "out")),
    )

    def write_source_file(name, schema, rows):
        (source_dir := tmp_path / name).mkdir(exist_ok=True)
        file_index = len(os.listdir(source_dir))
        pq.write_table(
            make_arrow_table(schema, rows), source_dir / f"{file_index}.parquet"
        )
        os.utime(source_dir / f"{file_index}.parquet", (file_index, file_index))

    def to_timestamp(days):
        return local(2026, 10, 28) + timedelta(days)

    def run(steps, state_config=pairing.JoinStateConfig()):
        for request_events, response_events in steps:
            nulls = [None] * 5
            requests = [
                (day, key, "/v2/lookup.json", *nulls, to_timestamp(day), None)
                for key, day in request_events
            ]
            write_source_file("request_logs", schemas.REQUESTS, requests)
            write_source_file(
                "response_logs",
                schemas.RESPONSES,
                [(k, k, to_timestamp(day)) for k, day in response_events],
            )
        query = pairing.stream_request_responses(
            jobs.stages(), batches.TriggerConfig(1), state_config
        )
        query.awaitTermination()
        return (
            query,
            pairing.read_request_responses(jobs.warehouse)["id", "response_data"],
        )

    return run


def make_next_day_response_batches(days):
    return [([(f"r{day}", day)], [(f"r{day - 1}", day)]) for day in days]


def test_unmatched_rows_are_buffered_in_state_store_without_plan_growth(
    pair_up, capsys
):
    def get_plan_operators(query):
        query.explain()
        return re.findall(r"- (?:\*\(\d+\) )?(\w+)", capsys.readouterr().out)

    query, _ = pair_up(
        [([("slow", -9)], [("early", 20)]), *make_next_day_response_batches([0])]
    )
    first_plan = get_plan_operators(query)
    late_batch = [("early", 19)], [("slow", -8)]
    query, joined_df = pair_up(
        [*make_next_day_response_batches(range(1, 12)), late_batch]
    )
    assert (
        "StreamingSymmetricHashJoin" in first_plan
        and get_plan_operators(query) == first_plan
    )
    in_order_rows = [(day, f"r{day}") for day in range(11)]
    assert_same_rows(
        joined_df, [(-9, "slow"), (19, "early"), *in_order_rows, (11, None)]
    )


def test_max_delay_bounds_join_state(pair_up):
    steps = [([(f"r{day}", day)], [(f"r{day}", day + 3)]) for day in range(0, 40, 10)]
    query, joined_df = pair_up(steps, pairing.JoinStateConfig(max_delay=timedelta(1)))
    assert_same_rows(joined_df, [(day, f"r{day}") for day in range(0, 40, 10)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
