"""Output tables are plain directories of current rows, with atomic and idempotent loads."""

import random
import shutil
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest

from pingrid import schemas
from pingrid.functions.time import Calendar, Span
from pingrid.sinks import Batch, Layout, Table, Warehouse, merges
from tests.compare import (
    assert_same_rows,
    simulate_crash_during_commit,
    collect_rows,
    list_data_files,
    unreadable,
)
from tests.plain.facts import local, filter_time_range
from tests.world import make_df

EVENTS_SCHEMA = {"label": "string", "created_at": "timestamp"}


def day(offset):
    return local(2026, 8, 30) + timedelta(offset)


def events(spark, label, days):
    return make_df(
        spark, EVENTS_SCHEMA, [(label, None if n is None else day(n)) for n in days]
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "events"), Layout(EVENTS_SCHEMA, "created_at"))


def test_replace_changes_only_its_time_range_and_partitions(spark, table):
    assert table.read().count() == 0
    table.append(events(spark, "old", [None, 0, 1, 2, 3, 4]))
    files = list_data_files(table.path)
    table.replace(events(spark, "first", [1, 2]), Span(day(1), day(3)))
    table.replace(events(spark, "second", [1, 1, 2, 9]), Span(day(1), day(3)))
    table.replace(events(spark, "empty", []), Span(day(2), day(4)))
    table.append(events(spark, "late", [2]))

    expected = [
        ("old", day(0)),
        ("second", day(1)),
        ("second", day(1)),
        ("late", day(2)),
        ("old", day(4)),
    ]
    assert_same_rows(table.read(), [("old", None), *expected])
    assert_same_rows(table.read(Span(day(1), day(4))), expected[1:4])
    changed_partitions = {
        file.parent.name for file in files ^ list_data_files(table.path)
    }
    assert changed_partitions == {"load_window=2026-08-31"}


def test_empty_replace_archives_superseded_rows(spark, table):
    table.append(events(spark, "old", [0, 1]))
    table.replace(events(spark, "none", []), Span(day(1), day(4)))
    assert_same_rows(
        spark.read.parquet(table.path).select(*EVENTS_SCHEMA), [("old", day(0))]
    )
    (archive_dir,) = table.superseded_folders()
    assert duckdb.sql(f"SELECT label FROM '{archive_dir}/*/*.parquet'").fetchall() == [
        ("old",)
    ]


@pytest.mark.parametrize(
    "layout, calendar",
    [
        (Layout(EVENTS_SCHEMA, "created_at", ["label"], sparse=True), Calendar()),
        (Layout(EVENTS_SCHEMA, "created_at", format="csv"), Calendar()),
        (
            Layout(EVENTS_SCHEMA, "created_at"),
            Calendar("America/Santiago", day(0).replace(hour=9), 1),
        ),
    ],
    ids=["nested folders", "csv", "clock change"],
)
def test_random_writes_match_in_memory_model(spark, tmp_path, layout, calendar):
    table, rng, expected = (
        Table(spark, str(tmp_path), layout, calendar),
        random.Random(4),
        [],
    )
    for step in range(8):
        days = [rng.randrange(48) / 4 for _ in range(rng.choice([2, 12]))]
        batch_name, label = rng.choice(["a b", "c/d"]), f"step {step}"
        if step % 2:
            start, end = (day(n / 2) for n in sorted(rng.sample(range(24), 2)))
            table.replace(events(spark, label, days), Span(start, end))
            expected = [
                row for row in expected if not filter_time_range([row], start, end)
            ]
            expected += filter_time_range(
                [(None, label, day(n)) for n in days], start, end
            )
        else:
            table.append(events(spark, label, [None, *days]), Batch(batch_name))
            expected = [row for row in expected if row[0] != batch_name]
            expected += [
                (batch_name, label, None),
                *((batch_name, label, day(n)) for n in days),
            ]
        assert_same_rows(table.read(), [row[1:] for row in expected])


def test_failed_load_leaves_table_unchanged(spark, table):
    table.append(events(spark, "old", [0]))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "IF(id = 7, raise_error('lost'), 'new') AS label",
        "current_timestamp() AS created_at",
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("old", day(0))])


def test_orphan_files_from_killed_append_are_never_committed(spark, table):
    table.append(events(spark, "old", [1]))
    # A completed task leaves its output here if the job is killed.
    orphan_dir = Path(
        table.path, "_temporary/0/task_0_0000_m_000000/load_window=2026-09-03"
    )
    shutil.copytree(Path(table.path, "load_window=2026-08-31"), orphan_dir)
    table.append(events(spark, "new", [1]))
    assert_same_rows(table.read(), [("old", day(1)), ("new", day(1))])


@pytest.mark.parametrize("folders", [(), ["label"]], ids=["flat", "nested"])
def test_next_writer_completes_overwrite_killed_during_commit(spark, tmp_path, folders):
    layout = Layout(EVENTS_SCHEMA, "created_at", folders)
    table, staged_table = (
        Table(spark, str(tmp_path / name), layout) for name in ("table", "new")
    )
    table.append(events(spark, "a/b", [0, 3, 6, 9]))
    staged_table.append(events(spark, "a/b", [0, 0, 3, 3, 6, 6]))
    simulate_crash_during_commit(table.path, staged_table.path, swapped=1)
    files = list_data_files(table.path)
    partial_commit_df = spark.read.parquet(table.path).select(*EVENTS_SCHEMA)
    assert_same_rows(partial_commit_df, events(spark, "a/b", [0, 0, 6, 9]))
    assert_same_rows(table.read(), events(spark, "a/b", [0, 0, 3, 3, 6, 6, 9]))
    assert_same_rows(table.read(Span(day(3), day(4))), events(spark, "a/b", [3, 3]))
    assert list_data_files(table.path) == files, "a reader moves nothing"

    merges.insert_missing(table, events(spark, "a/b", [3, 12]))
    assert_same_rows(table.read(), events(spark, "a/b", [0, 0, 3, 3, 6, 6, 9, 12]))
    (archive_dir,) = table.superseded_folders()
    assert_same_rows(
        spark.read.parquet(archive_dir).select(*EVENTS_SCHEMA),
        events(spark, "a/b", [6]),
    )

    table.replace(events(spark, "none", []), Span(day(1), day(7)))
    table.compact()
    assert_same_rows(table.read(), events(spark, "a/b", [0, 0, 9, 12]))


def test_overwrite_killed_before_commit_is_never_completed(spark, table, tmp_path):
    table.append(events(spark, "old", [0]))
    staged_table = Table(spark, str(tmp_path / "new"), table.layout)
    staged_table.append(events(spark, "half", [0, 3]))
    ignore_success_markers = shutil.ignore_patterns("*_SUCCESS*")
    shutil.copytree(
        staged_table.path,
        f"{table.path}/.spark-staging-killed",
        ignore=ignore_success_markers,
    )
    table.compact()
    assert_same_rows(table.read(), [("old", day(0))])


def test_killed_keyed_table_compaction_preserves_all_keys(spark, tmp_path):
    keyed_table = merges.KeyedTable(
        spark, str(tmp_path), {"label": "string"}, {"n": "int"}, buckets=1
    )
    keyed_table.merge(
        events(spark, "first", [0]).selectExpr("*", "1 AS n"), "created_at"
    )
    simulate_crash_during_commit(tmp_path, tmp_path)
    keyed_table.merge(
        events(spark, "second", [1]).selectExpr("*", "2 AS n"), "created_at"
    )
    assert_same_rows(
        keyed_table.read().select("label", "n"), [("first", 1), ("second", 2)]
    )


def test_batch_retry_replaces_partial_write_even_after_compaction(spark, table):
    table.append(events(spark, "other", [1, 1]).repartition(2), Batch("other"))
    table.append(events(spark, "broke off", [1, 20]), Batch("again"))
    table.compact()
    assert len(list_data_files(table.path)) == 2
    for _ in range(2):
        table.append(events(spark, "whole", [1, 9]), Batch("again"))
    assert_same_rows(
        table.read(), [*[("other", day(1))] * 2, ("whole", day(1)), ("whole", day(9))]
    )


def test_separate_process_reads_current_rows_with_plain_spark(spark, table, tmp_path):
    table.append(events(spark, "old", [None, 1, 5]))
    table.replace(events(spark, "new", [2]), Span(day(1), day(7)))
    script = f"""
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local").config("spark.ui.enabled", False).getOrCreate()
print(sorted(row.label for row in spark.read.parquet({table.path!r}).collect()))"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, timeout=300
    )
    assert stdout.decode().splitlines()[-1] == "['new', 'old']"


def test_sql_view_returns_exactly_the_current_rows(spark, table):
    Table(spark, table.path, Layout({"label": "string"})).append(
        events(spark, "older", [0])
    )
    table_with_view = Table(spark, table.path, table.layout, view="current_events")
    reader_session = spark.newSession()
    operations = [
        lambda: None,
        lambda: table_with_view.append(events(spark, "old", [None, 0, 1, 2, 40])),
        lambda: table_with_view.replace(
            events(spark, "new", [1, 1]), Span(day(1), day(3))
        ),
        lambda: table_with_view.replace(
            events(spark, "none", []), Span(day(40), day(41))
        ),
        lambda: table.append(events(spark, "by a job that knows no view", [2])),
        lambda: table_with_view.replace(events(spark, "none", [])),
    ]
    for operation, expected_count in zip(operations, (1, 6, 6, 5, 6, 0)):
        operation()
        view_df = reader_session.sql("SELECT * FROM current_events")
        assert (
            view_df.count() == expected_count and dict(view_df.dtypes) == EVENTS_SCHEMA
        )
        assert_same_rows(view_df, table_with_view.read())


def test_replace_refuses_to_overwrite_unmanaged_files(spark, table):
    events(spark, "not ours", [1]).write.parquet(f"{table.path}/load_window=2026-08-31")
    files = list_data_files(table.path)
    with pytest.raises(ValueError, match="not written as this table"):
        table.replace(events(spark, "new", [1]))
    assert list_data_files(table.path) == files


def test_columns_can_be_added_but_not_dropped(spark, table):
    old_schema_table = Table(spark, table.path, Layout({"label": "string"}))
    old_schema_table.append(events(spark, "timeless", [0]))
    table.append(events(spark, "timed", [1]))
    assert_same_rows(table.read(), [("timeless", None), ("timed", day(1))])
    assert_same_rows(table.read(Span(day(0), day(2))), [("timed", day(1))])
    with pytest.raises(ValueError, match="created_at"):
        old_schema_table.read()


@pytest.mark.parametrize("calendar", [Calendar("UTC"), Calendar(window_days=1)])
def test_read_rejects_mismatched_calendar(spark, table, calendar):
    table.append(events(spark, "a", [0]))
    with pytest.raises(ValueError, match="3 days .*05:30"):
        Table(spark, table.path, table.layout, calendar).read()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        *",\"'\\\n\r\t #a0\x00\x85 ﻿",
        "\r\n",
        '""',
        "null",
        "\\N",
        "ज़",
        "\U0001f30d",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 6)))

    numbers = [
        0.0,
        1e-300,
        12.345678901234567,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    timestamps = [
        None,
        day(0) + timedelta(microseconds=1),
        local(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    hits = [
        (
            rng.choice([None, -(2**63)]),
            random_text(),
            random_text(),
            random_text(),
            *rng.choices(numbers, k=2),
        )
        + (
            random_text(),
            random_text(),
            random_text(),
            random_text() * rng.choice([1, 1, 1, 5000]),
            rng.choice(timestamps),
        )
        for _ in range(1000)
    ]
    null_lat_hit = (1, "a", "a", "a", None, 1.0, "a", "a", "a", "a", None)
    table = Warehouse(spark, str(tmp_path)).hits
    for _ in range(2):
        merges.bulk_load_hits(
            table, make_df(spark, schemas.HITS, [*hits, null_lat_hit]), "batch"
        )
    assert_same_rows(
        table.read(), [[None if v == "" else v for v in hit] for hit in hits]
    )


def test_malformed_staged_row_fails_entire_load(table, tmp_path):
    (tmp_path / "staged.csv").write_text("label,created_at\ngood,\nbad,yesterday-ish\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        merges.load_staged(table, str(tmp_path / "staged.csv"), "batch")
    assert not list_data_files(table.path)


def test_keyed_table_merge_is_order_independent_and_idempotent(spark, tmp_path):
    schema = {"key": "string", "a": "string", "b": "int", "at": "timestamp"}
    newer_rows = [
        ("k", None, 2, day(3)),
        ("k", "", None, day(2)),
        ("t", "y", 1, day(1)),
        ("t", "z", 0, day(1)),
    ]
    older_rows = [
        ("k", "old", 1, day(0)),
        ("n", None, None, day(0)),
        (None, "x", 1, day(0)),
        ("k", "x", 9, None),
    ]
    keyed_table = merges.KeyedTable(
        spark, str(tmp_path), {"key": "string"}, {"a": "string", "b": "int"}
    )
    for batch in (newer_rows, older_rows):
        keyed_table.merge(make_df(spark, schema, batch), "at")
    files = list_data_files(tmp_path)
    keyed_table.merge(make_df(spark, schema, newer_rows), "at")
    assert list_data_files(tmp_path) == files

    expected = [
        ("k", "", 2, day(0), day(3)),
        ("t", "z", 1, day(1), day(1)),
        ("n", None, None, day(0), day(0)),
    ]
    assert_same_rows(keyed_table.read(), expected)
    keyed_table.compact()
    assert_same_rows(keyed_table.read(), expected)


def test_merge_prunes_buckets_and_read_avoids_shuffle(spark, tmp_path, capsys):
    schema = {"key": "string", "body": "string", "at": "timestamp"}
    columns = {"key": "string"}, {"body": "string"}
    keyed_table = merges.KeyedTable(spark, str(tmp_path), *columns, buckets=8)
    keyed_table.merge(
        make_df(spark, schema, [(str(n), "old", day(0)) for n in range(150)]), "at"
    )
    (target_bucket,) = (
        spark.read.parquet(str(tmp_path)).filter("key = '7'").select("bucket").first()
    )
    other_files = {
        file
        for file in list_data_files(tmp_path)
        if file.parent.name != f"bucket={target_bucket}"
    }
    with unreadable(other_files):
        keyed_table.merge(make_df(spark, schema, [("7", "new", day(1))]), "at")
    assert len(other_files) == 7 and other_files < list_data_files(tmp_path)
    assert_same_rows(
        keyed_table.read().groupBy("body").count(), [("old", 149), ("new", 1)]
    )

    keyed_table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    with pytest.raises(ValueError, match="bucket"):
        merges.KeyedTable(spark, str(tmp_path), *columns, buckets=9).read()


def test_large_batch_keys_are_not_broadcast(spark, tmp_path, broadcast_rows):
    def make_batch(start_id, body_expr, epoch_seconds):
        return spark.range(start_id, start_id + 6000, numPartitions=2).selectExpr(
            "lpad(id, 500, '0') AS key",
            f"{body_expr} AS body",
            f"timestamp_seconds({epoch_seconds}) AS at",
        )

    keyed_table = merges.KeyedTable(
        spark, str(tmp_path), {"key": "string"}, {"body": "string"}, 2
    )
    older_df = make_batch(0, "'old'", 1)
    newer_df = make_batch(4000, "IF(id % 2 = 0, 'new', NULL)", 2)
    for df in (older_df, newer_df):
        keyed_table.merge(df, "at")
    files = list_data_files(tmp_path)
    keyed_table.merge(older_df, "at")
    assert sum(broadcast_rows) == 0 and list_data_files(tmp_path) == files
    expected = [("old", 5000), ("new", 3000), (None, 2000)]
    assert_same_rows(keyed_table.read().groupBy("body").count(), expected)


@pytest.mark.parametrize("report_format", ["parquet", "csv"])
def test_months_are_published_cleared_and_withdrawn_independently(
    spark, tmp_path, report_format
):
    months = [date(2026, month, 1) for month in (8, 9, 10)]
    rows = [
        (month, name, "state", None, None, ' A, "B" ', 3, None, 1)
        for month in months
        for name in ("overall", "a/b = c%", "007", "")
    ]
    reports = Warehouse(spark, str(tmp_path), report_format=report_format).reports
    published = reports.publish(make_df(spark, schemas.REPORT, rows))
    assert list(published) == [month.isoformat() for month in months]
    assert list(
        (tmp_path / published["2026-08-01"]["a/b = c%"]).glob(
            f"level=state/*.{report_format}"
        )
    )
    assert_same_rows(Warehouse(spark, str(tmp_path)).reports.read(), rows)

    failing_df = make_df(spark, schemas.REPORT, rows).filter(
        "report != '007' OR raise_error('lost')"
    )
    with pytest.raises(Exception, match="lost"):
        reports.publish(failing_df)
    snapshot_df = reports.read()
    reports.publish(make_df(spark, schemas.REPORT, []), months[1:2])
    reports.withdraw(months[:1])
    assert {row[0] for row in collect_rows(reports.read())} == {months[2]}
    assert_same_rows(snapshot_df, rows)
    superseded = [Path(folder).name for folder in reports.superseded_folders()]
    assert superseded == ["month=2026-08-01", "month=2026-09-01"]


def test_publish_killed_during_commit_is_visible_for_all_months(spark, tmp_path):
    def make_report(hit_count):
        months = (date(2026, month, 1) for month in (8, 9, 10))
        return [
            (month, "overall", "state", None, None, "A", hit_count, 0, 1)
            for month in months
        ]

    reports = Warehouse(spark, str(tmp_path)).reports
    reports.publish(make_df(spark, schemas.REPORT, make_report(2)))
    shutil.copytree(reports.editions.path, staged_dir := tmp_path / "intended")
    reports.publish(make_df(spark, schemas.REPORT, make_report(1)))
    simulate_crash_during_commit(reports.editions.path, staged_dir, swapped=1)
    assert_same_rows(reports.read(), make_report(2))
    active_paths = " ".join(reports.read().inputFiles())
    assert not [
        folder for folder in reports.superseded_folders() if folder in active_paths
    ]

    reports.publish(make_df(spark, schemas.REPORT, make_report(3)), [date(2026, 9, 1)])
    assert_same_rows(
        reports.read(), [make_report(2)[0], make_report(3)[1], make_report(2)[2]]
    )
