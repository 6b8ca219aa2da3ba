"""Test source readers, settings validation and calendar calculations."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from pingrid import schemas
from pingrid.execution import get_checkpoint_dir
from pingrid.functions.time import Calendar, Span
from pingrid.operators import boundaries, hierarchy
from pingrid.queries.reports import rollup_submissions
from pingrid.settings import Settings, SettingsError
from pingrid.sources import Inputs, Source, SourceError
from tests.compare import assert_same_rows
from tests.world import make_df, make_wkt_ring

COLUMN_MAPPING = {"name": "Title", "bunit_id": "owner"}


@pytest.fixture
def forms(spark):
    schema = {"extra": "int", "owner": "string", "title": "string", "id": "int"}
    return make_df(spark, schema, [(0, "21", "007", 1)])


@pytest.mark.parametrize("kind", ["parquet", "orc", "csv"])
def test_file_source_applies_column_mapping(spark, tmp_path, forms, kind):
    forms.write.format(kind).option("header", True).save(str(tmp_path / kind))
    source = Source(
        str(tmp_path / kind),
        format=kind,
        columns=COLUMN_MAPPING,
        options={"header": "true"},
    )
    surveys_df = source.read(spark, schemas.SURVEYS)
    assert dict(surveys_df.dtypes) == schemas.SURVEYS
    assert_same_rows(surveys_df, [(1, "007", 21)])


def test_reads_json_lines_with_declared_schema(spark, tmp_path):
    (tmp_path / "forms.json").write_text(
        '{"id": 1, "Title": "007", "owner": 21, "extra": []}'
    )
    source = Source(str(tmp_path / "forms.json"), format="json", columns=COLUMN_MAPPING)
    assert_same_rows(source.read(spark, schemas.SURVEYS), [(1, "007", 21)])


def test_reads_qualified_table_and_reports_missing_column(spark, forms):
    forms.createOrReplaceGlobalTempView("forms")
    assert (
        Source(table="global_temp.forms", columns=COLUMN_MAPPING)
        .read(spark, schemas.SURVEYS)
        .count()
        == 1
    )
    with pytest.raises(SourceError, match="no column 'label' for 'name'"):
        Source(table="global_temp.forms", columns={"name": "label"}).read(
            spark, schemas.SURVEYS
        )
    with pytest.raises(SourceError, match="unknown roles"):
        Source(table="global_temp.forms", columns={"nmae": "title"}).read(
            spark, schemas.SURVEYS
        )


def test_reads_query_source_and_rejects_invalid_queries(spark, forms):
    forms.createOrReplaceTempView("forms")
    source = Source(query="SELECT * FROM forms -- all of them", columns=COLUMN_MAPPING)
    assert_same_rows(source.read(spark, schemas.SURVEYS), [(1, "007", 21)])
    for query in ("SELECT FROM WHERE (", "SELECT * FROM absent", "DROP VIEW forms"):
        with pytest.raises(SourceError, match="cannot be run"):
            Source(query=query).read(spark, schemas.SURVEYS)
    with pytest.raises(SourceError, match="no column 'name'"):
        Source(query="SELECT id FROM forms").read(spark, schemas.SURVEYS)


def test_database_source_delegates_to_jdbc_reader(forms):
    mock_spark = MagicMock()
    mock_reader = mock_spark.read.options.return_value.format.return_value
    mock_reader.option.return_value.load.return_value = forms
    # The URL is a placeholder.
    options = {"url": "jdbc:postgresql://db.invalid/forms", "numPartitions": "4"}
    source = Source(
        table="field.forms", format="jdbc", columns=COLUMN_MAPPING, options=options
    )
    assert_same_rows(source.read(mock_spark, schemas.SURVEYS), [(1, "007", 21)])
    mock_spark.read.options.assert_called_once_with(**options)
    mock_reader.option.assert_called_once_with("dbtable", "field.forms")
    assert "db.invalid" not in repr(source)


@pytest.mark.parametrize(
    "described",
    [
        {},
        {"path": "a", "table": "b"},
        {"table": "a", "query": "SELECT 1"},
        {"table": "logs; DROP TABLE logs"},
        {"table": "a..b"},
        {"table": "a", "columns": {"id": "x`y"}},
        {"table": "a", "columns": {"id": 7}},
    ],
)
def test_rejects_invalid_source_config(described):
    with pytest.raises(SourceError):
        Source(**described)


def test_area_history_and_geometry_level_columns_are_optional(spark, tmp_path):
    area_schema = {
        name: dtype for name, dtype in schemas.AREAS.items() if name != "to_date"
    }
    areas_df = make_df(spark, area_schema, [(1, 2, "010001", 55), (2, None, "Hill", 8)])
    square_wkt = f"POLYGON({make_wkt_ring(1, 1, 2, 2)})"
    geoms_df = make_df(
        spark, {"aa_id": "bigint", "geom": "string"}, [(1, square_wkt), (2, square_wkt)]
    )
    areas_df.write.parquet(str(tmp_path / "admin_areas.parquet"))
    geoms_df.write.parquet(str(tmp_path / "area_geoms.parquet"))
    areas_df, geoms_df = Inputs.from_folder(spark, str(tmp_path)).open(
        "admin_areas", "area_geoms"
    )

    assert_same_rows(
        boundaries.active_boundaries(areas_df, geoms_df).select("area_id"), [(1,)]
    )
    assert_same_rows(
        boundaries.build_boundary_history(areas_df, geoms_df).select("area_id"), [(1,)]
    )
    assert_same_rows(boundaries.audit_boundaries(areas_df, geoms_df), [])
    assert_same_rows(hierarchy.audit_hierarchy(areas_df), [(1, 2, 2, "root", False)])


def test_treats_missing_or_incomplete_stored_submissions_as_empty(spark, tmp_path):
    assert rollup_submissions(spark, str(tmp_path)).count() == 0
    location_schema = dict.fromkeys(["pincode", "district", "state"], "string")
    no_timestamp_df = make_df(spark, location_schema, [("010001", "Hill", "Northland")])
    no_timestamp_df.write.parquet(str(tmp_path / "stored_submissions.parquet"))
    assert rollup_submissions(spark, str(tmp_path)).count() == 0


def test_example_settings_match_defaults(monkeypatch):
    monkeypatch.setenv("PINGRID_WAREHOUSE", "/out")
    example_path = Path(__file__).parent.parent / "pingrid.example.toml"
    settings = Settings.from_toml(example_path.read_text(encoding="utf-8"))
    assert settings == Settings(settings.sources, "/out", webhook_url="")


def test_column_mapping_override_keeps_default_source_path():
    settings = Settings.from_toml("""
        warehouse = "/out"
        source_folder = "/in"
        sources.surveys.columns.name = "title"
        sources.request_logs.table = "logs.requests"
        """)
    assert settings.sources["surveys"] == Source(
        "/in/surveys.parquet", columns={"name": "title"}
    )
    assert settings.sources["request_logs"] == Source(table="logs.requests")


@pytest.mark.parametrize(
    "line",
    [
        "job = 'typo'",
        "job_name = '${PINGRID_SURELY_UNSET}'",
        "report_format = 'xlsx'",
        "sources.request_log.path = 'typo'",
        "calendar.zone = 'Nowhere/Land'",
        "calendar.window_days = 0",
        "publish.rejects = 'geo.rejects'",
        "publish.hits = 'two words'",
    ],
)
def test_rejects_invalid_settings(line):
    with pytest.raises(SettingsError):
        Settings.from_toml(f"warehouse = '/out'\n{line}")


def test_month_boundaries_use_calendar_timezone_across_dst(spark):
    calendar = Calendar("Europe/Berlin", datetime(2026, 3, 28), window_days=2)
    march = calendar.month_span(date(2026, 3, 15))
    assert march == Span.parse("2026-02-28T23:00Z", "2026-03-31T22:00Z")
    assert calendar.whole_months(Span(calendar.anchor, march.end)) == march
    timestamps_df = make_df(
        spark,
        {"t": "timestamp"},
        [(datetime(2026, 3, 31, hour, tzinfo=UTC),) for hour in (21, 22)],
    )
    window_start = datetime(2026, 3, 29, 23, tzinfo=UTC)
    assert_same_rows(
        timestamps_df.selectExpr(
            calendar.midnight(calendar.month("t")), calendar.window_start("t")
        ),
        [(march.start, window_start), (march.end, window_start)],
    )


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
