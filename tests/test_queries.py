"""Check each exact query against a brute-force reference on edge-case data and against its SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from pingrid.sources.inputs import SCHEMAS
from tests import world
from tests.compare import NONDETERMINISTIC_COLUMNS, assert_same_rows, collect_rows
from tests.plain.answers import Answers

MODULES_WITH_SQL = (
    "activity extraction areas reports windows quality seeking loads".split()
)
MODULES = {
    name: importlib.import_module(f"pingrid.queries.{name}")
    for name in (*MODULES_WITH_SQL, "spatial", "recovery")
}
QUERIES = {
    name: function
    for module in MODULES.values()
    for name, function in vars(module).items()
    if hasattr(Answers, name)
    and getattr(function, "__module__", None) == module.__name__
}
SQL_STATEMENTS = {
    name.lower(): statement
    for module in MODULES_WITH_SQL
    for name, statement in vars(
        importlib.import_module(f"pingrid.queries.{module}_sql")
    ).items()
    if name.lower() in QUERIES
}


def run(name, spark, folder):
    return collect_rows(
        QUERIES[name](spark, folder).drop(*NONDETERMINISTIC_COLUMNS.get(name, ()))
    )


@pytest.fixture(scope="module")
def results(request, spark, world_dir):
    """Run the selected queries concurrently, since one query on small tables leaves most cores idle."""
    selected_items = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run, name, spark, world_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(results, answers, name):
    expected = getattr(answers, name)()
    assert expected, "the tables should give this query something to return"
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_equivalent_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_STATEMENTS[name])
        actual_df = QUERIES[name](spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "run_next_window",
        "export_latest_submissions",
        "fallback_radius_sweep",
        "next_window",
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    folder = world.write(tmp_path, {})
    assert_same_rows(run(name, spark, folder), getattr(Answers(folder), name)())
