"""Check that every job with a reference SQL query matches it on standard, edge-case and empty tables."""

import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from priceband.cli import get_jobs
from priceband.streaming import results_sql
from tests.support import (
    TABLES,
    assert_same_rows,
    run_sql,
    session_settings,
    write_rows,
)


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, job in get_jobs().items():
        module_name = (
            results_sql.__name__
            if name.startswith("stream_")
            else f"{job.__module__}_sql"
        )
        module = importlib.util.find_spec(module_name) and importlib.import_module(
            module_name
        )
        if hasattr(module, name.upper()):
            statements[name] = getattr(module, name.upper())
    return statements


SQL_STATEMENTS = _collect_sql_statements()
BATCH_JOBS = [name for name in SQL_STATEMENTS if not name.startswith("stream_")]


def compare_selected_jobs(request, spark, data_dir) -> dict[str, Future]:
    """Compare each job whose test uses the requesting fixture with its reference SQL.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def assert_matches_sql(name: str) -> None:
        assert_same_rows(
            get_jobs()[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
        )

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_matches_sql, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_given_tables(request, spark, small_dir):
    return compare_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return compare_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_rows(empty_dir, table, [])
    return compare_selected_jobs(request, spark, str(empty_dir))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_standard_tables(on_given_tables, name):
    on_given_tables[name].result()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_on_edge_case_tables_without_auto_broadcast(
    on_odd_tables, name
):
    on_odd_tables[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
