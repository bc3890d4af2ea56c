"""Tests that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, query_duckdb_rows, collect_rows
from trendlake.definitions import load_sql_definitions
from trendlake.jobs import JOBS

SQL_DEFINITIONS = {
    name: sql for name, sql in load_sql_definitions().items() if name in JOBS
}
JOBS_WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in SQL_DEFINITIONS and "data_dir" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request, spark, sample_data, odd_data, empty_data):
    """Return a data directory and futures of the rows for the selected tests' jobs, keyed by job name.

    The jobs run concurrently because small jobs spend most of their time waiting.
    """
    data_dir = {"sample": sample_data("sf0.01"), "odd": odd_data, "empty": empty_data}[
        request.param
    ]
    module_items = (item for item in request.session.items if item.path == request.path)
    selected_params = (
        item.callspec.params for item in module_items if "tables" in item.fixturenames
    )
    job_names = {
        params["name"]
        for params in selected_params
        if params["tables"] == request.param
    }

    def run_job(name):
        return collect_rows(JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in sorted(job_names)}
    return data_dir, futures


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(tables, empty_data, name):
    data_dir, futures = tables
    expected = query_duckdb_rows(SQL_DEFINITIONS[name], data_dir)
    assert expected or data_dir == empty_data
    assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_return_no_rows_for_empty_input(spark, empty_data, name):
    result_df = JOBS[name](spark, empty_data)
    assert (
        collect_rows(
            result_df.filter("rows_in > 0")
            if name == "load_with_control_totals"
            else result_df
        )
        == []
    )
