"""Test that every job with a reference SQL file matches that query's output on sample and edge-case data."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import tidemark
from tests.compare import assert_tables_equal, create_duckdb_connection
from tidemark.plain_sql import read_job_sql
from tidemark.rentals.loading.lifecycle import load_nested_fields


def _find_jobs_with_sql() -> list[Callable]:
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(tidemark.__path__, "tidemark.")
    ]
    return [
        job
        for module in modules
        for _, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and read_job_sql(job)
    ]


JOBS = _find_jobs_with_sql()


@pytest.fixture(scope="module")
def results(request, spark, sample_folder, odd_folder) -> Iterator[dict[tuple, Future]]:
    """Yield a future for each selected test case. Jobs run concurrently because they mostly wait on small data."""
    folders = {"sample_folder": sample_folder, "odd_folder": odd_folder}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                lambda job, data: job(spark, folders[data]).toArrow(), **case
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample_folder", "odd_folder"])
def test_job_matches_reference_sql(request, results, job, data):
    if (job, data) == (load_nested_fields, "odd_folder"):
        # The edge-case feed contains values that fail to cast, and this load does not quarantine them.
        assert "a value of payload.insp_" in results[job, data].exception().reason
        return
    expected = (
        create_duckdb_connection(request.getfixturevalue(data))
        .sql(read_job_sql(job))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_tables_equal(results[job, data].result(), expected)


def test_no_orphaned_sql_files():
    sql_names = {
        path.stem for path in importlib.resources.files(tidemark).rglob("*.sql")
    }
    assert sql_names - {job.__name__ for job in JOBS} == {"cleaned_tables"}
