"""Test that each job with a reference SQL query returns exactly the query's result."""

from importlib import import_module

import pytest

from kitchenstars.cli import JOBS
from kitchenstars.session import run_concurrently
from tests.compare import assert_matches_sql


def get_job_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    if package == "kitchenstars.models":
        return None
    return getattr(import_module(f"{package}.sql"), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, awkward, small, empty):
    def check_dataset(data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_job_sql(name))

    run_concurrently(spark, check_dataset, [awkward, small, empty])


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(spark, name, empty):
    assert JOBS[name](spark, empty).collect() == []
