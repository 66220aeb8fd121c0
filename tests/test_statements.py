"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

from functools import partial
from importlib.resources import files

import pytest

from offerlens.actions import run_concurrently
from offerlens.operators.groups import GROUP_ROWS_SETTING
from offerlens.plans import sql
from offerlens.plans.registry import get_all_jobs
from tests.support import assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if files(sql).joinpath(f"{name}.sql").is_file()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, sample_dir, awkward_dir, empty_dir, name
):
    def compare_with_sql(data_dir):
        return assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, sql.get_statement(name)
        )

    comparisons = (
        partial(compare_with_sql, data_dir)
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    )
    n_sample_rows, n_edge_case_rows, _ = run_concurrently(spark, *comparisons)
    assert n_sample_rows > 0 and n_edge_case_rows > 0
