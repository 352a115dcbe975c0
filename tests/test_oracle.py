"""Each batch job against its DuckDB statement over the sf0.01 inputs."""

import pytest

from tapline.plans import jobs
from tapline.sql import oracle_queries
from tapline.testing import compare_rows, duckdb_rows

STATEMENTS = oracle_queries()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    result = getattr(jobs, f"run_{name}")(spark, folder)
    got = [tuple(r) for r in result.collect()]
    columns, expected = duckdb_rows(folder, STATEMENTS[name])
    assert result.columns == columns
    assert compare_rows(got, expected) is None, compare_rows(got, expected)
