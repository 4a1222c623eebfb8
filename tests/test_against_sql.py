"""Every job that has a DuckDB statement returns the same rows as that statement.

The statements are written as plain brute-force SQL over the raw input tables,
so agreement checks the Spark plans (pruned neighbour search, grouped
scoring, hot-key joins) against a direct statement of the result. They run on
the smallest scale and on the small odd copy with nulls and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cinerank import jobs
from cinerank.sqlspec import duckdb_statements
from frames import assert_same_rows, duckdb_over

STATEMENTS = duckdb_statements()
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    cons = {}
    for name in FOLDERS:
        folder = os.path.join(data_root, name)
        if os.path.isdir(folder):
            cons[name] = (folder, duckdb_over(folder))
    return cons


def test_every_statement_names_a_job():
    assert STATEMENTS
    missing = [name for name in STATEMENTS if not callable(getattr(jobs, name, None))]
    assert not missing


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_statement(spark, connections, folder_name, job):
    if folder_name not in connections:
        pytest.skip(f"{folder_name} is not under TEST_DATA_DIR")
    folder, con = connections[folder_name]
    result = getattr(jobs, job)(spark, folder).toPandas()
    expected = con.execute(STATEMENTS[job]).df()
    assert_same_rows(result, expected, f"{job} on {folder_name}")
