"""Every job with a determined result equals its SQL statement run by DuckDB."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duck
from shelfwise.plans.catalog import JOBS, RESULT_SQL

# The slowest SQL statements (recursive day-by-day replays) run on the small folder only.
RECURSIVE = {"inventory_ledger", "lost_sales", "ledger_lost_revenue", "reorder_policy_backtest"}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_sql(spark, sf001, sf0001, duck_sf001, name):
    folder = sf0001 if name in RECURSIVE else sf001
    con = duck(folder) if name in RECURSIVE else duck_sf001
    problems = compare(JOBS[name](spark, folder), con, RESULT_SQL[name], rel=1e-6)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows")
    if name in RECURSIVE:
        pytest.skip("recursive statement covered on the small folder")
    problems = compare(JOBS[name](spark, folder), duck(folder), RESULT_SQL[name], rel=1e-6)
    assert not problems, "\n".join(problems)
