"""Every query that has an SQL statement returns exactly what that statement returns."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_on, same_rows
from tests.conftest import tables_dir
from tradelens import sql_statements
from tradelens.plans import jobs

# Queries whose output carries rounded logarithms: the two engines' log10
# can differ in the last bits, which rounding to 6 places can expose.
LOG_QUERIES = {"export_map_data", "import_map_data", "ratio_map_data", "world_export_map"}


# sf0.01 is the regular sample; odd holds NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {folder: duckdb_on(tables_dir(folder)) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_statements.sql_names())
def test_query_matches_sql_statements(spark, ducks, name, folder):
    got = getattr(jobs, name)(spark, tables_dir(folder)).collect()
    want = ducks[folder].sql(sql_statements.render(name, jobs.default_parameters())).fetchall()
    tol = 2e-6 if name in LOG_QUERIES else 1e-9
    problem = same_rows([tuple(r) for r in got], want, rel=tol, abs_tol=tol)
    assert problem is None, f"{name}: {problem}"
