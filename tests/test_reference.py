"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from carestar.plans import jobs
from carestar.plans.reference import reference_queries, reference_sql

from tests.compare import diff, duck_rows, duckdb_over, spark_rows
from tests.conftest import data_root

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections():
    return {f: duckdb_over(f"{data_root()}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_queries())
def test_query_matches_reference(spark, connections, folder, name):
    path = f"{data_root()}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(connections[folder], reference_sql(name))
    assert got == want, diff(got, want)


def test_flagship_is_ordered(spark, sf001):
    rows = jobs.revenue_by_treatment_type(spark, sf001).collect()
    revenues = [r["revenue"] for r in rows if r["revenue"] is not None]
    assert revenues == sorted(revenues, reverse=True)
    assert [r["revenue"] for r in rows][len(revenues):] == [None] * (len(rows) - len(revenues))
