"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from geozones import jobs
from geozones.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows, normalise


BATCH = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(reference_sql(name), sf001)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    actual = normalise(df.collect())
    assert_same_rows(actual, normalise(expected), rel=1e-9, abs_tol=1e-6)
