"""Every job whose result SQL can state is compared with that SQL, run by
DuckDB over the same tables: the clean sample and a copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tarmac.plans.catalog import BATCH_JOBS, STREAM_JOBS, job_sql
from tests.compare import assert_same_rows
from tests.conftest import duck

BATCH_WITH_SQL = [name for name in BATCH_JOBS if job_sql(name)]
STREAM_WITH_SQL = [name for name in STREAM_JOBS if job_sql(name)]


@pytest.mark.parametrize("name", BATCH_WITH_SQL)
def test_batch_job_matches_sql(spark, tables_dir, name):
    got = BATCH_JOBS[name](spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(job_sql(name)).df()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", STREAM_WITH_SQL)
def test_stream_job_final_state_matches_sql(spark, tables_dir, name):
    got = STREAM_JOBS[name](spark, tables_dir).toPandas()
    want = duck(tables_dir).execute(job_sql(name)).df()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)
