"""Every job with reference SQL agrees with DuckDB on the small and odd tables."""

import os

import pytest

from compare import UNORDERED, duck_rows, same_rows
from sparselearn.plans import diagnosis, features, queries, serving
from sparselearn.plans.oracles import oracle_queries
from sparselearn.streaming import clicks
from sparselearn.streaming import jobs as stream_jobs

SQL = oracle_queries()


def _job(name):
    return next(getattr(m, name) for m in (queries, serving, features, diagnosis, stream_jobs, clicks) if hasattr(m, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = _job(name)(spark, data_dir)
    cols, expected = duck_rows(SQL[name], data_dir)
    assert result.columns == cols
    rows = [tuple(r[c] for c in cols) for r in result.collect()]
    diff = same_rows(rows, expected, unordered_arrays=name in UNORDERED)
    assert diff is None, diff
