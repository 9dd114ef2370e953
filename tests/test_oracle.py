"""Every query with reference SQL returns the same rows as the SQL run in DuckDB."""

import os

import pytest

from meterflow.plans import curation, findings, quality, reports
from meterflow.plans.sql import available, load_sql
from oracle import diff_rows, duck


def _query(name):
    for module in (curation, reports, quality, findings):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", available())
def test_query_matches_sql(spark, tables_dir, name):
    got = [tuple(r) for r in _query(name)(spark, tables_dir).collect()]
    want = duck(tables_dir).sql(load_sql(name)).fetchall()
    assert diff_rows(got, want) == []
