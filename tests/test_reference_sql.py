"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from riskframe import jobs
from riskframe.sql import library_sql
from tests.conftest import duck, same_rows

ORDERED = {"missing_report"}
SQL = library_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, data_dir)
    con = duck(data_dir)
    rel = con.execute(SQL[name])
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert got.columns == want_cols
    rows = got.collect()
    same_rows([tuple(r) for r in rows], want, ordered=name in ORDERED)
