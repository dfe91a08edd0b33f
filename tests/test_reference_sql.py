"""Every query with reference SQL returns exactly what the SQL returns, in DuckDB."""

from __future__ import annotations

import pytest

from waitwise import jobs
from tests.reference import diff, duck_connection, duck_rows, spark_rows
from waitwise.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, duck_connection(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(con, SQL[name])
    assert got == want, diff(got, want)
