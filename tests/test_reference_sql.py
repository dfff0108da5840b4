"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from skytally.plans import queries as Q
from skytally.plans.sql import reference_sql
from tests.frames import assert_same, duck, rows, spark_rows

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder_fixture, name, sql):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck(folder, sql)
    got = getattr(Q, name)(spark, folder)
    columns = list(expected.columns)
    assert list(got.columns) == columns
    assert_same(spark_rows(got, columns), rows(expected, columns))
