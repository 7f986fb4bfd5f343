"""Every named query that has a DuckDB statement returns exactly the statement's rows.

The statements restate each query's rules in SQL over the same Parquet
tables, so a difference points at either side.  Run on the smallest scale
and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from fxmart import queries, sql
from tests.conftest import data_dir
from tests.oracle import compare, duck

NAMES = sql.names()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    total, spark_only, duck_only = compare(df, con, sql.statement(name))
    assert not spark_only and not duck_only, (name, spark_only, duck_only)


def test_every_statement_has_a_query():
    assert all(hasattr(queries, n) for n in NAMES)
