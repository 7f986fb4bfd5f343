"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

INPUTS = ("txn_source", "txn_staged", "rate_source", "txn_lines", "rate_lines", "mart_prior")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUTS:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return collections.Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def compare(df, con, sql: str) -> tuple[int, list, list]:
    """(rows, only in Spark, only in DuckDB), compared as multisets in ``df``'s column order."""
    left = rows_of(df)
    right = duck_rows(con, sql, df.columns)
    only_left = list((left - right).elements())
    only_right = list((right - left).elements())
    return sum(left.values()), only_left[:5], only_right[:5]
