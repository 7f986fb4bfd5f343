"""Reading the input tables with their declared schemas.

Inputs are never schema-inferred: each table is read with the schema the
staging layer declares, so a drifted source fails at the scan instead of
loading wrong types.  Every reader takes the folder holding the tables as an
argument.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions.dates import on_day
from fxmart.operators.ordering import tie_break
from fxmart.schemas import LINES_SCHEMA, MART_SCHEMA, RATE_SOURCE_SCHEMA, TRANSACTIONS_SCHEMA
from pyspark.sql import types as T

# Declared schemas of the tables an input folder holds, by table name.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "txn_source": TRANSACTIONS_SCHEMA,
    "txn_staged": TRANSACTIONS_SCHEMA,
    "rate_source": RATE_SOURCE_SCHEMA,
    "txn_lines": LINES_SCHEMA,
    "rate_lines": LINES_SCHEMA,
    "mart_prior": MART_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def extract_day(source: DataFrame, day: dt.date | str, ts_col: str = "transaction_dt", order: bool = True) -> DataFrame:
    """The distinct rows of one data day, values exactly as in the source, ordered by time.

    The day filter is a half-open timestamp range, which Parquet and JDBC
    sources receive as a pushed predicate; NULL timestamps never match.  The
    distinct step and the sort run in Spark, so they scale with the cluster
    and work for any source.  Rows with equal timestamps have no set order;
    a hash of the row breaks ties so that a timestamp holding many rows is
    spread over several sort ranges instead of one task.
    """
    rows = source.where(on_day(ts_col, day)).distinct()
    return rows.orderBy(F.col(ts_col).asc(), tie_break(rows).asc()) if order else rows


def day_time_ranges(day: dt.date | str, n_ranges: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Split one calendar day into ``n_ranges`` adjacent half-open time ranges."""
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time())
    step = dt.timedelta(days=1) / n_ranges
    edges = [start + step * i for i in range(n_ranges)] + [start + dt.timedelta(days=1)]
    return list(zip(edges[:-1], edges[1:]))


def jdbc_day_predicates(ts_col: str, day: dt.date | str, n_ranges: int = 24) -> list[str]:
    """JDBC ``WHERE`` clauses, one per task, together covering one day exactly once."""
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    return [
        f"{ts_col} >= TIMESTAMP '{lo.strftime(fmt)}' AND {ts_col} < TIMESTAMP '{hi.strftime(fmt)}'"
        for lo, hi in day_time_ranges(day, n_ranges)
    ]


def extract_day_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    ts_col: str,
    day: dt.date | str,
    properties: dict[str, str] | None = None,
    n_ranges: int = 24,
) -> DataFrame:
    """Read one day of a relational source table in parallel time ranges.

    Each task reads one half-open range of the day through its own JDBC
    query; ``preferTimestampNTZ`` keeps timestamps zone-less.  The table
    name is passed to the reader as an identifier, never spliced into a
    free-form query.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, table, predicates=jdbc_day_predicates(ts_col, day, n_ranges), properties=props)
    return df.distinct()
