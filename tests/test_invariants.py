"""Invariants: session time zone, load accounting, day predicates of the JDBC extract, snapshot diffs."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart import queries, sql
from fxmart.operators import quality
from fxmart.operators.reports import mart_snapshot_diff
from fxmart.plans import staging
from fxmart.schemas import MART_SCHEMA, TRANSACTIONS_SCHEMA
from fxmart.sources.delimited import TRANSACTION_LINES, format_line
from fxmart.sources.tables import day_time_ranges, jdbc_day_predicates
from tests.conftest import data_dir

ZONED = ["global_metrics", "stage_transactions_day", "extract_day", "export_transaction_lines", "load_transaction_lines", "backfill"]


def test_distinct_rows_are_staged_or_rejected(spark):
    rec = queries.load_reconciliation(spark, data_dir("odd"))
    dated = rec.where(F.col("day").isNotNull())
    assert dated.where(F.col("distinct_rows") != F.col("staged_rows") + F.col("rejected_rows")).count() == 0
    undated = rec.where(F.col("day").isNull()).collect()
    assert all(r.staged_rows == 0 and r.rejected_rows == 0 for r in undated)


@pytest.mark.parametrize("n", [1, 7, 24, 1440])
def test_jdbc_ranges_cover_the_day_once(n):
    ranges = day_time_ranges("2022-10-05", n)
    assert ranges[0][0] == dt.datetime(2022, 10, 5)
    assert ranges[-1][1] == dt.datetime(2022, 10, 6)
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    preds = jdbc_day_predicates("transaction_dt", "2022-10-05", n)
    assert len(preds) == n and all(">=" in p and "<" in p for p in preds)


def test_snapshot_diff_is_the_multiset_difference(spark):
    d1, d2 = dt.date(2022, 10, 5), dt.date(2022, 10, 6)
    a = (d1, 470, Decimal("10.00"), 2, Decimal("5.00"), 2)
    b = (d1, 420, Decimal("-3.50"), 1, Decimal("-3.50"), 1)
    c = (d2, 470, None, 1, None, 1)
    c_changed = (d2, 470, Decimal("1.00"), 1, Decimal("1.00"), 1)
    first = [a, a, b, c]
    second = [a, b, c, c_changed]
    got = {
        tuple(r[:6]): (r.n_first, r.n_second)
        for r in mart_snapshot_diff(
            spark.createDataFrame(first, MART_SCHEMA), spark.createDataFrame(second, MART_SCHEMA)
        ).collect()
    }
    left, right = collections.Counter(first), collections.Counter(second)
    want = {row: (left[row], right[row]) for row in set(left) | set(right) if left[row] != right[row]}
    assert got == want
    same = spark.createDataFrame(first, MART_SCHEMA)
    assert mart_snapshot_diff(same, same).count() == 0


def test_hot_repeated_row_and_line_count_once(spark):
    # Made-up source rows: one row repeated a thousand times next to two thousand distinct rows.
    at = dt.datetime(2022, 10, 5, 12, 0)
    hot = ("0b7c1f2e-3a4d-4e5f-8a9b-0c1d2e3f4a5b", 7, 1, 420, "pt", "done", "sbp_incoming", 100, at)
    rows = [hot] * 1000 + [
        (f"0b7c1f2e-3a4d-4e5f-8a9b-{i:012x}", 8, 1, 420, "pt", "done", "sbp_incoming", i, at) for i in range(2000)
    ]
    src = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA).repartition(6)
    staged = quality.staged_transactions(src)
    assert staged.count() == 2001
    assert staged.where(F.col("account_number_from") == 7).count() == 1

    # The same rows as extract lines of one file, the hot line again a third of all lines.
    lines = (
        src.select(format_line(TRANSACTION_LINES).alias("line"))
        .withColumn("file_name", F.lit("extracts/2022-10-05/part-0.tsv"))
        .withColumn("line_no", F.monotonically_increasing_id())
    )
    classified = staging.classify_transaction_lines(lines)
    assert classified.where(F.col("reason").isNull()).count() == 2001
