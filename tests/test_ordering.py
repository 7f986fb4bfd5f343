"""Distributed numbering against a brute-force sort on the driver."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fxmart.operators.ordering import number_rows_by, range_ordered


def test_positions_follow_time_and_are_consecutive(spark):
    rng = random.Random(3)
    base = dt.datetime(2022, 10, 1)
    rows = [(i, base + dt.timedelta(seconds=rng.randrange(500))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz").repartition(7)
    got = sorted((r.position, r.ts, r.id) for r in number_rows_by(df, "ts").collect())
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [t for _, t, _ in got] == sorted(t for _, t in rows)
    assert sorted(i for _, _, i in got) == list(range(2000))


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, ts timestamp_ntz")
    assert number_rows_by(df, "ts").count() == 0


def test_one_hot_timestamp_spreads_over_ranges(spark):
    # A third of the rows share one timestamp; the rest are spread over the day.
    base = dt.datetime(2022, 10, 1)
    hot = base + dt.timedelta(hours=12)
    rows = [(i, hot if i % 3 == 0 else base + dt.timedelta(seconds=i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz").repartition(5)
    parts = (
        range_ordered(df, "ts", 8)
        .where(F.col("ts") == hot)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert parts > 1
    got = sorted((r.position, r.ts) for r in number_rows_by(df, "ts").collect())
    assert [p for p, _ in got] == list(range(1, 3001))
    assert [t for _, t in got] == sorted(t for _, t in rows)


def test_range_ordered_partitions_are_in_time_order(spark):
    rng = random.Random(11)
    base = dt.datetime(2022, 10, 1)
    rows = [(i, base + dt.timedelta(seconds=rng.randrange(50))) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz").repartition(4)
    got = range_ordered(df, "ts", 6).select(F.spark_partition_id().alias("p"), "ts").collect()
    bounds = {}
    for r in got:
        lo, hi = bounds.get(r.p, (r.ts, r.ts))
        bounds[r.p] = (min(lo, r.ts), max(hi, r.ts))
    spans = [bounds[p] for p in sorted(bounds)]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
