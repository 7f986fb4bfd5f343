"""A difficult day neither stops nor slows the others: oversized totals, far dates, sort orders and day filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart import queries
from fxmart.operators import quality
from fxmart.plans import mart, runs, staging
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import MART, RATE_SOURCE_SCHEMA, RATES, RATES_BY_TIME, REJECTS, TRANSACTIONS, TRANSACTIONS_SCHEMA
from tests.conftest import data_dir
from tests.test_plans import plan_text


def row(n: int, day: dt.date, amount: int, status: str | None = "done") -> tuple:
    return (f"00000000-0000-4000-8000-{n:012d}", n, 900, 420, "x", status, "transfer", amount, dt.datetime.combine(day, dt.time(12)))


def october(day: int) -> dt.date:
    return dt.date(2022, 10, day)


def test_a_total_that_does_not_fit_stops_only_its_day(spark):
    # Made-up amounts: those of the 2nd add up to more than the mart's money type holds.
    source = spark.createDataFrame(
        [row(1, october(1), 5), row(2, october(2), 10**14 - 1), row(3, october(2), 10**14 - 1), row(4, october(3), 7)], TRANSACTIONS_SCHEMA
    )
    rates = spark.createDataFrame([], RATE_SOURCE_SCHEMA)
    wh = Warehouse.scratch(spark)
    stored = spark.createDataFrame([(october(2), 420, Decimal(1), 1, Decimal(1), 1)], MART.schema)
    wh.load_whole(MART, stored)
    report = runs.backfill(wh, source, rates, "2022-10-02", "2022-10-04")
    assert report.refused == {october(2): "total does not fit"} and report.completed == [october(1), october(3)]
    assert {r.date_update: r.amount_total for r in wh.read(MART).collect()} == {october(1): 5, october(2): 1, october(3): 7}
    assert wh.done_days(runs.BACKFILL_JOB) == {october(1), october(3)}
    assert wh.read(TRANSACTIONS).count() == 4
    with pytest.raises(mart.OversizedTotal):
        runs.daily_run(wh, source, rates, "2022-10-03")
    assert wh.read(MART).where("date_update = DATE'2022-10-02'").first().amount_total == 1


def test_emptied_days_go_in_one_statement(spark, monkeypatch):
    wh = Warehouse.scratch(spark)
    days = [dt.date(1900, 1, 1), *(october(d) for d in range(1, 6))]
    source = spark.createDataFrame([row(i, d, 1, None if i % 2 else "done") for i, d in enumerate(days)], TRANSACTIONS_SCHEMA)
    staging.stage_transactions(wh, source, days)
    assert wh.days_present(REJECTS, source_table=staging.TRANSACTIONS_SOURCE) == days[1::2]
    said = []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, sql=type(spark).sql, **k: said.append(text) or sql(self, text, *a, **k))
    every_day = [dt.date(1900, 1, 1) + dt.timedelta(days=i) for i in range(45_000)]
    staging.stage_transactions(wh, source.where(F.col("amount") == 0), every_day)
    assert wh.days_present(TRANSACTIONS) == [] and wh.days_present(REJECTS, source_table=staging.TRANSACTIONS_SOURCE) == []
    assert len([s for s in said if s.startswith("ALTER TABLE")]) == 2 and len(said) < 10


def test_rates_and_their_copy_are_sorted_differently(spark):
    wh = Warehouse.scratch(spark)
    at = dt.datetime(2022, 10, 1)
    rates = [(at + dt.timedelta(hours=(7 * i) % 24), 500 - i, 420, Decimal("0.5"), at.date()) for i in range(24)]
    df = spark.createDataFrame(rates, "date_update timestamp_ntz, currency_code long, currency_code_with long, currency_with_div decimal(3,2), day date").coalesce(1)
    wh.replace_days(RATES, df, [at.date()])
    wh.write_time_ordered_copy(df, [at.date()])
    pairs = [r.currency_code for r in wh.read(RATES).collect()]
    times = [r.date_update for r in wh.read(RATES_BY_TIME).collect()]
    assert pairs == sorted(pairs) and times == sorted(times) and len(times) == 24


def test_only_the_needed_days_are_read(spark):
    staged = queries.warehouse_with_staging(spark, data_dir("sf0.001"), days=("2022-10-03", "2022-10-04"))
    assert staged.days_present(TRANSACTIONS) == [october(3), october(4)]
    tx, rates = mart.staged_inputs(staged, [october(4)])
    assert all("day#" in plan_text(x).split("PartitionFilters")[1].split("]")[0] for x in (tx, rates))


def test_missing_values_are_counted_before_they_are_listed(spark):
    plan = plan_text(quality.null_counts_by_day(spark.createDataFrame([], TRANSACTIONS_SCHEMA), TRANSACTIONS))
    operators = [line.split("(")[0].strip(" +-:*") for line in plan.split("\n\n")[0].splitlines()]
    below_aggregate = operators[max(i for i, o in enumerate(operators) if o == "HashAggregate") :]
    assert "Expand" not in below_aggregate and "Generate" not in below_aggregate
