"""A day's load leaves the other days alone, whichever session writes; rate lines load with any number of decimals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxmart.plans import staging
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RATES

RATE_SCHEMA = "date_update timestamp_ntz, currency_code bigint, currency_code_with bigint, currency_with_div decimal(3,2), day date"


def rate(day: int, value: str) -> tuple:
    at = dt.datetime(2022, 10, day)
    return at, 410, 420, Decimal(value), at.date()


def test_a_load_from_another_session_keeps_other_days(spark):
    wh = Warehouse.scratch(spark)
    wh.load_whole(RATES, spark.createDataFrame([rate(d, "0.50") for d in (1, 2, 3)], RATE_SCHEMA))
    other = spark.newSession()
    other.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    wh.replace_days(RATES, other.createDataFrame([rate(2, "0.75")], RATE_SCHEMA), ["2022-10-02"])
    found = {r.date_update.day: r.currency_with_div for r in wh.read(RATES).collect()}
    assert found == {1: Decimal("0.50"), 2: Decimal("0.75"), 3: Decimal("0.50")}


def plan_of(spark, *rates: str) -> staging.LoadPlan:
    rows = [("currencies/2022-10-05.tsv", i, f"2022-10-05 00:00:00\t410\t420\t{r}") for i, r in enumerate(rates, 1)]
    return staging.plan_rate_lines_load(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), ["2022-10-05"])


def test_rate_lines_take_any_number_of_decimals(spark):
    for text, staged in (("0.5000000000000000001", "0.50"), ("0.00499999999999999999999", "0.00"), ("-0.015", "-0.02")):
        plan = plan_of(spark, text)
        assert [r.currency_with_div for r in plan.staged.collect()] == [Decimal(staged)]
        plan.release()


def test_two_spellings_of_one_rate_refuse_the_day(spark):
    plan = plan_of(spark, "0.5", "0.50")
    assert list(plan.refused) == [dt.date(2022, 10, 5)]
    plan.release()
