"""A hand-built day of payments, its expected mart, and load and rerun scenarios.

The rows are made up for the test.  Run date 2022-10-02 processes data day
2022-10-01.  Each transaction row tests one rule (kept instants, exact
repeats, statuses, system accounts, excluded type spelling, a tie at half a
cent, same-key rows, a currency without a usable rate, a missing timestamp).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart.operators.quality import KeyViolation
from fxmart.plans import mart, runs, staging
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import MART, RATE_SOURCE_SCHEMA, RATES, REJECTS, TRANSACTIONS, TRANSACTIONS_SCHEMA

RUN = "2022-10-02"
DAY = dt.date(2022, 10, 1)


def op(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


# (op, sender, currency, status, type, amount, time)
GOLDEN_TX = [
    (1, 1, 420, "done", "transfer", 100, "2022-10-01 00:00:00"),
    (1, 1, 420, "done", "transfer", 100, "2022-10-01 00:00:00"),
    (1, 1, 420, "pending", "transfer", 100, "2022-10-01 00:00:00"),
    (2, 1, 420, "done", "transfer", -30, "2022-10-01 09:00:00"),
    (3, 2, 420, "done", "transfer", 31, "2022-10-01 23:59:59.999999"),
    (4, 2, 420, "done", "transfer", 999, "2022-10-02 00:00:00"),
    (5, 0, 420, "done", "transfer", 999, "2022-10-01 10:00:00"),
    (6, -1, 420, "done", "transfer", 999, "2022-10-01 10:00:00"),
    (7, 3, 420, "done", "authorisation", 999, "2022-10-01 10:00:00"),
    (8, 3, 420, "done", "authorization", 10, "2022-10-01 10:00:00"),
    (9, 3, 420, "DONE", "transfer", 999, "2022-10-01 10:00:00"),
    (10, 1, 410, "done", "transfer", 3, "2022-10-01 11:00:00"),
    (11, 4, 410, "done", "transfer", -2, "2022-10-01 11:00:00"),
    (12, 5, 430, "done", "transfer", 200, "2022-10-01 12:00:00"),
    (12, 5, 430, "done", "transfer", 201, "2022-10-01 12:00:00"),
    (13, 6, 440, "done", "transfer", 500, "2022-10-01 13:00:00"),
    (14, 7, 420, "done", "transfer", 999, None),
]

GOLDEN_RATES = [
    ("2022-10-01 00:00:00", 410, 420, "1.05"),
    ("2022-10-01 00:00:00", 410, 430, "2.10"),
    ("2022-10-01 18:00:00", 430, 420, "0.50"),
    ("2022-10-01 00:00:00", 420, 440, "2.00"),
    ("2022-09-30 00:00:00", 440, 420, "0.50"),
    ("2022-10-01 00:00:00", 420, 420, "0.99"),
]

EXPECTED = {
    (DAY, 410): (Decimal("1.05"), 2, Decimal("0.53"), 2),
    (DAY, 420): (Decimal("111.00"), 4, Decimal("37.00"), 3),
    (DAY, 430): (Decimal("200.50"), 2, Decimal("200.50"), 1),
}


def tx_df(spark, rows):
    data = [(op(o), a, 900, c, "x", s, t, amt, ts(when)) for o, a, c, s, t, amt, when in rows]
    return spark.createDataFrame(data, TRANSACTIONS_SCHEMA)


def rate_df(spark, rows):
    data = [(ts(w), a, b, Decimal(r)) for w, a, b, r in rows]
    return spark.createDataFrame(data, RATE_SOURCE_SCHEMA)


def mart_of(wh):
    return {
        (r.date_update, r.currency_from): (
            r.amount_total,
            r.cnt_transactions,
            r.avg_transactions_per_account,
            r.cnt_accounts_make_transactions,
        )
        for r in wh.read(MART).collect()
    }


def table_rows(wh, spec):
    return sorted(map(tuple, wh.read(spec).collect()), key=repr)


@pytest.fixture()
def golden(spark):
    wh = Warehouse.scratch(spark)
    runs.daily_run(wh, tx_df(spark, GOLDEN_TX), rate_df(spark, GOLDEN_RATES), RUN)
    return wh


def test_golden_mart(spark, golden):
    assert mart_of(golden) == EXPECTED
    assert golden.read(TRANSACTIONS).count() == 14
    assert golden.read(RATES).count() == 5


def test_rerun_changes_nothing(spark, golden):
    before = [table_rows(golden, s) for s in (TRANSACTIONS, RATES, MART)]
    rejects_before = golden.read(REJECTS).drop("load_day").collect()
    runs.daily_run(golden, tx_df(spark, GOLDEN_TX), rate_df(spark, GOLDEN_RATES), RUN)
    assert [table_rows(golden, s) for s in (TRANSACTIONS, RATES, MART)] == before
    assert sorted(map(tuple, golden.read(REJECTS).drop("load_day").collect()), key=repr) == sorted(
        map(tuple, rejects_before), key=repr
    )


def test_corrected_amount_updates_its_group(spark, golden):
    rows = [r if not (r[0] == 12 and r[5] == 200) else (12, 5, 430, "done", "transfer", 300, r[6]) for r in GOLDEN_TX]
    runs.daily_run(golden, tx_df(spark, rows), rate_df(spark, GOLDEN_RATES), RUN)
    got = mart_of(golden)
    assert got[(DAY, 430)] == (Decimal("250.50"), 2, Decimal("250.50"), 1)
    assert got[(DAY, 410)] == EXPECTED[(DAY, 410)]


def test_new_rate_adds_a_group(spark, golden):
    rates = GOLDEN_RATES + [("2022-10-01 00:00:00", 440, 420, "0.50")]
    runs.daily_run(golden, tx_df(spark, GOLDEN_TX), rate_df(spark, rates), RUN)
    assert mart_of(golden)[(DAY, 440)] == (Decimal("250.00"), 1, Decimal("250.00"), 1)


def test_vanished_group_kept_by_upsert_removed_by_replace(spark, golden):
    rows = [r for r in GOLDEN_TX if r[0] != 12]
    runs.daily_run(golden, tx_df(spark, rows), rate_df(spark, GOLDEN_RATES), RUN)
    assert mart_of(golden)[(DAY, 430)] == EXPECTED[(DAY, 430)]
    mart.refresh_mart(golden, [DAY], mode="replace")
    assert (DAY, 430) not in mart_of(golden)
    assert mart_of(golden)[(DAY, 420)] == EXPECTED[(DAY, 420)]


def test_second_rate_in_a_day_fans_out(spark, golden):
    rates = GOLDEN_RATES + [("2022-10-01 12:00:00", 410, 420, "1.10")]
    runs.daily_run(golden, tx_df(spark, GOLDEN_TX), rate_df(spark, rates), RUN)
    assert mart_of(golden)[(DAY, 410)] == (Decimal("2.15"), 4, Decimal("1.08"), 2)


def test_repeated_rate_key_refuses_the_day(spark, golden):
    before = [table_rows(golden, s) for s in (TRANSACTIONS, RATES, MART, REJECTS)]
    rates = GOLDEN_RATES + [("2022-10-01 00:00:00", 410, 420, "1.10")]
    changed = [r for r in GOLDEN_TX if r[0] != 1]
    with pytest.raises(KeyViolation):
        runs.daily_run(golden, tx_df(spark, changed), rate_df(spark, rates), RUN)
    assert [table_rows(golden, s) for s in (TRANSACTIONS, RATES, MART, REJECTS)] == before


def test_empty_source_day_empties_the_staged_day(spark, golden):
    other_day = [(20, 1, 420, "done", "transfer", 5, "2022-10-02 08:00:00")]
    staging.stage_transactions(golden, tx_df(spark, other_day), [dt.date(2022, 10, 2)])
    staging.stage_transactions(golden, tx_df(spark, other_day), [DAY])
    days = {r[0] for r in golden.read(TRANSACTIONS).select("day").distinct().collect()}
    assert days == {dt.date(2022, 10, 2)}


def test_failed_write_keeps_the_old_day(spark, golden):
    before = table_rows(golden, MART)
    huge = GOLDEN_TX + [(30, 8, 420, "done", "transfer", 10**14, "2022-10-01 15:00:00")]
    with pytest.raises(Exception):
        runs.daily_run(golden, tx_df(spark, huge), rate_df(spark, GOLDEN_RATES), RUN)
    assert table_rows(golden, MART) == before


def test_backfill_equals_daily_runs(spark):
    rows = GOLDEN_TX
    daily = Warehouse.scratch(spark)
    for run_date in ("2022-10-01", "2022-10-02", "2022-10-03"):
        runs.daily_run(daily, tx_df(spark, rows), rate_df(spark, GOLDEN_RATES), run_date)
    once = Warehouse.scratch(spark)
    runs.backfill(once, tx_df(spark, rows), rate_df(spark, GOLDEN_RATES), "2022-10-01", "2022-10-03")
    for spec in (TRANSACTIONS, RATES, MART):
        assert table_rows(once, spec) == table_rows(daily, spec)
    assert mart_of(once)[(dt.date(2022, 10, 2), 420)] == (Decimal("999.00"), 1, Decimal("999.00"), 1)


def test_restart_redoes_only_unfinished_days(spark):
    full = Warehouse.scratch(spark)
    runs.backfill(full, tx_df(spark, GOLDEN_TX), rate_df(spark, GOLDEN_RATES), "2022-10-01", "2022-10-03")
    partial = Warehouse.scratch(spark)
    runs.backfill(partial, tx_df(spark, GOLDEN_TX), rate_df(spark, GOLDEN_RATES), "2022-10-01", "2022-10-01")
    staging.stage_transactions(partial, tx_df(spark, GOLDEN_TX), [DAY])
    report = runs.restart_backfill(partial, tx_df(spark, GOLDEN_TX), rate_df(spark, GOLDEN_RATES), "2022-10-01", "2022-10-03")
    assert report.skipped == [dt.date(2022, 9, 30)]
    for spec in (TRANSACTIONS, RATES, MART):
        assert table_rows(partial, spec) == table_rows(full, spec)
    assert partial.read(REJECTS).count() == full.read(REJECTS).count()


def test_rate_text_rounding_and_range(spark):
    lines = [
        ("currencies/2022-10-01.tsv", 1, "2022-10-01 00:00:00\t410\t420\t0.016"),
        ("currencies/2022-10-01.tsv", 2, "2022-10-01 00:00:00\t430\t420\t0.004"),
        ("currencies/2022-10-01.tsv", 3, "2022-10-01 00:00:00\t440\t420\t9.995"),
        ("currencies/2022-10-01.tsv", 4, "2022-10-01 00:00:00\t450\t420\t10.00"),
        ("currencies/2022-10-01.tsv", 5, "2022-10-01T00:00:00\t460\t420\t1.00"),
        ("currencies/2022-10-01.tsv", 6, "2022-10-01 00:00:00\t470\t420\t\\N"),
        ("currencies/2022-10-01.tsv", 7, "2022-10-01 00:00:00\t480\t420\t1,5"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    wh = Warehouse.scratch(spark)
    staging.stage_rate_lines(wh, df, [DAY])
    got = {r.currency_code: r.currency_with_div for r in wh.read(RATES).collect()}
    assert got == {410: Decimal("0.02"), 430: Decimal("0.00")}
    reasons = {r.raw_line.split("\t")[1]: r.reason for r in wh.read(REJECTS).collect()}
    assert reasons == {"440": "range", "450": "range", "460": "parse", "470": "null", "480": "parse"}


def test_bad_transaction_lines_are_rejected(spark):
    good = f"{op(1)}\t1\t900\t420\tx\tdone\ttransfer\t5\t2022-10-01 10:00:00"
    lines = [
        good,
        good.replace("\t5\t", "\tabc\t"),
        good.replace(op(1), "0000-1"),
        good.replace("\tdone\t", "\t" + "d" * 501 + "\t"),
        good + "\textra",
        good.replace("\tx\t", "\t\\N\t"),
        good.replace("2022-10-01 10", "2022-10-02 10"),
        good.replace("\tx\t", "\ttab\\there\t"),
    ]
    df = spark.createDataFrame(
        [(f"transactions/2022-10-01/extract-000.tsv", i + 1, l) for i, l in enumerate(lines)],
        "file_name string, line_no long, line string",
    )
    wh = Warehouse.scratch(spark)
    staging.stage_transaction_lines(wh, df, [DAY])
    staged = wh.read(TRANSACTIONS).collect()
    assert sorted(r.country for r in staged) == ["tab\there", "x"]
    reasons = sorted(r.reason for r in wh.read(REJECTS).collect())
    assert reasons == ["day", "fields", "length", "null", "parse", "uuid"]
    assert wh.read(REJECTS).where(F.col("line_no").isNull()).count() == 0
