"""Results that look across days, on small made-up logs that hold ties, gaps and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fxmart.operators import activity, revaluation
from fxmart.schemas import MART_SCHEMA, TRANSACTIONS_SCHEMA

D = Decimal
RATES = "date_update timestamp_ntz, currency_code bigint, currency_code_with bigint, currency_with_div decimal(8,4)"


def at(day: int, hour: int = 12, month: int = 10) -> dt.datetime:
    return dt.datetime(2022, month, day, hour)


def row(op: str, when: dt.datetime, status: str = "done", amount: int = 100, sender: int = 1, receiver: int = 2, currency: int = 470) -> tuple:
    return (op, sender, receiver, currency, "pt", status, "sbp_incoming", amount, when)


@pytest.fixture
def log(spark):
    return lambda *rows: spark.createDataFrame(list(rows), TRANSACTIONS_SCHEMA).repartition(3)


def test_latest_rate_applies_across_days(spark, log):
    rates = [
        (at(1, 9), 470, 420, D("2")), (at(1, 9), 470, 420, D("3")), (at(1, 9), 470, 420, None), (at(1, 9), 470, 420, D("3")),
        (at(4, 12), 470, 420, D("0.0051")), (at(4, 13), 470, 420, D("12.5")), (at(2), 420, 470, D("9")), (at(2), 470, 410, D("9")),
    ]
    tx = log(
        row("a", at(1, 8)), row("b", at(1, 9)), row("c", at(3)), row("d", at(4, 11)), row("e", at(4, 12)), row("f", at(4, 23)),
        row("g", at(4), currency=420, amount=7), row("h", at(4), currency=999),
    )
    mart = spark.createDataFrame([(at(4).date(), 420, D("7.00"), 1, D("7.00"), 1), (at(3).date(), 470, D("1.00"), 1, D("1.00"), 1)], MART_SCHEMA)
    got = {(r.date_update.day, r.currency_from): tuple(r)[2:] for r in revaluation.revaluation(tx, spark.createDataFrame(rates, RATES), mart).collect()}
    assert got == {
        (1, 470): (2, 1, D(300), None, D(300)),
        (3, 470): (1, 0, D(300), D(1), D(299)),
        (4, 470): (3, 0, D("1550.51"), None, D("1550.51")),
        (4, 420): (1, 0, D(7), D(7), D(0)),
        (4, 999): (1, 1, D(0), None, D(0)),
    }


def test_operation_stands_in_its_latest_status(log):
    rows = [
        row("a", at(3), "queued"), row("a", at(5), "done"), row("a", at(5), "Done"), row("a", at(5), "done", amount=5), row("a", at(4), "done"),
        row("b", at(1, month=1), "chargeback"), row("b", dt.datetime(1900, 1, 1), "done"), row("c", at(2), "done "),
    ]
    got = {r[0]: tuple(r)[1:] for r in activity.operation_lifecycle(log(*rows, rows[0])).collect()}
    assert got == {
        "a": (at(3), at(5), "Done", at(4), None, 3),
        "b": (dt.datetime(1900, 1, 1), at(1, month=1), "chargeback", dt.datetime(1900, 1, 1), at(1, month=1), 2),
        "c": (at(2), at(2), "done ", None, None, 1),
    }


def test_chargebacks_reverse_an_operation_once(spark, log):
    converted = spark.createDataFrame(
        [(at(1).date(), "a", 470, D("10.50"), 1), (at(1).date(), "a", 470, D("2.00"), 1), (at(1).date(), "b", 470, D("-4.00"), 2), (at(2).date(), "b", 420, D("1.00"), 2)],
        "date_update date, operation_id string, currency_from bigint, amount decimal(24,2), account_number_from bigint",
    )
    rows = log(row("a", at(9), "chargeback"), row("a", at(8), "chargeback", amount=3), row("x", at(1), "chargeback"), row("b", at(1), "Chargeback"))
    got = {(r.date_update.day, r.currency_from): tuple(r)[2:] for r in activity.net_of_chargebacks(converted, rows).collect()}
    assert got == {(1, 470): (D("8.50"), D("12.50"), D("-4.00"), 3, 2), (2, 420): (D(1), D(0), D(1), 1, 0)}


def test_retention_shows_weeks_without_activity(log):
    # Monday 3 October starts the first week; nobody pays in the third.
    rows = [row("a", at(3), sender=1), row("b", at(9), sender=2), row("c", at(10), sender=1), row("d", at(16), sender=3), row("e", at(24), sender=2), row("f", at(24), sender=2)]
    got = activity.sender_retention(log(*rows)).collect()
    cells = {(r.cohort_week.day, r.week_no): (r.cohort_size, r.active_senders) for r in got}
    assert cells == {(3, 0): (2, 2), (3, 1): (2, 1), (3, 2): (2, 0), (3, 3): (2, 1), (10, 0): (1, 1), (10, 1): (1, 0), (10, 2): (1, 0)}
    assert activity.sender_retention(log(*rows).limit(0)).count() == 0


def test_senders_leave_after_the_period(spark):
    days = {1: [1, 2], 3: [1], 8: [3], 9: [1], 31: [2]}
    rows = [(dt.date(2022, 10, d), 420, s) for d, senders in days.items() for s in senders for _ in range(2)]
    converted = spark.createDataFrame(rows, "date_update date, currency_from bigint, account_number_from bigint")
    got = {r.date_update.day: tuple(r)[2:] for r in activity.active_senders(converted).collect()}
    want = {d: tuple(len({s for e, x in days.items() if d - p < e <= d for s in x}) for p in (1, 7, 30)) for d in days}
    assert got == want


def test_statement_balances(log):
    rows = [row("a", at(1), amount=10), row("b", at(1), amount=-3), row("c", at(3), amount=5, sender=2, receiver=1), row("d", at(3), amount=4, sender=1, receiver=1)]
    got = {(r.account, r.day.day): tuple(r)[3:] for r in activity.account_statement(log(*rows)).collect()}
    assert got == {(1, 1): (2, 10, 3, 7), (2, 1): (2, 3, 10, -7), (2, 3): (1, 5, 0, -2), (1, 3): (3, 4, 9, 2)}


def test_backlog_keeps_operations_that_do_not_move(log):
    rows = [
        row("a", at(1), "queued"), row("b", at(1, 13), "queued"), row("b", at(3), "done"), row("c", at(3, 9), "queued"), row("a", at(5), "queued"),
        row("a", at(5), "Queued"), row("d", at(3, 1), "done"), row("d", at(3, 1), "blocked"), row("d", at(7), "done"),
    ]
    got = {(r.day.day, r.status): tuple(r)[2:] for r in activity.operation_backlog(log(*rows, rows[0])).collect()}
    assert got == {
        (1, "queued"): (2, 2, at(1)),
        (3, "queued"): (2, 1, at(1)), (3, "done"): (1, 1, at(3)), (3, "blocked"): (1, 1, at(3, 1)),
        (5, "Queued"): (1, 1, at(5)), (5, "queued"): (1, 0, at(3, 9)), (5, "done"): (1, 0, at(3)), (5, "blocked"): (1, 0, at(3, 1)),
        (7, "Queued"): (1, 0, at(5)), (7, "queued"): (1, 0, at(3, 9)), (7, "done"): (2, 1, at(3)),
    }
    assert activity.operation_backlog(log(*rows).limit(0)).count() == 0


def test_velocity_counts_only_what_came_before(log):
    instant = dt.timedelta(microseconds=1)
    rows = [
        row("a", at(1), amount=10), row("b", at(1), amount=20, receiver=3), row("c", at(2), amount=-5, currency=420), row("d", at(2) + instant),
        row("e", at(2, 13) - instant, receiver=3), row("f", at(9)), row("g", at(9), sender=5),
    ]
    got = {r.operation_id: tuple(r)[6:] for r in activity.payment_velocity(log(*rows)).collect()}
    assert got == {
        "a": (0, 0, None, True), "b": (0, 0, None, True), "c": (2, 0, at(1), False), "d": (1, 0, at(2), False),
        "e": (2, 100, at(2) + instant, False), "f": (0, 0, at(2, 13) - instant, False), "g": (0, 0, None, True),
    }
