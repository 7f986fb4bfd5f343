"""Scheduled runs and backfills as set-based jobs.

A run date processes the data day before it.  A daily run plans both loads
(transactions and rates) and only writes once both pass; then it refreshes
that day of the mart from the newly staged day.  A backfill does the same
for a whole run-date range with one load job per table and one mart write,
instead of a loop over days: days are independent, so the set-based job
equals running each day in turn.  Days whose rate load is refused are left
unchanged and reported; so is the mart on a day with a total too large for it,
whose inputs are staged.  Completed days are recorded in the run log, which
lets a restarted backfill redo only the days that did not finish.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fxmart.functions.dates import data_day, run_date_days
from fxmart.operators.quality import KeyViolation
from fxmart.plans.mart import refresh_mart
from fxmart.plans.staging import plan_rate_load, plan_transaction_load
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import BASE_CURRENCY

BACKFILL_JOB = "backfill"


@dataclass
class RunReport:
    """What a run did: days completed, days refused (with the reason), days skipped as already done."""

    completed: list[dt.date] = field(default_factory=list)
    refused: dict[dt.date, str] = field(default_factory=dict)
    skipped: list[dt.date] = field(default_factory=list)


def load_and_refresh(
    wh: Warehouse,
    txn_source: DataFrame,
    rate_source: DataFrame,
    days: list[dt.date],
    mode: str = "upsert",
    base: int = BASE_CURRENCY,
    job: str | None = None,
    skip_oversized: bool = False,
) -> RunReport:
    """Stage both inputs for ``days`` and refresh the mart for the days whose loads pass.

    With ``skip_oversized`` a day with a total that does not fit the mart is
    reported as refused; otherwise it fails the run once its inputs are staged.
    """
    report = RunReport()
    rate_plan = plan_rate_load(rate_source, days)
    try:
        report.refused = dict(rate_plan.refused)
        ok_days = [d for d in days if d not in rate_plan.refused]
        if not ok_days:
            return report
        tx_plan = plan_transaction_load(txn_source, ok_days)
        try:
            tx_plan.commit(wh)
            rate_plan.commit(wh)
        finally:
            tx_plan.release()
    finally:
        rate_plan.release()
    too_large: dict[dt.date, str] = {}
    refresh_mart(wh, ok_days, mode, base, too_large if skip_oversized else None)
    report.refused |= too_large
    ok_days = [d for d in ok_days if d not in too_large]
    if job:
        wh.mark_done(ok_days, job)
    report.completed = ok_days
    return report


def daily_run(
    wh: Warehouse,
    txn_source: DataFrame,
    rate_source: DataFrame,
    run_date: str | dt.date,
    mode: str = "upsert",
    base: int = BASE_CURRENCY,
) -> RunReport:
    """One scheduled run: stage the previous day of both inputs, then refresh that mart day.

    Raises :class:`KeyViolation` without writing anything when the rate load
    refuses the day, and :class:`fxmart.plans.mart.OversizedTotal` when the
    staged day has a total that does not fit the mart.
    """
    d = data_day(run_date)
    report = load_and_refresh(wh, txn_source, rate_source, [d], mode, base)
    if report.refused:
        raise KeyViolation(f"rate load refused for {d}: {report.refused[d]}; no table changed")
    return report


def backfill(
    wh: Warehouse,
    txn_source: DataFrame,
    rate_source: DataFrame,
    first_run_date: str | dt.date,
    last_run_date: str | dt.date,
    mode: str = "upsert",
    base: int = BASE_CURRENCY,
    resume: bool = False,
    job: str = BACKFILL_JOB,
) -> RunReport:
    """Load and refresh every data day of an inclusive run-date range.

    With ``resume`` set, days the run log records as completed by ``job``
    are skipped; every other day of the range is redone from its source,
    replacing (never appending) its staged rows and rejects.
    """
    days = run_date_days(first_run_date, last_run_date)
    skipped: list[dt.date] = []
    if resume:
        done = wh.done_days(job)
        skipped = [d for d in days if d in done]
        days = [d for d in days if d not in done]
    report = load_and_refresh(wh, txn_source, rate_source, days, mode, base, job, skip_oversized=True) if days else RunReport()
    report.skipped = skipped
    return report


def restart_backfill(
    wh: Warehouse,
    txn_source: DataFrame,
    rate_source: DataFrame,
    first_run_date: str | dt.date,
    last_run_date: str | dt.date,
    mode: str = "upsert",
    base: int = BASE_CURRENCY,
    job: str = BACKFILL_JOB,
) -> RunReport:
    """Resume a backfill that stopped: redo the days its run log does not mark completed."""
    return backfill(wh, txn_source, rate_source, first_run_date, last_run_date, mode, base, resume=True, job=job)
