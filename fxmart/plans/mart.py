"""Mart refresh: compute data days of metrics from staging and merge them into the mart.

The new sums are computed once and checkpointed; a day with a total that does
not fit the money type is told from the others right there, before any write.
The new rows must pass the mart's not-null rules and hold each (day, currency) once.  In ``upsert``
mode the touched days are merged with :func:`merge_upsert`, which never
deletes; ``replace`` mode makes the new rows the whole content of each
refreshed day.  Either way only the refreshed days are rewritten, by one
dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.dates import as_date
from fxmart.functions.money import MONEY_LIMIT
from fxmart.operators.merge import merge_upsert
from fxmart.operators.metrics import converted_transactions, mart_sums, mart_values
from fxmart.operators.quality import KeyViolation, NotNullViolation, any_null
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import BASE_CURRENCY, MART, RATES, TRANSACTIONS


class OversizedTotal(ArithmeticError):
    """Raised when a day's total does not fit the mart's money type; the mart has not been written."""


def staged_inputs(wh: Warehouse, days: list[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Staged transactions and rates of ``days``, read from those partitions only."""
    tx = wh.scan(TRANSACTIONS, days[0], days[-1])
    rates = wh.scan(RATES, days[0], days[-1])
    if len(days) != (days[-1] - days[0]).days + 1:
        tx = tx.where(F.col("day").isin(days))
        rates = rates.where(F.col("day").isin(days))
    return tx, rates


def check_mart_rows(rows: DataFrame) -> set[dt.date]:
    """Refuse mart rows with a missing value or a repeated key; return the days they hold.

    One aggregate per day answers all three questions; a row per day reaches
    the driver.
    """
    summary = rows.groupBy("date_update").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("currency_from").alias("keys"),
        F.max(any_null(MART.not_null).cast("int")).alias("bad"),
    ).collect()
    for r in summary:
        if r["bad"]:
            raise NotNullViolation(f"mart rows of {r['date_update']} break a not-null rule")
        if r["n"] != r["keys"]:
            raise KeyViolation(f"mart rows of {r['date_update']} repeat a (date_update, currency_from) key")
    return {r["date_update"] for r in summary}


def merge_into_mart(wh: Warehouse, new_rows: DataFrame, days: Iterable[dt.date | str], mode: str = "upsert") -> set[dt.date]:
    """Merge computed mart rows of ``days`` into the mart; returns the days rewritten.

    Nothing is written when a check fails.
    """
    days = sorted({as_date(d) for d in days})
    if mode not in ("upsert", "replace"):
        raise ValueError("mode must be 'upsert' or 'replace'")
    new_rows = new_rows.select(*MART.columns).checkpoint()
    new_days = check_mart_rows(new_rows)
    stray = new_days - set(days)
    if stray:
        raise ValueError(f"mart rows outside the refreshed days: {sorted(stray)[:5]}")
    if mode == "replace":
        wh.replace_days(MART, new_rows, days, written_days=new_days)
        return set(days)
    if not new_days:
        return set()
    target = wh.read(MART).where(F.col("date_update").isin(sorted(new_days)))
    merged = merge_upsert(target, new_rows, MART.key)
    wh.replace_days(MART, merged, new_days, written_days=new_days)
    return new_days


def merge_rows(wh: Warehouse, rows: DataFrame, mode: str = "upsert") -> set[dt.date]:
    """Merge a set of mart rows into the mart on (date_update, currency_from), for the days they hold.

    Refuses rows with a repeated key or a missing measure before writing;
    only the touched days are rewritten.
    """
    days = [r[0] for r in rows.select("date_update").distinct().collect() if r[0] is not None]
    return merge_into_mart(wh, rows, days, mode)


def refresh_mart(
    wh: Warehouse,
    days: Iterable[dt.date | str],
    mode: str = "upsert",
    base: int = BASE_CURRENCY,
    refused: dict[dt.date, str] | None = None,
) -> set[dt.date]:
    """Recompute the mart for ``days`` from staging and merge it in (one write for all days).

    A day holding a total that does not fit the money type fails the refresh
    before anything is written.  Given a dictionary ``refused``, such days are
    named there and left alone while the others are refreshed.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return set()
    tx, rates = staged_inputs(wh, days)
    sums = mart_sums(converted_transactions(tx, rates, base)).checkpoint()
    oversized = sums.where(F.abs("sum") >= MONEY_LIMIT).select("date_update").distinct()
    too_large = sorted(r[0] for r in oversized.collect())
    if too_large:
        if refused is None:
            raise OversizedTotal(f"a total does not fit the mart on {too_large}; the mart is unchanged")
        refused.update({d: "total does not fit" for d in too_large})
        sums = sums.where(~F.col("date_update").isin(too_large))
        days = [d for d in days if d not in refused]
    return merge_into_mart(wh, mart_values(sums), days, mode)
