"""Row filters and projections that select what the mart counts.

Each filter is a plain predicate, so Catalyst pushes it through the distinct
step and into the Parquet scan.  Text matches are exact: case and spaces
matter, as in the mart's definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.dates import data_day, day_of, on_day
from fxmart.schemas import BASE_CURRENCY, DONE_STATUS, EXCLUDED_TYPE


def filter_day(df: DataFrame, run_date: str | dt.date, ts_col: str = "transaction_dt") -> DataFrame:
    """Rows dated the day before ``run_date``, as a half-open time range."""
    return df.where(on_day(ts_col, data_day(run_date)))


def filter_status(df: DataFrame, status: str = DONE_STATUS) -> DataFrame:
    """Rows whose status equals ``status`` exactly."""
    return df.where(F.col("status") == status)


def filter_positive_account(df: DataFrame) -> DataFrame:
    """Rows whose sender account is above zero; the receiver is not tested."""
    return df.where(F.col("account_number_from") > 0)


def exclude_type(df: DataFrame, kind: str = EXCLUDED_TYPE) -> DataFrame:
    """Rows with a type other than ``kind`` (exact match); NULL types are dropped."""
    return df.where(F.col("transaction_type").isNotNull() & (F.col("transaction_type") != kind))


def is_eligible(status: str = DONE_STATUS, kind: str = EXCLUDED_TYPE) -> Column:
    """The mart's row filter: completed, real sender, not an excluded type, with a timestamp."""
    return (
        (F.col("status") == status)
        & (F.col("account_number_from") > 0)
        & F.col("transaction_type").isNotNull()
        & (F.col("transaction_type") != kind)
        & F.col("transaction_dt").isNotNull()
    )


def eligible_transactions(staged: DataFrame, status: str = DONE_STATUS, kind: str = EXCLUDED_TYPE) -> DataFrame:
    """Staged transactions that the mart counts, all columns unchanged."""
    return staged.where(is_eligible(status, kind))


def split_by_base_currency(df: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Flag rows already in the base currency (``is_base``) versus rows needing conversion."""
    return df.select(
        "operation_id",
        "currency_code",
        "amount",
        "transaction_dt",
        (F.col("currency_code") == base).alias("is_base"),
    )


def rates_to_base(rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Rates quoted in the base currency for a currency other than the base, with their day.

    Inverse and cross rates are dropped, never derived.
    """
    return rates.where((F.col("currency_code_with") == base) & (F.col("currency_code") != base)).select(
        "date_update",
        day_of("date_update").alias("day"),
        "currency_code",
        "currency_with_div",
    )


def project_rename(df: DataFrame) -> DataFrame:
    """The transaction columns the mart needs, with ``currency_code`` as ``currency_from``."""
    return df.select(
        "operation_id",
        F.col("currency_code").alias("currency_from"),
        "account_number_from",
        "amount",
        "transaction_dt",
        "status",
        "transaction_type",
    )
