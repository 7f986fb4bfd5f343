"""Conversion of transactions to the base currency.

A transaction in the base currency keeps its amount.  Any other transaction
is multiplied by every base-currency rate of its currency published on the
same calendar day, whatever the time of day; with two such rates it yields
two rows, with none it yields none.  No earlier day's rate, inverse rate or
cross rate is ever used.

Rates are tiny next to transactions (about one row per currency and day),
so the join broadcasts them once their row count has been checked; above the
bound it falls back to a shuffle join planned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of
from fxmart.functions.money import apply_rate, base_amount
from fxmart.schemas import BASE_CURRENCY

# Largest rate table broadcast to every task: about 40 bytes a row, so at most ~80 MB.
MAX_BROADCAST_RATES = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_RATES) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs on the small side only.  Beyond the bound the DataFrame is
    returned unhinted and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_daily_rate(
    tx: DataFrame,
    base_rates: DataFrame,
    base: int = BASE_CURRENCY,
    max_broadcast_rows: int = MAX_BROADCAST_RATES,
) -> DataFrame:
    """Every (foreign-currency transaction, same-day base rate) pair.

    ``base_rates`` are :func:`fxmart.operators.filters.rates_to_base` rows.
    The join is on currency and calendar day; two rates on a day give two
    rows, none gives none.
    """
    r = bounded_broadcast(
        base_rates.select(
            F.col("currency_code").alias("r_currency_code"),
            F.col("day").alias("r_day"),
            "date_update",
            "currency_with_div",
        ),
        max_broadcast_rows,
    )
    foreign = tx.where(F.col("currency_code") != base).withColumn("_day", day_of("transaction_dt"))
    joined = foreign.join(
        r,
        (foreign["currency_code"] == r["r_currency_code"]) & (foreign["_day"] == r["r_day"]),
        "inner",
    )
    return joined.select(
        "operation_id",
        "currency_code",
        "account_number_from",
        "amount",
        "transaction_dt",
        "status",
        "transaction_type",
        "date_update",
        "currency_with_div",
    )


def base_branch(tx: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Base-currency transactions in converted form (amount as a decimal)."""
    return tx.where(F.col("currency_code") == base).select(
        day_of("transaction_dt").alias("date_update"),
        "operation_id",
        F.col("currency_code").alias("currency_from"),
        base_amount(F.col("amount")).alias("amount"),
        "account_number_from",
    )


def converted_branch(joined: DataFrame) -> DataFrame:
    """:func:`join_daily_rate` rows in converted form (amount times rate)."""
    return joined.select(
        day_of("transaction_dt").alias("date_update"),
        "operation_id",
        F.col("currency_code").alias("currency_from"),
        apply_rate(F.col("amount"), F.col("currency_with_div")).alias("amount"),
        "account_number_from",
    )


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate two converted relations by column name, keeping duplicates."""
    return a.unionByName(b)


def convert_to_base(
    eligible: DataFrame,
    base_rates: DataFrame,
    base: int = BASE_CURRENCY,
    max_broadcast_rows: int = MAX_BROADCAST_RATES,
) -> DataFrame:
    """Eligible transactions expressed in the base currency, in one scan.

    Instead of a base branch and a converted branch over two scans, the
    transactions are left-joined once to the base rates (which never hold the
    base currency itself) and a row is kept when it is in the base currency
    or found a rate.  The result equals the union of the two branches.
    Output: ``date_update, operation_id, currency_from, amount DECIMAL(24,2),
    account_number_from``.
    """
    r = bounded_broadcast(
        base_rates.where(F.col("currency_code") != base).select(
            F.col("currency_code").alias("r_currency_code"),
            F.col("day").alias("r_day"),
            "currency_with_div",
        ),
        max_broadcast_rows,
    )
    tx = eligible.select(
        "operation_id",
        "currency_code",
        "account_number_from",
        "amount",
        day_of("transaction_dt").alias("date_update"),
    )
    joined = tx.join(
        r,
        (tx["currency_code"] == r["r_currency_code"]) & (tx["date_update"] == r["r_day"]),
        "left",
    )
    is_base = F.col("currency_code") == base
    return joined.where(is_base | F.col("currency_with_div").isNotNull()).select(
        "date_update",
        "operation_id",
        F.col("currency_code").alias("currency_from"),
        F.when(is_base, base_amount(F.col("amount")))
        .otherwise(apply_rate(F.col("amount"), F.col("currency_with_div")))
        .alias("amount"),
        "account_number_from",
    )
