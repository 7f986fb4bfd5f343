"""The mart's measures per data day and original currency.

One ``groupBy().agg()`` computes all four measures.  Spark plans the exact
distinct count as a two-level aggregation whose first shuffle is keyed by
(day, currency, account) after a map-side partial aggregation, so a sender
holding a large share of all rows is collapsed before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.money import cast_money, per_account
from fxmart.operators.conversion import MAX_BROADCAST_RATES, convert_to_base
from fxmart.operators.filters import eligible_transactions, rates_to_base
from fxmart.schemas import BASE_CURRENCY, DONE_STATUS, EXCLUDED_TYPE, MART

GROUP = ("date_update", "currency_from")


def group_by_day_currency(converted: DataFrame) -> DataFrame:
    """One row per (day, currency) present in the converted rows, with ``n_rows``."""
    return converted.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows"))


def amount_total(converted: DataFrame) -> DataFrame:
    """Exact signed sum per (day, currency) as DECIMAL(16,2); fails on overflow."""
    return converted.groupBy(*GROUP).agg(cast_money(F.sum("amount"), "amount_total").alias("amount_total"))


def cnt_transactions(converted: DataFrame) -> DataFrame:
    """Rows per (day, currency): fanned-out and same-key rows all count."""
    return converted.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("cnt_transactions"))


def cnt_accounts(converted: DataFrame) -> DataFrame:
    """Exact distinct senders per (day, currency); never estimated."""
    return converted.groupBy(*GROUP).agg(
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions")
    )


def avg_amount_per_account(converted: DataFrame) -> DataFrame:
    """Total over distinct senders per (day, currency), rounded once to cents."""
    return converted.groupBy(*GROUP).agg(
        per_account(
            cast_money(F.sum("amount"), "amount_total"), F.count_distinct("account_number_from")
        ).alias("avg_transactions_per_account")
    )


def mart_sums(converted: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Exact ``sum`` of any size, rows and distinct senders of the converted rows, grouped by ``group``."""
    return converted.groupBy(*group).agg(
        F.sum("amount").alias("sum"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    )


def mart_values(sums: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """:func:`mart_sums` in the mart's types; a sum that does not fit the money type fails the query."""
    total = cast_money(F.col("sum"), "amount_total")
    return sums.select(
        *group,
        total.alias("amount_total"),
        "cnt_transactions",
        per_account(total, F.col("cnt_accounts_make_transactions")).alias("avg_transactions_per_account"),
        "cnt_accounts_make_transactions",
    )


def mart_measures(converted: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """The four measures over converted rows, grouped by ``group``.

    Output columns follow the mart: ``amount_total``, ``cnt_transactions``,
    ``avg_transactions_per_account``, ``cnt_accounts_make_transactions``.
    """
    return mart_values(mart_sums(converted, group), group)


def converted_transactions(
    staged_tx: DataFrame,
    staged_rates: DataFrame,
    base: int = BASE_CURRENCY,
    status: str = DONE_STATUS,
    kind: str = EXCLUDED_TYPE,
    max_broadcast_rows: int = MAX_BROADCAST_RATES,
) -> DataFrame:
    """Eligible staged transactions converted with the same-day base rates."""
    return convert_to_base(
        eligible_transactions(staged_tx, status, kind),
        rates_to_base(staged_rates, base),
        base,
        max_broadcast_rows,
    )


def global_metrics(
    staged_tx: DataFrame,
    staged_rates: DataFrame,
    base: int = BASE_CURRENCY,
    status: str = DONE_STATUS,
    kind: str = EXCLUDED_TYPE,
    max_broadcast_rows: int = MAX_BROADCAST_RATES,
) -> DataFrame:
    """The mart rows: per data day and original currency, the six mart columns.

    ``staged_tx`` holds transactions in staging form and ``staged_rates``
    rates rounded to the staging type (any day range; callers prune by day
    before calling).  A (day, currency) with no converted rows yields no row.
    """
    converted = converted_transactions(staged_tx, staged_rates, base, status, kind, max_broadcast_rows)
    return mart_measures(converted).select(*MART.columns)


def daily_totals(converted: DataFrame) -> DataFrame:
    """Dashboard figures per day across currencies; a sender in two currencies counts once."""
    m = mart_measures(converted, ("date_update",))
    return m.select(
        "date_update",
        "amount_total",
        "cnt_transactions",
        F.col("cnt_accounts_make_transactions").alias("cnt_accounts"),
        F.col("avg_transactions_per_account").alias("avg_per_account"),
    )
