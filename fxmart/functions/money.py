"""Exact money arithmetic.

Amounts stay in decimals from the first multiplication to the final write:
no floating point, no silent overflow.  Rounding is half away from zero,
which is what Spark's ``round`` does for decimals (``bround`` would round
half to even).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxmart.schemas import CONVERTED_AMOUNT, MONEY

# Smallest magnitude that no longer fits DECIMAL(16,2).
MONEY_LIMIT = 10**14


def apply_rate(amount: Column, rate: Column) -> Column:
    """Integer amount times a decimal rate, exact: BIGINT x DECIMAL(3,2) is DECIMAL(24,2)."""
    return amount.cast("bigint") * rate


def base_amount(amount: Column) -> Column:
    """An amount already in the base currency, typed like a converted amount."""
    return amount.cast(CONVERTED_AMOUNT)


def cast_money(x: Column, what: str = "amount") -> Column:
    """Cast to DECIMAL(16,2), failing the query on overflow.

    The explicit check makes the failure independent of ANSI mode: a value
    of magnitude 10^14 or more raises instead of turning into NULL.
    """
    return (
        F.when(x.isNull(), F.lit(None).cast(MONEY))
        .when(F.abs(x) < F.lit(MONEY_LIMIT), x.cast(MONEY))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} does not fit DECIMAL(16,2): "), x.cast("string"))).cast(MONEY))
    )


def decimal_divide(total: Column, n: Column) -> Column:
    """Money total divided by a count without early rounding.

    The total is cast to DECIMAL(16,2) first.  A raw sum is DECIMAL(34,2),
    which would leave the quotient only six decimals; DECIMAL(16,2) divided
    by BIGINT keeps 23, enough that the final rounding sees the exact value.
    A zero count gives NULL.
    """
    return F.try_divide(total.cast(MONEY), n.cast("bigint"))


def round_money(x: Column) -> Column:
    """Round to cents, halves away from zero, as DECIMAL(16,2)."""
    return cast_money(F.round(x, 2), "rounded amount")


def per_account(total: Column, n: Column) -> Column:
    """Average amount per account, rounded once from the exact quotient.

    ``total`` is already a DECIMAL(16,2) and ``n`` at least 1, so the
    average fits the money type without a further overflow check.
    """
    return F.round(decimal_divide(total, n), 2).cast(MONEY)
