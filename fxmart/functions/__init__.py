"""Scalar column functions: calendar days, exact money, hashing and extract text."""

from fxmart.functions.dates import (
    as_date,
    data_day,
    day_list,
    day_of,
    day_start,
    in_days,
    on_day,
    previous_day,
    run_date_days,
)
from fxmart.functions.hashing import hash_bucket
from fxmart.functions.money import (
    MONEY_LIMIT,
    apply_rate,
    base_amount,
    cast_money,
    decimal_divide,
    per_account,
    round_money,
)

__all__ = [
    "MONEY_LIMIT",
    "apply_rate",
    "as_date",
    "base_amount",
    "cast_money",
    "data_day",
    "day_list",
    "day_of",
    "day_start",
    "decimal_divide",
    "hash_bucket",
    "in_days",
    "on_day",
    "per_account",
    "previous_day",
    "round_money",
    "run_date_days",
]
