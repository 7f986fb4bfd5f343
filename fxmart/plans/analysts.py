"""A copy of the staged transactions for analysts, without real accounts and operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of
from fxmart.functions.pseudonyms import account_pseudonym, operation_pseudonym
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import TRANSACTIONS


def check_one_to_one(values: DataFrame, pseudonym: Column, what: str) -> None:
    """Raise if two different values of the only column of ``values`` share a pseudonym."""
    value = values.columns[0]
    named = values.select(value, pseudonym.alias("pseudonym"))
    shared = named.groupBy("pseudonym").agg(F.min(value).alias("a"), F.max(value).alias("b")).where("a <> b")
    if shared.take(1):
        raise ValueError(f"two {what} would share a pseudonym; nothing was written")


def write_pseudonymised(wh: Warehouse, staged: DataFrame, secret: str) -> None:
    """Fill the empty transactions table of ``wh`` with ``staged``, accounts and operations under pseudonyms.

    The same ``secret`` gives the same pseudonyms in every run, so copies of
    later days fit earlier ones.  Mart figures of the copy equal those of
    ``staged``.  The secret is not stored with the copy, but Spark shows it in
    query plans and event logs, so run this where analysts cannot read those.
    """
    if not secret:
        raise ValueError("a pseudonymised copy needs a secret")
    operation = operation_pseudonym(secret, F.col("operation_id"))
    check_one_to_one(staged.select("operation_id"), operation, "operations")
    # Accounts are mapped one to one by construction, so they need no check against the data.
    hidden = {
        "operation_id": operation,
        "account_number_from": account_pseudonym(secret, F.col("account_number_from")),
        "account_number_to": account_pseudonym(secret, F.col("account_number_to")),
        "day": day_of("transaction_dt"),
    }
    # Columns beyond the table's own are left out: among them can be the operation id as the source spells it.
    wh.load_whole(TRANSACTIONS, staged.select(*TRANSACTIONS.columns).withColumns(hidden))
