"""Pseudonyms that depend on a secret: equal values stay equal, and nobody without the secret can work them out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairs of mixing steps for account numbers.
STEPS = 5
_LOW = 0xFFFFFFFF


def _keyed(secret: str, *parts: Column) -> Column:
    """64 hex digits that depend on the secret and ``parts``; hashed twice, so that no digest can be extended."""
    inner = F.sha2(F.concat_ws("\n", F.lit(secret), *[p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat_ws("\n", F.lit(secret), inner), 256)


def _bits(secret: str, step: Column, half: Column, mask: int) -> Column:
    return F.conv(F.substring(_keyed(secret, step, half), 1, 8), 16, 10).cast("bigint").bitwiseAND(F.lit(mask))


def _mixed(secret: str, number: Column) -> Column:
    """A one-to-one map of the numbers from 0 to 2^63 - 1: in turn, each half is changed by a keyed hash of the other."""

    def step(halves: Column, i: Column) -> Column:
        high = halves["high"].bitwiseXOR(_bits(secret, i, halves["low"], _LOW >> 1))
        return F.struct(high.alias("high"), halves["low"].alias("low"))

    def other(halves: Column, i: Column) -> Column:
        low = halves["low"].bitwiseXOR(_bits(secret, i, halves["high"], _LOW))
        return F.struct(halves["high"].alias("high"), low.alias("low"))

    halves = F.struct(F.shiftright(number, 32).alias("high"), number.bitwiseAND(F.lit(_LOW)).alias("low"))
    turns = F.sequence(F.lit(1), F.lit(2 * STEPS))
    return F.aggregate(
        turns, halves, lambda h, i: F.when(i % 2 == 1, step(h, i)).otherwise(other(h, i)), lambda h: F.shiftleft(h["high"], 32).bitwiseOR(h["low"])
    )


def account_pseudonym(secret: str, account: Column) -> Column:
    """Another positive number for each positive account, never the same for two; 0, negative numbers and NULL stay."""
    mixed = _mixed(secret, account)
    # The account that 0 would take the place of gets the number that 0 itself maps to.
    return F.when(account > 0, F.when(mixed == 0, _mixed(secret, F.lit(0).cast("bigint"))).otherwise(mixed)).otherwise(account)


def operation_pseudonym(secret: str, operation: Column) -> Column:
    """32 hex digits in the groups of a UUID; NULL stays."""
    digits = F.regexp_replace(F.substring(_keyed(secret, F.lit("operation"), operation), 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(operation.isNotNull(), digits)
