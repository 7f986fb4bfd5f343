"""Valuing transactions at the rate in force at their moment, and auditing the rates the mart used.

The mart multiplies by every rate of the transaction's own day.  Here each
transaction is worth its amount times one rate: the latest published at or
before its time, on that day or any earlier one.  Rates are folded into one
row per currency and day, holding the rate that the day opens with and those
published during it, so that transactions find theirs by an equality join
instead of a comparison with all earlier rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of
from fxmart.schemas import BASE_CURRENCY

GROUP = ("date_update", "currency_from")


def rates_in_force(rates: DataFrame, days: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """For each ``currency_code`` and ``day`` of ``days``: the ``opening`` rate and ``today``'s, in order of publication.

    Rates count as published, without rounding or limits; of several at one
    instant the highest applies.  Nulls are ignored.
    """
    usable = rates.where((F.col("currency_code_with") == base) & F.col("currency_with_div").isNotNull())
    published = usable.groupBy("currency_code", "date_update").agg(F.max("currency_with_div").alias("rate"))
    daily = published.groupBy("currency_code", day_of("date_update").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("date_update", "rate"))).alias("today")
    )
    closing = F.element_at("today", -1)["rate"]
    earlier = W.partitionBy("currency_code").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    # One row per currency and day, however many transactions or publications a day has.
    return days.select("currency_code", "day").distinct().join(daily, ["currency_code", "day"], "full").select(
        "currency_code", "day", "today", F.last(closing, ignorenulls=True).over(earlier).alias("opening")
    )


def rate_at(moment: Column) -> Column:
    """The latest rate at or before ``moment`` in a row of :func:`rates_in_force`; NULL without one."""
    published = F.filter("today", lambda r: r["date_update"] <= moment)
    return F.coalesce(F.try_element_at(published, F.lit(-1))["rate"], F.col("opening"))


def revaluation(eligible: DataFrame, rates: DataFrame, mart: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Per day and currency, eligible transactions at the rates in force beside the mart's total.

    ``n_unvalued`` of the ``n_transactions`` have no rate yet at their time and
    add nothing to ``amount_asof``.  ``amount_mart`` is NULL where the mart has
    no row, which counts as 0 in ``difference``.
    """
    tx = eligible.select("currency_code", "amount", "transaction_dt", day_of("transaction_dt").alias("day"))
    in_force = rates_in_force(rates, tx.where(F.col("currency_code") != base), base)
    valued = tx.join(in_force, ["currency_code", "day"], "left")
    one = F.lit(1).cast("decimal(8,4)")
    worth = F.col("amount") * F.when(F.col("currency_code") == base, one).otherwise(rate_at(F.col("transaction_dt")))
    totals = valued.select(F.col("day").alias("date_update"), F.col("currency_code").alias("currency_from"), worth.alias("worth"))
    asof = totals.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count(F.when(F.col("worth").isNull(), 1)).alias("n_unvalued"),
        F.coalesce(F.sum("worth"), F.lit(0)).cast("decimal(38,4)").alias("amount_asof"),
    )
    stored = mart.select(*GROUP, F.col("amount_total").alias("amount_mart"))
    return asof.join(stored, list(GROUP), "left").select(
        "*", (F.col("amount_asof") - F.coalesce("amount_mart", F.lit(0))).cast("decimal(38,4)").alias("difference")
    )


def rate_audit(eligible: DataFrame, base_rates: DataFrame) -> DataFrame:
    """Per day and currency with converted transactions: how many base rates applied, the lowest and the highest."""
    used = base_rates.groupBy(F.col("day").alias("date_update"), F.col("currency_code").alias("currency_from")).agg(
        F.count(F.lit(1)).alias("n_rates"),
        F.min("currency_with_div").alias("min_rate"),
        F.max("currency_with_div").alias("max_rate"),
    )
    converted = eligible.select(day_of("transaction_dt").alias("date_update"), F.col("currency_code").alias("currency_from")).distinct()
    return used.join(converted, list(GROUP), "left_semi")
