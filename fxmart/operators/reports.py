"""Operational reports: where rows go, what the mart misses, what changed.

They answer the questions a data team asks about a load or a refresh: how
many source rows were repeats, staged or rejected, and why; which
transactions vanish for want of a rate; where two rates count a transaction
twice; which days changed at the source; how fresh metrics differ from the
stored mart.  All are grouped DataFrame jobs over the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of
from fxmart.operators.quality import classify_transactions, transaction_reject_rule
from fxmart.schemas import BASE_CURRENCY, MART, REJECTS, TRANSACTIONS
from fxmart.sources.delimited import RATE_LINES, TRANSACTION_LINES, parse_lines

MEASURES = ("amount_total", "cnt_transactions", "avg_transactions_per_account", "cnt_accounts_make_transactions")


def rejected_rows(wh, source_table: str) -> DataFrame:
    """Row rejects of one source table read back from the rejects table, values restored.

    Rejected rows are stored as extract lines, so parsing them back gives
    their values exactly.
    """
    fmt = TRANSACTION_LINES if source_table == "transactions" else RATE_LINES
    stored = wh.read(REJECTS).where(F.col("source_table") == source_table)
    parsed = parse_lines(stored, fmt, line_col="raw_line")
    return parsed.select(*fmt.names, "load_day", "reason")


def unconverted_transactions(eligible: DataFrame, base_rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Eligible foreign transactions with no base rate for their currency and day, per (day, currency)."""
    tx = eligible.where(F.col("currency_code") != base).withColumn("day", day_of("transaction_dt"))
    keys = base_rates.select("day", "currency_code").distinct()
    missing = tx.join(keys, ["day", "currency_code"], "left_anti")
    return missing.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").alias("amount_original"),
        F.count_distinct("account_number_from").alias("n_accounts"),
    )


def rate_fanout(eligible: DataFrame, base_rates: DataFrame) -> DataFrame:
    """Currency-days with two or more base rates and the extra rows they add to the mart."""
    multi = (
        base_rates.groupBy("day", "currency_code")
        .agg(F.count(F.lit(1)).alias("n_rates"))
        .where(F.col("n_rates") >= 2)
    )
    tx = (
        eligible.withColumn("day", day_of("transaction_dt"))
        .join(multi.select("day", "currency_code"), ["day", "currency_code"], "left_semi")
        .groupBy("day", "currency_code")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )
    out = multi.join(tx, ["day", "currency_code"], "left").withColumn(
        "n_transactions", F.coalesce(F.col("n_transactions"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "day",
        "currency_code",
        "n_rates",
        "n_transactions",
        (F.col("n_transactions") * (F.col("n_rates") - 1)).alias("extra_rows"),
    )


def rate_coverage_gaps(rate_source: DataFrame, base_rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Every (day, currency) in the rate table's day range without a usable rate to the base.

    Currencies are every code other than the base in either rate column.
    The day range is two scalars; the calendar is generated per currency
    with ``sequence``, so no join pairs unrelated rows.
    """
    lo, hi = rate_source.select(F.min("date_update"), F.max("date_update")).first()
    if lo is None:
        return base_rates.sparkSession.createDataFrame([], "day date, currency_code bigint")
    first, last = lo.date(), hi.date()
    currencies = (
        rate_source.select(F.explode(F.array("currency_code", "currency_code_with")).alias("currency_code"))
        .where(F.col("currency_code").isNotNull() & (F.col("currency_code") != base))
        .distinct()
    )
    calendar = currencies.select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), "currency_code"
    )
    covered = base_rates.select("day", "currency_code").distinct()
    return calendar.join(covered, ["day", "currency_code"], "left_anti")


def load_reconciliation(source: DataFrame) -> DataFrame:
    """Per data day: all source rows, distinct rows, staged rows and rejected rows.

    One pass: exact repeats are grouped with their count, then each distinct
    row is classified.  Rows without a timestamp form one row with a NULL day
    and are neither staged nor rejected.
    """
    grouped = source.select(*TRANSACTIONS.columns).groupBy(*TRANSACTIONS.columns).agg(F.count(F.lit(1)).alias("_n"))
    dated = F.col("transaction_dt").isNotNull()
    rule = transaction_reject_rule()
    return grouped.groupBy(day_of("transaction_dt").alias("day")).agg(
        F.sum("_n").alias("source_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(dated & rule.isNull(), 1)).alias("staged_rows"),
        F.count(F.when(dated & rule.isNotNull(), 1)).alias("rejected_rows"),
    )


def reject_summary(source: DataFrame) -> DataFrame:
    """Rejected distinct dated source transactions per day and first broken rule."""
    rejected = classify_transactions(source).where(F.col("reason").isNotNull())
    return rejected.groupBy("day", F.col("reason").alias("rule")).agg(F.count(F.lit(1)).alias("n_rows"))


def line_reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected distinct extract lines per file and first broken rule."""
    from fxmart.plans.staging import classify_transaction_lines

    rejected = classify_transaction_lines(lines, per="file").where(F.col("reason").isNotNull())
    return rejected.groupBy("file_name", F.col("reason").alias("rule")).agg(F.count(F.lit(1)).alias("n_lines"))


def rate_line_reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected distinct rate-file lines per file and first broken rule.

    Rules in order: ``fields``, ``parse``, ``null``, ``range`` (rounded rate
    outside (-10, 10)), ``day`` (published on another day than the file's).
    """
    from fxmart.plans.staging import classify_rate_lines

    rejected = classify_rate_lines(lines, per="file").where(F.col("reason").isNotNull())
    return rejected.groupBy("file_name", F.col("reason").alias("rule")).agg(F.count(F.lit(1)).alias("n_lines"))


def refused_rate_days(valid_rates: DataFrame) -> DataFrame:
    """Days on which two distinct valid rates share a rate key, so the day's rate load is refused.

    ``n_keys`` counts the repeated keys of the day and ``n_rows`` the valid
    rows holding them.
    """
    conflicts = (
        valid_rates.groupBy("date_update", "currency_code", "currency_code_with")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return conflicts.groupBy(day_of("date_update").alias("day")).agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n").alias("n_rows")
    )


def changed_days(new_staged: DataFrame, old_staged: DataFrame) -> DataFrame:
    """Days whose staged content differs from a fresh load, compared as sets of whole rows.

    Both sides are tagged and grouped by the whole row in one shuffle; a
    row present on one side only counts as added or removed for its day.
    Repeats on either side count once, so ``new_staged`` may hold them
    (see :func:`fxmart.operators.quality.valid_transaction_rows`).
    """
    cols = TRANSACTIONS.columns
    tagged = new_staged.select(*cols, F.lit(1).alias("_new"), F.lit(0).alias("_old")).unionByName(
        old_staged.select(*cols, F.lit(0).alias("_new"), F.lit(1).alias("_old"))
    ).where(F.col("transaction_dt").isNotNull())
    rows = tagged.groupBy(*cols).agg(F.max("_new").alias("_in_new"), F.max("_old").alias("_in_old"))
    per_day = rows.groupBy(day_of("transaction_dt").alias("day")).agg(
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 0), 1)).alias("rows_added"),
        F.count(F.when((F.col("_in_new") == 0) & (F.col("_in_old") == 1), 1)).alias("rows_removed"),
    )
    return per_day.where((F.col("rows_added") > 0) | (F.col("rows_removed") > 0))


def mart_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Fresh mart rows against stored rows on every day the stored mart holds.

    ``change`` is ``new`` (computed only), ``gone`` (stored only), ``same``
    (every stored row equals the computed one in all four measures) or
    ``changed``; with two stored rows ``amount_old`` is the larger.
    """
    both = _fresh_and_stored(new, old).groupBy(*MART.key).agg(
        F.max("fresh").alias("fresh"),
        F.min("stored").alias("least"),
        F.max("stored").alias("most"),
        F.max("stored.amount_total").alias("amount_old"),
    )
    stored_day = F.max(F.col("most").isNotNull()).over(Window.partitionBy("date_update"))
    change = (
        F.when(F.col("most").isNull(), F.lit("new"))
        .when(F.col("fresh").isNull(), F.lit("gone"))
        .when((F.col("least") == F.col("fresh")) & (F.col("most") == F.col("fresh")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return (
        both.where(F.col("date_update").isNotNull())
        .withColumn("stored_day", stored_day)
        .where("stored_day")
        .select(*MART.key, change.alias("change"), F.col("fresh.amount_total").alias("amount_new"), "amount_old")
    )


def _fresh_and_stored(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of both marts under their keys, with the measures in ``fresh`` or ``stored`` and null in the other.

    Putting the marts side by side by grouping computes the fresh one once; joining it more than once would not.
    """
    measures = F.struct(*MEASURES)
    return new.select(*MART.key, measures.alias("fresh")).unionByName(
        old.select(*MART.key, measures.alias("stored")), allowMissingColumns=True
    )


def stale_mart_groups(new: DataFrame, old: DataFrame) -> DataFrame:
    """Stored rows on a freshly computed day whose group the fresh computation no longer yields."""
    computed = F.col("fresh").isNotNull()
    rows = _fresh_and_stored(new, old).where(F.col("date_update").isNotNull()).withColumns({
        "fresh_day": F.max(computed).over(Window.partitionBy("date_update")),
        "fresh_group": F.max(computed).over(Window.partitionBy(*MART.key)),
    })
    return rows.where("stored IS NOT NULL AND fresh_day AND NOT fresh_group").select(*MART.key, "stored.*").select(*MART.columns)


__all__ = [
    "changed_days",
    "line_reject_summary",
    "load_reconciliation",
    "mart_diff",
    "mart_snapshot_diff",
    "rate_coverage_gaps",
    "rate_fanout",
    "reject_summary",
    "rejected_rows",
    "stale_mart_groups",
    "unconverted_transactions",
]


def mart_snapshot_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Mart rows that two snapshots do not hold equally often, with ``n_first`` and ``n_second``.

    The snapshots are compared as multisets over all mart columns (NULLs
    equal), with one aggregation over both: identical snapshots give no rows.
    A row held twice in one snapshot and once in the other shows up with
    counts 2 and 1.
    """
    cols = list(MART.columns)
    tagged = first.select(*cols, F.lit(1).alias("_in_first"), F.lit(0).alias("_in_second")).unionByName(
        second.select(*cols, F.lit(0).alias("_in_first"), F.lit(1).alias("_in_second"))
    )
    return (
        tagged.groupBy(*cols)
        .agg(F.sum("_in_first").alias("n_first"), F.sum("_in_second").alias("n_second"))
        .where(F.col("n_first") != F.col("n_second"))
    )
