"""Named queries over a folder of input tables.

Each function takes a Spark session and the folder that holds the input
tables (``txn_source``, ``txn_staged``, ``rate_source``, ``txn_lines``,
``rate_lines``, ``mart_prior`` as Parquet) and returns a DataFrame.  Queries
that exercise a job with side effects run it against a fresh warehouse in the
session's shared work folder and return what the job left in its tables.
Parameters (run dates, days, bucket counts) are keyword arguments with the
defaults shown.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions import dates
from fxmart.functions.dates import as_date, data_day, in_days, on_day
from fxmart.functions.hashing import hash_bucket as hash_bucket_col
from fxmart.functions.money import apply_rate as apply_rate_col
from fxmart.functions.money import cast_money as cast_money_col
from fxmart.functions.money import decimal_divide as decimal_divide_col
from fxmart.functions.money import round_money as round_money_col
from fxmart.operators import activity, conversion, filters, metrics, quality, reports, revaluation
from fxmart.operators.ordering import number_rows_by
from fxmart.plans import analysts, layout, mart, runs, staging
from fxmart.plans.warehouse import Warehouse, shared_work_dir
from fxmart.schemas import BASE_CURRENCY, MART, RATES, TRANSACTIONS
from fxmart.sources import delimited
from fxmart.sources.tables import extract_day as extract_day_rows
from fxmart.sources.tables import read_input

# Default run date of the single-day queries: data day 2022-10-05.
RUN_DATE = "2022-10-06"
# Default data day of the day-parameter queries.
DAY = "2022-10-05"
# Default inclusive day range of the range scan.
SCAN_FIRST_DAY, SCAN_LAST_DAY = "2022-10-03", "2022-10-07"
# Default run-date range of the backfill: data days 2022-09-30 to 2022-11-01.
BACKFILL_FIRST_RUN_DATE, BACKFILL_LAST_RUN_DATE = "2022-10-01", "2022-11-02"
# Default number of storage buckets.
BUCKETS = 8

TX_COLUMNS = TRANSACTIONS.columns


# -- inputs ----------------------------------------------------------------------


def _src(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "txn_source")


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rate_source")


def _staged_tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "txn_staged")


def _valid_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid source rates rounded to the staging type (no day refused)."""
    return quality.staged_rates(_rates(spark, folder))


def _base_rates(spark: SparkSession, folder: str) -> DataFrame:
    return filters.rates_to_base(_valid_rates(spark, folder))


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return filters.eligible_transactions(quality.staged_transactions(_src(spark, folder)))


def _converted(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.convert_to_base(_eligible(spark, folder), _base_rates(spark, folder))


def warehouse_with_staging(
    spark: SparkSession, folder: str, with_mart: bool = False, days: tuple[str | dt.date, str | dt.date] | None = None
) -> Warehouse:
    """A fresh warehouse whose staged transactions (and optionally mart) hold the folder's prior state.

    Of the transactions only those from the first to the last of ``days`` are
    loaded, when given.
    """
    wh = Warehouse.scratch(spark)
    staged = _staged_tx(spark, folder)
    if days:
        staged = staged.where(in_days("transaction_dt", *days))
    wh.load_whole(TRANSACTIONS, staged.withColumn("day", dates.day_of("transaction_dt")))
    if with_mart:
        wh.load_whole(MART, read_input(spark, folder, "mart_prior"))
    return wh


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _data_days(df: DataFrame, ts_col: str) -> list[dt.date]:
    """The calendar days that ``df`` holds rows of (one value per day reaches the driver)."""
    return sorted(r[0] for r in df.select(dates.day_of(ts_col)).distinct().collect() if r[0] is not None)


# -- the mart and its measures -------------------------------------------------


def global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The mart over every day: per data day and original currency, base-currency total,
    row count, average amount per distinct sender and distinct senders."""
    staged_tx = quality.staged_transactions(_src(spark, folder))
    return metrics.global_metrics(staged_tx, _valid_rates(spark, folder))


def global_metrics_day(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The mart rows of the single data day of ``run_date``; other days' rows play no part."""
    d = data_day(run_date)
    tx = quality.staged_transactions(_src(spark, folder).where(on_day("transaction_dt", d)))
    rates = quality.staged_rates(_rates(spark, folder).where(on_day("date_update", d)))
    return metrics.global_metrics(tx, rates)


def group_by_day_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Converted eligible rows per data day and original currency."""
    return metrics.group_by_day_currency(_converted(spark, folder))


def amount_total(spark: SparkSession, folder: str) -> DataFrame:
    """Signed exact base-currency total per data day and currency."""
    return metrics.amount_total(_converted(spark, folder))


def cnt_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Converted rows per data day and currency (fanned-out rows count per rate)."""
    return metrics.cnt_transactions(_converted(spark, folder))


def cnt_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct senders per data day and currency."""
    return metrics.cnt_accounts(_converted(spark, folder))


def avg_amount_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Base-currency amount per distinct sender per data day and currency, rounded to cents."""
    return metrics.avg_amount_per_account(_converted(spark, folder))


def daily_totals_all_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per data day across currencies: total, rows, distinct senders and amount per sender."""
    return metrics.daily_totals(_converted(spark, folder))


def convert_to_base(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible transactions in the base currency, converted with same-day rates."""
    return _converted(spark, folder)


def eligible_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid source transactions that the mart counts, in staging form."""
    return _eligible(spark, folder).select(*TX_COLUMNS)


# -- scalar functions ------------------------------------------------------------


def day_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each source transaction with the calendar date of its timestamp."""
    return _src(spark, folder).select("operation_id", "transaction_dt", dates.day_of("transaction_dt").alias("day"))


def previous_day(run_dates: DataFrame) -> DataFrame:
    """For a column ``run_date`` of ISO dates, the data day each run processes."""
    return run_dates.select("run_date", dates.previous_day("run_date").alias("data_day"))


def apply_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged foreign transaction and same-day base rate, with the exact converted amount."""
    joined = conversion.join_daily_rate(_staged_tx(spark, folder), _base_rates(spark, folder))
    return joined.select(
        "operation_id",
        "amount",
        "currency_with_div",
        apply_rate_col(F.col("amount"), F.col("currency_with_div")).alias("amount_base"),
    )


def decimal_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart totals over distinct senders, to 18 decimals without early rounding."""
    m = read_input(spark, folder, "mart_prior")
    q = F.round(decimal_divide_col(F.col("amount_total"), F.col("cnt_accounts_make_transactions")), 18)
    return m.select(
        "date_update",
        "currency_from",
        "amount_total",
        "cnt_accounts_make_transactions",
        q.cast("decimal(38,18)").alias("quotient"),
    )


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-account averages next to a fresh rounding of total over senders."""
    m = read_input(spark, folder, "mart_prior")
    recomputed = round_money_col(decimal_divide_col(F.col("amount_total"), F.col("cnt_accounts_make_transactions")))
    return m.select(
        "date_update",
        "currency_from",
        "avg_transactions_per_account",
        recomputed.alias("avg_recomputed"),
        (F.col("avg_transactions_per_account") == recomputed).alias("matches"),
    )


def cast_money(spark: SparkSession, folder: str) -> DataFrame:
    """Staged amounts as the mart money type; the query fails on a value that does not fit."""
    return _staged_tx(spark, folder).select("operation_id", "amount", cast_money_col(F.col("amount")).alias("amount_money"))


def hash_bucket(spark: SparkSession, folder: str, n: int = BUCKETS) -> DataFrame:
    """Storage bucket of each staged transaction by hash of operation and time."""
    return _staged_tx(spark, folder).select(
        "operation_id", "transaction_dt", hash_bucket_col(n, "operation_id", "transaction_dt").alias("bucket")
    )


# -- filters and projections ----------------------------------------------------


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The staged columns the mart reads, currency_code renamed currency_from."""
    return filters.project_rename(_staged_tx(spark, folder))


def filter_day(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Staged transactions of the data day of ``run_date``."""
    return filters.filter_day(_staged_tx(spark, folder), run_date)


def filter_status(spark: SparkSession, folder: str, status: str = "done") -> DataFrame:
    """Source transactions with status exactly ``status``."""
    return filters.filter_status(_src(spark, folder), status)


def filter_positive_account(spark: SparkSession, folder: str) -> DataFrame:
    """Source transactions from real sender accounts (above zero)."""
    return filters.filter_positive_account(_src(spark, folder))


def exclude_type(spark: SparkSession, folder: str, kind: str = "authorisation") -> DataFrame:
    """Source transactions whose type is not exactly ``kind``."""
    return filters.exclude_type(_src(spark, folder), kind)


def split_by_base_currency(spark: SparkSession, folder: str, base: int = BASE_CURRENCY) -> DataFrame:
    """Staged transactions flagged as base-currency or needing conversion."""
    return filters.split_by_base_currency(_staged_tx(spark, folder), base)


def rates_to_base(spark: SparkSession, folder: str, base: int = BASE_CURRENCY) -> DataFrame:
    """Distinct valid rates quoted in the base currency, with their day."""
    return filters.rates_to_base(_valid_rates(spark, folder), base)


def join_daily_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Staged foreign-currency transactions with every base rate of their currency and day."""
    return conversion.join_daily_rate(_staged_tx(spark, folder), _base_rates(spark, folder))


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Staged base-currency rows and converted foreign rows in one relation, duplicates kept."""
    staged = _staged_tx(spark, folder)
    joined = conversion.join_daily_rate(staged, _base_rates(spark, folder))
    return conversion.union_all(conversion.base_branch(staged), conversion.converted_branch(joined))


# -- load-time checks -----------------------------------------------------------


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source transactions with exact repeats removed, before any conversion."""
    return quality.distinct_rows(_src(spark, folder))


def null_timestamp_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source transactions without a timestamp: they belong to no day."""
    return quality.distinct_rows(_src(spark, folder).where(F.col("transaction_dt").isNull()))


def conform_transaction_types(spark: SparkSession, folder: str) -> DataFrame:
    """Source transactions in staging types, flagged when they do not fit."""
    return quality.conform_transaction_types(_src(spark, folder))


def conform_rate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Source rates rounded to the staging type, flagged when they do not fit."""
    return quality.conform_rate_types(_rates(spark, folder))


def check_not_null_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per data day and column, source rows with a NULL where staging requires a value."""
    return quality.null_counts_by_day(_src(spark, folder), TRANSACTIONS)


def check_not_null_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart rows that a mart write would refuse."""
    return quality.check_not_null(read_input(spark, folder, "mart_prior"), MART)


def check_rate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rate keys held by several distinct valid rates; each refuses its day's rate load."""
    return staging.rate_key_conflicts(_valid_rates(spark, folder))


def check_transaction_key(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction keys held by several distinct valid rows (allowed, and all count)."""
    staged = quality.staged_transactions(_src(spark, folder))
    return (
        staged.groupBy(*TRANSACTIONS.key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
        .where(F.col("n_rows") > 1)
    )


# -- extracts, exports and bulk loads -------------------------------------------


def extract_day(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Distinct source transactions of the data day of ``run_date``, ordered by time."""
    return extract_day_rows(_src(spark, folder), data_day(run_date))


def order_by_time(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """One extracted day numbered by ascending timestamp, computed without a single-task sort."""
    rows = extract_day_rows(_src(spark, folder), as_date(day), order=False)
    return number_rows_by(rows, "transaction_dt", "position").select("position", *TX_COLUMNS)


def export_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Source transactions written as tab-separated extract files; returns the written lines."""
    path = _fresh_folder(spark, "export-transactions")
    delimited.export_delimited(_src(spark, folder), path, delimited.TRANSACTION_LINES)
    return delimited.read_lines(spark, path).select("line")


def export_rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Source rates written as tab-separated extract files; returns the written lines."""
    path = _fresh_folder(spark, "export-rates")
    delimited.export_delimited(_rates(spark, folder), path, delimited.RATE_LINES)
    return delimited.read_lines(spark, path).select("line")


def delimited_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Source transactions exported to text and loaded back; must equal the source."""
    path = _fresh_folder(spark, "round-trip")
    delimited.export_delimited(_src(spark, folder), path, delimited.TRANSACTION_LINES)
    return delimited.load_delimited(spark, path, delimited.TRANSACTION_LINES).select(*TX_COLUMNS)


def load_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction extract lines parsed by position into typed rows, with an ok flag."""
    lines = read_input(spark, folder, "txn_lines")
    parsed = delimited.parse_lines(lines, delimited.TRANSACTION_LINES)
    return parsed.select("file_name", "line_no", "ok", *TX_COLUMNS)


def load_rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rate file lines parsed by position into typed rows, with an ok flag."""
    lines = read_input(spark, folder, "rate_lines")
    parsed = delimited.parse_lines(lines, delimited.RATE_LINES)
    return parsed.select("file_name", "line_no", "ok", *delimited.RATE_LINES.names)


# -- staging jobs ---------------------------------------------------------------


def stage_transactions_day(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Staging after replacing the data day of ``run_date`` with its distinct valid source rows."""
    wh = warehouse_with_staging(spark, folder)
    staging.stage_transactions(wh, _src(spark, folder), [data_day(run_date)])
    return wh.read(TRANSACTIONS).select(*TX_COLUMNS)


def stage_rates_day(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Staged rates of the data day of ``run_date``; a repeated rate key refuses the day."""
    d = data_day(run_date)
    wh = Warehouse.scratch(spark)
    try:
        staging.stage_rates(wh, _rates(spark, folder), [d])
    except quality.KeyViolation:
        pass
    return wh.scan(RATES, d, d).select(*RATES.columns)


def stage_transaction_lines_day(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Staging after bulk-loading the day's transaction extract files."""
    wh = warehouse_with_staging(spark, folder)
    staging.stage_transaction_lines(wh, read_input(spark, folder, "txn_lines"), [as_date(day)])
    return wh.read(TRANSACTIONS).select(*TX_COLUMNS)


def stage_rate_lines_day(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Staged rates after bulk-loading the day's rate file; a repeated key refuses the day."""
    d = as_date(day)
    wh = Warehouse.scratch(spark)
    try:
        staging.stage_rate_lines(wh, read_input(spark, folder, "rate_lines"), [d])
    except quality.KeyViolation:
        pass
    return wh.scan(RATES, d, d).select(*RATES.columns)


def quarantine_transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dated source transactions that staging refuses, read back from the rejects table."""
    src = _src(spark, folder)
    wh = Warehouse.scratch(spark)
    staging.stage_transactions(wh, src, _data_days(src, "transaction_dt"))
    return reports.rejected_rows(wh, staging.TRANSACTIONS_SOURCE)


def quarantine_rate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source rates that staging refuses (NULLs, rates that do not fit), read back."""
    rates = _rates(spark, folder)
    wh = Warehouse.scratch(spark)
    staging.write_rate_rejects(wh, rates, _data_days(rates, "date_update"))
    return reports.rejected_rows(wh, staging.RATES_SOURCE)


def delete_day(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Staging after dropping one day partition."""
    wh = warehouse_with_staging(spark, folder)
    wh.drop_day(TRANSACTIONS, as_date(day))
    return wh.read(TRANSACTIONS).select(*TX_COLUMNS)


def recreate_table(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Row counts of the staging tables, the rate copy and the mart after resetting staging.

    The warehouse first holds the folder's staged transactions and mart and
    the staged rates of the data day of ``run_date`` with their time-ordered
    copy.  Recreating the transaction and rate tables empties them and the
    copy; the mart keeps its rows.
    """
    wh = warehouse_with_staging(spark, folder, with_mart=True)
    staging.stage_rates(wh, _rates(spark, folder), [data_day(run_date)], on_conflict="skip")
    wh.recreate_table(TRANSACTIONS)
    wh.recreate_table(RATES)
    counts = [
        wh.read(spec).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(spec.name).alias("table_name"), "n_rows")
        for spec in (TRANSACTIONS, RATES, layout.RATES_BY_TIME, MART)
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def scan_table(spark: SparkSession, folder: str, first_day: str = SCAN_FIRST_DAY, last_day: str = SCAN_LAST_DAY) -> DataFrame:
    """Staged transactions of an inclusive day range, read from those partitions only."""
    wh = warehouse_with_staging(spark, folder, days=(first_day, last_day))
    return wh.scan(TRANSACTIONS, first_day, last_day).select(*TX_COLUMNS)


def write_day_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions stored one partition per calendar day, read back with the day."""
    wh = warehouse_with_staging(spark, folder)
    return wh.read(TRANSACTIONS)


def write_clustered(spark: SparkSession, folder: str, n: int = BUCKETS) -> DataFrame:
    """Staged transactions stored in hash buckets of operation and time, each sorted by operation."""
    wh = Warehouse.scratch(spark)
    name = layout.write_clustered(wh, _staged_tx(spark, folder), "transactions_clustered", n)
    return layout.read_clustered(wh, name)


def write_time_ordered_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid rates stored as the primary rate table and, from the same rows, as a
    second copy by day sorted by publication time; returns the copy."""
    rates = _valid_rates(spark, folder)
    wh = Warehouse.scratch(spark)
    days = _data_days(rates, "date_update")
    wh.replace_days(RATES, rates, days)
    wh.write_time_ordered_copy(rates, days)
    return wh.read(layout.RATES_BY_TIME)


# -- mart jobs --------------------------------------------------------------------


def _mart_warehouse(spark: SparkSession, folder: str, run_date: str) -> Warehouse:
    d = data_day(run_date)
    wh = warehouse_with_staging(spark, folder, with_mart=True, days=(d, d))
    rates = quality.staged_rates(_rates(spark, folder).where(on_day("date_update", d)))
    wh.replace_days(RATES, rates, [d])
    return wh


def refresh_mart(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The mart after upserting the recomputed data day of ``run_date``."""
    wh = _mart_warehouse(spark, folder, run_date)
    mart.refresh_mart(wh, [data_day(run_date)], mode="upsert")
    return wh.read(MART)


def refresh_mart_replace(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The mart after rewriting the data day of ``run_date`` with exactly its recomputed rows."""
    wh = _mart_warehouse(spark, folder, run_date)
    mart.refresh_mart(wh, [data_day(run_date)], mode="replace")
    return wh.read(MART)


def daily_run(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """The mart after one scheduled run (both loads, then the mart day); unchanged if a load is refused."""
    wh = warehouse_with_staging(spark, folder, with_mart=True, days=(data_day(run_date), data_day(run_date)))
    try:
        runs.daily_run(wh, _src(spark, folder), _rates(spark, folder), run_date)
    except quality.KeyViolation:
        pass
    return wh.read(MART)


def backfill(
    spark: SparkSession,
    folder: str,
    first_run_date: str = BACKFILL_FIRST_RUN_DATE,
    last_run_date: str = BACKFILL_LAST_RUN_DATE,
) -> DataFrame:
    """The mart after loading and refreshing every data day of a run-date range in one job."""
    wh = warehouse_with_staging(spark, folder, with_mart=True)
    runs.backfill(wh, _src(spark, folder), _rates(spark, folder), first_run_date, last_run_date)
    return wh.read(MART)


# -- reports ----------------------------------------------------------------------


def unconverted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible foreign transactions that vanish from the mart for want of a same-day rate."""
    return reports.unconverted_transactions(_eligible(spark, folder), _base_rates(spark, folder))


def rate_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days with several base rates, and the extra mart rows they cause."""
    return reports.rate_fanout(_eligible(spark, folder), _base_rates(spark, folder))


def rate_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days in the rate table's range with no usable rate to the base currency."""
    return reports.rate_coverage_gaps(_rates(spark, folder), _base_rates(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per data day: source rows, distinct rows, staged rows and rejected rows."""
    return reports.load_reconciliation(_src(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected distinct source transactions per data day and first broken rule."""
    return reports.reject_summary(_src(spark, folder))


def line_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected distinct extract lines per file and first broken rule."""
    return reports.line_reject_summary(read_input(spark, folder, "txn_lines"))


def rate_line_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected distinct rate-file lines per file and first broken rule."""
    return reports.rate_line_reject_summary(read_input(spark, folder, "rate_lines"))


def refused_rate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Data days whose rate load is refused for a repeated rate key, with the keys involved."""
    return reports.refused_rate_days(_valid_rates(spark, folder))


def changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Data days whose staged rows differ from what the source now holds."""
    return reports.changed_days(quality.valid_transaction_rows(_src(spark, folder)), _staged_tx(spark, folder))


def _metrics_on_days_of(spark: SparkSession, folder: str, stored: DataFrame) -> DataFrame:
    """Fresh mart rows for the days ``stored`` holds, from those days' inputs only.

    A day's metrics depend on that day's transactions and rates alone, so
    the inputs are cut to the stored days (a short list of dates reaches the
    driver) before anything is computed.
    """
    days = sorted(r[0] for r in stored.select("date_update").distinct().collect() if r[0] is not None)
    if not days:
        return global_metrics(spark, folder).limit(0)
    tx = quality.staged_transactions(_src(spark, folder).where(dates.on_days("transaction_dt", days)))
    rates = quality.staged_rates(_rates(spark, folder).where(dates.on_days("date_update", days)))
    return metrics.global_metrics(tx, rates)


def mart_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh metrics against the stored mart, per day and currency, on the stored days."""
    stored = read_input(spark, folder, "mart_prior")
    return reports.mart_diff(_metrics_on_days_of(spark, folder, stored), stored)


def mart_rerun_diff(
    spark: SparkSession,
    folder: str,
    first_run_date: str = BACKFILL_FIRST_RUN_DATE,
    last_run_date: str = BACKFILL_LAST_RUN_DATE,
) -> DataFrame:
    """Mart rows that differ between a backfill and the same backfill run again.

    A standing idempotence check: the second run must leave exactly the mart
    the first one left, so the result is empty.  The first mart is cut from
    its lineage before the second run overwrites its days.
    """
    wh = warehouse_with_staging(spark, folder, with_mart=True)
    txn, rates = _src(spark, folder), _rates(spark, folder)
    runs.backfill(wh, txn, rates, first_run_date, last_run_date)
    first = wh.read(MART).checkpoint()
    runs.backfill(wh, txn, rates, first_run_date, last_run_date)
    return reports.mart_snapshot_diff(first, wh.read(MART))


def stale_mart_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart rows that an upsert keeps although their group no longer exists."""
    stored = read_input(spark, folder, "mart_prior")
    return reports.stale_mart_groups(_metrics_on_days_of(spark, folder, stored), stored)



# -- across days ------------------------------------------------------------------


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid dated source transactions in staging form, for results that repeated rows don't change."""
    return quality.valid_transaction_rows(_src(spark, folder))


def mart_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible transactions at the rate in force at their moment, against the mart's totals."""
    return revaluation.revaluation(_eligible(spark, folder), _rates(spark, folder), global_metrics(spark, folder))


def mart_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The base rates behind each converted mart row: how many, lowest and highest."""
    return revaluation.rate_audit(filters.eligible_transactions(_log(spark, folder)), _base_rates(spark, folder))


def operation_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per operation: when it began, completed or was charged back, and where it stands."""
    return activity.operation_lifecycle(_log(spark, folder))


def net_of_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Mart totals with the part that was charged back later, and what remains."""
    return activity.net_of_chargebacks(_converted(spark, folder), _log(spark, folder))


def sender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Senders by the week of their first payment, and how many return in each later week."""
    return activity.sender_retention(filters.eligible_transactions(_log(spark, folder)))


def active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders of the last 1, 7 and 30 days for each mart row."""
    rows = conversion.convert_to_base(filters.eligible_transactions(_log(spark, folder)), _base_rates(spark, folder))
    return activity.active_senders(rows)


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statement of every account and currency: in, out and balance."""
    return activity.account_statement(_eligible(spark, folder))


def operation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Operations in each status at the end of each day, and since when the oldest has not moved."""
    return activity.operation_backlog(_log(spark, folder))


def payment_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted payment with what its sender did in the 24 hours before it."""
    return activity.payment_velocity(_eligible(spark, folder))


def pseudonymised_copy(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Staged transactions stored for analysts, with accounts and operations under pseudonyms."""
    wh = Warehouse.scratch(spark)
    analysts.write_pseudonymised(wh, _staged_tx(spark, folder), secret)
    return wh.read(TRANSACTIONS).select(*TX_COLUMNS)
