"""Staging loads: replace data days of the staging tables with clean source rows.

A load is planned first and committed second.  Planning reads the source
days, removes exact repeats, classifies every row as staged or rejected,
cuts the lineage by writing the classified rows as a Parquet work table in
the shared work folder (so the checks and every write see the same rows
even if executors are lost, and the per-day checks read two columns), and
runs the checks that can refuse a day.  Only then does committing replace
the staged days and their rejects.  A failed plan writes nothing.  The work
table is removed once the plan is committed or refused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.dates import as_date, day_of, in_days
from fxmart.functions.text import is_uuid
from fxmart.operators.quality import (
    KeyViolation,
    any_null,
    classify_rates,
    classify_transactions,
    rate_fits,
    source_spelling,
    staged_transaction_columns,
    text_fits,
    transaction_reject_rule,
)
from fxmart.plans.warehouse import Warehouse, remove_work_table, work_table
from fxmart.schemas import RATES, REJECTS, STAGED_RATE, TRANSACTIONS
from fxmart.sources.delimited import RATE_LINES, TRANSACTION_LINES, format_line, parse_lines

TRANSACTIONS_SOURCE = "transactions"
RATES_SOURCE = "currencies"
# Data day of an extract file: the last ISO date in its path, before the file name or extension.
FILE_DAY_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})(/[^/]*|\.[^/.]*)$"


def _days(days: Iterable[dt.date | str]) -> list[dt.date]:
    return sorted({as_date(d) for d in days})


def _restrict(df: DataFrame, ts_col: str, days: list[dt.date]) -> DataFrame:
    """Rows on the given days: a pushed-down time range, then an exact day list."""
    rows = df.where(in_days(ts_col, days[0], days[-1]))
    if len(days) != (days[-1] - days[0]).days + 1:
        rows = rows.where(day_of(ts_col).isin(days))
    return rows


def _day_counts(df: DataFrame, day_col: str, flag: Column) -> tuple[set[dt.date], set[dt.date]]:
    """Days holding rows where ``flag`` is true and days holding rows where it is false.

    One small aggregate: a row per day reaches the driver, never table rows.
    """
    rows = df.groupBy(day_col).agg(
        F.max(flag.cast("int")).alias("any_true"), F.min(flag.cast("int")).alias("any_false")
    ).collect()
    yes = {r[0] for r in rows if r["any_true"] == 1}
    no = {r[0] for r in rows if r["any_false"] == 0}
    return yes, no


@dataclass
class LoadPlan:
    """A checked load of some data days, cut from its source lineage, ready to commit.

    ``staged`` and ``rejects`` are in stored-table layout; ``days`` are the
    days to replace; ``refused`` maps days the load refuses to a reason and
    are neither in ``days`` nor written.  ``work_path`` is the work table
    the frames read; :meth:`release` removes it.  ``by_day`` says that the
    staged rows of a day already lie together.
    """

    source_table: str
    days: list[dt.date]
    staged: DataFrame
    rejects: DataFrame
    staged_days: set[dt.date]
    reject_days: set[dt.date]
    refused: dict[dt.date, str] = field(default_factory=dict)
    work_path: str | None = None
    by_day: bool = False

    def release(self) -> None:
        """Remove the plan's work table; ``staged`` and ``rejects`` can no longer be read."""
        if self.work_path:
            remove_work_table(self.staged.sparkSession, self.work_path)
            self.work_path = None

    def commit(self, wh: Warehouse) -> None:
        """Replace the planned days of staging and rejects; other days stay."""
        if not self.days:
            return
        spec = TRANSACTIONS if self.source_table == TRANSACTIONS_SOURCE else RATES
        wh.replace_days(spec, self.staged, self.days, written_days=self.staged_days, by_day=self.by_day)
        if spec is RATES:
            wh.write_time_ordered_copy(self.staged, self.days)
        wh.replace_days(
            REJECTS, self.rejects, self.days, written_days=self.reject_days, source_table=self.source_table
        )


def _reject_rows(df: DataFrame, raw_line: Column, source_table: str, day_col: str = "day") -> DataFrame:
    return df.select(
        raw_line.alias("raw_line"),
        F.col("reason"),
        (F.col("file_name") if "file_name" in df.columns else F.lit(None).cast("string")).alias("file_name"),
        (F.col("line_no") if "line_no" in df.columns else F.lit(None).cast("bigint")).alias("line_no"),
        F.lit(source_table).alias("source_table"),
        F.col(day_col).alias("load_day"),
    )


def plan_transaction_load(source: DataFrame, days: Iterable[dt.date | str]) -> LoadPlan:
    """Plan the staging of source transactions for ``days``.

    Distinct source rows of the days are staged when valid (UUID operation
    id, lower-cased; required values present; texts within their byte
    limits) and rejected with the first broken rule otherwise.  Rows that
    share only a key all stay.  One shuffle by time brings equal rows together
    and the rows of a day too, so that writing the days needs no other.
    """
    days = _days(days)
    if not days:
        empty = source.limit(0)
        return LoadPlan(TRANSACTIONS_SOURCE, [], empty, empty, set(), set())
    in_time = _restrict(source, "transaction_dt", days).repartitionByRange("transaction_dt", "operation_id")
    classified, path = work_table(classify_transactions(in_time), "load-transactions")
    valid_days, reject_days = _day_counts(classified, "day", F.col("reason").isNull())
    staged = classified.where(F.col("reason").isNull()).select(*staged_transaction_columns(), source_spelling(), "day")
    rejects = _reject_rows(
        classified.where(F.col("reason").isNotNull()), format_line(TRANSACTION_LINES), TRANSACTIONS_SOURCE
    )
    return LoadPlan(TRANSACTIONS_SOURCE, days, staged, rejects, valid_days, reject_days, work_path=path, by_day=True)


def rate_key_conflicts(valid_rates: DataFrame) -> DataFrame:
    """Rate keys held by two or more distinct valid rows, with ``n_rows`` and ``day``."""
    return (
        valid_rates.groupBy(*RATES.key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(*RATES.key, "n_rows", day_of("date_update").alias("day"))
    )


def _rate_day_summary(classified: DataFrame) -> tuple[dict[dt.date, str], set[dt.date], set[dt.date]]:
    """Refused days, days with staged rates and days with rejects, from one per-day aggregate.

    A day is refused when its valid rows outnumber their distinct rate keys.
    """
    valid = F.col("reason").isNull()
    rows = classified.groupBy("day").agg(
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count_distinct(*[F.when(valid, F.col(k)) for k in RATES.key]).alias("n_keys"),
        F.count(F.when(~valid, 1)).alias("n_rejected"),
    ).collect()
    refused = {r["day"]: "repeated rate key" for r in rows if r["n_valid"] != r["n_keys"]}
    staged = {r["day"] for r in rows if r["n_valid"] > 0}
    rejected = {r["day"] for r in rows if r["n_rejected"] > 0}
    return refused, staged, rejected


def plan_rate_load(source: DataFrame, days: Iterable[dt.date | str]) -> LoadPlan:
    """Plan the staging of source rates for ``days``.

    Distinct source rates are rounded to two decimals (halves away from
    zero); a NULL or a rounded rate outside (-10, 10) is rejected.  A day on
    which two valid rows share a rate key is refused as a whole: it is left
    out of the plan and reported in ``refused``.
    """
    days = _days(days)
    if not days:
        empty = source.limit(0)
        return LoadPlan(RATES_SOURCE, [], empty, empty, set(), set())
    classified, path = work_table(classify_rates(_restrict(source, "date_update", days)), "load-rates")
    refused, staged_days, reject_days = _rate_day_summary(classified)
    ok_days = [d for d in days if d not in refused]
    kept = classified.where(F.col("day").isin(ok_days)) if refused else classified
    staged_days, reject_days = staged_days - set(refused), reject_days - set(refused)
    staged = kept.where(F.col("reason").isNull()).select(*RATES.columns, "day")
    raw = kept.where(F.col("reason").isNotNull()).withColumn("currency_with_div", F.col("raw_rate"))
    rejects = _reject_rows(raw, format_line(RATE_LINES), RATES_SOURCE)
    return LoadPlan(RATES_SOURCE, ok_days, staged, rejects, staged_days, reject_days, refused, path)


def write_rate_rejects(wh: Warehouse, source: DataFrame, days: Iterable[dt.date | str]) -> set[dt.date]:
    """Quarantine the rate rows of ``days`` that do not load, whatever the key checks decide.

    Replaces the rate rejects of each day; returns the days holding rejects.
    """
    days = _days(days)
    if not days:
        return set()
    classified, path = work_table(classify_rates(_restrict(source, "date_update", days)), "rate-rejects")
    raw = classified.where(F.col("reason").isNotNull()).withColumn("currency_with_div", F.col("raw_rate"))
    reject_days = _day_counts(classified, "day", F.col("reason").isNotNull())[0]
    try:
        wh.replace_days(
            REJECTS, _reject_rows(raw, format_line(RATE_LINES), RATES_SOURCE), days,
            written_days=reject_days, source_table=RATES_SOURCE,
        )
    finally:
        remove_work_table(wh.spark, path)
    return reject_days


def stage_transactions(wh: Warehouse, source: DataFrame, days: Iterable[dt.date | str]) -> LoadPlan:
    """Replace the given days of staged transactions and their rejects."""
    plan = plan_transaction_load(source, days)
    try:
        plan.commit(wh)
    finally:
        plan.release()
    return plan


def stage_rates(wh: Warehouse, source: DataFrame, days: Iterable[dt.date | str], on_conflict: str = "raise") -> LoadPlan:
    """Replace the given days of staged rates and their rejects.

    With ``on_conflict="raise"`` a refused day fails the whole load before
    anything is written; with ``"skip"`` refused days are left unchanged and
    the others load.
    """
    plan = plan_rate_load(source, days)
    try:
        if plan.refused and on_conflict == "raise":
            raise KeyViolation(f"rate key repeats on {sorted(plan.refused)}; nothing written")
        plan.commit(wh)
    finally:
        plan.release()
    return plan


# -- bulk loads of extract lines ---------------------------------------------------


def file_day(file_name: Column | str = "file_name") -> Column:
    """Data day of an extract file, from its path."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.nullif(F.regexp_extract(col, FILE_DAY_PATTERN, 1), F.lit("")))


def distinct_lines(lines: DataFrame, per: str = "day") -> DataFrame:
    """Equal lines of one data day (or one file, ``per="file"``) count once.

    The first file name and line number of each distinct text are kept to
    point at it in rejects.
    """
    keys = ["_file_day", "line"] if per == "day" else ["_file_day", "file_name", "line"]
    return (
        lines.withColumn("_file_day", file_day("file_name"))
        .groupBy(*keys)
        .agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
        .select(
            F.col("_first.file_name").alias("file_name"),
            F.col("_first.line_no").alias("line_no"),
            "line",
            F.col("_file_day").alias("day"),
        )
    )


def transaction_line_rule() -> Column:
    """First rule a transaction extract line breaks, or NULL when it loads.

    Order: ``fields``, ``parse``, ``null``, ``uuid``, ``length``, ``day``
    (timestamp missing or not on the file's day).
    """
    row_rule = transaction_reject_rule()
    return F.coalesce(
        F.col("parse_rule"),
        row_rule,
        F.when(F.col("transaction_dt").isNull() | (day_of("transaction_dt") != F.col("day")), F.lit("day")),
    )


def classify_transaction_lines(lines: DataFrame, per: str = "day") -> DataFrame:
    """Distinct extract lines with their file's ``day``, parsed values and ``reason``."""
    parsed = parse_lines(distinct_lines(lines, per), TRANSACTION_LINES)
    return parsed.withColumn("reason", transaction_line_rule())


def _restrict_files(lines: DataFrame, days: list[dt.date]) -> DataFrame:
    return lines.where(file_day("file_name").isin(days))


def plan_transaction_lines_load(lines: DataFrame, days: Iterable[dt.date | str]) -> LoadPlan:
    """Plan a bulk load of transaction extract files for ``days``.

    Lines that do not parse, break a staging rule or are dated off their
    file's day are rejected with the line text; valid rows are distinct
    again after parsing.
    """
    days = _days(days)
    classified, path = work_table(classify_transaction_lines(_restrict_files(lines, days)), "load-transaction-lines")
    good = classified.where(F.col("reason").isNull()).select(*staged_transaction_columns(), "day").distinct()
    staged_days, reject_days = _day_counts(classified, "day", F.col("reason").isNull())
    rejects = _reject_rows(classified.where(F.col("reason").isNotNull()), F.col("line"), TRANSACTIONS_SOURCE)
    return LoadPlan(TRANSACTIONS_SOURCE, days, good, rejects, staged_days, reject_days, work_path=path)


def stage_transaction_lines(wh: Warehouse, lines: DataFrame, days: Iterable[dt.date | str]) -> LoadPlan:
    """Bulk-load extract lines of the given days into staging and rejects."""
    plan = plan_transaction_lines_load(lines, days)
    try:
        plan.commit(wh)
    finally:
        plan.release()
    return plan


def rate_line_rule() -> Column:
    """First rule a rate line breaks: ``fields``, ``parse``, ``null``, ``range``, ``day``; NULL when it loads."""
    rounded = F.round(F.col("currency_with_div"), 2)
    return F.coalesce(
        F.col("parse_rule"),
        F.when(any_null(RATES.not_null), F.lit("null")),
        F.when(~rate_fits(rounded), F.lit("range")),
        F.when(day_of("date_update") != F.col("day"), F.lit("day")),
    )


# Staging rounds rates to 2 decimals, halves away from zero, which the third decimal decides; later ones are cut off.
STAGING_RATE_LINES = RATE_LINES.with_parse(38, 3, None)


def classify_rate_lines(lines: DataFrame, per: str = "day") -> DataFrame:
    """Distinct rate-file lines with their file's ``day``, exact parsed values and ``reason``."""
    parsed = parse_lines(distinct_lines(lines, per), STAGING_RATE_LINES)
    return parsed.withColumn("reason", rate_line_rule())


def plan_rate_lines_load(lines: DataFrame, days: Iterable[dt.date | str]) -> LoadPlan:
    """Plan a bulk load of rate files for ``days``; a day with a repeated key is refused.

    Equal lines count once; two different accepted lines with one key refuse
    their day, even if they spell the same rate.
    """
    days = _days(days)
    classified, path = work_table(classify_rate_lines(_restrict_files(lines, days)), "load-rate-lines")
    accepted = (
        classified.where(F.col("reason").isNull())
        .select("date_update", "currency_code", "currency_code_with", "currency_with_div", "day")
    )
    refused = {r["day"]: "repeated rate key" for r in rate_key_conflicts(accepted).select("day").distinct().collect()}
    ok_days = [d for d in days if d not in refused]
    kept = classified.where(F.col("day").isin(ok_days))
    staged = (
        accepted.where(F.col("day").isin(ok_days))
        .withColumn("currency_with_div", F.round(F.col("currency_with_div"), 2).cast(STAGED_RATE))
        .select(*RATES.columns, "day")
    )
    staged_days, reject_days = _day_counts(kept, "day", F.col("reason").isNull())
    rejects = _reject_rows(kept.where(F.col("reason").isNotNull()), F.col("line"), RATES_SOURCE)
    return LoadPlan(RATES_SOURCE, ok_days, staged, rejects, staged_days, reject_days, refused, path)


def stage_rate_lines(wh: Warehouse, lines: DataFrame, days: Iterable[dt.date | str], on_conflict: str = "raise") -> LoadPlan:
    """Bulk-load rate files of the given days; see :func:`stage_rates` for ``on_conflict``."""
    plan = plan_rate_lines_load(lines, days)
    try:
        if plan.refused and on_conflict == "raise":
            raise KeyViolation(f"rate key repeats on {sorted(plan.refused)}; nothing written")
        plan.commit(wh)
    finally:
        plan.release()
    return plan


__all__ = [
    "LoadPlan",
    "classify_rate_lines",
    "classify_transaction_lines",
    "distinct_lines",
    "file_day",
    "is_uuid",
    "plan_rate_lines_load",
    "plan_rate_load",
    "plan_transaction_lines_load",
    "plan_transaction_load",
    "rate_key_conflicts",
    "stage_rate_lines",
    "stage_rates",
    "stage_transaction_lines",
    "stage_transactions",
    "text_fits",
]
