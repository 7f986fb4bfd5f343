"""Load-time checks: exact repeats, type conformance, not-null rules, keys.

Every check is a column expression or a grouped DataFrame, so a load can
classify all of its rows in one pass and send good and bad rows to different
tables without collecting anything on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of
from fxmart.functions.text import byte_length, is_uuid
from fxmart.schemas import RATES, STAGED_RATE, TRANSACTIONS, TableSpec

# Rounded rates must lie strictly inside this range to fit DECIMAL(3,2).
RATE_LIMIT = 10


class KeyViolation(ValueError):
    """Raised when an enforced key repeats; nothing has been written."""


class NotNullViolation(ValueError):
    """Raised when rows break a not-null rule of a table that must refuse them."""


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column, NULLs included, count once.

    This runs before any type conversion, so rows that differ only in the
    case or spacing of a text value stay apart.
    """
    return df.distinct()


def any_null(cols: list[str] | tuple[str, ...]) -> Column:
    """True when any of ``cols`` is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``df`` that break a not-null rule of ``spec``."""
    return df.where(any_null(spec.not_null))


def assert_not_null(df: DataFrame, spec: TableSpec) -> None:
    """Refuse a set of rows that breaks a not-null rule of ``spec`` (used before mart writes)."""
    bad = check_not_null(df, spec).limit(1).collect()
    if bad:
        raise NotNullViolation(f"{spec.name}: row breaks a not-null rule: {bad[0]}")


def null_counts_by_day(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per data day and column, the rows holding a NULL where ``spec`` requires a value."""
    # All columns are counted in one pass; a row per day is left to be turned into rows per column.
    counts = df.groupBy(day_of(spec.ts_col).alias("day")).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null])
    return counts.unpivot("day", list(spec.not_null), "column_name", "null_rows").where("null_rows > 0")


def text_fits(spec: TableSpec = TRANSACTIONS) -> Column:
    """True when no text column exceeds its byte limit (NULLs fit)."""
    cond = F.lit(True)
    for c, limit in spec.byte_limits.items():
        cond = cond & F.coalesce(byte_length(c) <= limit, F.lit(True))
    return cond


def conform_transaction_types(df: DataFrame) -> DataFrame:
    """Staging-type view of source transactions, with a ``fits`` flag.

    ``operation_id_staged`` is the id lower-cased when it has the UUID form,
    else NULL.  A NULL never breaks the fit here; the not-null rules are a
    separate check.
    """
    uuid_ok = F.coalesce(is_uuid("operation_id"), F.lit(True))
    return df.select(
        "operation_id",
        F.when(is_uuid("operation_id"), F.lower("operation_id")).alias("operation_id_staged"),
        "country",
        "status",
        "transaction_type",
        "transaction_dt",
        (uuid_ok & text_fits(TRANSACTIONS)).alias("fits"),
    )


def transaction_reject_rule(spec: TableSpec = TRANSACTIONS) -> Column:
    """First load rule a source transaction breaks, or NULL when it loads.

    Rules are checked in order: ``null`` (a NULL outside the timestamp),
    ``uuid`` (operation id not in 8-4-4-4-12 hex form) and ``length`` (a text
    over its UTF-8 byte limit).
    """
    return (
        F.when(any_null(spec.not_null), F.lit("null"))
        .when(~is_uuid("operation_id"), F.lit("uuid"))
        .when(~text_fits(spec), F.lit("length"))
    )


def staged_transaction_columns() -> list[Column]:
    """Source columns in staging form: operation id lower-cased, the rest unchanged."""
    return [F.lower("operation_id").alias("operation_id")] + [F.col(c) for c in TRANSACTIONS.columns[1:]]


def source_spelling() -> Column:
    """The operation id of a source row if staging it changes its spelling, else NULL.

    Two source rows that differ only in capitals are two staged rows that look
    alike; a load that adds rows to a day tells them apart by this.
    """
    return F.when(F.col("operation_id") != F.lower("operation_id"), F.col("operation_id")).alias("source_operation_id")


def classify_transaction_rows(df: DataFrame) -> DataFrame:
    """Source rows with a timestamp, repeats kept, each with its data ``day`` and reject ``reason``.

    ``reason`` is NULL for rows that load.  Rows with a NULL timestamp belong
    to no day and are left out.
    """
    rows = df.where(F.col("transaction_dt").isNotNull())
    return rows.select("*", day_of("transaction_dt").alias("day"), transaction_reject_rule().alias("reason"))


def classify_transactions(df: DataFrame) -> DataFrame:
    """The distinct rows of :func:`classify_transaction_rows`."""
    return classify_transaction_rows(distinct_rows(df.select(*TRANSACTIONS.columns)))


def staged_transactions(df: DataFrame) -> DataFrame:
    """Distinct valid source transactions in staging form (no ``day`` column)."""
    classified = classify_transactions(df)
    return classified.where(F.col("reason").isNull()).select(*staged_transaction_columns())


def valid_transaction_rows(df: DataFrame) -> DataFrame:
    """Valid dated source transactions in staging form, repeats kept.

    Classification looks at one row at a time, so these rows form the same
    set as :func:`staged_transactions`; a comparison that groups whole rows
    itself can skip the separate repeat-removal shuffle.
    """
    rows = df.select(*TRANSACTIONS.columns).where(F.col("transaction_dt").isNotNull())
    return rows.where(transaction_reject_rule().isNull()).select(*staged_transaction_columns())


def rounded_rate(c: Column | str = "currency_with_div") -> Column:
    """Rate rounded to two decimals, halves away from zero."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2)


def rate_fits(rounded: Column) -> Column:
    return (rounded > -RATE_LIMIT) & (rounded < RATE_LIMIT)


def conform_rate_types(df: DataFrame) -> DataFrame:
    """Source rates with ``rate_staged`` (DECIMAL(3,2), NULL when it does not fit) and ``fits``."""
    r = rounded_rate()
    staged = F.when(rate_fits(r), r.cast(STAGED_RATE))
    return df.select(
        "date_update",
        "currency_code",
        "currency_code_with",
        "currency_with_div",
        staged.alias("rate_staged"),
        staged.isNotNull().alias("fits"),
    )


def rate_reject_rule() -> Column:
    """First load rule a source rate breaks: ``null`` or ``range``; NULL when it loads."""
    return F.when(any_null(RATES.not_null), F.lit("null")).when(~rate_fits(rounded_rate()), F.lit("range"))


def classify_rates(df: DataFrame) -> DataFrame:
    """Distinct source rates with their data ``day``, staged rate and reject ``reason``.

    Exact repeats are removed before rounding, so two raw rates that round
    alike stay two rows.
    """
    rows = distinct_rows(df.select(*[c for c in RATES.columns]))
    return rows.select(
        "date_update",
        "currency_code",
        "currency_code_with",
        F.col("currency_with_div").alias("raw_rate"),
        F.when(rate_fits(rounded_rate()), rounded_rate().cast(STAGED_RATE)).alias("currency_with_div"),
        day_of("date_update").alias("day"),
        rate_reject_rule().alias("reason"),
    )


def staged_rates(df: DataFrame) -> DataFrame:
    """Distinct valid source rates rounded to the staging type, with their ``day``."""
    return (
        classify_rates(df)
        .where(F.col("reason").isNull())
        .select(*RATES.columns, "day")
    )


def duplicate_keys(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Keys held by more than one row, with ``n_rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_primary_key(df: DataFrame, keys: list[str] | tuple[str, ...], enforce: bool) -> DataFrame:
    """Report repeated keys; when ``enforce`` is set, raise before anything is written."""
    dups = duplicate_keys(df, keys)
    if enforce:
        found = dups.limit(1).collect()
        if found:
            raise KeyViolation(f"key {tuple(keys)} repeats: {found[0].asDict()}")
    return dups
