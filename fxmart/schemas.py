"""Table specifications: schemas, keys, timestamp columns and load rules.

A :class:`TableSpec` carries everything the generic jobs need to know about a
table: its columns in load order, the timestamp that decides a row's data day,
its key, the columns that must hold a value and the byte limits of its text
columns.  Column order matters because delimited extracts bind by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Currency code of the base currency that the mart reports in.
BASE_CURRENCY = 420
# Status of a completed transaction, matched exactly.
DONE_STATUS = "done"
# Transaction type that the mart never counts, matched exactly.
EXCLUDED_TYPE = "authorisation"
# Null marker of the tab-separated extract format.
NULL_TOKEN = "\\N"

MONEY = T.DecimalType(16, 2)
# Partition columns that hold text; all others hold dates.
_TEXT_PARTITIONS = ("source_table", "job")
STAGED_RATE = T.DecimalType(3, 2)
SOURCE_RATE = T.DecimalType(8, 4)
CONVERTED_AMOUNT = T.DecimalType(24, 2)


@dataclass(frozen=True)
class TableSpec:
    """Static description of one table.

    ``name`` is the catalog table name, ``schema`` the data columns in load
    order, ``ts_col`` the timestamp whose calendar date is the row's data day,
    ``partition`` the partition column(s) appended after the data columns and
    ``sort_by`` the order of rows within a partition's files.  ``stored_only``
    columns are kept with the rows for the loads' own use and are not part of
    what a reader of the table sees.
    """

    name: str
    schema: T.StructType
    ts_col: str | None
    partition: tuple[str, ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    byte_limits: dict[str, int] = field(default_factory=dict)
    enforce_key: bool = False
    sort_by: tuple[str, ...] = ()
    stored_only: tuple[T.StructField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_types(self) -> dict[str, T.DataType]:
        return {p: T.StringType() if p in _TEXT_PARTITIONS else T.DateType() for p in self.partition}


TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
    ]
)

RATE_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("currency_code_with", T.LongType()),
        T.StructField("currency_with_div", SOURCE_RATE),
    ]
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.LongType()),
        T.StructField("currency_code_with", T.LongType()),
        T.StructField("currency_with_div", STAGED_RATE),
    ]
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_from", T.LongType()),
        T.StructField("amount_total", MONEY),
        T.StructField("cnt_transactions", T.LongType()),
        T.StructField("avg_transactions_per_account", MONEY),
        T.StructField("cnt_accounts_make_transactions", T.LongType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("raw_line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

TRANSACTIONS = TableSpec(
    name="transactions",
    schema=TRANSACTIONS_SCHEMA,
    ts_col="transaction_dt",
    partition=("day",),
    key=("operation_id", "status", "transaction_dt"),
    not_null=(
        "operation_id",
        "account_number_from",
        "account_number_to",
        "currency_code",
        "country",
        "status",
        "transaction_type",
        "amount",
    ),
    byte_limits={"country": 2000, "status": 500, "transaction_type": 500},
    enforce_key=False,
    sort_by=("transaction_dt",),
    # The id as the source spells it, where lower-casing changed it.
    stored_only=(T.StructField("source_operation_id", T.StringType()),),
)

RATES = TableSpec(
    name="currencies",
    schema=RATES_SCHEMA,
    ts_col="date_update",
    partition=("day",),
    key=("date_update", "currency_code", "currency_code_with"),
    not_null=("date_update", "currency_code", "currency_code_with", "currency_with_div"),
    enforce_key=True,
    sort_by=("currency_code", "currency_code_with", "date_update"),
)

RATES_BY_TIME = TableSpec(
    name="currencies_by_time",
    schema=RATES_SCHEMA,
    ts_col="date_update",
    partition=("day",),
    key=RATES.key,
    sort_by=("date_update",),
)

MART = TableSpec(
    name="global_metrics",
    schema=MART_SCHEMA,
    ts_col=None,
    partition=("date_update",),
    key=("date_update", "currency_from"),
    not_null=(
        "currency_from",
        "amount_total",
        "cnt_transactions",
        "avg_transactions_per_account",
        "cnt_accounts_make_transactions",
    ),
)

REJECTS = TableSpec(
    name="rejects",
    schema=REJECTS_SCHEMA,
    ts_col=None,
    partition=("source_table", "load_day"),
)

RUN_LOG_SCHEMA = T.StructType([T.StructField("completed_at", T.TimestampNTZType())])

RUN_LOG = TableSpec(
    name="run_log",
    schema=RUN_LOG_SCHEMA,
    ts_col=None,
    partition=("job", "data_day"),
)
