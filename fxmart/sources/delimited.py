"""Headerless tab-separated extracts: distributed export and load by position.

The format is the one bulk loads exchange: one row per line, fields in table
column order joined by single tabs, the null token for NULL and backslash
escapes for backslash, tab, newline and carriage return (see
:mod:`fxmart.functions.text`).  Export is a ``write.text`` of lines built with
column functions; load is a ``read.text`` (or any DataFrame of lines) parsed
with column functions.  No row passes through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.functions.text import (
    decode_text,
    encode_field,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    strip_one_cr,
)
from fxmart.schemas import NULL_TOKEN, RATE_SOURCE_SCHEMA, TRANSACTIONS_SCHEMA


@dataclass(frozen=True)
class LineFormat:
    """Field names and kinds of one extract, in position order.

    ``kinds`` holds ``text``, ``integer``, ``timestamp`` or ``decimal``;
    decimals are written with ``scale`` places and parsed exactly into
    ``DECIMAL(parse_precision, parse_scale)``, failing with more than
    ``max_fraction`` fraction digits when that is set.
    """

    names: tuple[str, ...]
    kinds: tuple[str, ...]
    scale: int = 4
    parse_precision: int = 8
    parse_scale: int = 4
    max_fraction: int | None = 4

    def with_parse(self, precision: int, scale: int, max_fraction: int | None) -> "LineFormat":
        return LineFormat(self.names, self.kinds, self.scale, precision, scale, max_fraction)


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, (T.LongType, T.IntegerType)):
        return "integer"
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return "timestamp"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    raise ValueError(f"no extract encoding for {dt}")


def format_of(schema: T.StructType, **kw) -> LineFormat:
    return LineFormat(tuple(f.name for f in schema.fields), tuple(_kind(f.dataType) for f in schema.fields), **kw)


# Transaction extracts: the nine staging columns.
TRANSACTION_LINES = format_of(TRANSACTIONS_SCHEMA)
# Rate extracts: four fields, rates written with four decimals and read exactly up to four.
RATE_LINES = format_of(RATE_SOURCE_SCHEMA)


def format_line(fmt: LineFormat, null_token: str = NULL_TOKEN) -> Column:
    """One extract line per row: encoded fields joined by tabs.

    NULLs are replaced by the token before joining, since ``concat_ws``
    would skip them.
    """
    return F.concat_ws(
        "\t", *[encode_field(F.col(n), k, null_token, fmt.scale) for n, k in zip(fmt.names, fmt.kinds)]
    )


def export_delimited(df: DataFrame, path: str, fmt: LineFormat, null_token: str = NULL_TOKEN) -> None:
    """Write ``df`` as headerless tab-separated text files under ``path`` (a new folder).

    Each task writes its own part file; nothing is gathered in one process.
    """
    df.select(format_line(fmt, null_token).alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``, split on ``\\n`` only.

    A trailing carriage return stays on its line, so the parser can apply
    its one-trailing-CR rule itself.  ``file_name`` is the path of the file
    each line came from.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def _decode(raw: Column, kind: str, fmt: LineFormat, null_token: str) -> Column:
    """Typed value of one raw field; NULL for the null token or a field that does not parse."""
    is_null = raw == null_token
    if kind == "text":
        return decode_text(raw, null_token)
    if kind == "integer":
        v = parse_integer(raw)
    elif kind == "timestamp":
        v = parse_timestamp(raw)
    else:
        v = parse_decimal(raw, fmt.parse_precision, fmt.parse_scale, fmt.max_fraction)
    return F.when(~is_null, v)


def parse_lines(lines: DataFrame, fmt: LineFormat, line_col: str = "line", null_token: str = NULL_TOKEN) -> DataFrame:
    """Parse extract lines by position.

    Adds ``ok`` and ``parse_rule`` (``fields`` when the line does not split
    into exactly the expected number of fields after dropping one trailing
    carriage return, ``parse`` when a number or timestamp does not parse,
    NULL when the line parses) and one typed column per field, all NULL for
    a line that fails.  Other columns of ``lines`` are kept.

    The work is staged in three projections (split, decode each field once,
    then check the line) so that no field is decoded twice; Spark keeps
    them apart because the decoding expressions are not cheap to repeat.
    """
    n = len(fmt.names)
    keep = list(lines.columns)
    split = lines.select(*keep, F.split(strip_one_cr(F.col(line_col)), "\t", -1).alias("_parts"))
    decoded = split.select(
        *keep,
        "_parts",
        *[
            _decode(F.get(F.col("_parts"), i), kind, fmt, null_token).alias(f"_v{i}")
            for i, kind in enumerate(fmt.kinds)
        ],
    )
    failed = F.lit(False)
    for i, kind in enumerate(fmt.kinds):
        if kind != "text":
            raw = F.get(F.col("_parts"), i)
            failed = failed | (raw.isNotNull() & (raw != null_token) & F.col(f"_v{i}").isNull())
    rule = F.when(F.size("_parts") != n, F.lit("fields")).when(failed, F.lit("parse"))
    checked = decoded.select(*keep, *[F.col(f"_v{i}") for i in range(n)], rule.alias("parse_rule"))
    ok = F.col("parse_rule").isNull()
    return checked.select(
        *keep,
        ok.alias("ok"),
        "parse_rule",
        *[F.when(ok, F.col(f"_v{i}")).alias(name) for i, name in enumerate(fmt.names)],
    )


def load_delimited(spark: SparkSession, path: str, fmt: LineFormat, null_token: str = NULL_TOKEN) -> DataFrame:
    """Read extract files under ``path`` and parse them (see :func:`parse_lines`)."""
    return parse_lines(read_lines(spark, path), fmt, null_token=null_token)
