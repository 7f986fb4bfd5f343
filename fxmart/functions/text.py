"""Text rules: the tab-separated extract format and load-time text checks.

Extract lines are headerless, one row per line, fields in table column order
joined by single tabs.  A NULL is written as the null token (``\\N``).  Inside
text, backslash, tab, newline and carriage return are written as ``\\\\``,
``\\t``, ``\\n`` and ``\\r``; everything else, outer spaces and empty strings
included, is written as is.  All of it is built from Spark column functions
so that encoding and decoding run inside the JVM, in whole-stage codegen
where Spark can, and scale with the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxmart.schemas import NULL_TOKEN

# Operation ids: 32 hex digits in 8-4-4-4-12 groups, either case, nothing else.
# \A and \z anchor the whole value; Java's $ would also accept a trailing newline.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# Integers in the extract: optional minus and digits.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Timestamps in the extract: date, one space, time, optional fraction of up to six digits.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Decimals in the extract: optional minus, digits, optional point and digits.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# One escape sequence, a run of plain text, or a lone trailing backslash.
_ESCAPE_TOKENS = r"(?s)\\.|[^\\]+|\\"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c: Column | str) -> Column:
    """True when the value is a UUID in canonical 8-4-4-4-12 hex form."""
    return _col(c).rlike(UUID_PATTERN)


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes, which is what the staging limits count."""
    return F.octet_length(_col(c))


def escape_text(c: Column | str) -> Column:
    """Escape backslash, tab, newline and carriage return for the extract format."""
    x = _col(c)
    x = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    x = F.replace(x, F.lit("\t"), F.lit("\\t"))
    x = F.replace(x, F.lit("\n"), F.lit("\\n"))
    return F.replace(x, F.lit("\r"), F.lit("\\r"))


def unescape_text(c: Column | str) -> Column:
    """Undo :func:`escape_text`, reading escapes left to right.

    Fields without a backslash, the common case, skip the tokenising path.
    An unknown escape such as ``\\x`` is kept as written.
    """
    x = _col(c)
    tokens = F.regexp_extract_all(x, F.lit(_ESCAPE_TOKENS), 0)
    decoded = F.transform(
        tokens,
        lambda t: F.when(t == "\\\\", "\\")
        .when(t == "\\t", "\t")
        .when(t == "\\n", "\n")
        .when(t == "\\r", "\r")
        .otherwise(t),
    )
    return F.when(F.instr(x, "\\") == 0, x).otherwise(F.array_join(decoded, ""))


def format_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.`` and six digits when microseconds are not zero.

    Built from the zone-less string form of a ``TIMESTAMP_NTZ``, so the text
    never depends on the session time zone.
    """
    s = _col(c).cast("timestamp_ntz").cast("string")
    return F.when(
        F.length(s) > 19,
        F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 6), 6, "0")),
    ).otherwise(s)


def format_decimal(c: Column | str, scale: int) -> Column:
    """Plain decimal text with exactly ``scale`` decimals."""
    return _col(c).cast(f"decimal(38,{scale})").cast("string")


def encode_field(c: Column | str, kind: str, null_token: str = NULL_TOKEN, scale: int = 4) -> Column:
    """Render one value as an extract field of the given kind.

    ``kind`` is one of ``text``, ``integer``, ``timestamp`` or ``decimal``.
    """
    x = _col(c)
    if kind == "text":
        body = escape_text(x)
    elif kind == "integer":
        body = x.cast("bigint").cast("string")
    elif kind == "timestamp":
        body = format_timestamp(x)
    elif kind == "decimal":
        body = format_decimal(x, scale)
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return F.coalesce(body, F.lit(null_token))


def strip_one_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, if present."""
    x = _col(c)
    return F.when(x.endswith("\r"), x.substr(F.lit(1), F.length(x) - 1)).otherwise(x)


def decode_text(field: Column, null_token: str = NULL_TOKEN) -> Column:
    """Text field: the null token becomes NULL, escapes are undone."""
    return F.when(field == null_token, F.lit(None).cast("string")).otherwise(unescape_text(field))


def parse_integer(field: Column) -> Column:
    """64-bit integer from an extract field; NULL when it does not parse or fit."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_timestamp(field: Column) -> Column:
    """Zone-less timestamp from an extract field; NULL unless it is a real calendar time."""
    return F.when(field.rlike(TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))


def parse_decimal(field: Column, precision: int, scale: int, max_fraction: int | None = None) -> Column:
    """Exact decimal from an extract field; NULL when the text is not a plain decimal.

    With ``max_fraction`` set, more fraction digits than that fail; without
    it, any number of digits is read and those past ``scale`` are cut off.
    """
    ok = field.rlike(DECIMAL_PATTERN)
    if max_fraction is None:
        field = F.regexp_replace(field, rf"^(-?[0-9]+\.[0-9]{{{scale}}})[0-9]+$", "$1")
    if max_fraction is not None:
        frac = F.coalesce(F.length(F.substring_index(field, ".", -1)) * (F.instr(field, ".") > 0).cast("int"), F.lit(0))
        ok = ok & (frac <= max_fraction)
    return F.when(ok, field.try_cast(f"decimal({precision},{scale})"))
