"""Sources and sinks: declared-schema table reads, JDBC day extracts and tab-separated text."""

from fxmart.sources.delimited import (
    RATE_LINES,
    TRANSACTION_LINES,
    LineFormat,
    export_delimited,
    format_line,
    load_delimited,
    parse_lines,
    read_lines,
)
from fxmart.sources.tables import extract_day, extract_day_jdbc, jdbc_day_predicates, read_input

__all__ = [
    "RATE_LINES",
    "TRANSACTION_LINES",
    "LineFormat",
    "export_delimited",
    "extract_day",
    "extract_day_jdbc",
    "format_line",
    "jdbc_day_predicates",
    "load_delimited",
    "parse_lines",
    "read_input",
    "read_lines",
]
