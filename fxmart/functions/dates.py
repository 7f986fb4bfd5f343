"""Calendar helpers.

Timestamps are ``TIMESTAMP_NTZ``: wall-clock values without a zone.  The
data day of a row is the calendar date written in its timestamp, so none of
these helpers may depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO ``YYYY-MM-DD`` string (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def data_day(run_date: str | dt.date) -> dt.date:
    """The data day a run processes: the day before its run date."""
    return as_date(run_date) - dt.timedelta(days=1)


def day_list(first_day: str | dt.date, last_day: str | dt.date) -> list[dt.date]:
    """Every calendar day from ``first_day`` to ``last_day`` inclusive."""
    first, last = as_date(first_day), as_date(last_day)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def run_date_days(first_run_date: str | dt.date, last_run_date: str | dt.date) -> list[dt.date]:
    """Data days of every run date in an inclusive run-date range."""
    return day_list(data_day(first_run_date), data_day(last_run_date))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def previous_day(run_date: Column | str) -> Column:
    """Data day of an ISO run-date string column: the parsed date minus one day."""
    col = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.date_sub(F.to_date(col, "yyyy-MM-dd"), 1)


def day_start(day: str | dt.date) -> Column:
    """Literal ``TIMESTAMP_NTZ`` at the first instant of ``day``."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def in_days(ts: Column | str, first_day: str | dt.date, last_day: str | dt.date) -> Column:
    """Half-open timestamp range covering whole days ``first_day`` to ``last_day``.

    Written as a range on the raw timestamp rather than ``to_date(ts)`` so
    that the predicate reaches the Parquet reader and JDBC sources as a
    pushed filter.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    end = as_date(last_day) + dt.timedelta(days=1)
    return (col >= day_start(first_day)) & (col < day_start(end))


def on_day(ts: Column | str, day: str | dt.date) -> Column:
    """Rows whose timestamp falls on calendar ``day``."""
    return in_days(ts, day, day)


def on_days(ts: Column | str, days) -> Column:
    """Rows whose timestamp falls on one of ``days`` (not empty).

    The covering range reaches the reader as a pushed filter; the exact day
    list is added only when the days have gaps.
    """
    days = sorted({as_date(d) for d in days})
    cond = in_days(ts, days[0], days[-1])
    if len(days) != (days[-1] - days[0]).days + 1:
        cond = cond & day_of(ts).isin(days)
    return cond
