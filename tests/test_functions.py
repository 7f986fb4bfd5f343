"""Scalar functions on small built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart.functions.dates import day_of, in_days, previous_day
from fxmart.functions.money import cast_money, per_account, round_money
from fxmart.functions.text import byte_length, is_uuid, parse_decimal, parse_integer, parse_timestamp
from fxmart.sources.delimited import TRANSACTION_LINES, format_line, parse_lines


def test_round_money_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.525"),), (Decimal("-0.525"),), (Decimal("0.524"),), (Decimal("2.005"),)], "x decimal(10,3)"
    )
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [Decimal("0.53"), Decimal("-0.53"), Decimal("0.52"), Decimal("2.01")]


def test_per_account_rounds_once_from_exact_quotient(spark):
    # A raw DECIMAL(34,2) sum divided by 10001 would keep six decimals and round twice.
    df = spark.createDataFrame([(Decimal("50.00"), 10001), (Decimal("1.05"), 2), (Decimal("-1.05"), 2)], "t decimal(34,2), n long")
    got = [r[0] for r in df.select(per_account(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.00"), Decimal("0.53"), Decimal("-0.53")]


def test_cast_money_fails_on_overflow(spark):
    ok = spark.createDataFrame([(99999999999999,)], "x long").select(cast_money(F.col("x"))).first()[0]
    assert ok == Decimal("99999999999999.00")
    with pytest.raises(Exception):
        spark.createDataFrame([(10**14,)], "x long").select(cast_money(F.col("x"))).collect()


def test_day_of_ignores_session_time_zone(spark):
    rows = [(dt.datetime(2022, 10, 1, 0, 0),), (dt.datetime(2022, 10, 1, 23, 59, 59, 999999),), (None,)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame(rows, "ts timestamp_ntz")
            assert [r[0] for r in df.select(day_of("ts")).collect()] == [dt.date(2022, 10, 1)] * 2 + [None]
            kept = df.where(in_days("ts", "2022-10-01", "2022-10-01")).count()
            assert kept == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_previous_day_rolls_over_month_and_year(spark):
    df = spark.createDataFrame([("2022-10-01",), ("2023-01-01",), ("2024-03-01",)], "run_date string")
    assert [r[0] for r in df.select(previous_day("run_date")).collect()] == [
        dt.date(2022, 9, 30),
        dt.date(2022, 12, 31),
        dt.date(2024, 2, 29),
    ]


def test_uuid_form(spark):
    values = [
        "7b32d46f-c6b6-4386-bf28-57ce1f69d076",
        "7B32D46F-C6B6-4386-BF28-57CE1F69D076",
        "7b32d46f-c6b6-4386-bf28-57ce1f69d076\n",
        "{7b32d46f-c6b6-4386-bf28-57ce1f69d076}",
        " 7b32d46f-c6b6-4386-bf28-57ce1f69d076",
        "7b32d46fc6b64386bf2857ce1f69d076",
        "7b32d46f-c6b6-4386-bf28-57ce1f69d07",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(is_uuid("s")).collect()] == [True, True, False, False, False, False, False]


def test_byte_length_counts_utf8_bytes(spark):
    df = spark.createDataFrame([("abc",), ("ы" * 1000,), ("",)], "s string")
    assert [r[0] for r in df.select(byte_length("s")).collect()] == [3, 2000, 0]


def test_field_parsers(spark):
    df = spark.createDataFrame(
        [("12", "2022-10-01 00:00:00", "0.0042"), ("-9223372036854775808", "2022-10-01 23:59:59.5", "9.995"),
         ("9223372036854775808", "2022-02-30 00:00:00", "1,5"), (" 1", "2022-10-01T00:00:00", "1e3"),
         ("abc", "2022-10-01 24:00:00", "0.00001")],
        "i string, t string, d string",
    )
    got = df.select(parse_integer(F.col("i")), parse_timestamp(F.col("t")), parse_decimal(F.col("d"), 8, 4, 4)).collect()
    assert got[0] == (12, dt.datetime(2022, 10, 1), Decimal("0.0042"))
    assert got[1] == (-9223372036854775808, dt.datetime(2022, 10, 1, 23, 59, 59, 500000), Decimal("9.9950"))
    assert got[2] == (None, None, None)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)


# Made-up texts for the test, with every character the extract format escapes.
ODD_TEXTS = ["a\tb", "line\nbreak", "cr\rhere", "back\\slash", "\\N", "\\t", "null", "", "  spaces  ", "日本語 テキスト", "\\", "end\\"]


def test_extract_line_round_trip_is_exact(spark):
    rows = [
        ("00000000-0000-4000-8000-000000000001", -1, 2, 420, text, "done", "transfer", -5, dt.datetime(2022, 10, 1, 0, 0, 0, 7))
        for text in ODD_TEXTS
    ] + [(None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "operation_id string, account_number_from long, account_number_to long, currency_code long, country string, status string, transaction_type string, amount long, transaction_dt timestamp_ntz")
    lines = df.select(format_line(TRANSACTION_LINES).alias("line"))
    assert all("\n" not in r[0] and r[0].count("\t") == 8 for r in lines.collect())
    back = parse_lines(lines, TRANSACTION_LINES).where("ok").select(*TRANSACTION_LINES.names)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_parse_lines_rules(spark):
    good = "00000000-0000-4000-8000-000000000001\t1\t2\t420\tx\tdone\ttransfer\t5\t2022-10-01 10:00:00"
    lines = [good, good + "\r", good + "\t", good.rsplit("\t", 1)[0], good.replace("\t5\t", "\tabc\t"), "", good.replace("\tx\t", "\t\\N\t")]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = parse_lines(df, TRANSACTION_LINES).select("ok", "parse_rule", "country").collect()
    assert [tuple(r) for r in got] == [
        (True, None, "x"), (True, None, "x"), (False, "fields", None), (False, "fields", None),
        (False, "parse", None), (False, "fields", None), (True, None, None),
    ]
