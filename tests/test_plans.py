"""Physical plans: pushed filters, pruned partitions, a broadcast rate join, no Python; work tables removed."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import random
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fxmart import queries
from fxmart.operators import metrics
from fxmart.operators.quality import KeyViolation
from fxmart.plans import staging
from fxmart.plans.warehouse import Warehouse, shared_work_dir
from fxmart.schemas import RATE_SOURCE_SCHEMA, TRANSACTIONS, TRANSACTIONS_SCHEMA
from fxmart.sources.tables import read_input
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata printed in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_flagship_plan(spark):
    plan = plan_text(queries.global_metrics(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(status,done)" in plan
    assert plan.count("txn_source.parquet") == 1


@pytest.mark.parametrize("query", [queries.mart_diff, queries.stale_mart_groups])
def test_comparing_marts_computes_the_fresh_one_once(spark, query):
    assert plan_text(query(spark, data_dir("sf0.001"))).count("txn_source.parquet") == 1


def test_single_day_reads_a_time_range(spark):
    plan = plan_text(queries.global_metrics_day(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(transaction_dt" in plan and "LessThan(transaction_dt" in plan


def test_scan_prunes_day_partitions(spark):
    wh = queries.warehouse_with_staging(spark, data_dir("sf0.001"))
    df = wh.scan(TRANSACTIONS, "2022-10-03", "2022-10-07")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(day" in plan.replace("PartitionFilters : ", "PartitionFilters: ")
    files = {f.split("/day=")[1].split("/")[0] for f in df.inputFiles()}
    assert files <= {f"2022-10-0{d}" for d in range(3, 8)}


def test_loads_leave_no_work_tables(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse.scratch(spark)
    work = shared_work_dir(spark)
    before = set(os.listdir(work))
    staging.stage_transactions(wh, read_input(spark, folder, "txn_source"), ["2022-10-05"])
    staging.stage_rates(wh, read_input(spark, folder, "rate_source"), ["2022-10-05"], on_conflict="skip")
    # Made-up rates: two different rates share one key, so the day is refused.
    at = dt.datetime(2022, 10, 7, 9, 0)
    clash = spark.createDataFrame(
        [(at, 470, 420, Decimal("0.5000")), (at, 470, 420, Decimal("0.6000"))], RATE_SOURCE_SCHEMA
    )
    with pytest.raises(KeyViolation):
        staging.stage_rates(wh, clash, ["2022-10-07"])
    left = [n for n in set(os.listdir(work)) - before if n.startswith(("load-", "rate-rejects-"))]
    assert left == []
    assert wh.read(TRANSACTIONS).count() > 0


def test_hot_sender_is_collapsed_before_the_shuffle(spark):
    # Made-up transactions: sender 7 holds a third of all rows, spread over every input partition.
    rng = random.Random(5)
    day = dt.date(2022, 10, 5)
    rows = []
    for i in range(3000):
        sender = 7 if i % 3 == 0 else rng.randrange(100, 400)
        currency = 420 if i % 2 else 470
        at = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=i)
        rows.append((str(uuid.UUID(int=i)), sender, 1, currency, "pt", "done", "sbp_incoming", rng.randrange(-500, 5000), at))
    tx = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA).repartition(6)
    rate = Decimal("0.37")
    rates = spark.createDataFrame(
        [(dt.datetime.combine(day, dt.time(8)), 470, 420, rate, day)],
        "date_update timestamp_ntz, currency_code long, currency_code_with long, currency_with_div decimal(3,2), day date",
    )
    mart_rows = metrics.global_metrics(tx, rates)
    plan = plan_text(mart_rows)
    assert re.search(r"hashpartitioning\(date_update#\d+, currency_from#\d+L?, account_number_from#\d+L?", plan)
    assert "partial_sum" in plan

    want = {}
    for _, sender, _, currency, _, _, _, amount, _ in rows:
        value = Decimal(amount) if currency == 420 else Decimal(amount) * rate
        total, n, senders = want.get(currency, (Decimal(0), 0, set()))
        want[currency] = (total + value, n + 1, senders | {sender})
    got = {r.currency_from: r for r in mart_rows.collect()}
    assert set(got) == set(want)
    for currency, (total, n, senders) in want.items():
        r = got[currency]
        assert r.amount_total == total.quantize(Decimal("0.01"))
        assert r.cnt_transactions == n
        assert r.cnt_accounts_make_transactions == len(senders)
        avg = (total.quantize(Decimal("0.01")) / len(senders)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.avg_transactions_per_account == avg


def test_load_checks_read_two_columns_of_the_work_table(spark):
    plan = staging.plan_transaction_load(read_input(spark, data_dir("sf0.001"), "txn_source"), ["2022-10-05"])
    try:
        work = spark.read.parquet(plan.work_path)
        check = plan_text(work.groupBy("day").agg(F.max(F.col("reason").isNull().cast("int"))))
        assert "ReadSchema: struct<day:date,reason:string>" in check
        staged = plan_text(plan.staged)
        assert "IsNull(reason)" in staged
    finally:
        plan.release()


def test_a_load_puts_the_rows_of_a_day_together(spark):
    """The files of the work table follow each other in time, so that its days are written without another shuffle."""
    keep = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Made-up rows over four days, each twice.
        ids = spark.range(400).union(spark.range(400))
        rows = ids.selectExpr(
            "format_string('00000000-0000-4000-8000-%012d', id) AS operation_id", "id AS account_number_from", "1L AS account_number_to",
            "420L AS currency_code", "'x' AS country", "'done' AS status", "'transfer' AS transaction_type", "5L AS amount",
            "TIMESTAMP_NTZ'2022-10-01 00:00:00' + make_dt_interval(id % 4, 0, id % 60) AS transaction_dt",
        )
        plan = staging.plan_transaction_load(rows, [f"2022-10-0{d}" for d in range(1, 5)])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", keep)
    try:
        files = plan.staged.groupBy(F.col("_metadata.file_name")).agg(F.min("transaction_dt").alias("a"), F.max("transaction_dt").alias("b"), F.count("*").alias("n"))
        found = sorted((r.a, r.b, r.n) for r in files.collect())
        assert len(found) > 1 and sum(n for _, _, n in found) == 400
        assert all(earlier[1] <= later[0] for earlier, later in zip(found, found[1:]))
    finally:
        plan.release()
