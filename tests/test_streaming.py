"""Streaming staging on small made-up files: late rows, later repeats, a restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from fxmart.operators.quality import classify_transaction_rows
from fxmart.plans.staging import stage_transactions
from fxmart.plans.warehouse import Warehouse, shared_work_dir
from fxmart.schemas import MART, RATES, REJECTS, TRANSACTIONS, TRANSACTIONS_SCHEMA
from fxmart.streaming.staging_stream import (
    PIECE_ROWS,
    day_piece,
    read_transaction_stream,
    refresh_batch,
    stage_batch,
    start_staging_stream,
    unstaged,
)


def row(n, day, amount=5, op=None):
    return (op or f"00000000-0000-4000-8000-{n:012d}", n, 900, 420, "x", "done", "transfer", amount, dt.datetime(2022, 10, day, 12))


def test_stream_stages_late_and_repeated_rows_once(spark):
    root = os.path.join(shared_work_dir(spark), f"stream-test-{uuid.uuid4().hex[:8]}")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    # Made-up arrivals: day 1 rows, then a late day-1 row and a repeat, then a bad id.
    arrivals = [
        [row(1, 1), row(2, 1), row(3, 2)],
        [row(4, 1), row(1, 1), row(3, 2)],
        [row(5, 3, op="not-a-uuid"), row(6, 3)],
    ]
    wh = Warehouse.scratch(spark)
    for i, batch in enumerate(arrivals):
        spark.createDataFrame(batch, TRANSACTIONS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
        q = start_staging_stream(read_transaction_stream(spark, landing + "/*", max_files_per_trigger=1), wh, checkpoint)
        q.awaitTermination()
    staged = sorted((r.account_number_from, r.transaction_dt.day) for r in wh.read(TRANSACTIONS).collect())
    assert staged == [(1, 1), (2, 1), (3, 2), (4, 1), (6, 3)]
    rejects = wh.read(REJECTS).collect()
    assert [r.reason for r in rejects] == ["uuid"]
    q = start_staging_stream(read_transaction_stream(spark, landing + "/*", max_files_per_trigger=1), wh, checkpoint)
    q.awaitTermination()
    assert wh.read(TRANSACTIONS).count() == 5


def test_rows_that_differ_in_the_capitals_of_their_id_are_all_staged_once(spark):
    small, capital = "0000000a-0000-4000-8000-00000000000b", "0000000A-0000-4000-8000-00000000000B"
    mixed = "0000000a-0000-4000-8000-00000000000B"
    # Made-up batches: both spellings together, one again, a third one later, and everything once more.
    batches = [[row(1, 1, op=small), row(1, 1, op=capital)], [row(1, 1, op=capital)], [row(1, 1, op=mixed)]]
    batches.append([r for b in batches for r in b])
    wh = Warehouse.scratch(spark)
    for batch, expected in zip(batches, (2, 2, 3, 3)):
        stage_batch(wh, spark.createDataFrame(batch, TRANSACTIONS_SCHEMA))
        assert [r.operation_id for r in wh.read(TRANSACTIONS).collect()] == [small] * expected


def test_stream_knows_rows_that_a_batch_load_staged(spark):
    wh = Warehouse.scratch(spark)
    # Made-up rows, one with a capital letter in its id.
    rows = spark.createDataFrame([row(1, 1), row(2, 1, op="0000000A-0000-4000-8000-000000000002")], TRANSACTIONS_SCHEMA)
    stage_transactions(wh, rows, ["2022-10-01"])
    stage_batch(wh, rows)
    assert wh.read(TRANSACTIONS).count() == 2


def test_replay_fills_the_mart_after_a_stop_between_staging_and_mart(spark):
    wh = Warehouse.scratch(spark)
    # Made-up base-currency rows of one day.
    batch = spark.createDataFrame([row(1, 1, 5), row(2, 1, 7)], TRANSACTIONS_SCHEMA)
    stage_batch(wh, batch)
    assert wh.read(MART).count() == 0
    for _ in range(2):
        refresh_batch(wh, batch, wh.read(RATES))
        rows = wh.read(MART).collect()
        assert [(r.date_update, r.amount_total, r.cnt_transactions) for r in rows] == [(dt.date(2022, 10, 1), 12, 2)]


def test_all_waiting_files_are_one_batch(spark):
    """Each batch is compared with the stored days, so the number of batches must not grow with the files."""
    root = os.path.join(shared_work_dir(spark), f"waiting-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([row(n, 1) for n in range(1, 21)], TRANSACTIONS_SCHEMA).repartition(20).write.parquet(root + "/in")
    wh = Warehouse.scratch(spark)
    q = start_staging_stream(read_transaction_stream(spark, root + "/in"), wh, root + "/checkpoint")
    q.awaitTermination()
    assert len({p["batchId"] for p in q.recentProgress if p["numInputRows"]}) == 1
    assert wh.read(TRANSACTIONS).count() == 20


def test_rows_of_a_batch_are_shuffled_once(spark, capsys):
    wh = Warehouse.scratch(spark)
    # Made-up rows, some staged before and one twice in the batch; a day of more than two rows is cut into pieces.
    batch = spark.createDataFrame([row(n, 1 + n % 2) for n in (*range(1, 10), 9)], TRANSACTIONS_SCHEMA)
    stage_batch(wh, batch.where("account_number_from < 4"))
    staged = wh.read_as_loaded(TRANSACTIONS)
    for rows_per_day in ({}, {dt.date(2022, 10, 1): 3 * PIECE_ROWS}):
        fresh = unstaged(classify_transaction_rows(batch), staged, day_piece(rows_per_day))
        assert sorted(r.account_number_from for r in fresh.collect()) == list(range(4, 10))
        fresh.explain()
        assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("Exchange ") == 1
