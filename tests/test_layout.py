"""Bucketed layout and hash buckets: rows unchanged, one bucket per key, sorted buckets."""

from __future__ import annotations

import glob
import time

import pyarrow as pa
from pyspark.sql import functions as F

from fxmart import queries
from fxmart.llm.common import saved
from fxmart.plans import layout
from fxmart.plans.warehouse import BATCH_SETTING, SHUFFLE_CLEANUP, Warehouse, work_table
from tests.conftest import data_dir


def test_write_clustered_keeps_rows_and_places_keys_once(spark):
    folder = data_dir("odd")
    out = queries.write_clustered(spark, folder, n=4)
    staged = queries._staged_tx(spark, folder)
    assert sorted(map(tuple, out.drop("bucket").collect()), key=repr) == sorted(map(tuple, staged.collect()), key=repr)
    per_key = out.groupBy("operation_id", "transaction_dt").agg(F.count_distinct("bucket").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert out.where((F.col("bucket") < 0) | (F.col("bucket") >= 4) | F.col("bucket").isNull()).count() == 0


def test_bucket_files_are_sorted_by_operation(spark):
    wh = Warehouse.scratch(spark)
    staged = queries._staged_tx(spark, data_dir("sf0.001"))
    name = layout.write_clustered(wh, staged, "clustered", 4)
    df = spark.table(name).select("operation_id", F.col("_metadata.file_name").alias("f"))
    for f in [r[0] for r in df.select("f").distinct().collect()]:
        ids = [r[0] for r in df.where(F.col("f") == f).collect()]
        assert ids == sorted(ids)


def test_hash_bucket_is_stable_and_in_range(spark):
    folder = data_dir("odd")
    a = queries.hash_bucket(spark, folder, n=5)
    assert a.where((F.col("bucket") < 0) | (F.col("bucket") > 4)).count() == 0
    per_key = a.groupBy("operation_id", "transaction_dt").agg(F.count_distinct("bucket").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_time_ordered_copy_matches_rates(spark):
    out = queries.write_time_ordered_copy(spark, data_dir("sf0.001"))
    assert out.where(F.to_date("date_update") != F.col("day")).count() == 0


def test_bucketed_write_makes_files_per_bucket_not_per_task(spark):
    wh = Warehouse.scratch(spark)
    staged = queries._staged_tx(spark, data_dir("sf0.01")).repartition(7)
    name = layout.write_clustered(wh, staged, "clustered_two", 4, files_per_bucket=2)
    out = layout.read_clustered(wh, name)
    files = out.select(F.col("_metadata.file_name").alias("f"), "bucket").distinct().collect()
    assert len({r.f for r in files}) <= 8
    per_bucket = {}
    for r in files:
        per_bucket.setdefault(r.bucket, set()).add(r.f)
    assert set(per_bucket) <= set(range(4)) and all(len(v) <= 2 for v in per_bucket.values())
    assert out.count() == staged.count()


def test_work_table_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data")}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP, None)
    rows = spark.range(1000).repartition(4, "id")
    assert rows.groupBy(F.col("id") % 10).count().count() == 10 and shuffled() - before
    before = shuffled()
    table, _ = work_table(rows, "shuffled")
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.record_batch([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "bytes"])

    before = spark.conf.get(BATCH_SETTING)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    for write in (saved, lambda df: work_table(df, "sizes")[0]):
        found = write(texts.mapInArrow(sizes, "n bigint, bytes bigint")).collect()
        assert sum(r.n for r in found) == 3000
        assert max(r.bytes for r in found) < 3_000_000
    assert spark.conf.get(BATCH_SETTING) == before
