"""The analysts' copy: pseudonyms are one to one, repeatable and bound to a secret, and the mart stays the same."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fxmart import queries
from fxmart.functions.pseudonyms import account_pseudonym, operation_pseudonym
from fxmart.operators.metrics import global_metrics
from fxmart.operators.quality import staged_rates
from fxmart.plans import analysts
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import TRANSACTIONS
from fxmart.sources.tables import read_input
from tests.conftest import data_dir

# Made up for the test.
SECRET, OTHER = "first made-up secret", "second made-up secret"


def test_accounts_map_one_to_one(spark):
    accounts = [None, -(2**63), -1, 0, 1, 2**31, 2**32, 2**62, 2**63 - 1, *range(2, 3000)]
    rows = spark.createDataFrame([(a,) for a in accounts], "a bigint")
    got = {r.a: (r.x, r.y) for r in rows.select("a", account_pseudonym(SECRET, F.col("a")).alias("x"), account_pseudonym(OTHER, F.col("a")).alias("y")).collect()}
    real = [a for a in accounts if a is not None and a > 0]
    assert all(got[a] == (a, a) for a in accounts if a not in real)
    assert len({got[a][0] for a in real}) == len(real) and min(got[a][0] for a in real) > 0
    assert all(got[a][0] not in (a, got[a][1]) for a in real)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_mart_of_the_copy_is_the_same(spark, table):
    folder = data_dir(table)
    staged, copy = read_input(spark, folder, "txn_staged"), queries.pseudonymised_copy(spark, folder, SECRET)
    rates = staged_rates(read_input(spark, folder, "rate_source"))
    assert sorted(map(str, global_metrics(copy, rates).collect())) == sorted(map(str, global_metrics(staged, rates).collect()))
    rest = TRANSACTIONS.columns[3:]
    assert sorted(map(str, copy.select(rest).collect())) == sorted(map(str, staged.select(rest).collect()))
    ids = {r[0] for r in copy.select("operation_id").distinct().collect()}
    assert len(ids) == staged.select("operation_id").distinct().count()
    assert all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", i) for i in ids)


def test_copy_holds_no_source_spelling_of_an_operation(spark):
    staged = read_input(spark, data_dir("sf0.001"), "txn_staged").withColumn("source_operation_id", F.upper("operation_id"))
    wh = Warehouse.scratch(spark)
    analysts.write_pseudonymised(wh, staged, SECRET)
    copy = wh.read_as_loaded(TRANSACTIONS)
    assert copy.count() > 0 and copy.where("source_operation_id IS NOT NULL").count() == 0


def test_refuses_without_writing(spark, monkeypatch):
    staged = read_input(spark, data_dir("sf0.001"), "txn_staged")
    wh = Warehouse.scratch(spark)
    with pytest.raises(ValueError, match="secret"):
        analysts.write_pseudonymised(wh, staged, "")
    monkeypatch.setattr(analysts, "operation_pseudonym", lambda secret, c: F.substring(operation_pseudonym(secret, c), 1, 1))
    with pytest.raises(ValueError, match="share a pseudonym"):
        analysts.write_pseudonymised(wh, staged, SECRET)
    assert wh.read(TRANSACTIONS).count() == 0
