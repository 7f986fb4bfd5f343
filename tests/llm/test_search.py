"""Ranked search against scoring every document, and the packed numbers of its index."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fxmart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: list[tuple], item: str | None, k: int) -> list[tuple]:
    """(rank, key, score) of the best documents, each scored by the formula."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    scores = []
    for key, c in counts:
        long = 50 + 50 * c.total() * n_docs // length
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in set(terms(item)) & set(c)}
        scores.append((sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * long)) for t, w in weight.items()), key))
    best = sorted((x for x in scores if x[0] > 0), key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
    return [(i, key, score) for i, (score, key) in enumerate(best, 1)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(r.choices(vocabulary, weights=[1 / (i + 1) for i in range(60)], k=r.randint(1, 40))) for _ in range(900)]
    odd = [None, "", " ,;. ", "É é ß", "W1-w2\x7fW3", "w40 " * 3000, *["w7 w9 w11"] * 60]
    keys = [*range(len(texts) + len(odd) - 2), 5, None]
    r.shuffle(keys)
    return list(zip(keys, texts + odd))


@pytest.mark.parametrize(("block", "shard_bytes"), [(128, 8_000_000), (4, 20_000)])
def test_best_documents_equal_scoring_all(spark, rows, monkeypatch, block, shard_bytes):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, score int").repartition(2)
    items = {1: "w50 w3 w0 w1", 2: "W7, w9!", 3: None, 4: "unknown", 5: "é", 6: "w0 w0 w0", 7: "w59 w58 w57 w2 w1 w0 w4"}
    asked = spark.createDataFrame([*items.items(), (1, items[1])], "item_id bigint, text string")
    found = search.best_documents(docs, asked, k=10).collect()
    for item, text in items.items():
        got = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item)
        assert got == ranked(rows, text, 10), item


def test_weak_blocks_stay_compressed(rows):
    """A query with a rare and a common term reads few blocks of the common term's list."""
    import pyarrow as pa

    texts = ["common " * (1 + (i % 97 == 0) * 30) + "filler " * 20 for i in range(20_000)]
    for i in range(500, 512):
        texts[i] += "rare"
    keys, *values, postings = search._shard(pa.array(range(len(texts))), pa.array(texts, pa.large_string()))
    names = [*search.SHARD][:-1]
    row = {n: v.to_numpy() for n, v in zip(names, values) if n != "terms"} | {"postings": np.frombuffer(postings, np.uint8)}
    listed = dict(zip(values[1].to_pylist(), row["held"]))
    place = {t: i for i, t in enumerate(listed)}
    stats = search.Statistics(len(texts), int(row["lengths"].sum()), {t: int(n) for t, n in listed.items()})
    shard = search.Shard(row, stats)
    read = []
    decompress = shard.decompress
    shard.decompress = lambda term, chosen: read.append((term, len(chosen))) or decompress(term, chosen)
    doc, _ = shard.best([(place[t], max(1, stats.weight(t))) for t in ("common", "rare")], 10, 1)
    assert set(doc) <= set(range(500, 512))
    assert sum(n for term, n in read if term == place["common"]) <= 2


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 5], np.int64)
    data, sizes = search.pack(values)
    assert search.unpack(data).tolist() == values.tolist() and sizes.sum() == len(data)
    assert len(search.unpack(data[:0])) == 0


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search.best_documents(docs, items).count() == 0
    assert search.best_documents(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), items.limit(0)).count() == 0


def test_each_shard_of_the_index_is_a_row_group(spark, rows, monkeypatch):
    """A task that writes or reads many shards holds one of them at a time."""
    import pyarrow.dataset as ds

    groups = []

    def look(session, path):
        for part in ds.dataset(path.removeprefix("file:"), format="parquet").get_fragments():
            groups.extend(g.num_rows for g in part.row_groups)
        remove(session, path)

    remove = search.remove_work_table
    monkeypatch.setattr(search, "remove_work_table", look)
    monkeypatch.setattr(search, "SHARD_BYTES", 2_000)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        search.best_documents(docs, spark.createDataFrame([(1, "w1")], "item_id bigint, text string"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(groups) > 10 and set(groups) == {1}
