"""Near-duplicate documents by SimHash fingerprints, compared through tables of distances to reference fingerprints.

Two fingerprints at most k bits apart differ by at most k in their distance to
any reference fingerprint.  The distances are computed once per fingerprint; a
pair with a larger difference in any of them is discarded, and the survivors'
bits are compared.  Only fingerprints that agree on two of k + 2 blocks of bits
meet, which every pair at most k bits apart does for some choice of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxmart.llm.common import saved
from fxmart.llm.graph import components

SEED = 42
REFERENCES = [xxhash.xxh64_intdigest(b"reference %d" % i) - 2**63 for i in range(8)]


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the text's lower-cased word shingles, as a signed number; zero without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias(f"{key} text"))
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint bigint")


def _block_keys(max_bits: int) -> Column:
    """One (choice, bits) struct for each choice of two of max_bits + 2 blocks of the fingerprint."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    both = [m | n for m, n in combinations(masks, 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in both]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col("f").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def link(found: DataFrame, max_bits: int) -> DataFrame:
    """``f`` and ``group`` for the fingerprints ``f`` that are linked to others, directly or through others.

    First every fingerprint is compared with the least one it meets, which
    joins large groups of near copies by one link each; then all that meet are
    compared unless they are joined already.
    """
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits
    met = found.select("f", F.explode(_block_keys(max_bits)).alias("k")).select("f", "k.*")
    heads = met.withColumn("g", F.min("f").over(W.partitionBy("choice", "bits"))).where("f != g").where(near)
    stars = components(heads.select(F.col("f").alias("a"), F.col("g").alias("b")))

    distances = [F.bit_count(F.col("f").bitwiseXOR(F.lit(r))).cast("byte").alias(f"d{i}") for i, r in enumerate(REFERENCES)]
    table = found.join(stars.withColumnRenamed("node", "f"), "f", "left")
    table = table.select("f", F.coalesce("component", "f").alias("star"), *distances)
    left = saved(table.select("*", F.explode(_block_keys(max_bits)).alias("k")).select("*", "k.*").drop("k"))
    right = left.select("choice", "bits", F.col("f").alias("g"), F.col("star").alias("other"), *[F.col(f"d{i}").alias(f"e{i}") for i in range(len(REFERENCES))])
    close = [F.abs(F.col(f"d{i}") - F.col(f"e{i}")) <= max_bits for i in range(len(REFERENCES))]
    pairs = left.join(right, ["choice", "bits"]).where((F.col("star") < F.col("other")))
    for condition in close:
        pairs = pairs.where(condition)
    across = pairs.where(near).select(F.col("star").alias("a"), F.col("other").alias("b"))
    inside = stars.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return components(across.union(inside)).select(F.col("node").alias("f"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document: the least key among all it is linked to.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits.  Texts without a word, null ones included, have
    fingerprint zero and are linked like any others.  A null key is never a
    component's id unless all its keys are null.
    """
    found = saved(fingerprints(docs, key, text, shingle))
    distinct = found.groupBy(F.col("fingerprint").alias("f")).agg(F.min(key).alias("least"))
    grouped = saved(distinct.join(link(distinct.select("f"), max_bits), "f", "left").withColumn("group", F.coalesce("group", "f")))
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "group").select(F.col("f").alias("fingerprint"), "component_id")
    return found.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of linked documents, that with the smallest key; rows with a null key stay.

    Rows are told apart by key and a hash of their text, so a key may stand on
    several texts.  Of rows equal in both, one stays.
    """
    # Rows without a key come last, so that no other row gives way to them.
    row = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    linked = near_duplicates(docs.select(row.alias("row"), F.col(text).alias("text")), "row", "text", shingle, max_bits)
    each = linked.where(~F.col("row.no_key")).groupBy("row").agg(F.first("component_id").alias("least"), F.count(F.lit(1)).alias("n"))
    # Most rows stay as they are; only the copies of repeated ones have to meet.
    stays = F.col("row") == F.col("least")
    others = saved(each.where(~stays | (F.col("n") > 1)).select(F.col("row").alias("row of text"), stays.alias("stays")))
    named = docs.withColumn("row of text", row)
    single = named.join(others, "row of text", "left_anti")
    repeated = named.join(others.where("stays"), "row of text", "left_semi").dropDuplicates(["row of text"])
    return single.select(docs.columns).union(repeated.select(docs.columns))
