"""A uniform shuffle of rows into shards of exact sizes, by a hypergeometric communication matrix.

Shuffling N rows and cutting the result into shards sends a multivariate
hypergeometric number of rows from each source block to each shard.  Here the
numbers are drawn first, so every shard gets exactly its size; then each block
permutes its rows and deals them out by those numbers, and each shard permutes
what it received.  Blocks and permutations follow from hashes of the row key
and a seed, so a recomputed task deals the same rows.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxmart.llm.common import saved


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement, are among the ``good`` ones."""
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - peak
    below, p_below, above, p_above = mode, peak, mode, peak
    while left > 0 and (p_below > 0 or p_above > 0):
        # The next value above and below the mode, each from its neighbour's probability.
        p_above *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1)) if above < high else 0
        above += 1
        left -= p_above
        if left <= 0:
            return above
        p_below *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1)) if below > low else 0
        below -= 1
        left -= p_below
        if left <= 0:
            return below
    return mode


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; columns add up to sizes at most one apart."""
    total, rng = sum(block_rows), random.Random(seed)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        sent = []
        for s in range(shards):
            sent.append(draw_hypergeometric(rng, room[s], sum(room[s + 1 :]), rows - sum(sent)))
        room = [r - n for r, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _table(rows: list[list[int]]) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), "array<array<bigint>>")


def _running(counts: list[int]) -> list[int]:
    return [sum(counts[:i]) for i in range(len(counts))]


def shuffle_into_shards(
    rows: DataFrame, key: str, shards: int = 8, seed: int = 7, blocks: int = 1024, bins: int = 128
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot``, the row's place in its shard, gapless from 0.

    ``key`` identifies a row and decides its random place; repeated or null
    keys are dealt out like any others.  Shard sizes differ by one row at
    most.  Only the number of rows per block and per shard and bin reach the
    driver (``blocks`` and ``shards * bins`` numbers); raise both with the
    data to keep the groups that one task sorts small.  An input column named
    ``shard`` or ``slot`` is replaced; an empty table gives an empty result.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(blocks)).cast("int")
    place = F.xxhash64(F.lit(seed + 1), F.col(key))
    held = rows.drop("shard", "slot").select(F.struct("*").alias("row"), block.alias("block"), place.alias("place"))

    per_block = [0] * blocks
    for b, n in rows.groupBy(block.alias("block")).count().collect():
        per_block[b] = n
    starts = [_running(sent) for sent in communication_matrix(per_block, shards, seed)]

    rank = F.row_number().over(W.partitionBy("block").orderBy("place")) - 1
    first = F.get(_table(starts), F.col("block"))
    shard = sum(((F.col("rank") >= F.get(first, F.lit(s))).cast("int") for s in range(1, shards)), F.lit(0))
    again = F.xxhash64(F.lit(seed + 2), F.col(f"row.{key}"))
    dealt = saved(
        held.withColumn("rank", rank)
        .select("row", shard.alias("shard"), again.alias("place"))
        .withColumn("bin", F.pmod(F.shiftright("place", 40), F.lit(bins)).cast("int"))
    )

    per_bin = [[0] * bins for _ in range(shards)]
    for s, b, n in dealt.groupBy("shard", "bin").count().collect():
        per_bin[s][b] = n
    before = F.get(F.get(_table([_running(n) for n in per_bin]), F.col("shard")), F.col("bin"))
    slot = before + F.row_number().over(W.partitionBy("shard", "bin").orderBy("place")) - 1
    return dealt.withColumn("slot", slot.cast("bigint")).select("row.*", "shard", "slot")
