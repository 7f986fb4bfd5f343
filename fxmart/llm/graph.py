"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import saved


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on its least neighbour: the larger ones, or the smaller ones and the node itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = near.join(least, "a")
    if larger_only:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node of the links ``a``, ``b``.

    Rounds of hanging neighbours on least neighbours shrink each component to
    a star; their number grows with the logarithm of the longest path.  Every
    round is written to the shared checkpoint folder.
    """
    state = saved(edges.where("a != b").distinct())
    seen = None
    while True:
        now = state.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, state = now, saved(_towards_least(_towards_least(state, True), False))
    least = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(least)
