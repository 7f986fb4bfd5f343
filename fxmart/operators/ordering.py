"""Distributed ordering and numbering.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  :func:`number_rows_by` numbers rows in timestamp order without
that: rows are range-partitioned and sorted within partitions, each
partition counts its rows, a tiny table of per-partition offsets is built
from those counts, and each row's position is its partition's offset plus
its index inside the partition.

Range partitioning cannot split rows with equal keys, so one timestamp that
holds a large share of the rows would land in one task.  Ties are unordered,
so the sort key is widened with a hash of the whole row: equal timestamps
spread over several ranges while the timestamp order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_break(df: DataFrame) -> Column:
    """A deterministic hash of every column of ``df``, used to spread rows with equal sort keys."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def range_ordered(df: DataFrame, order_col: str, n_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted within partitions by ``order_col`` ascending.

    Partition ``i`` holds only values at or before those of partition ``i + 1``;
    rows with equal ``order_col`` may fall into neighbouring partitions.
    """
    keys = [F.col(order_col).asc(), tie_break(df).asc()]
    ranged = df.repartitionByRange(n_partitions, *keys) if n_partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def number_rows_by(df: DataFrame, order_col: str, position_col: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in ascending ``order_col`` order; ties take consecutive positions.

    The sorted partitions are checkpointed so that the counting pass and the
    numbering pass see the same partition boundaries and row order.
    """
    ordered = range_ordered(df, order_col).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    ordered = ordered.checkpoint()
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the record index within the partition in the lower 33.
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, so broadcast is safe.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).alias(position_col),
    )
