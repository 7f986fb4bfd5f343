"""Keyed upsert of DataFrames (the relational ``MERGE`` without a table format).

Parquet tables accept no ``MERGE``, so the merge is expressed as joins: a
target row whose key matches a source row takes the source values (a key
held twice by the target gives two equal rows), unmatched target rows stay,
unmatched source rows are added.  A NULL key never matches.  Callers apply it
to the partitions the source touches and swap those partitions in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Target rows updated from ``source`` on ``keys``, plus the unmatched source rows.

    Both sides have the same columns.  Source keys must be unique (see
    :func:`fxmart.operators.quality.check_primary_key`).
    """
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_matched"))
    updated = target.join(src, keys, "left").select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in values
            else F.col(c)
            for c in target.columns
        ]
    )
    inserted = source.join(target.select(*keys), keys, "left_anti").select(*target.columns)
    return updated.unionByName(inserted)
