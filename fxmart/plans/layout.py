"""Physical layouts: hash-bucketed, sorted tables and the time-ordered rate copy.

A bucketed table places every row by a hash of its bucket columns and sorts
each bucket file, so later reads by those keys can skip files and joins on
them need no shuffle.  The bucket a row sits in is read back from its file
name; it never reaches a business result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.plans.warehouse import Warehouse, _quote
from fxmart.schemas import RATES_BY_TIME

# Bucket number in a bucketed table's file names, e.g. part-00000-<id>_00003.c000.snappy.parquet.
BUCKET_FILE_PATTERN = r"_([0-9]{5})(\.c[0-9]+)?\.[^_]*$"

__all__ = ["RATES_BY_TIME", "read_clustered", "write_clustered"]


def write_clustered(
    wh: Warehouse,
    df: DataFrame,
    name: str,
    n: int,
    hash_cols: tuple[str, ...] = ("operation_id", "transaction_dt"),
    sort_cols: tuple[str, ...] = ("operation_id",),
    files_per_bucket: int = 1,
) -> str:
    """Store ``df`` as table ``name`` in ``n`` hash buckets of ``hash_cols``, each sorted by ``sort_cols``.

    A bucketed write makes every task write one file per bucket it meets,
    which for a large input means tasks x buckets small files.  The rows are
    first hash-partitioned on the bucket columns into ``n * files_per_bucket``
    tasks with the hash the buckets use, so each task holds rows of exactly
    one bucket: the table gets ``files_per_bucket`` files per bucket, and a
    large table raises ``files_per_bucket`` to keep each task small.
    """
    table = f"{_quote(wh.database)}.{_quote(name)}"
    wh.spark.sql(f"DROP TABLE IF EXISTS {table}")
    placed = df.repartition(n * files_per_bucket, *hash_cols)
    placed.write.format("parquet").bucketBy(n, *hash_cols).sortBy(*sort_cols).saveAsTable(table)
    return table


def read_clustered(wh: Warehouse, table: str) -> DataFrame:
    """Rows of a bucketed table with ``bucket``, the bucket file each row is stored in."""
    df = wh.spark.table(table)
    bucket = F.regexp_extract(F.col("_metadata.file_name"), BUCKET_FILE_PATTERN, 1).cast("int")
    return df.select(*df.columns, bucket.alias("bucket"))
