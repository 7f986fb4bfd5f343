"""Row placement by hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(n: int, *cols: Column | str) -> Column:
    """Bucket in ``[0, n)`` from a 64-bit hash of ``cols``.

    Equal key values always land in the same bucket; the bucket number is a
    storage detail and never reaches a business result.
    """
    if n < 1:
        raise ValueError("bucket count must be positive")
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")
