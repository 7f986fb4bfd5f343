"""How document filters interact: what each removes, alone and after others, in every order they could run in.

Every filter judges the documents as they are in the input.  A document's
failures become bits, documents are counted once per combination of bits, and
the figures of all orders are read from those counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def later_copies(rows: DataFrame) -> DataFrame:
    """The ``rows`` (``key``, ``hash`` of the text, ``text``) whose exact text a row with a smaller key holds too.

    Rows meet only the smallest key of each text, so a text that a large share
    of all rows holds is a single row on the other side of the join.  A null
    key is neither smaller nor larger than any other.
    """
    first = rows.groupBy(F.col("hash").alias("same_hash"), F.col("text").alias("same_text")).agg(F.min("key").alias("least"))
    earlier = (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text")) & (F.col("least") < F.col("key"))
    return rows.join(first, earlier, "left_semi")


def combinations(
    docs: DataFrame, rules: dict[str, Column], marks: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """``n`` documents per ``part`` and combination of failures ``failed``, and how many of them carry each mark.

    ``rules`` are the conditions on ``text`` under which a document fails, one
    bit each in their order; the last bit is set where a smaller key holds the
    same text.  Null texts count as empty, a null
    part as the empty string.  ``marks`` has ``key`` and boolean columns; a
    document carries what any row of its key says, and none without one.
    """
    whole = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(part, F.lit("")).alias("part"))
    rows = whole.withColumn("hash", F.xxhash64("text"))
    bits = [F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())]
    judged = rows.select("key", "hash", "part", sum(bits, F.lit(0)).alias("bits"), F.lit(1).alias("n"))
    repeated = later_copies(rows).select("key", "hash", "part", F.lit(1 << len(rules)).alias("bits"), F.lit(0).alias("n"))
    # Rows equal in key, text and part fail the same filters, so they can share one row.
    failures = judged.union(repeated).groupBy("key", "hash", "part").agg(F.bit_or("bits").alias("failed"), F.sum("n").alias("n"))

    names = [c for c in marks.columns if c != key]
    marked = marks.groupBy(F.col(key).alias("key")).agg(*[F.bool_or(c).alias(c) for c in names])
    counts = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in names]
    return failures.join(marked, "key", "left").groupBy("part", "failed").agg(F.sum("n").alias("n"), *counts)


def audit(counted: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the ``filters`` (a letter for each bit of ``failed``) and step of that order.

    ``kept`` documents are left after the step and ``removed`` ones go at it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail
    no other filter.  ``removed_<mark>`` counts the removed documents with a
    mark.  ``shapley`` sums what the filter removes over all orders.
    """
    marks = [c for c in counted.columns if c not in ("part", "failed", "n")]
    # How many documents pass each set of filters: a small table per part.
    sets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)), lambda s: s.bitwiseAND(F.col("failed")) == 0)
    passed = counted.withColumn("set", F.explode(sets)).groupBy("part", "set").agg(*[F.sum(c).alias(c) for c in ("n", *marks)])
    tables = passed.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("set", F.struct("n", *marks)))).alias("passed"))

    def bits(names: str) -> Column:
        """The filters that the text ``names`` holds, as bits."""
        return sum([F.when(F.contains(F.col(names), F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(filters)], F.lit(0))

    everything = (1 << len(filters)) - 1
    orders = tables.select("*", F.explode(F.lit(["".join(p) for p in permutations(filters)])).alias("filter_order"))
    steps = orders.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    steps = steps.withColumns({"now": F.substring("filter_order", F.col("step"), F.lit(1)), "earlier": F.substring("filter_order", F.lit(1), F.col("step") - 1)})
    each = steps.withColumns({"own": bits("now"), "before": bits("earlier")})
    each = each.withColumns({"after": F.col("before") + F.col("own"), "others": everything - F.col("own")})

    def passing(filter_set: Column | str, what: str = "n") -> Column:
        return F.coalesce(F.try_element_at("passed", F.col(filter_set) if isinstance(filter_set, str) else filter_set)[what], F.lit(0))

    removed = passing("before") - passing("after")
    return each.select(
        "part", "filter_order", "step",
        passing("after").alias("kept"),
        removed.alias("removed"),
        (passing(F.lit(0)) - passing("own") - removed).alias("redundant"),
        (passing("others") - passing(F.lit(everything))).alias("unique_fails"),
        *[(passing("before", m) - passing("after", m)).alias(f"removed_{m}") for m in marks],
        F.sum(removed).over(W.partitionBy("part", "own")).alias("shapley"),
    )
