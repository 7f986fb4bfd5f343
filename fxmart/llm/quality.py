"""Quality rules kept as a ledger: every rule is evaluated once, policies and ablations read its bits.

:func:`measure` computes the measurements of each text and one bit per failed
rule.  A policy is a named, versioned set of rules; applying one, or asking
what each of its rules costs, is bit arithmetic on the stored ledger and never
reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import words

# Rules by bit: name and the condition, over the measurements, under which a text fails.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "100 * n_symbols > 10 * n_words"),
    ("capitals", "100 * n_capitals > 40 * n_letters and n_letters > 0"),
    ("stuttering", "100 * n_stutters > 20 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
)
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}
PHRASE = 5


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules that a document must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BIT[r] for r in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
STRICT = Policy("strict", 1, tuple(BIT))


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measurements of each text and ``failed``, a bit per failed rule.

    A null text counts as empty.  An input column named ``into`` is replaced.
    Repeated phrases are found by 64-bit hashes of five-word windows within
    one text; all counts cover the whole text.
    """
    t = docs.drop(into).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("t"),
    )
    t = t.withColumns({"w": words(F.col("t")), "lines": F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    t = t.withColumns({"n": F.size("w"), "h": F.transform("w", lambda x: F.xxhash64(x))})
    starting = F.slice("h", F.lit(1), F.greatest(F.col("n") - PHRASE + 1, F.lit(0)))
    phrases = F.transform(starting, lambda x, i: F.xxhash64(x, *[F.get("h", i + k) for k in range(1, PHRASE)]))
    t = t.withColumn("phrases", F.when(F.col("n") > PHRASE, phrases))
    placed = F.transform("phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("phrases")) < F.size("phrases")
    t = t.withColumn("placed", F.when(repeats, F.sort_array(placed)))

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("placed", k)["h"] == x["h"], F.lit(False))

    # Starts of phrases that equal a neighbour in hash order, back in text order.
    twice = F.filter("placed", lambda x, k: same(x, k - 1) | same(x, k + 1))
    t = t.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.coalesce(F.least(F.get("starts", k + 1) - s, F.lit(PHRASE)), F.lit(PHRASE))),
        F.lit(0),
        lambda a, b: a + b,
    )
    stutters = F.size(F.filter("h", lambda x, i: F.coalesce(x == F.get("h", i - 1), F.lit(False))))
    counts = {
        "n_words": F.col("n"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": F.regexp_count("t", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_letters": F.length(F.regexp_replace("t", r"[^\p{L}]+", "")),
        "n_capitals": F.length(F.regexp_replace("t", r"[^\p{Lu}]+", "")),
        "n_stutters": stutters,
    }
    t = t.select("row", *[c.cast("bigint").alias(name) for name, c in counts.items()])
    failed = sum((F.when(F.expr(rule), F.lit(BIT[name])).otherwise(F.lit(0)) for name, rule in RULES), F.lit(0))
    return t.select("row.*", F.struct(*counts, failed.cast("bigint").alias("failed")).alias(into))


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these ``failed`` bits passes every rule of ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy, failed: str = "quality.failed") -> DataFrame:
    """Per rule of ``policy``: documents that fail it, that fail nothing else, and that the policy keeps without it.

    Documents are first counted by their combination of failed rules, of which
    there are at most two to the number of rules.
    """
    bits = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).cast("bigint").alias("bit")) for r in policy.rules]))
    x = bits.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    fails, alone = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits") == F.col("bit")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return x.groupBy("rule").agg(
        total(fails).alias("n_failed"),
        total(alone).alias("n_failed_alone"),
        total((F.col("bits") == 0) | alone).alias("n_kept_without"),
    )


def keep_good(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The documents that pass ``policy``, unchanged."""
    ledger, task = "quality ledger", "quality task"
    measured = measure(docs, text, ledger).withColumn(task, F.spark_partition_id())
    # A condition on the task keeps the optimiser from copying all rules into the filter.
    return measured.where(passes(F.col(f"`{ledger}`.failed"), policy) & (F.col(task) >= 0)).drop(ledger, task)
