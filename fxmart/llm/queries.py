"""The document operators over a folder of tables, one function ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import (
    classifier,
    decontamination,
    filter_audit,
    licences,
    lines,
    packing,
    passages,
    personal,
    quality,
    search,
    sharding,
    simhash,
    toxicity,
)
from fxmart.llm.common import read_documents, words


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule bits of every document, and whether the base rules and the strict policy pass it."""
    ledger = quality.measure(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "quality.*")
    base = quality.passes(F.col("failed"), quality.BASE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"),
        (base & quality.passes(F.col("failed"), quality.STRICT)).alias("kept"),
        F.col("failed").alias("failed_rules"), "n_lines", "n_letters", "n_capitals", "n_stutters",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight and its place there, after a uniform shuffle with exact shard sizes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, with the licence sentences behind them."""
    return licences.find_licences(read_documents(spark, folder))


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_documents(spark, folder), file, keep_ids=False).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_documents(spark, folder, "labels")
    scores = classifier.score_documents(read_documents(spark, folder), labels, ~held_out, "quality")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    found = decontamination.find_items(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("item").alias("item_id"), "containment")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = personal.find_personal_data(read_documents(spark, folder))
    base = F.filter("spans", lambda x: x["kind"].isin(*personal.BASE))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in personal.BASE]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines with a word, and how many of them repeat an earlier line exactly or nearly."""
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != ""))
    docs = read_documents(spark, folder).select("doc_id", "text", n_lines.alias("n_lines"))
    return lines.with_first_lines(docs, "doc_id", "text").select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("first_lines")).alias("n_removed"),
        F.array_sort("first_lines").alias("kept_lines"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words belong to passages of 50 words that an earlier document holds, and what is left."""
    return passages.remove_repeated_passages(read_documents(spark, folder), digest=True).withColumnRenamed("kept", "kept_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language in every order: short, repetitive, shouting and marked-up texts, and copies."""
    text = F.coalesce("text", F.lit(""))
    n_words, n_distinct = F.size(words(text)), F.size(F.array_distinct(words(text)))
    rules = {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    labels = read_documents(spark, folder, "labels")
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    counted = filter_audit.combinations(read_documents(spark, folder), rules, marks)
    return filter_audit.audit(counted, "ABCDE").withColumnsRenamed({"removed_good": "good_lost", "removed_toxic": "toxic_lost"})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from two thirds of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_documents(spark, folder, "labels")
    scores = toxicity.score_documents(read_documents(spark, folder), labels, ~held_out, "toxic")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    found = search.best_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")
