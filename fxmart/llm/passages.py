"""Passages of many words that an earlier document already holds, found with automata of recurring phrases.

Of every passage one phrase is chosen by its hash, the same one wherever the
passage stands.  The words of phrases chosen in several documents are stored and
compiled into Aho-Corasick automata, one per batch of documents and only from
the phrases that were chosen in them, and the documents are streamed through to
locate every occurrence.  Passages around the occurrences are then compared exactly across
documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxmart.llm.common import saved
from fxmart.llm.words import Words, pieces, split_words

PHRASE = 10


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` consecutive values."""
    out, width = values, 1
    while width < n:
        step = min(width, n - width)
        out = np.minimum(out[: len(out) - step], out[step:])
        width += step
    return out


def passages(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and chosen phrase of every passage of ``size`` words within one text."""
    at, hashes = w.runs(size)
    if not len(at):
        return at, hashes, hashes
    phrases = np.full(len(w.starts), np.iinfo(np.uint64).max, np.uint64)
    start, phrase = w.runs(PHRASE)
    phrases[start] = phrase
    return at, hashes, _least_ahead(phrases, size - PHRASE + 1)[at]


def _locate(w: Words, n_texts: int, phrases: list[bytes]) -> np.ndarray:
    """Whether one of the ``phrases`` starts at each word, found by streaming the texts through an automaton."""
    found = np.zeros(len(w.starts), bool)
    if not phrases:
        return found
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        # One character per byte, so places in the text are places in its bytes.
        pattern = f" {phrase.decode('latin-1')} "
        automaton.add_word(pattern, len(pattern))
    automaton.make_automaton()
    lengths = w.ends - w.starts + 1
    for t in range(n_texts):
        a, b = w.first[t], w.first[t + 1]
        places = np.cumsum(lengths[a:b]) - lengths[a:b]
        hits = [end + 1 - length for end, length in automaton.iter(f" {w.joined(a, b).decode('latin-1')} ")]
        found[a + np.searchsorted(places, np.array(hits, np.int64))] = True
    return found


def _chosen_phrases(texts: DataFrame, size: int) -> DataFrame:
    """Hash and ``words`` of every phrase chosen in a document, once for each ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, 1):
            w = split_words(b.column(1))
            at, _, phrase = passages(w, size)
            order = np.lexsort((phrase, w.text_of[at]))
            doc, phrase = w.text_of[at][order], phrase[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (phrase[1:] != phrase[:-1])
            doc, phrase = doc[new], phrase[new]
            start, known = w.runs(PHRASE)
            by_hash = np.argsort(known)
            first = start[by_hash[np.searchsorted(known, phrase, sorter=by_hash)]] if len(phrase) else []
            words = pa.array([w.joined(i, i + PHRASE) for i in first], pa.binary())
            yield pa.record_batch([pa.array(phrase.view(np.int64)), words, b.column(0).take(pa.array(doc))], names=["phrase", "words", "doc"])

    return texts.mapInArrow(run, f"phrase bigint, words binary, doc {texts.schema['doc'].dataType.simpleString()}")


def _candidates(texts: DataFrame, size: int) -> DataFrame:
    """Runs of passages that may occur elsewhere: their phrase, document, first word and hashes.

    Of equal passages in one batch only that of the first document is sent on
    with its hash; the others are known to repeat it and get a null phrase.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces((b.filter(b.column(2).is_valid()) for b in batches), 1):
            w = split_words(b.column(1))
            at, hashes, phrase = passages(w, size)
            located = np.r_[0, np.cumsum(_locate(w, b.num_rows, b.column(2).flatten().unique().to_pylist()))]
            near = located[at + size - PHRASE + 1] > located[at]
            at, hashes, phrase = at[near], hashes[near], phrase[near]
            if not len(at):
                continue
            rank = pa.compute.rank(b.column(0), tiebreaker="dense").to_numpy()[w.text_of[at]]
            order = np.lexsort((rank, hashes))
            h, r = hashes[order], rank[order]
            first = np.maximum.accumulate(np.where(np.r_[True, h[1:] != h[:-1]], np.arange(len(h)), 0))
            repeats = np.zeros(len(at), bool)
            repeats[order] = r > r[first]
            # A run ends where the next passage is not the next word's, or differs in phrase or state.
            cut = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (phrase[1:] != phrase[:-1]) | (repeats[1:] != repeats[:-1]) | (w.text_of[at[1:]] != w.text_of[at[:-1]])])
            text_of, ends = w.text_of[at[cut]], np.r_[cut, len(at)]
            yield pa.record_batch(
                [
                    pa.array(phrase[cut].view(np.int64), mask=repeats[cut]),
                    b.column(0).take(pa.array(text_of)),
                    pa.array((at[cut] - w.first[text_of]).astype(np.int32)),
                    pa.array(np.diff(ends).astype(np.int32)),
                    pa.array([None if r else hashes[i:j].view(np.int64) for r, i, j in zip(repeats[cut], ends[:-1], ends[1:])], pa.list_(pa.int64())),
                ],
                names=["phrase", "doc", "start", "n", "hashes"],
            )

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(run, f"phrase bigint, doc {kind}, start int, n int, hashes array<bigint>")


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """``key``, ``text`` and ``repeats`` of every document: (start, n) runs of passages that also start in an earlier one.

    A passage is ``size`` consecutive words; ``start`` is the first word of
    the first passage and ``n`` the number of passages that begin one word
    after the other.  Documents are ordered by key, and rows with equal keys
    are one document.  A row without a key has no place in that order, so it is
    compared with none and has no repeats.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    chosen = _chosen_phrases(texts, size)
    recurring = chosen.groupBy("phrase", "words").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    shared = saved(recurring.select("phrase", "words"))
    asked = saved(chosen.select("phrase", "doc").join(shared, "phrase").groupBy("doc").agg(F.collect_set("words").alias("phrases")))

    # Both joins shuffle the same rows, so Spark moves the texts once.
    found = _candidates(texts.join(asked, "doc", "left"), size)
    # Runs known to repeat have no hashes to compare, and are spread over all tasks.
    group = F.coalesce("phrase", F.xxhash64("doc", "start")).alias("phrase")
    each = found.select(group, "doc", "start", "n", "hashes").repartition("phrase")
    each = each.select("phrase", "doc", "start", "n", F.posexplode_outer("hashes").alias("i", "passage"))
    each = each.withColumn("least", F.min("doc").over(W.partitionBy("phrase", "passage")))
    known = F.col("passage").isNull()
    runs = F.struct((F.col("start") + F.coalesce("i", F.lit(0))).alias("start"), F.when(known, F.col("n")).otherwise(1).alias("n"))
    repeats = each.where(known | (F.col("least") < F.col("doc"))).groupBy("doc").agg(F.collect_list(runs).alias("repeats"))
    return texts.join(repeats, "doc", "left").withColumnsRenamed({"doc": key})


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50, digest: bool = False
) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_removed``, and ``kept``, the words that stay, one space between them.

    A word is removed if a passage of ``size`` words that covers it also
    starts in a document with a smaller key; passages are judged on the input.
    A null text has no words.  With ``digest``, ``kept`` is the SHA-256 of the
    kept words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, n_removed, kept = [], [], []
            for t, runs in zip(b.column(1), b.column(2)):
                words = (t.as_py() or "").encode().split()
                stays = np.ones(len(words), bool)
                for r in runs.as_py() or ():
                    stays[r["start"] : r["start"] + r["n"] + size - 1] = False
                left = b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)])
                n_words.append(len(words))
                n_removed.append(len(words) - int(stays.sum()))
                kept.append(hashlib.sha256(left).hexdigest() if digest else left.decode())
            yield pa.record_batch([b.column(0), *map(pa.array, (n_words, n_removed)), pa.array(kept, pa.string())], names=[b.schema.names[0], "n_words", "n_removed", "kept"])

    rows = with_repeats(docs, key, text, size)
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string")
