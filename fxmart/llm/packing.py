"""Packing tokenised documents into fixed-length sequences online, in bounded space.

Each task keeps a fixed number of open windows.  A document is cut into full
windows and a rest; the rest goes into the open window that it fills best, and
when it fits nowhere the fullest window is emitted and a new one opened.  The
windows still open at the end are merged by packing them once more, in few
partitions.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fxmart.llm.common import saved
from fxmart.llm.words import Words, pieces, split_words
from fxmart.plans.warehouse import work_table

END_OF_TEXT = 1
# Words encoded at once: what the tokenizer returns for each is far larger than its ids.
WORDS_AT_ONCE = 2_000
# Distinct words whose ids a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
# Leftover windows merged by one task.
LEFT_PER_TASK = 200_000


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs that begin at ``starts`` and have ``lengths``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)


class WordTokenizer:
    """Token ids of whole texts for a vocabulary that never joins words across white space.

    Each distinct word is encoded once and looked up afterwards, which gives
    the same ids as encoding the text.  Words are looked up by hash and then
    compared letter by letter; a text with a word whose hash belongs to another
    word is encoded as a whole.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.letters, self.letters_at, self.sizes = np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: Words, which: np.ndarray, keys: np.ndarray) -> None:
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        new, lengths = [], []
        for part in np.split(which, range(WORDS_AT_ONCE, len(which), WORDS_AT_ONCE)):
            texts = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[part], words.ends[part])]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            new.append(np.array([i for x in ids for i in x], np.uint32))
            lengths += map(len, ids)
        lengths = np.array(lengths, np.int64)
        at = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *new])
        sizes = words.ends[which] - words.starts[which]
        letters_at = len(self.letters) + np.cumsum(sizes) - sizes
        self.letters = np.concatenate([self.letters, words.data[spread(words.starts[which], sizes)]])
        to = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.lengths, self.letters_at, self.sizes = (
            np.insert(old, to, x)
            for old, x in (
                (self.keys, keys), (self.at, at), (self.lengths, lengths), (self.letters_at, letters_at), (self.sizes, sizes)
            )
        )

    def _mistaken(self, words: Words, found: np.ndarray) -> np.ndarray:
        """The texts holding a word that differs from the remembered one at ``found``."""
        sizes = words.ends - words.starts
        other = sizes != self.sizes[found]
        alike = np.flatnonzero(~other)
        differs = words.data[spread(words.starts[alike], sizes[alike])] != self.letters[spread(self.letters_at[found[alike]], sizes[alike])]
        if differs.any():
            other[np.repeat(alike, sizes[alike])[differs]] = True
        return np.unique(words.text_of[other])

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        return i, (self.keys[i] == keys) if len(self.keys) else np.zeros(len(keys), bool)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text, then END_OF_TEXT."""
        words = split_words(column)
        keys, which, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        i, known = self._find(keys)
        if not known.all():
            self._learn(words, which[~known], keys[~known])
            i, known = self._find(keys)
            if not known.all():  # the memory was emptied to make room
                self._learn(words, which[~known], keys[~known])
                i, _ = self._find(keys)
        lengths, at = self.lengths[i][back], self.at[i][back]
        flat = self.ids[spread(at, lengths)]
        cuts = np.concatenate([[0], np.cumsum(lengths)])[words.first]
        encoded = [np.append(flat[a:b], np.uint32(END_OF_TEXT)) for a, b in zip(cuts[:-1], cuts[1:])]
        for row in self._mistaken(words, i[back]):
            ids = self.tokenizer.encode(column[int(row)].as_py(), add_special_tokens=False).ids
            encoded[row] = np.array([*ids, END_OF_TEXT], np.uint32)
        return encoded


@lru_cache(maxsize=1)
def word_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    # Tasks already run on all cores; threads of the tokenizer would only add memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(file)


class OpenWindows:
    """At most ``most`` partly filled windows of ``size`` tokens, numbered as they are opened."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.fill, self.opened = size, most, {}, 0

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for ``length`` tokens; full windows, and the fullest when none fits, are closed."""
        fitting = [(fill, w) for w, fill in self.fill.items() if fill + length <= self.size]
        if fitting:
            fill, w = max(fitting)
        else:
            if len(self.fill) >= self.most:
                del self.fill[max(self.fill, key=self.fill.get)]
            fill, w = 0, self.opened
            self.opened += 1
        self.fill[w] = fill + length
        if self.fill[w] == self.size:
            del self.fill[w]
        return w, fill


def _piece_schema(docs: DataFrame, key: str) -> T.StructType:
    longs = ["start", "length", "ids_crc32", "doc_tokens", "window", "offset"]
    fields = [T.StructField(key, docs.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in longs]]
    return T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])


def _cut(file: str, size: int, most: int, keep_ids: bool) -> Callable:
    """Tokenise (key, text) rows and place each piece in a window of this partition.

    Last come the windows still open, with a null key, a start of -1 and their fill as length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows, kind = word_tokenizer(file), OpenWindows(size, most), pa.null()

        def rows(keys: pa.Array, values: list[tuple], ids: list) -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*values)]
            return pa.record_batch([keys, *columns, pa.array(ids, pa.list_(pa.int32()))], names=names)

        names = []
        for batch in pieces(batches, 1):
            kind = batch.column(0).type
            names = [batch.schema.names[0], "start", "length", "ids_crc32", "doc_tokens", "window", "offset", "ids"]
            at, values, ids = [], [], []
            for i, tokens in enumerate(tokenizer.encode(batch.column(1))):
                for start in range(0, len(tokens), size):
                    part = tokens[start : start + size]
                    window, offset = windows.place(len(part))
                    at.append(i)
                    values.append((start, len(part), zlib.crc32(part.astype("<u4").tobytes()), len(tokens), window, offset))
                    ids.append(part.astype(np.int32) if keep_ids else None)
            yield rows(batch.column(0).take(pa.array(at)), values, ids)
        if windows.fill:
            still_open = [(-1, fill, None, None, w, None) for w, fill in windows.fill.items()]
            yield rows(pa.nulls(len(still_open), kind), still_open, [None] * len(still_open))

    return run


def _merge(size: int, most: int) -> Callable:
    """Place whole windows, given as (task, window, length), into new windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(size, most)
        for batch in batches:
            placed = np.array([windows.place(n) for n in batch.column(2).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.record_batch([batch.column(0), batch.column(1), placed[:, 0], placed[:, 1]], names=["task", "window", "to", "shift"])

    return run


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    open_windows: int = 64,
    keep_ids: bool = True,
) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``size`` tokens.

    One row per piece: ``key``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids`` (null without ``keep_ids``).  A null or empty text is a single
    end-of-text token; rows with equal or null keys are packed separately; an
    empty table gives no rows.  The placed pieces are written once to the
    shared work folder, and stay there while the result is in use.
    """
    rows = docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("text" if key != "text" else "words"))
    cut = rows.mapInArrow(_cut(tokenizer_file, size, open_windows, keep_ids), _piece_schema(docs, key))
    placed, _ = work_table(cut.withColumn("task", F.spark_partition_id().cast("bigint")), "packed")

    left = placed.where("start < 0").select("task", "window", "length")
    tasks = 1 + left.count() // LEFT_PER_TASK
    moved = saved(
        left.repartition(tasks, "task", "window")
        .sortWithinPartitions(F.xxhash64("task", "window"))
        .mapInArrow(_merge(size, open_windows), "task bigint, window bigint, to bigint, shift bigint")
        .withColumn("by", F.spark_partition_id().cast("bigint"))
    )
    # Even ids are windows emitted by the first pass, odd ones those merged from its leftovers.
    own = 2 * (F.shiftleft("task", 32) + F.col("window"))
    merged = 2 * (F.shiftleft("by", 32) + F.col("to")) + 1
    return (
        placed.where("start >= 0")
        .join(moved, ["task", "window"], "left")
        .select(
            key, "start", "length", "ids_crc32", "doc_tokens",
            F.coalesce(merged, own).alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
            "ids",
        )
    )
