"""Ranked lexical search with an inverted index, by MaxScore with block maxima.

The index is a table with one row per shard of documents.  A shard lists, for
each of its terms, the documents that hold it in compressed blocks, and beside
each block the most occurrences and the shortest document in it.  Those bound
what any document of the block can score.  A query reads its lists from the
highest bound down until the lists left could not lift a new document into the
best ones; from there on, only blocks are decompressed whose bound could still
matter to a document already found.  The best of all shards are merged.

A score is a sum over the query's terms of an integer weight for the term's
rarity times an integer share that grows with its occurrences and shrinks with
the document's length, so that it is the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxmart.llm.common import saved
from fxmart.llm.words import pieces, text_bytes
from fxmart.plans.warehouse import remove_work_table, work_table

# Bytes of text in a shard, which bounds the memory of a task; a longer document stands alone.
SHARD_BYTES = 8_000_000
# Documents in a block of a term's list.
BLOCK = 128
# Characters of query text that are searched for in one pass over the index.
QUERY_CHARS = 20_000_000
# Parquet checks the size of what it buffers only every 100 rows, and readers decode a row group at once; with a shard
# in each row group a task holds one of them, however many its part of the input has.
ROW_GROUPS = {"parquet.block.row.count.limit": "1"}

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_in_term = np.zeros(256, bool)
_in_term[48:58] = _in_term[65:91] = _in_term[97:123] = _in_term[128:] = True

# What a shard's row holds beside the documents' keys: their numbers of terms, the terms with how many documents hold
# each and their first block, and for each block its last document, bounds and first byte (one more entry at the ends).
SHARD = {
    "lengths": "array<int>", "terms": "array<string>", "held": "array<int>", "first_block": "array<int>",
    "last": "array<int>", "most": "array<int>", "shortest": "array<int>", "at": "array<int>", "postings": "binary",
}


def terms_of(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The text and the term, with A to Z in lower case, of every occurrence in order."""
    data, rows = text_bytes(column)
    inside = _in_term[data]
    begins, stops = inside.copy(), inside.copy()
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)[inside]
    offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(lower)])
    return np.searchsorted(rows, starts, side="right") - 1, found


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the last byte of a number below 128, and how many bytes each takes."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >= 1 << bits
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(int(sizes.max(initial=0))):
        more = sizes > i
        out[(ends - sizes)[more] + i] = (values[more] >> (7 * i) & 127) | np.where(sizes[more] > i + 1, 128, 0)
    return out, sizes


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack` wrote."""
    ends = np.flatnonzero(data < 128)
    starts = np.r_[0, ends[:-1] + 1][: len(ends)]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts) if len(ends) else np.zeros(0, np.int64)


def _shard(keys: pa.Array, texts: pa.Array) -> list | None:
    """The values of a shard's row, documents in the order of their keys; None without a term."""
    order = pc.sort_indices(keys)
    doc, terms = terms_of(texts.take(order))
    lengths = np.bincount(doc, minlength=len(keys))
    if not len(doc):
        return None
    coded = terms.dictionary_encode()
    pairs, tf = np.unique(coded.indices.to_numpy().astype(np.int64) * len(keys) + doc, return_counts=True)
    term, doc = np.divmod(pairs, len(keys))
    held = np.bincount(term)
    begin = np.cumsum(held) - held
    blocks = -(-held // BLOCK)
    first_block = np.r_[0, np.cumsum(blocks)]
    within = np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks)
    start = np.repeat(begin, blocks) + within * BLOCK
    gaps = np.diff(doc, prepend=0)
    gaps[start] = doc[start]
    data, sizes = pack(np.column_stack([gaps, tf]).ravel())
    at = np.r_[0, np.cumsum(sizes)][2 * np.r_[start, len(doc)]]
    last = doc[np.r_[start[1:], len(doc)] - 1]
    most, shortest = np.maximum.reduceat(tf, start), np.minimum.reduceat(lengths[doc], start)
    lengths, *numbers = (pa.array(v, pa.int32()) for v in (lengths, held, first_block, last, most, shortest, at))
    return [keys.take(order), lengths, coded.dictionary.cast(pa.string()), *numbers, data.tobytes()]


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of ``docs``: one row per shard.  Null texts have no term; documents may share a key or have none."""
    kind = docs.schema[key].dataType.simpleString()

    def row(keys: list[pa.Array], texts: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        values = _shard(pa.concat_arrays(keys), pa.concat_arrays(texts))
        if values is not None:
            *lists, postings = values
            columns = [pa.ListArray.from_arrays([0, len(v)], v) for v in lists]
            yield pa.record_batch([*columns, pa.array([postings])], names=["keys", *SHARD])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for b in pieces(batches, 1):
            n = b.column(1).nbytes
            if keys and size + n > SHARD_BYTES:
                yield from row(keys, texts)
                keys, texts, size = [], [], 0
            keys.append(b.column(0))
            texts.append(b.column(1).cast(pa.large_string()))
            size += n
        if keys:
            yield from row(keys, texts)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, ", ".join([f"keys array<{kind}>", *[f"{name} {t}" for name, t in SHARD.items()]]))


@dataclass
class Statistics:
    """Of all documents with a term: how many there are, their terms with repeats, and how many hold each term of the queries."""

    documents: int
    length: int
    held: dict[str, int]

    def weight(self, term: str) -> int:
        return int(np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.held[term] + 1))))

    def share(self, tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What occurrences in documents of these lengths are worth before the term's weight."""
        long = 50 + 50 * lengths.astype(np.int64) * self.documents // self.length
        return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 20 * long)


def count_terms(index: DataFrame, terms: list[str]) -> Statistics:
    """Statistics of the whole index for some ``terms``."""
    wanted = pa.array(terms, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for b in batches:
            for i in range(len(b)):
                place = pc.index_in(wanted, b.column(0)[i].values).fill_null(-1).to_numpy()
                held += np.where(place >= 0, b.column(1)[i].values.to_numpy()[place], 0)
                lengths = b.column(2)[i].values.to_numpy()
                documents, length = documents + np.count_nonzero(lengths), length + int(lengths.sum())
        seen = np.flatnonzero(held)
        yield pa.record_batch([np.r_[-2, -1, seen], np.r_[documents, length, held[seen]]], names=["term", "n"])

    parts = index.select("terms", "held", "lengths").mapInArrow(run, "term bigint, n bigint")
    total = {r.term: r.n for r in parts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return Statistics(total.get(-2, 0), total.get(-1, 0), {terms[i]: n for i, n in total.items() if i >= 0})


@dataclass
class Shard:
    """A shard of the index with what its blocks can score at most."""

    row: dict[str, np.ndarray]
    stats: Statistics
    read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.bounds = self.stats.share(self.row["most"], self.row["shortest"])

    def blocks(self, term: int) -> slice:
        return slice(self.row["first_block"][term], self.row["first_block"][term + 1])

    def decompress(self, term: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and shares of some of a term's blocks, numbered from 0."""
        r, first = self.row, self.row["first_block"][term]
        at = r["at"]
        numbers = unpack(np.concatenate([r["postings"][at[first + b] : at[first + b + 1]] for b in chosen]))
        gaps, tf = numbers[::2], numbers[1::2]
        sizes = np.minimum(BLOCK, r["held"][term] - chosen * BLOCK)
        start = np.cumsum(sizes) - sizes
        total = np.cumsum(gaps)
        doc = total - np.repeat(total[start] - gaps[start], sizes)
        return doc, self.stats.share(tf, r["lengths"][doc])

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A term's whole list, kept for further queries."""
        if term not in self.read:
            blocks = self.blocks(term)
            self.read[term] = self.decompress(term, np.arange(blocks.stop - blocks.start))
        return self.read[term]

    def best(self, terms: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for (term, weight) pairs and their scores, highest first; only scores of ``least`` or more are sure to be found."""
        lists = sorted(((w * int(self.bounds[self.blocks(t)].max()), t, w) for t, w in terms), reverse=True)
        left = np.r_[np.cumsum([bound for bound, _, _ in lists][::-1])[::-1], 0]
        scores = np.zeros(len(self.row["lengths"]), np.int64)
        done = 0
        # Essential lists: a document outside them can't reach the best.
        while done < len(lists) and left[done] >= least:
            _, term, weight = lists[done]
            doc, share = self.whole(term)
            scores[doc] += weight * share
            done += 1
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero((scores > 0) & (scores + left[done] >= least))
        for i in range(done, len(lists)):
            _, term, weight = lists[i]
            blocks = self.blocks(term)
            block = np.searchsorted(self.row["last"][blocks], found)
            bound = np.r_[self.bounds[blocks], 0][block] * weight
            stays = scores[found] + bound + left[i + 1] >= least
            found, block = found[stays], block[stays]
            needed = np.unique(block[block < blocks.stop - blocks.start])
            if len(needed):
                doc, share = self.decompress(term, needed)
                own = np.isin(doc, found)
                scores[doc[own]] += weight * share[own]
            if len(found) >= k:
                least = max(least, int(np.partition(scores[found], -k)[-k]))
        found = found[scores[found] >= max(least, 1)]
        found = found[np.argsort(-scores[found], kind="stable")[:k]]
        return found, scores[found]


def _search(index: DataFrame, queries: list[list[str]], k: int) -> DataFrame:
    """``query`` (its place in the list), ``key`` and ``score`` of the best documents of every task."""
    terms = sorted({t for q in queries for t in q})
    stats = count_terms(index, terms)
    known = sorted(stats.held)
    number = {t: i for i, t in enumerate(known)}
    weights = [stats.weight(t) for t in known]
    asked = [[number[t] for t in q if t in number] for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in asked]
        for b in batches:
            for i in range(len(b)):
                values = {n: b.column(n)[i] for n in b.schema.names}
                arrays = {n: v.values.to_numpy() for n, v in values.items() if n not in ("keys", "terms", "postings")}
                shard = Shard(arrays | {"postings": np.frombuffer(values["postings"].as_py(), np.uint8)}, stats)
                place = pc.index_in(pa.array(known, pa.string()), values["terms"].values).fill_null(-1).to_pylist()
                for q, own in enumerate(asked):
                    here = [(place[t], weights[t]) for t in own if place[t] >= 0 and weights[t] > 0]
                    if not here:
                        continue
                    # The best so far in other shards of this task rule out weaker ones here.
                    doc, scores = shard.best(here, k, int(best[q][-1]) if len(best[q]) == k else 1)
                    best[q] = -np.sort(-np.r_[best[q], scores])[:k]
                    if len(doc):
                        yield pa.record_batch([np.full(len(doc), q), values["keys"].values.take(pa.array(doc)), scores], names=["query", "key", "score"])

    kind = index.schema["keys"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"query bigint, key {kind}, score bigint")


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", k: int = 50) -> DataFrame:
    """``item``, ``rank``, ``key`` and ``score`` of the ``k`` best documents with a score above 0 for each item.

    Equal scores rank by key, nulls last.  An item with a null text or none of
    the documents' terms has no row; items equal in id and text count once.
    Items are searched for in blocks of QUERY_CHARS.
    """
    found, block, size = [], [], 0

    def finish() -> None:
        queries = [sorted(set(terms_of(pa.array([r.text], pa.string()))[1].to_pylist())) for r in block]
        ids = items.sparkSession.createDataFrame([(i, r.id) for i, r in enumerate(block)], f"query bigint, id {kind}")
        order = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = _search(index, queries, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(saved(ranked.join(ids, "query").select(F.col("id").alias(item), "rank", "key", "score")))

    kind = items.schema[item].dataType.simpleString()
    for r in items.select(F.col(item).alias("id"), F.col(text).alias("text")).distinct().toLocalIterator():
        block.append(r)
        size += len(r.text or "")
        if size >= QUERY_CHARS:
            finish()
            block, size = [], 0
    if block or not found:
        finish()
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def best_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", k: int = 50) -> DataFrame:
    """The ``k`` best of all ``docs`` for each item, as :func:`search` returns them, through an index made for this purpose."""
    index, folder = work_table(index_documents(docs, key, text), "search-index", **ROW_GROUPS)
    try:
        return search(index, items, item, text, k).withColumnRenamed("key", key)
    finally:
        remove_work_table(docs.sparkSession, folder)
