"""Benchmark items inside documents, found by MinHash containment search over passages of matching size.

Items are grouped by size.  For each size, documents are read as overlapping
passages a little longer than the items, so an item is a large part of the
passage that holds it however long the document is.  A passage is compared with
the items that share one of its MinHash values, and the exact share of an
item's word shingles that occur in the passage decides.  The smallest items
are a small part of any passage, so each of their shingles is looked up instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.words import mixed, pieces, split_words

SHINGLE = 5
SEEDS = mixed(np.arange(1, 25, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# Item text searched for in one pass over the documents; a larger benchmark takes several.
BLOCK_CHARS = 20_000_000
# The smallest size class, whose shingles are looked up one by one.
SMALLEST = 8


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[i:] for i in range(SHINGLE)]))


@dataclass
class ItemIndex:
    """Items by size class: sorted MinHash values, the item each belongs to, and which low bits occur in any.

    The smallest class has the hashes of all shingles in place of MinHash values.
    ``whole`` has the items too short for a shingle by their number of words:
    each sequence of words with its items.
    """

    shingles: list[set[tuple[bytes, ...]]]
    by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    whole: dict[int, dict[bytes, list[int]]]


LOW_BITS = np.uint64((1 << 20) - 1)


def index_items(texts: list[str | None], fewest: int = 1) -> ItemIndex:
    """The index of some items; those of fewer than ``fewest`` words are never found."""
    column = pc.utf8_lower(pa.array(texts, pa.string()))
    w = split_words(column)
    at, hashes = w.runs(SHINGLE)
    text_of = w.text_of[at]
    shingles, keys, items, whole = [], {}, {}, {}
    for i in range(len(texts)):
        shingles.append(_shingles((column[i].as_py() or "").encode().split()))
        n = int(w.first[i + 1] - w.first[i])
        if fewest <= n < SHINGLE and n:
            whole.setdefault(n, {}).setdefault(w.joined(w.first[i], w.first[i + 1]), []).append(i)
        own = hashes[slice(*np.searchsorted(text_of, (i, i + 1)))] if n >= fewest else hashes[:0]
        if len(own):
            size = max(SMALLEST, 1 << int(len(own) - 1).bit_length())
            values = np.unique(own) if size == SMALLEST else np.array([mixed(own ^ s).min() for s in SEEDS])
            keys.setdefault(size, []).append(values)
            items.setdefault(size, []).append(np.full(len(values), i))
    by_size = {}
    for size in keys:
        flat, owner = np.concatenate(keys[size]), np.concatenate(items[size])
        order = np.argsort(flat)
        occurs = np.zeros(int(LOW_BITS) + 1, bool)
        occurs[flat & LOW_BITS] = True
        by_size[size] = flat[order], owner[order], occurs
    return ItemIndex(shingles, by_size, whole)


def search(column: pa.Array, index: ItemIndex, least: float) -> dict[tuple[int, int], float]:
    """(row, item) pairs and the largest share of the item's shingles found in one passage, at least ``least``."""
    w = split_words(pc.utf8_lower(column))
    found: dict[tuple[int, int], float] = {}
    for n, sequences in index.whole.items():
        sought = split_words(pa.array([s.decode() for s in sequences]))
        at, hashes = w.runs(n)
        for a in at[np.isin(hashes, sought.runs(n)[1])]:
            found.update({(int(w.text_of[a]), i): 1.0 for i in sequences.get(w.joined(a, a + n), [])})
    at, hashes = w.runs(SHINGLE)
    if not len(at):
        return found
    text_of = w.text_of[at]
    candidates = set()
    # Passages are three blocks of half the class size; blocks begin anew with each text.
    cuts = {}
    first = np.flatnonzero(np.r_[True, text_of[1:] != text_of[:-1]])
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    for size in index.by_size:
        cuts[size] = np.flatnonzero(place % (size // 2) == 0)
    if SMALLEST in index.by_size:
        keys, owner, occurs = index.by_size[SMALLEST]
        start = cuts[SMALLEST]
        maybe = np.flatnonzero(occurs[hashes & LOW_BITS])
        lo, hi = (np.searchsorted(keys, hashes[maybe], side) for side in ("left", "right"))
        block = np.searchsorted(start, maybe, "right") - 1
        for h in np.flatnonzero(hi > lo):
            # The shingle stands in the passages that begin with its block or one of the two before it.
            for b in range(max(0, block[h] - 2), block[h] + 1):
                if text_of[start[b]] == text_of[maybe[h]]:
                    candidates.update((int(start[b]), SMALLEST, int(i)) for i in owner[lo[h] : hi[h]])
    for seed in SEEDS:
        values = mixed(hashes ^ seed)
        for size, (keys, owner, occurs) in index.by_size.items():
            if size == SMALLEST:
                continue
            start = cuts[size]
            least_of, row = np.minimum.reduceat(values, start), text_of[start]
            block = least_of.copy()
            for k in (1, 2):
                follows = np.flatnonzero(row[k:] == row[:-k])
                block[follows] = np.minimum(block[follows], least_of[follows + k])
            maybe = np.flatnonzero(occurs[block & LOW_BITS])
            lo, hi = (np.searchsorted(keys, block[maybe], side) for side in ("left", "right"))
            for b in np.flatnonzero(hi > lo):
                candidates.update((int(start[maybe[b]]), size, int(i)) for i in owner[lo[b] : hi[b]])
    for start, size, item in candidates:
        row = int(text_of[start])
        end = min(int(at[start]) + 3 * (size // 2) + SHINGLE - 1, w.first[row + 1])
        passage = _shingles(w.joined(int(at[start]), int(end)).split())
        share = len(index.shingles[item] & passage) / len(index.shingles[item])
        if share >= least:
            found[row, item] = max(share, found.get((row, item), 0))
    return found


def _item_blocks(items: DataFrame, item_key: str, item_text: str, fewest: int = 1) -> Iterator[tuple[pa.ChunkedArray, ItemIndex]]:
    """The items' keys and index, in blocks of bounded text."""
    rows = items.select(item_key, item_text)
    chars = rows.select(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for b in range(blocks):
        own = rows.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == b).toArrow()
        yield own.column(0), index_items(own.column(1).to_pylist(), fewest)


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", least: float = 0.8,
) -> DataFrame:
    """``key``, ``item`` and ``containment`` for each document and benchmark item found in it.

    Case is ignored.  Null and empty texts hold no item and are found nowhere.
    Items of fewer than five words are found where all their words stand in
    order.  Repeated documents or items are reported as often as they occur.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias(f"{key} text"))
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    schema = f"`{key}` {kinds[0]}, item {kinds[1]}, containment double"

    def finder(names: pa.ChunkedArray, index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in pieces(batches, 1):
                found = search(b.column(1), index, least)
                if found:
                    of = names.take(pa.array([i for _, i in found])).combine_chunks()
                    yield pa.record_batch(
                        [b.column(0).take(pa.array([r for r, _ in found])), of, pa.array(list(found.values()))],
                        names=[key, "item", "containment"],
                    )

        return run

    out = None
    for names, index in _item_blocks(items, item_key, item_text):
        part = rows.mapInArrow(finder(names, index), schema)
        out = part if out is None else out.union(part)
    return out


def without_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", least: float = 0.8,
    fewest: int = 5,
) -> DataFrame:
    """The documents in which no benchmark item of ``fewest`` words or more is found, unchanged.

    Fewer words occur in texts that have nothing to do with the item.
    """
    at = docs.columns.index(text)

    def cleaner(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in pieces(batches, at):
                held = {row for row, _ in search(b.column(at), index, least)}
                yield b.filter(pa.array([i not in held for i in range(b.num_rows)]))

        return run

    for _, index in _item_blocks(items, item_key, item_text, fewest):
        docs = docs.mapInArrow(cleaner(index), docs.schema)
    return docs
