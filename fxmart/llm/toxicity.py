"""Toxicity scores that see through disguised spellings.

Words with digits or signs for letters, letters spelt out one by one and
letters repeated are read as a noisy channel: each character of such a word
could stand for several letters or for none, and the Viterbi algorithm picks
the likeliest reading under a language model of characters counted over all
documents.  The restored text is then scored by its most telling fragment of a
word, learnt from labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import saved
from fxmart.llm.words import mixed, pieces, run_hashes, split_words, text_bytes

# Letters that a digit or sign can stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
# Signs put between letters to break a word up.
BREAKS = " .-_*\t\n\r\x0b\x0c"
# What a reading costs, in natural logarithms of its odds: a sign for a letter, a sign or a break kept, a letter or break left out.
FOR_LETTER, AS_SIGN, AS_BREAK, LEFT_OUT = 1.0, 7.0, 3.0, 0.7

# Characters of the language model: 0 between words, 1 to 26 for a to z, 27 for any other letter.
SYMBOLS = 28
_symbol = np.zeros(256, np.int64)
_symbol[97:123] = _symbol[65:91] = np.arange(1, 27)
_symbol[0xC0:] = 27
_letter = (_symbol > 0) & (np.arange(256) < 128)
_disguise, _break = (np.isin(np.arange(256), np.frombuffer(signs.encode(), np.uint8)) for signs in ("".join(DISGUISES), BREAKS))

# Bytes of the word fragments that a score looks at; a fragment may begin or end with the space around its word.
FRAGMENTS = (5, 6)
CLEAN_WEIGHT = 10
# Words in the phrases that tell near copies.
PHRASE = 8


def character_costs(docs: DataFrame, text: str = "text") -> list[float]:
    """Minus the log probability of a character after two others, for all three, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for b in pieces(batches, 0):
            data, rows = text_bytes(b.column(0))
            data = np.insert(data, rows, 32)
            s = _symbol[data[(data & 0xC0) != 0x80]]
            # Nothing before a word matters to it.
            before = np.where(s[1:-1] == 0, 0, s[:-2])
            total += np.bincount((before * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([seen, total[seen]], names=["three", "n"])

    counts = np.full(SYMBOLS**3, 0.1)
    found = docs.select(F.col(text).cast("string")).mapInArrow(run, "three bigint, n bigint")
    for three, n in found.groupBy("three").agg(F.sum("n")).collect():
        counts[three] += n
    counts = counts.reshape(-1, SYMBOLS)
    counts[0, 0] = 0.1  # runs of spaces
    return (np.log(counts.sum(1, keepdims=True)) - np.log(counts)).ravel().tolist()


def decode(span: str, costs: list[float]) -> str:
    """The likeliest plain spelling of ``span`` in lower case: a path through all readings of its characters."""
    span = span.lower()
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for i, c in enumerate(span):
        readings = [(c, AS_BREAK if c in BREAKS else 0.0)]
        if c in DISGUISES:
            readings = [(c, AS_SIGN), *[(x, FOR_LETTER) for x in DISGUISES[c]]]
        if c in BREAKS or i and c == span[i - 1]:
            readings.append(("", LEFT_OUT))
        options = [(x, cost, ord(x) - 96 if "a" <= x <= "z" else 27 if x.isalpha() else 0) for x, cost in readings]
        after: dict[int, tuple[float, tuple | None]] = {}
        for state, (so_far, path) in best.items():
            for x, cost, symbol in options:
                if x:
                    # A state is the last two characters; between words it is 0.
                    new = (state % SYMBOLS * SYMBOLS + symbol) if symbol else 0
                    total, way = so_far + cost + (costs[state * SYMBOLS + symbol] if state or symbol else 0.0), (path, x)
                else:
                    new, total, way = state, so_far + cost, path
                if new not in after or total < after[new][0]:
                    after[new] = total, way
        best = after
    path = min((cost + (costs[state * SYMBOLS] if state else 0.0), i, path) for i, (state, (cost, path)) in enumerate(best.items()))[2]
    letters = []
    while path:
        path, x = path
        letters.append(x)
    return "".join(reversed(letters))


def disguised(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of what may be disguised: words with signs before letters, tripled or broken-up letters, and words spelt out."""
    w = split_words(column)
    d = w.data
    if not len(w.starts):
        return w.starts, w.ends
    letter, lower = _letter[d], d | 32
    wide = max(0, len(d) - 4)
    sign = _disguise[d[:-1]] & letter[1:]
    tripled = letter[:-2] & (lower[:-2] == lower[1:-1]) & (lower[1:-1] == lower[2:])
    broken = letter[:wide] & _break[d[1 : wide + 1]] & letter[2 : wide + 2] & _break[d[3 : wide + 3]] & letter[4 : wide + 4]
    chosen = np.zeros(len(w.starts), bool)
    for places, width in ((sign, 2), (tripled, 3), (broken, 5)):
        at = np.flatnonzero(places)
        word = np.searchsorted(w.starts, at, side="right") - 1
        chosen[word[(word >= 0) & (at + width <= w.ends[word])]] = True

    single = (w.ends - w.starts == 1) & letter[w.starts]
    joined = single[1:] & single[:-1] & (w.text_of[1:] == w.text_of[:-1])
    edges = np.flatnonzero(np.diff(np.r_[False, joined, False]))
    first, last = edges[::2], edges[1::2]
    spelt = last - first >= 2
    starts = np.r_[w.starts[chosen], w.starts[first[spelt]]]
    ends = np.r_[w.ends[chosen], w.ends[last[spelt]]]
    order = np.argsort(starts)
    return starts[order], ends[order]


def restore(column: pa.Array, decoder: Callable[[str], str]) -> pa.Array:
    """The texts with every disguised word in its decoded spelling; null texts are empty."""
    data, rows = text_bytes(column)
    starts, ends = disguised(column)
    plain = [decoder(data[a:b].tobytes().decode()).encode() for a, b in zip(starts, ends)]
    longer = np.r_[0, np.cumsum([len(p) for p in plain] - (ends - starts))] if plain else np.zeros(1, np.int64)
    parts, done = [], 0
    for a, b, p in zip(starts, ends, plain):
        parts += [data[done:a].tobytes(), p]
        done = b
    parts.append(data[done:].tobytes())
    offsets = rows + longer.astype(np.int64)[np.searchsorted(starts, rows)]
    return pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(b"".join(parts))])


def fragments(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bytes, packed into a number, of every word fragment."""
    data, rows = text_bytes(pc.utf8_lower(column))
    data = np.insert(np.where((data < 128) & ~_letter[data], 32, data), rows, 32)
    begins = rows + np.arange(len(rows))
    space = np.r_[0, np.cumsum(data == 32)]
    text_of, codes = [], []
    for n in FRAGMENTS:
        at = np.arange(max(0, len(data) - n + 1))
        at = at[space[at + n - 1] == space[at + 1]]
        code = np.zeros(len(at), np.uint64)
        for j in range(n):
            code |= data[at + j].astype(np.uint64) << np.uint64(8 * j)
        codes.append(code)
        text_of.append(np.searchsorted(begins, at, side="right") - 1)
    return np.concatenate(text_of), np.concatenate(codes)


def _evidence(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log odds of the least share of toxic texts that the counts of a fragment make likely (Wilson's bound at two deviations).

    A part of a telling word occurs in harmless words too, while the whole word
    does not; so each clean text counts as CLEAN_WEIGHT.
    """
    n = np.maximum(toxic + CLEAN_WEIGHT * clean, 1e-9)
    p = np.clip(toxic / n, 0, 1)
    least = (p + 2 / n - 2 * np.sqrt(p * (1 - p) / n + 1 / n**2)) / (1 + 4 / n)
    least = np.clip(least, 1e-4, 1 - 1e-4)
    return np.log(least / (1 - least))


NOTHING = float(_evidence(np.zeros(1), np.ones(1))[0])


@dataclass(frozen=True)
class Lexicon:
    """Telling fragments in order with their counts of toxic and clean texts, and how evidence becomes a probability."""

    codes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and fragment of every occurrence."""
        text_of, codes = fragments(column)
        low = np.zeros(1 << 20, bool)
        low[(mixed(self.codes) & np.uint64(len(low) - 1)).astype(np.int64)] = True
        near = low[(mixed(codes) & np.uint64(len(low) - 1)).astype(np.int64)]
        text_of, codes = text_of[near], codes[near]
        place = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
        same = self.codes[place] == codes if len(self.codes) else np.zeros(len(codes), bool)
        return text_of[same], place[same]

    def strongest(self, column: pa.Array, evidence: np.ndarray) -> np.ndarray:
        """The highest evidence among each text's fragments."""
        text_of, place = self.hits(column)
        out = np.full(len(column), NOTHING)
        np.maximum.at(out, text_of, evidence[place])
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.strongest(column, _evidence(self.toxic, self.clean)) + self.offset)))


def _decoder(costs: list[float]) -> Callable[[str], str]:
    return lru_cache(100_000)(lambda span: decode(span, costs))


def _examples(chosen: DataFrame, costs: list[float]) -> DataFrame:
    """``toxic`` and restored ``text`` of the chosen documents, one for each group of near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(costs)
        for b in pieces(batches, 1):
            restored = restore(b.column(1), decoder)
            # Near copies mostly share their least phrase hash; a thousand of them must not make their every word look telling.
            w = split_words(restored)
            at, phrases = w.runs(PHRASE)
            family = run_hashes(w.hashes, w.first[:-1], w.first[1:])
            family[w.text_of[at]] = np.iinfo(np.uint64).max
            np.minimum.at(family, w.text_of[at], phrases)
            yield pa.record_batch([b.column(0), restored.cast(pa.string()), family.view(np.int64)], names=["toxic", "text", "family"])

    found = chosen.mapInArrow(run, "toxic int, text string, family bigint")
    return saved(found.groupBy("family", "toxic").agg(F.min("text").alias("text")).select("toxic", "text"))


def _counted(examples: DataFrame, count: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """In how many of the ``examples`` each value occurs that ``count`` finds, as (text, value)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, 1):
            text_of, values = count(b)
            order = np.lexsort((text_of, values))
            text_of, values = text_of[order], values[order]
            new = np.r_[True, (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])][: len(values)]
            value, n = np.unique(values[new], return_counts=True)
            yield pa.record_batch([value.astype(np.uint64).view(np.int64), n.astype(np.int64)], names=["value", "n"])

    return examples.mapInArrow(run, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))


def fit(examples: DataFrame, least: int = 3, most: int = 500_000) -> Lexicon:
    """Learn from restored ``text`` with ``toxic`` 0 or 1.

    Fragments count that at least ``least`` toxic texts hold, the ``most``
    frequent of them.  How evidence becomes a probability is learnt with each
    text's own share of the counts taken away.
    """
    held = _counted(examples.where("toxic = 1"), lambda b: fragments(b.column(1))).where(F.col("n") >= least)
    rows = sorted((r.value % 2**64, r.n) for r in held.orderBy(F.desc("n"), "value").limit(most).collect())
    codes, toxic = np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], float)
    found, clean = Lexicon(codes, toxic, np.zeros(len(codes))), np.zeros(len(codes))
    if len(codes):
        for r in _counted(examples.where("toxic = 0"), lambda b: found.hits(b.column(1))).collect():
            clean[r.value] = r.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        without = [_evidence(toxic, np.maximum(clean - 1, 0)), _evidence(toxic - 1, clean)]
        for b in pieces(batches, 1):
            own = b.column(0).to_numpy(zero_copy_only=False)
            each = np.where(own == 1, found.strongest(b.column(1), without[1]), found.strongest(b.column(1), without[0]))
            yield pa.record_batch([b.column(0), pa.array(each)], names=["toxic", "evidence"])

    tried = examples.mapInArrow(run, "toxic int, evidence double").groupBy("toxic", F.round("evidence", 2).alias("evidence")).count().collect()
    y, x, n = (np.array([r[i] for r in tried], float) for i in range(3))
    slope, offset = _logistic(x, y, n)
    return Lexicon(codes, toxic, clean, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``n`` cases each of ``x`` and ``y``, with a weak pull to slope 1 and even odds."""
    a, pull = np.array([1.0, 0.0]), np.diag([0.1, 0.1])
    features = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ a, -500, 500)))
        gradient = features.T @ (n * (y - p)) - pull @ (a - [1.0, 0.0])
        step = np.linalg.solve(features.T @ (features * (n * p * (1 - p))[:, None]) + pull, gradient)
        a = a + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(a[0]), float(a[1])


def score_documents(
    docs: DataFrame, labels: DataFrame, train: Column, label: str, key: str = "doc_id", text: str = "text", examples: int = 30_000
) -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document: how likely ``label`` is 1.

    Learns from at most ``examples`` labelled documents, an even sample of
    those where ``train``, a condition on ``key``, holds; the language model
    counts all documents.  Null labels are ignored, null texts count as empty.
    Without a toxic example all scores are low.
    """
    costs = character_costs(docs, text)
    known = labels.where(train).where(F.col(label).isin(0, 1)).select(F.col(key).alias("known"), F.col(label).cast("int").alias("toxic"))
    sample = F.broadcast(known.distinct().orderBy(F.xxhash64("known"), "known", "toxic").limit(examples))
    chosen = docs.select(F.col(key).alias("known"), F.col(text).cast("string").alias("text")).join(sample, "known").select("toxic", "text")
    model = fit(_examples(chosen, costs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(costs)
        for b in pieces(batches, 1):
            yield pa.record_batch([b.column(0), pa.array(model.scores(restore(b.column(1), decoder)))], names=[b.schema.names[0], "score"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text" if key != "text" else "words"))
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
