"""Lines that repeat an earlier line, exactly or nearly, found by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity, so two lines
that are similar enough share one of their first, rarest words.  Lines that
share such a word are compared if their lengths, the places of the word and a
bitmap of each set still allow the similarity; the sets of those that remain
decide.  In a large group of near copies each line is compared with the
earliest one, and with the rest of the group only if it does not repeat that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.llm.words import Words, pieces, run_hashes, split_words
from fxmart.plans.warehouse import remove_work_table, small_batches, work_table

# Words are counted by this many hash values, which bounds the table that every task holds.
RARITY_BITS = 17
BUCKET = np.uint64((1 << RARITY_BITS) - 1)
# Bits of the filter that narrows the lines whose sets are compared.
FILTER_SIZE = 1 << 22
# Lines of words, and pairs of them, that are compared at once: bounds the memory of a task.
WORD_ROWS = 100_000
PAIRS = 1_000_000
# Lines are shuffled once for each of their rare words, a part of the words after the other: bounds the disk that this takes.
WORD_PARTS = 3


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, a document's key and the hash of its text, which order documents, and its ``text``."""
    return docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("doc"), F.col(text).alias("text"))


def word_levels(texts: DataFrame) -> np.ndarray:
    """How frequent words are over all texts, from 0 to 255 on a logarithmic scale, by the low bits of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(int(BUCKET) + 1, np.int64)
        for b in pieces(batches, 1):
            total += np.bincount((split_words(b.column(1)).hashes & BUCKET).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([seen, total[seen]], names=["bucket", "n"])

    counts = np.zeros(int(BUCKET) + 1, np.int64)
    with small_batches(texts.sparkSession):
        found = texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    for bucket, n in found:
        counts[bucket] = n
    return np.minimum(255, 6 * np.log2(counts + 1)).astype(np.uint8)


def line_sets(w: Words, levels: np.ndarray) -> tuple[np.ndarray, ...]:
    """The lines of some texts that hold a word, as sets of word hashes, rarest first.

    Returns each line's text and number within it, where its set begins (the
    end last), and the sets one after the other.
    """
    breaks = np.flatnonzero(w.data == 10)
    before = np.searchsorted(breaks, w.starts)
    line = before + w.text_of
    # One number orders words by line, level and hash; where its 32 bits of the hash don't tell two words apart, all do.
    rarity = levels[(w.hashes & BUCKET).astype(np.int64)].astype(np.uint64) << np.uint64(32) | w.hashes >> np.uint64(32)
    if len(line) and line[-1] < 1 << 24:
        key = line.astype(np.uint64) << np.uint64(40) | rarity
        order = np.argsort(key)
        key, hashes = key[order], w.hashes[order]
        tied = np.any((key[1:] == key[:-1]) & (hashes[1:] != hashes[:-1]))
    else:
        tied = True
    if tied:
        order = np.lexsort((w.hashes, rarity, line))
    line, hashes = line[order], w.hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    kept = order[new]
    line, hashes = line[new], hashes[new]
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else np.zeros(0, np.int64)
    text_of = w.text_of[kept[first]]
    earlier = np.searchsorted(breaks, w.rows)
    return text_of, before[kept[first]] - earlier[text_of], np.r_[first, len(line)], hashes


def _sketches(texts: DataFrame, levels: np.ndarray, least: float) -> DataFrame:
    """Each distinct line of a piece of input: hash of its set, size, first place and rarest words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, 1):
            text_of, number, at, hashes = line_sets(split_words(b.column(1)), levels)
            if not len(text_of):
                continue
            sizes = np.diff(at)
            ids = run_hashes(hashes, at[:-1], at[1:]).view(np.int64)
            # The smallest sets are similar only to themselves.
            prefix = np.where(sizes >= least * (sizes + 1) - 1e-9, sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1, 0)
            ends = np.cumsum(prefix)
            words = hashes[np.repeat(at[:-1] - (ends - prefix), prefix) + np.arange(ends[-1])].astype(np.uint32).view(np.int32)
            rarest = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(words))
            # A bitmap of 128 bits in two halves; two of them differ in at most as many bits as their sets differ in words.
            bit = np.uint64(1) << (hashes >> np.uint64(57) & np.uint64(63))
            upper = hashes >> np.uint64(63) == 1
            low, high = (np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), at[:-1]).view(np.int64) for half in (~upper, upper))
            yield pa.record_batch(
                [pa.array(ids), b.column(0).take(pa.array(text_of)), number.astype(np.int32), sizes.astype(np.int32), low, high, rarest],
                names=["line", "doc", "number", "size", "low", "high", "rarest"],
            )

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(run, f"line bigint, doc {kind}, number int, size int, low bigint, high bigint, rarest array<int>")


def _may_be_similar(a: Callable[[str], Column], b: Callable[[str], Column], least: float) -> Column:
    """Whether the sizes and bitmaps of two lines, and the places of the word they share, allow the similarity."""
    m, n, i, j = a("size"), b("size"), a("place"), b("place")
    shared = F.ceil(least / (1 + least) * (m + n) - 1e-9)
    possible = F.least(i, j) + F.least(m - i, n - j)
    alike = F.least(m, n) >= least * F.greatest(m, n) - 1e-9
    differing = F.bit_count(a("low").bitwiseXOR(b("low"))) + F.bit_count(a("high").bitwiseXOR(b("high")))
    return (a("line") != b("line")) & alike & (possible >= shared) & (differing <= m + n - 2 * shared)


def _near(rows: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rows ``i``, ``j`` may be similar, by the rules of :func:`_may_be_similar`; cheap ones go first."""
    kept = np.flatnonzero(rows["line"][i] != rows["line"][j])
    i, j = i[kept], j[kept]
    m, n, p, q = rows["size"][i], rows["size"][j], rows["place"][i], rows["place"][j]
    shared = np.ceil(least / (1 + least) * (m + n) - 1e-9)
    alike = np.minimum(m, n) >= least * np.maximum(m, n) - 1e-9
    hit = np.flatnonzero(alike & (np.minimum(p, q) + np.minimum(m - p, n - q) >= shared))
    i, j = i[hit], j[hit]
    differing = sum(np.bitwise_count((rows[c][i] ^ rows[c][j]).view(np.uint64)).astype(np.int64) for c in ("low", "high"))
    return kept[hit[differing <= (m + n - 2 * shared)[hit]]]


def _whole_words(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[dict[str, np.ndarray]]:
    """The columns of rows sorted by ``word``, at least so many rows at once and never part of a word's rows."""
    held, n = [], 0
    for b in batches:
        if not b.num_rows:
            continue
        rows = {c: b.column(c).to_numpy() for c in b.schema.names}
        # The last word of a batch may go on in the next one.
        last = int(np.searchsorted(rows["word"], rows["word"][-1]))
        ends = last > 0 or (n > 0 and held[-1]["word"][-1] != rows["word"][0])
        if ends and n + last >= least_rows:
            held.append({c: v[:last] for c, v in rows.items()})
            yield {c: np.concatenate([h[c] for h in held]) for c in rows}
            held, n = [], 0
            rows = {c: v[last:] for c, v in rows.items()}
        held.append(rows)
        n += len(rows["word"])
    if held:
        yield {c: np.concatenate([h[c] for h in held]) for c in held[0]}


def _word_pairs(rows: dict[str, np.ndarray], least: float) -> Iterator[pa.RecordBatch]:
    """The pairs that :func:`_candidates` looks for, among rows sorted by word that hold all lines of their words."""
    new = np.r_[True, rows["word"][1:] != rows["word"][:-1]]
    count = np.diff(np.r_[np.flatnonzero(new), len(new)])
    several = np.repeat(count > 1, count)
    count = count[count > 1]
    if not len(count):
        return
    group = np.repeat(np.arange(len(count)), count)
    rows = {c: v[several] for c, v in rows.items()}
    # The lines of a word stand by size, so that those of a fitting size stand together.
    order = np.lexsort((rows["line"], rows["size"], group))
    rows = {c: v[order] for c, v in rows.items()}
    start = np.cumsum(count) - count
    earliest = rows["early"] == np.minimum.reduceat(rows["early"], start)[group]
    line = np.where(earliest, rows["line"], np.iinfo(np.int64).max)
    earliest = np.flatnonzero(earliest & (line == np.minimum.reduceat(line, start)[group]))
    leader = earliest[np.searchsorted(group[earliest], np.arange(len(count)))][group]
    follows = np.zeros(len(group), bool)
    follows[_near(rows, leader, np.arange(len(group)), least)] = True
    left, led = np.flatnonzero(~follows), np.flatnonzero(follows)
    place = group << 32 | rows["size"]
    smallest = group[left] << 32 | np.ceil(least * rows["size"][left] - 1e-6).astype(np.int64)
    largest = group[left] << 32 | np.floor(rows["size"][left] / least + 1e-6).astype(np.int64)
    # Each line left meets the followers of its word and the lines left after it, some PAIRS at a time.
    for others, first in ((led, np.searchsorted(place[led], smallest)), (left, np.arange(1, len(left) + 1))):
        n = np.searchsorted(place[others], largest, side="right") - first
        part = np.cumsum(n) // PAIRS
        for one in np.split(np.arange(len(left)), np.flatnonzero(np.diff(part)) + 1):
            i = np.repeat(left[one], n[one])
            j = others[np.arange(len(i)) + np.repeat(first[one] - (np.cumsum(n[one]) - n[one]), n[one])]
            near = _near(rows, i, j, least)
            i, j = i[near], j[near]
            leads = (rows["line"][leader[i]] == rows["line"][i]) & follows[j]
            columns = [rows["line"][i], rows["line"][j], leads, *[rows[c][j] for c in ("size", "low", "high")]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["a", "b", "leads", "size", "low", "high"])


def _once(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.bool_or("leads").alias("leads"), *[F.first(c).alias(c) for c in ("size", "low", "high")])


def _candidates(lines: DataFrame, least: float, part: int = 0, parts: int = 1) -> DataFrame:
    """Pairs of lines ``a``, ``b`` that share a rare word and may be similar enough, but for followers of one leader.

    The leader of a word is its earliest line; lines that may be similar to it
    follow it, which pairs with ``leads`` say.  Two followers are not paired,
    so a large group of near copies gives a pair per line and not per two lines.
    Only one ``part`` of the words, of so many ``parts``, is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_words(batches, WORD_ROWS):
            yield from _word_pairs(rows, least)

    # A missing key comes first.
    early = F.coalesce("early", F.lit(-(2**63))).alias("early")
    place = lines.select("line", early, "size", "low", "high", F.posexplode("rarest").alias("place", "word"))
    words = place.where(F.pmod("word", F.lit(parts)) == part).repartition("word").sortWithinPartitions("word")
    return _once(words.mapInArrow(run, "a bigint, b bigint, leads boolean, size int, low bigint, high bigint"))


def _followers(pairs: DataFrame, repeated: DataFrame, least: float) -> DataFrame:
    """Pairs of followers of one leader of which one repeats no line so far."""
    led = pairs.where("leads").withColumn("place", F.lit(0))
    alone = led.join(repeated.withColumnRenamed("line", "b"), "b", "left_anti")
    mine = alone.select("a", *[F.col(c).alias(f"own {c}") for c in ("b", "size", "low", "high", "place")])
    near = _may_be_similar(lambda c: F.col("own b" if c == "line" else f"own {c}"), lambda c: F.col("b" if c == "line" else c), least)
    return mine.join(led, "a").where(near).select(F.col("own b").alias("a"), "b").distinct()


def _later(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The later ``line`` of each pair that is similar."""
    both = pairs.select("a", "b").join(sets.toDF("a", "a_first", "x"), "a").join(sets.toDF("b", "b_first", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    similar = both.where(common >= least * (F.size("x") + F.size("y") - common) - 1e-9)
    return similar.select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("line")).distinct()


def _filter_bits(wanted: DataFrame) -> np.ndarray:
    """Which low bits of line hashes are wanted: a filter of fixed size that lets all wanted lines pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_SIZE, bool)
        for b in batches:
            bits[b.column(0).to_numpy() & (FILTER_SIZE - 1)] = True
        yield pa.record_batch([pa.array([np.packbits(bits).tobytes()])], names=["bits"])

    total = np.zeros(FILTER_SIZE // 8, np.uint8)
    for r in wanted.coalesce(8).mapInArrow(run, "bits binary").toLocalIterator():
        total |= np.frombuffer(r.bits, np.uint8)
    return np.unpackbits(total).astype(bool)


def _sets(texts: DataFrame, wanted: DataFrame, levels: np.ndarray) -> DataFrame:
    """``line``, the place where it occurs ``first`` and its ``words``, for the ``wanted`` lines.

    Only documents that may hold the first occurrence of one are split into words.
    """
    passing, holding = _filter_bits(wanted.select("line")), _filter_bits(wanted.select("first.doc.hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, 1):
            b = b.filter(pa.array(holding[b.column(0).to_numpy() & (FILTER_SIZE - 1)]))
            _, _, at, hashes = line_sets(split_words(b.column(1)), levels)
            ids = run_hashes(hashes, at[:-1], at[1:]).view(np.int64)
            hit = np.flatnonzero(passing[ids & (FILTER_SIZE - 1)])
            words = [hashes[at[i] : at[i + 1]].view(np.int64) for i in hit]
            yield pa.record_batch([pa.array(ids[hit]), pa.array(words, pa.list_(pa.int64()))], names=["line", "words"])

    found = texts.select("doc.hash", "text").mapInArrow(run, "line bigint, words array<bigint>")
    once = found.groupBy("line").agg(F.first("words").alias("words"))
    return wanted.join(once, "line").select("line", "first", "words")


def _rough_order(lines: DataFrame, key: str) -> Column:
    """A number that grows with the document's key; it only has to find an early line, not the first."""
    if isinstance(lines.select(key).schema[0].dataType, T.NumericType):
        return F.col(key).cast("bigint")
    return F.conv(F.hex(F.substring(F.col(key).cast("string"), 1, 7)), 16, 10).cast("bigint")


def with_first_lines(docs: DataFrame, key: str, text: str, least: float = 0.8, name: str = "first_lines") -> DataFrame:
    """``docs`` and a column ``name``: the numbers, from 0, of lines with a word that are similar to no earlier line.

    Documents are ordered by ``key`` (nulls first), then by a hash of their
    text; rows equal in both count as one document.  A line is compared with
    all earlier lines as they are in the input, whether those stay or not.
    """
    texts = _texts(docs, key, text)
    levels = word_levels(texts)
    sketches = _sketches(texts, levels, least)
    same = [F.first(c).alias(c) for c in ("size", "low", "high", "rarest")]
    once = sketches.groupBy("line").agg(F.min(F.struct("doc", "number")).alias("first"), *same)
    lines, _ = work_table(once.withColumn("early", _rough_order(once, "first.doc.key")), "lines")

    # Of the tables on the way only the lines that repeat others outlast this, so that the disk holds no more than one step needs.
    found = [work_table(_candidates(lines, least, i, WORD_PARTS), "word-pairs") for i in range(WORD_PARTS)]
    pairs, pairs_path = work_table(_once(reduce(DataFrame.union, [df for df, _ in found])), "line-pairs")
    for _, path in found:
        remove_work_table(docs.sparkSession, path)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("line"))
    wanted, wanted_path = work_table(lines.select("line", "first").join(paired.distinct(), "line", "left_semi"), "paired-lines")
    sets, sets_path = work_table(_sets(texts, wanted, levels), "line-sets")
    remove_work_table(docs.sparkSession, wanted_path)
    repeated, repeated_path = work_table(_later(pairs, sets, least), "repeated-lines")
    later, _ = work_table(repeated.union(_later(_followers(pairs, repeated, least), sets, least)).distinct(), "later-lines")
    for path in (pairs_path, sets_path, repeated_path):
        remove_work_table(docs.sparkSession, path)

    stay = lines.select("line", "first").join(later, "line", "left_anti")
    stay = stay.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list("first.number").alias("lines of doc"))
    whole = docs.withColumn("doc of line", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")))
    joined = whole.join(stay.withColumnRenamed("doc", "doc of line"), "doc of line", "left")
    return joined.select(*docs.columns, F.coalesce("lines of doc", F.array().cast("array<int>")).alias(name))


def _stays(first_lines: str) -> Callable[[Column, Column], Column]:
    return lambda line, i: F.array_contains(first_lines, i) | ~line.rlike(r"[^\x20\x09-\x0D]")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` without the lines that are similar to an earlier line of any document.

    Lines without a word stay, as do null texts; a document whose lines all
    repeat earlier ones keeps an empty text.
    """
    kept = F.array_join(F.filter(F.split(text, "\n"), _stays("lines that stay")), "\n")
    return with_first_lines(docs, key, text, least, "lines that stay").withColumn(text, kept).select(docs.columns)
