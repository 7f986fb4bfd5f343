"""Words of Arrow text columns as NumPy arrays, without a Python object per word.

Words are maximal runs of bytes other than the space and the control
characters tab to carriage return.  Hashes are polynomials modulo 2**64 with
an odd base, so the hash of any run of bytes or words comes from two prefix
sums; equal runs have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
# Text bytes handled at once: bounds the memory of a task.
PIECE_BYTES = 1_000_000


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse ("down")."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), _BASE if which == "up" else pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its high bits spread over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of positions."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * _power("up", len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts])


@dataclass
class Words:
    """The words of several texts in order.

    ``text_of`` gives each word's row, ``first`` each row's first word (the end
    last) and ``rows`` its first byte.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def joined(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive), one space between them."""
        return b" ".join(self.data[self.starts[a] : self.ends[b - 1]].tobytes().split()) if b > a else b""

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words within one text."""
        at = np.arange(max(0, len(self.starts) - n + 1))
        at = at[self.text_of[at] == self.text_of[at + n - 1]]
        return at, run_hashes(self.hashes, at, at + n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row begins, the end last; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_words(column: pa.Array) -> Words:
    """The words of ``column``."""
    data, rows = text_bytes(column)
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~is_space(data)
    starts, ends = np.flatnonzero(np.diff(word) == 1), np.flatnonzero(np.diff(word) == -1)
    # A word that runs on into the next row ends where that row begins.
    cut = np.unique(rows[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[(word[cut] == 1) & (word[cut + 1] == 1)]
    starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    first = np.searchsorted(starts, rows)
    text_of = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    return Words(data, starts, ends, text_of, first, run_hashes(data + np.uint64(1), starts, ends), rows)


def pieces(batches: Iterator[pa.RecordBatch], text: str | int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about PIECE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + PIECE_BYTES, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
