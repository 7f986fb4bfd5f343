"""A quality classifier: regularised quadratic discriminant analysis over statistics of the text.

Each class has its own mean and covariance, the covariance shrunk towards its
diagonal.  A text's score is the probability that follows from the difference
of the two log densities, whose Mahalanobis distances use the Cholesky factors
computed once at training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import saved
from fxmart.llm.words import is_space, pieces, split_words

STATISTICS = (
    "log_words", "log_chars_per_word", "letters", "capitals", "digits", "marks", "symbols",
    "distinct_words", "repeated_next", "distinct_phrases", "log_words_per_line",
)


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[rows]).astype(float)


def text_statistics(column: pa.Array) -> np.ndarray:
    """STATISTICS of each text, one row each: square roots of shares and logarithms of counts."""
    w = split_words(column)
    n_texts, d = len(column), w.data
    rows = np.concatenate([[0], np.cumsum(pa.compute.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False))]).astype(np.int64)
    lower, upper = (d >= 97) & (d <= 122), (d >= 65) & (d <= 90)
    chars = _sums((d & 0xC0) != 0x80, rows) - _sums(is_space(d), rows)
    wide = _sums(d >= 0xC0, rows)
    capitals, digits = _sums(upper, rows), _sums((d >= 48) & (d <= 57), rows)
    letters = _sums(lower, rows) + capitals + wide
    symbols = _sums(np.isin(d, np.frombuffer(b"#*$%&|<>{}[]\\^~=_@", np.uint8)), rows)
    n_words = np.diff(w.first).astype(float)
    lines = _sums(d == 10, rows) + 1

    def distinct(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        text = w.text_of[starts]
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
        return np.bincount(text[order][new], minlength=n_texts) / np.maximum(1, np.bincount(text, minlength=n_texts))

    pairs = np.flatnonzero((w.hashes[1:] == w.hashes[:-1]) & (w.text_of[1:] == w.text_of[:-1]))
    safe_chars, safe_words = np.maximum(chars, 1), np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(n_words),
        np.log1p(chars / safe_words),
        np.sqrt(letters / safe_chars),
        np.sqrt(capitals / np.maximum(letters, 1)),
        np.sqrt(digits / safe_chars),
        np.sqrt(np.maximum(chars - letters - digits - symbols, 0) / safe_chars),
        np.sqrt(symbols / safe_chars),
        distinct(np.arange(len(w.starts)), w.hashes),
        np.sqrt(np.bincount(w.text_of[pairs], minlength=n_texts) / safe_words),
        distinct(*w.runs(3)),
        np.log1p(n_words / lines),
    ])


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, 1):
            values = pa.array(list(text_statistics(b.column(1))), pa.list_(pa.float64()))
            yield pa.record_batch([b.column(0), values], names=[b.schema.names[0], "statistics"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text" if key != "text" else "words"))
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, and the inverse of the covariance's Cholesky factor with its log determinant."""

    centre: np.ndarray
    scale: np.ndarray
    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        z = (x - self.centre) / self.scale
        logs = [p - 0.5 * np.square((z - m) @ inv.T).sum(1) - half for p, m, inv, half in self.classes]
        # Statistics are not independent evidence, so log odds are tempered before they become a probability.
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500) / x.shape[1]))


def fit(labelled: DataFrame, label: str = "label", shrinkage: float = 0.1, least: float = 0.05) -> Discriminant | None:
    """Train on all rows of ``statistics`` and ``label`` (0 or 1; others are left out).

    Each class's covariance is moved by ``shrinkage`` towards its diagonal, and
    ``least`` of the common variance is added to it, so a statistic that never
    varies in one class stays usable.  Returns None unless both classes occur.
    Only sums over the rows reach the driver.
    """
    d = len(STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for b in batches:
            x = np.array(b.column(0).to_pylist()).reshape(-1, d)
            y = b.column(1).to_numpy(zero_copy_only=False)
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.record_batch([pa.array([0, 1]), pa.array(list(total), pa.list_(pa.float64()))], names=["label", "sums"])

    rows = labelled.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int"))
    parts = rows.mapInArrow(run, "label bigint, sums array<double>").select("label", F.posexplode("sums"))
    sums = np.zeros((2, 1 + d + d * d))
    for c, i, value in parts.groupBy("label", "pos").agg(F.sum("col")).collect():
        sums[c, i] = value
    n = sums[:, 0]
    if not n.all():
        return None
    centre = sums[:, 1 : d + 1].sum(0) / n.sum()
    spread = sums[:, d + 1 :].sum(0).reshape(d, d).diagonal() / n.sum() - centre**2
    scale = np.sqrt(np.maximum(spread, 1e-9))
    classes = []
    for c in (0, 1):
        mean = sums[c, 1 : d + 1] / n[c]
        covariance = (sums[c, d + 1 :].reshape(d, d) / n[c] - np.outer(mean, mean)) / np.outer(scale, scale)
        diagonal = np.diag(np.maximum(covariance.diagonal(), 0))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + least * np.eye(d))
        classes.append((float(np.log(n[c] / n.sum())), (mean - centre) / scale, np.linalg.inv(factor), float(np.log(factor.diagonal()).sum())))
    return Discriminant(centre, scale, tuple(classes))


def score_documents(docs: DataFrame, labels: DataFrame, train: Column, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document, by a classifier trained on the labelled ones where ``train`` holds.

    ``train`` is a condition on ``key``.  Without examples of both classes
    every score is 0.5.  Null labels are ignored; repeated keys count as often
    as they occur.
    """
    measured = saved(with_statistics(docs, key, text))
    examples = measured.join(labels.where(train).select(key, F.col(label).alias("label")), key)
    model = fit(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array(b.column(1).to_pylist()).reshape(-1, len(STATISTICS))
            scores = model.scores(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch([b.column(0), pa.array(scores)], names=[b.schema.names[0], "score"])

    return measured.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
