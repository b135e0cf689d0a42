"""Text quality: gradient-boosted trees over statistics of a document.

The statistics (lengths, kinds of characters, repetition of words, phrases and lines) come
from whole texts. Trees are grown level by level on histograms of binned values and kept as
flat arrays, so a batch of documents walks all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.samples import labelled_features
from candlekit.llm.text_arrays import BLOCK_BYTES, SPACE_SEPARATED, chains, find_words, slices, text_bytes

LINES = SPACE_SEPARATED.copy()
LINES[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 0x20
LINES[0x0A] = 0

UPPER, LOWER, DIGITS = slice(0x41, 0x5B), slice(0x61, 0x7B), slice(0x30, 0x3A)
SYMBOLS = np.array([b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()!?"])


def _byte_counts(text: np.ndarray) -> np.ndarray:
    counts = np.zeros(256)
    for at in range(0, len(text), BLOCK_BYTES):
        counts += np.bincount(text[at : at + BLOCK_BYTES], minlength=256)
    return counts


def _distinct(hashes: np.ndarray) -> tuple[float, float]:
    """The share of distinct values and the share of the commonest one."""
    if not len(hashes):
        return 1.0, 0.0
    ordered = np.sort(hashes)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return len(starts) / len(ordered), np.diff(starts, append=len(ordered)).max() / len(ordered)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; an empty text has defined values too."""
    data, bounds = text_bytes(texts)
    words, lines = find_words(data, bounds), find_words(data, bounds, LINES)
    out = np.zeros((len(texts), 17))
    for i in range(len(texts)):
        n = max(int(bounds[i + 1] - bounds[i]), 1)
        counts = _byte_counts(data[bounds[i] : bounds[i + 1]])
        own = words.hashes[words.first[i] : words.first[i + 1]]
        rows = lines.hashes[lines.first[i] : lines.first[i + 1]]
        letters = counts[UPPER].sum() + counts[LOWER].sum() + counts[0x80:].sum()
        present = counts[counts > 0] / n
        out[i] = (
            np.log1p(n), np.log1p(len(own)), n / (len(own) + 1), n / (len(rows) + 1),
            counts[UPPER].sum() / max(letters, 1), letters / n, counts[DIGITS].sum() / n,
            counts[SYMBOLS].sum() / n, counts[[0x21, 0x3F]].sum() / n,
            counts[[0x2C, 0x2E]].sum() / n, counts[0x80:].sum() / n,
            -(present * np.log(present)).sum(),
            *_distinct(own), _distinct(chains(own, 3))[0], *_distinct(rows),
        )
    return out


@dataclass
class Trees:
    """Complete binary trees of one depth, one after the other: each inner node's ``feature``
    and ``threshold``, each leaf's ``value``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        trees = np.arange(len(self.value) >> self.depth)
        inner, leaves = (1 << self.depth) - 1, 1 << self.depth
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            flat = trees * inner + node
            node = 2 * node + 1 + (x[rows, self.feature[flat]] > self.threshold[flat])
        total = self.base + self.value[trees * leaves + node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 32, weight: float = 1.0, least: float = 3.0,
) -> Trees:
    """Boost logistic loss. ``weight`` shrinks leaves, ``least`` is the least curvature
    (roughly rows times variance) on either side of a split."""
    n, width = x.shape
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    total = np.full(n, base := float(np.log(share / (1 - share))))
    features, thresholds, values = [], [], []
    columns = np.arange(width) * bins
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - y, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            wide = 1 << level
            cell = (node[:, None] * (width * bins) + columns + binned).ravel()
            shape = (wide, width, bins)
            g = np.bincount(cell, np.repeat(slope, width), wide * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(curve, width), wide * width * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + weight) + (g_all - g) ** 2 / (h_all - h + weight) - g_all**2 / (h_all + weight)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(wide, -1).argmax(1)
            feature, cut = np.divmod(best, bins)
            splits = gain.reshape(wide, -1)[np.arange(wide), best] > 1e-6
            features.append(feature)
            thresholds.append(np.array([
                edges[f][c] if s and c < len(edges[f]) else np.inf
                for f, c, s in zip(feature, cut, splits, strict=True)
            ]))
            right = splits[node] & (binned[np.arange(n), feature[node]] > cut[node])
            node = 2 * node + right
        g = np.bincount(node, slope, 1 << depth)
        leaf = -rate * g / (np.bincount(node, curve, 1 << depth) + weight)
        values.append(leaf)
        total += leaf[node]
    return Trees(np.concatenate(features), np.concatenate(thresholds), np.concatenate(values), depth, base)


def fit_quality(
    docs: DataFrame, labels: DataFrame, use: Column, label: str = "quality", most: int = 10_000
) -> Trees:
    """Fit on at most ``most`` labelled documents for which ``use`` holds. Without any, the model
    knows nothing and scores every text 0.5."""

    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(document_statistics(texts)), pa.list_(pa.float64()))

    sample = labelled_features(docs, labels, label, use, most, describe, "array<double>")
    y = np.array(sample.column("label").to_pylist(), dtype=float)
    if not len(y):
        return Trees(np.zeros(0, int), np.zeros(0), np.zeros(0), 0, 0.0)
    return fit_trees(sample.column("features").combine_chunks().flatten().to_numpy().reshape(len(y), -1), y)


def score_quality(docs: DataFrame, trees: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every document. NULL counts as an empty text; repeated rows each get
    their score; other columns are not read."""
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.value.scores(document_statistics(part.column(1)))
                yield pa.record_batch([part.column(0), pa.array(scores)], names=[key, "score"])

    rows = docs.select(F.col(key).cast("bigint"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"`{key}` bigint, score double")
