"""Toxicity: logistic regression over hashed words, word pairs and pairs with a gap.

A word's first bytes count as terms too, since many languages inflect and compound insults.
Trained with FTRL-proximal: each weight has its own learning rate, and the L1 term keeps
most weights at zero, so the model that is sent to the executors is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.samples import labelled_features
from candlekit.llm.text_arrays import ALPHANUMERIC, BASE, find_words, mix, slices, text_bytes

BITS = 20
OPENINGS = (3, 4, 5, 6, 8)


def hashed_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, hashed term) of all words, their openings, neighbouring pairs and pairs
    with one word between them."""
    words = find_words(*text_bytes(texts), ALPHANUMERIC, OPENINGS)
    text, h = words.texts(), words.hashes
    down = np.uint64(64 - BITS)
    yield text, (h >> down).astype(np.int64)
    for part in words.openings.values():
        longer = part != 0
        yield text[longer], (part[longer] >> down).astype(np.int64)
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = mix(h[:-gap] * np.uint64(BASE) + h[gap:] + np.uint64(gap))
        yield text[gap:][same], (pair[same] >> down).astype(np.int64)


@dataclass
class SparseWeights:
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, dtype=np.float32)
        out[self.terms] = self.weights
        return out

    def scores(self, texts: pa.Array, dense: np.ndarray) -> np.ndarray:
        """The chance of label 1; a term counts once in a text."""
        met = []
        for text, term in hashed_terms(texts):
            hit = dense[term] != 0
            met.append((text[hit] << BITS) | term[hit])
        met = np.unique(np.concatenate(met))
        total = np.bincount(met >> BITS, dense[met & ((1 << BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(-(total + self.bias)))


def fit_weights(
    examples: list[np.ndarray], y: np.ndarray, rounds: int = 3,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0,
) -> SparseWeights:
    """FTRL-proximal over ``examples``, each the distinct terms of one text."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias = float(np.log(max(y.mean(), 1e-3) / max(1 - y.mean(), 1e-3)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pulled = np.sign(z) * l1 - z
        return np.where(np.abs(z) > l1, pulled / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(rounds):
        for terms, label in zip(examples, y, strict=True):
            own_n, own_z = n[terms], z[terms]
            w = weights(own_z, own_n)
            slope = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            after = own_n + slope * slope
            z[terms] = own_z + slope - (np.sqrt(after) - np.sqrt(own_n)) / alpha * w
            n[terms] = after
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return SparseWeights(kept, w[kept].astype(np.float32), bias)


def distinct_terms(texts: pa.Array) -> pa.Array:
    """For each text the hashed terms in it, each once."""
    pairs = np.unique(np.concatenate([(t << BITS) | h for t, h in hashed_terms(texts)]))
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << BITS)
    terms = pa.array((pairs & ((1 << BITS) - 1)).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), terms)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, use: Column, label: str = "toxic", most: int = 8_000
) -> SparseWeights:
    """Fit on at most ``most`` labelled documents for which ``use`` holds. Without any, the model
    knows nothing and scores every text 0.5."""
    sample = labelled_features(docs, labels, label, use, most, distinct_terms, "array<int>")
    y = np.array(sample.column("label").to_pylist(), dtype=float)
    if not len(y):
        return SparseWeights(np.zeros(0, int), np.zeros(0, np.float32), 0.0)
    features = sample.column("features").combine_chunks()
    return fit_weights(np.split(features.flatten().to_numpy(), features.offsets.to_numpy()[1:-1] - features.offsets[0].as_py()), y)


def score_toxicity(
    docs: DataFrame, weights: SparseWeights, key: str = "doc_id", text: str = "text", keep: bool = False
) -> DataFrame:
    """(key, score) for every document, or with ``keep`` all columns and ``score`` last.

    NULL counts as an empty text, which scores the model's base rate. Repeated rows each get
    their score. With ``keep``, a column already named ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.drop("score") if keep else docs.select(key, text)
    out = rows if keep else rows.select(key)
    schema = out.limit(0).withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = model.value.dense()
        for batch in batches:
            for part in slices(batch, text):
                scores = pa.array(model.value.scores(part.column(text), dense))
                columns = part.columns if keep else [part.column(key)]
                names = part.schema.names if keep else [key]
                yield pa.record_batch([*columns, scores], names=[*names, "score"])

    return rows.mapInArrow(score, schema)
