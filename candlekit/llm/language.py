"""Language identification: the mean of hashed subword embeddings and a linear softmax.

Subwords are runs of three and four bytes inside a word and its edges. The model is trained by
stochastic gradient descent; a temperature fitted on rows kept out of training makes its
scores comparable with accuracy, and below a threshold a prediction counts as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.samples import features_with_column
from candlekit.llm.text_arrays import ALPHANUMERIC, BLOCK_BYTES, slices, text_bytes

BUCKETS = 4096
UNKNOWN = "und"


def subword_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of its subwords in each hash bucket."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for i in range(len(texts)):
        for at in range(bounds[i], bounds[i + 1], BLOCK_BYTES):
            b = ALPHANUMERIC[data[at : min(at + BLOCK_BYTES, bounds[i + 1])]].astype(np.uint32)
            b = np.concatenate(([0], b, [0])).astype(np.uint32)
            three = (b[:-2] * np.uint32(961) + b[1:-1]) * np.uint32(31) + b[2:]
            four = three[:-1] * np.uint32(5381) + b[3:]
            three, four = three[b[1:-1] > 0], four[(b[1:-2] > 0) & (b[2:-1] > 0)]
            mixed = np.concatenate((three, four)) * np.uint32(0x9E3779B1) >> np.uint32(20)
            out[i] += np.bincount(mixed, minlength=BUCKETS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def filled_buckets(texts: pa.Array) -> pa.Array:
    """For each text the buckets that it fills and their shares."""
    shares = subword_shares(texts)
    text, bucket = np.nonzero(shares)
    bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (bucket.astype(np.int16), shares[text, bucket])]
    return pa.StructArray.from_arrays(lists, names=["buckets", "shares"])


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def chances(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.embeddings @ self.weights + self.bias) / self.temperature
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_model(
    shares: np.ndarray, names: list[str], size: int = 16, rounds: int = 40, rate: float = 20.0,
    batch: int = 32, seed: int = 7,
) -> LanguageModel:
    """Gradient descent on the cross-entropy; every tenth row only sets the temperature."""
    languages = sorted(set(names))
    y = np.searchsorted(languages, names)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        rng.normal(0, 0.5, (BUCKETS, size)).astype(np.float32),
        rng.normal(0, 0.5, (size, len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    aside = np.arange(len(y)) % 10 == 9
    rows = np.flatnonzero(~aside)
    for step in range(rounds):
        pace = rate * (1 - step / rounds)
        rng.shuffle(rows)
        for at in range(0, len(rows), batch):
            own = rows[at : at + batch]
            mean = shares[own] @ model.embeddings
            error = model.chances(shares[own])
            error[np.arange(len(own)), y[own]] -= 1
            error /= len(own)
            back = error @ model.weights.T
            model.weights -= 0.02 * pace * (mean.T @ error)
            model.bias -= 0.02 * pace * error.sum(axis=0)
            model.embeddings -= pace * (shares[own].T @ back)
    if aside.any():
        def loss(temperature: float) -> float:
            model.temperature = temperature
            right = model.chances(shares[aside])[np.arange(aside.sum()), y[aside]]
            return -np.log(np.maximum(right, 1e-12)).mean()

        model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return model


def fit_language(docs: DataFrame, use: Column, label: str = "lang", most: int = 4_000) -> LanguageModel:
    """Fit on at most ``most`` documents with a language for which ``use`` holds. Without any,
    the model knows no language and every text is ``und``."""

    kind = "struct<buckets: array<smallint>, shares: array<float>>"
    sample = features_with_column(docs, label, use, most, filled_buckets, kind)
    if not len(sample):
        one = np.zeros((1, 1), dtype=np.float32)
        return LanguageModel([UNKNOWN], np.repeat(one, BUCKETS, axis=0), one, one[0])
    buckets, filled = sample.column("features").combine_chunks().flatten()
    shares = np.zeros((len(sample), BUCKETS), dtype=np.float32)
    rows = np.repeat(np.arange(len(sample)), buckets.value_lengths().to_numpy())
    shares[rows, buckets.flatten().to_numpy()] = filled.flatten().to_numpy()
    return fit_model(shares, sample.column("label").to_pylist())


def identify_language(
    docs: DataFrame, model: LanguageModel, sure: float = 0.5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, lang_pred, score, sure) for every document.

    A NULL text or one without a letter is ``und`` with score 0. ``sure`` says whether the
    calibrated score reaches the threshold; callers that prefer no answer to a wrong one
    keep only those. Repeated rows each get their result; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            for part in slices(batch, "text"):
                chances = shared.value.chances(subword_shares(part.column(1)))
                best, letters = chances.argmax(axis=1), part.column(2).to_numpy(zero_copy_only=False)
                score = np.where(letters & (names[best] != UNKNOWN), chances.max(axis=1), 0.0)
                yield pa.record_batch([
                    part.column(0), pa.array(np.where(letters, names[best], UNKNOWN), pa.string()),
                    pa.array(score.astype(float)), pa.array(letters & (score >= sure)),
                ], names=[key, "lang_pred", "score", "sure"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(key).cast("bigint"), F.col(text).alias("text"), letters.alias("letters"))
    return rows.mapInArrow(predict, f"`{key}` bigint, lang_pred string, score double, sure boolean")
