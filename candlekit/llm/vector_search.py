"""The vectors with the largest inner products, exact for every query.

Each vector is cut into equal segments, and each segment keeps its mean and its deviation. From
these alone follows how close two vectors can be at most. A few wide segments rule out most
pairs, narrower ones most of the rest, and only what is left is multiplied out. Queries go to the
executors in blocks, each held against all vectors before the next one is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.config import checkpoint_root

BLOCK_VALUES = 1 << 20  # vector components of the queries sent at once
PAIRS = 1 << 20  # pairs of query and vector weighed at once
SEGMENTS = (4, 16)
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """A vector's components as whole numbers of 1 / ``steps``, rounded down. NULL if one of
    them is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers, cut or filled up with zeros to ``width``, by default
    that of the longest."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    longest = max(int(lengths.max(initial=0)), 1)
    rows = np.zeros((len(vectors), longest), dtype=np.int64)
    rows[np.arange(longest) < lengths[:, None]] = vectors.flatten().to_numpy()
    missing = max(width - longest, 0)
    return np.pad(rows, ((0, 0), (0, missing)))[:, : width or longest]


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two rows' statistics
    is the largest inner product that the rows can have."""
    size = -(-rows.shape[1] // segments)
    padded = np.pad(rows.astype(float), ((0, 0), (0, size * segments - rows.shape[1])))
    parts = padded.reshape(len(rows), segments, size)
    return np.concatenate((parts.mean(2), parts.std(2)), axis=1) * size**0.5


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner product of row ``i`` of ``a`` and row ``j`` of ``b`` for each pair. Where the pairs
    are many of those possible, a full matrix of products is faster."""
    if len(i) * 16 > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


class Search:
    """The ``k`` best vectors of each query so far."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.levels = [segment_statistics(rows, n) for n in SEGMENTS]
        self.norms = np.linalg.norm(rows.astype(float), axis=1)
        self.query = np.zeros(0, np.int64)
        self.vector = np.zeros(0, np.int64)
        self.score = np.zeros(0, np.int64)
        self.least = np.full(len(ids), -np.inf)

    def _weigh(self, query: np.ndarray, at: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Multiply out these pairs and keep the best of each query, ties by smaller id."""
        score = products(self.rows.astype(rows.dtype, copy=False), rows, query, at).astype(np.int64)
        good = score >= self.least[query]
        query = np.concatenate((self.query, query[good]))
        vector = np.concatenate((self.vector, ids[at[good]]))
        score = np.concatenate((self.score, score[good]))
        order = np.lexsort((vector, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[place < self.k]
        self.query, self.vector, self.score = query[place < self.k], vector[best], score[best]
        last = np.flatnonzero(place[place < self.k] == self.k - 1)
        self.least[self.query[last]] = self.score[last]

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Hold all queries against some more vectors."""
        levels = [segment_statistics(rows, n) for n in SEGMENTS]
        norms = np.linalg.norm(rows.astype(float), axis=1)
        slack = 1e-9 * self.norms.max() * norms.max() + 1e-6  # what rounding can take from a bound
        if slack < 1e6:  # then doubles hold every sum of products exactly, and multiply faster
            rows = rows.astype(float)
        most = self.levels[0] @ levels[0].T + slack
        most[self.ids[:, None] == ids] = -np.inf
        if len(ids) > 2 * self.k:  # the likeliest ones first, so that the rest has to beat them
            likely = np.argpartition(-most, self.k, axis=1)[:, : self.k]
            query = np.repeat(np.arange(len(self.ids)), self.k)
            real = most[query, likely.ravel()] > -np.inf
            self._weigh(query[real], likely.ravel()[real], ids, rows)
            np.put_along_axis(most, likely, -np.inf, axis=1)
        query, at = np.nonzero((most > -np.inf) & (most >= self.least[:, None]))
        for own, other in zip(self.levels[1:], levels[1:], strict=True):
            near = products(own, other, query, at) + slack >= self.least[query]
            query, at = query[near], at[near]
        self._weigh(query, at, ids, rows)


def most_similar(
    queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the largest inner products, ties by smaller id, ranked from 1.

    Both tables have an integer ``key`` and ``vector``, an array of whole numbers whose products
    fit a long. A vector is never its own match: pairs with equal keys are left out. Rows with a
    NULL key or vector take no part. Of vectors that differ in length, the shorter counts as
    ending in zeros. Repeated vectors each count; a repeated query gives the same as one. A query
    with fewer than ``k`` candidates gets them all. Other columns are not read.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)

    def wanted(table: DataFrame) -> DataFrame:
        chosen = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
        return chosen.where("id is not null and vector is not null")

    asked, rows = wanted(queries), wanted(vectors)
    values = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = values // BLOCK_VALUES + 1

    def searched(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        sent = spark.sparkContext.broadcast((part.column("id").to_numpy(), _matrix(part.column("vector"))))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Search(*sent.value, k)
            step = max(min(PAIRS // max(len(found.ids), 1), BLOCK_VALUES // found.rows.shape[1]), 1)
            for batch in batches:
                for at in range(0, batch.num_rows if len(found.ids) else 0, step):
                    some = batch.slice(at, step)
                    found.add(some.column(0).to_numpy(), _matrix(some.column(1), found.rows.shape[1]))
            columns = found.ids[found.query], found.vector, found.score
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        best = rows.mapInArrow(search, FOUND).checkpoint()
        sent.destroy()
        return best

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = reduce(DataFrame.union, map(searched, range(blocks)))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
