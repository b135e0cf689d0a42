"""Near-duplicates by SimHash: fingerprints that differ in few bits, found exactly.

Fingerprints are dealt into shards, and each shard is searched with a vantage-point tree:
points are split by their distance to a vantage point, and the triangle inequality leaves
only the points near the border to compare across.

Distances between unrelated 64-bit fingerprints crowd around 32, so a border 4 bits wide
holds most of them and a tree over all of them would prune little. The shards therefore use
bounds that hold exactly: of radius + 1 or more parts of a fingerprint, some parts of any
close pair are equal, so a fingerprint visits one shard for each choice of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from candlekit.config import checkpoint_root
from candlekit.llm.components import connected
from candlekit.llm.runs import grouped

SEED = 42
LEAF = 128
SHARD_ROWS = 4096  # aimed at; more parts are used when fingerprints are many
COMPARED = 1 << 22  # pairs of fingerprints compared at once


def fingerprint(text: bytes, words: int) -> int:
    """Bit i is set if it is set in over half of the hashes of all runs of ``words`` words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(found))
    spans = zip(starts[: len(found) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8)
        counts += np.unpackbits(octets, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, print) with the fingerprint as a signed 64-bit number; 0 for a text without words.
    A key of several fields is a struct."""
    kind = docs.select(key).schema[0].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "bigint"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() for value in batch.column(1).cast(pa.binary()))
            prints = np.fromiter((fingerprint(t or b"", words) for t in texts), dtype="<u8", count=len(batch))
            yield pa.record_batch([batch.column(0), pa.array(prints.view("<i8"))], names=[key, "print"])

    return docs.select(F.col(key).cast(kind), text).mapInArrow(hashed, f"`{key}` {kind}, print bigint")


class Links:
    """Unites close fingerprints of one shard by a vantage-point tree."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        self.up = np.arange(len(prints))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def roots(self) -> np.ndarray:
        """Each point's root, the first point of its component so far."""
        while (self.up != self.up[self.up]).any():
            self.up = self.up[self.up]
        return self.up

    def unite(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite every close pair of ``a`` x ``b``. Points of the component that most of them
        are in already need not be compared with each other."""
        if len(a) and len(b):
            roots = self.roots()
            largest = np.bincount(np.concatenate((roots[a], roots[b]))).argmax()
            rest = roots[a] != largest
            self._compare(a[rest], b)
            self._compare(a[~rest], b[roots[b] != largest])

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        step = max(COMPARED // max(len(b), 1), 1)
        for at in range(0, len(a) if len(b) else 0, step):
            some = a[at : at + step]
            close = np.bitwise_count(self.prints[some, None] ^ self.prints[b]) <= self.radius
            met = np.flatnonzero(close.any(axis=0))
            for i, j in zip(some[close[:, met].argmax(axis=0)], b[met], strict=True):
                self.unite(i, j)
            roots = self.roots()  # few pairs are left that this did not unite
            for i, j in zip(*np.nonzero(close & (roots[some, None] != roots[b])), strict=True):
                self.unite(some[i], b[j])

    def search(self) -> np.ndarray:
        """Each point's root, the first point of its component."""
        waiting = [np.arange(len(self.prints))]
        while waiting:
            points = waiting.pop()
            if (self.roots()[points] == self.up[points[0]]).all():
                continue
            if len(points) <= LEAF:
                self.compare(points, points)
                continue
            apart = np.bitwise_count(self.prints[points] ^ self.prints[points[0]]).astype(np.int64)
            close = self.roots()[points[apart <= self.radius]]
            self.up[close] = close.min()
            border = min(int(np.median(apart)), int(apart.max()) - 1)
            inside = apart <= border
            near = points[inside & (apart > border - self.radius)]
            far = points[~inside & (apart <= border + self.radius)]
            self.compare(near, far)
            waiting += [points[inside], points[~inside]]
        return self.roots()


def shard_keys(value: Column, radius: int, count: int) -> Column:
    """One (choice, bits) for each choice of parts that a close pair may have in common.

    With ``radius`` + e parts, at least e of them are equal in any pair within the radius.
    """
    equal = 1
    while equal < 8 and count > SHARD_ROWS << (64 * equal // (radius + equal)):
        equal += 1
    parts = radius + equal
    edges = [64 * i // parts for i in range(parts + 1)]
    keys = []
    for choice, chosen in enumerate(combinations(range(parts), equal)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(choice).alias("choice"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) for distinct values of ``print``: enough links between values within
    ``radius`` bits to connect all that are connected. A group of m gives about m links."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in grouped(batches, ["choice", "bits"]):
            if len(shard) > 1:
                values = shard.column("print").to_numpy()
                roots = Links(values.view(np.uint64), radius).search()
                linked = roots != np.arange(len(roots))
                if linked.any():
                    yield pa.record_batch(
                        [pa.array(values[linked]), pa.array(values[roots[linked]])], names=["a", "b"]
                    )

    keys = shard_keys(F.col("print"), radius, prints.count())
    dealt = prints.select("print", F.explode(keys).alias("k")).select("k.choice", "k.bits", "print")
    return (
        dealt.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
        .mapInArrow(search, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: (key, fingerprint, component_id).

    ``fingerprint`` is 16 hexadecimal digits. Documents are linked if their fingerprints
    differ in at most ``radius`` bits; ``component_id`` is the smallest id that links reach.
    Texts without words, NULL included, have fingerprint zero and are linked like others.
    Repeated rows each get their result; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    own = fingerprints(docs, words, key, text).checkpoint()
    distinct = own.groupBy("print").agg(F.min(key).alias("first")).checkpoint()
    roots = connected(near_links(distinct.select("print"), radius))
    named = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    components = named.join(least, "root").select("print", "component_id")
    return own.join(components, "print").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
