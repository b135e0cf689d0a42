"""Test passages inside training documents, found by greedy string tiling.

A document and a test item that share a run of a few words are compared further: the longest
common run is marked in both, then the longest one among the words left, and so on. The item
counts as leaked if the marked runs cover enough of it, wherever and in whatever order they
stand in the document. Runs are found by rolling hashes, and marked ones compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.config import checkpoint_root
from candlekit.llm.text_arrays import ALPHANUMERIC, Words, chains, find_words, slices, text_bytes, whole_runs

BLOCK_CHARS = 16 << 20  # test text broadcast at once
FILTER_BITS = 20


@dataclass
class Seeds:
    """Runs of ``length`` words of the test items: sorted ``hashes``, each with its ``item``
    and position (``at``), and all items' words."""

    length: int
    ids: list
    words: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array, least: int) -> list[Seeds]:
        """Runs of ``least`` words, and for items that have fewer, all their words as one run."""
        found = find_words(*text_bytes(texts), ALPHANUMERIC)
        words, sizes = np.split(found.hashes, found.first[1:-1]), np.diff(found.first)
        made = []
        for length in np.unique(np.minimum(sizes[sizes > 0], least)).tolist():
            runs = np.flatnonzero(whole_runs(found.first, length))
            runs = runs[np.minimum(sizes, least)[found.texts()[runs]] == length]
            hashes = chains(found.hashes, length)[runs]
            order = np.argsort(hashes, kind="stable")
            item = found.texts()[runs]
            present = np.zeros(1 << FILTER_BITS, dtype=bool)
            present[hashes >> np.uint64(64 - FILTER_BITS)] = True
            made.append(cls(
                length, ids, words, hashes[order], item[order], (runs - found.first[item])[order], present
            ))
        return made

    def meet(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index in ``hashes``, index of a seed) for every pair with equal hashes."""
        near = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[near], "left")
        count = np.searchsorted(self.hashes, hashes[near], "right") - low
        steps = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        return np.repeat(near, count), np.repeat(low, count) + steps


def tile(doc: np.ndarray, item: np.ndarray, at: np.ndarray, to: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (start in the document, start in the item, words) of at least ``least`` words.

    ``at`` and ``to`` are the places in both where runs of ``least`` words agree.
    """
    order = np.lexsort((at, at - to))
    at, to = at[order], to[order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(to) != 1)) + 1
    starts = np.concatenate(([0], breaks))
    lengths = np.diff(np.concatenate((starts, [len(at)]))) + least - 1
    heap = [(-n, a, b) for n, a, b in zip(lengths.tolist(), at[starts].tolist(), to[starts].tolist(), strict=True)]
    heapify(heap)
    doc_free, item_free, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), []
    while heap:
        n, a, b = heappop(heap)
        n = -n
        free = doc_free[a : a + n] & item_free[b : b + n] & (doc[a : a + n] == item[b : b + n])
        if free.all():
            doc_free[a : a + n] = item_free[b : b + n] = False
            tiles.append((a, b, n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.view(np.int8), [0]))))
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start >= least:
                heappush(heap, (start - stop, a + start, b + start))
    return tiles


def leaks(
    docs: DataFrame, tests: DataFrame, least_words: int = 5, least_share: float = 0.8,
    key: str = "doc_id", text: str = "text", test_key: str = "item_id", test_text: str = "text",
) -> DataFrame:
    """(key, test_key, share, tiles) for each document that holds a test item.

    ``share`` is the part of the item's words that tiles of at least ``least_words`` words
    cover; pairs below ``least_share`` are left out. Case and punctuation are ignored. An item
    with fewer than ``least_words`` words must stand in the document as a whole. NULL and empty
    texts match nothing on either side. Documents of any length are searched whole, and repeated
    rows on either side give a row each.

    Test items are sent to the executors in blocks of about ``BLOCK_CHARS`` characters, each
    held against all documents before the next one is read.
    """
    checkpoint_root(docs.sparkSession)
    items = tests.select(F.col(test_key).cast("bigint").alias("item"), F.coalesce(F.lower(test_text), F.lit("")).alias("words"))
    total = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    fields = f"`{key}` bigint, `{test_key}` bigint, share double, tiles int"

    def searched(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part.column("words").combine_chunks() if len(part) else pa.array([], pa.string())
        seeds = docs.sparkSession.sparkContext.broadcast(
            Seeds.of(part.column("item").to_pylist(), texts, least_words)
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = seeds.value
            for batch in batches:
                for rows in slices(batch, "text"):
                    found = list(_search(rows, own, least_share))
                    if found:
                        yield pa.record_batch(
                            [pa.array(c) for c in zip(*found, strict=True)],
                            schema=pa.schema([
                                (key, pa.int64()), (test_key, pa.int64()), ("share", pa.float64()), ("tiles", pa.int32()),
                            ]),
                        )

        texts = docs.select(F.col(key).cast("bigint"), F.lower(text).alias("text"))
        found = texts.mapInArrow(search, fields).checkpoint()
        seeds.destroy()
        return found

    return reduce(DataFrame.union, map(searched, range(blocks)))


def _search(rows: pa.RecordBatch, known: list[Seeds], least_share: float) -> Iterator[tuple]:
    words = find_words(*text_bytes(rows.column(1)), ALPHANUMERIC)
    for seeds in known:
        yield from _tiled(rows.column(0), words, seeds, least_share)


def _tiled(keys: pa.Array, words: Words, seeds: Seeds, least_share: float) -> Iterator[tuple]:
    at, seed = seeds.meet(chains(words.hashes, seeds.length))
    inside = whole_runs(words.first, seeds.length)[at]
    at, seed = at[inside], seed[inside]
    doc = np.searchsorted(words.first, at, side="right") - 1
    pair = doc * len(seeds.ids) + seeds.item[seed]
    order = np.argsort(pair, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
        if len(group):
            d, item = int(doc[group[0]]), int(seeds.item[seed[group[0]]])
            own = words.hashes[words.first[d] : words.first[d + 1]]
            test = seeds.words[item]
            tiles = tile(own, test, at[group] - words.first[d], seeds.at[seed[group]], seeds.length)
            share = sum(n for _, _, n in tiles) / len(test)
            if share >= least_share:
                yield keys[d].as_py(), seeds.ids[item], share, len(tiles)
