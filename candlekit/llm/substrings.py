"""Passages that repeat across documents, found through the graph of their word windows.

Every run of ``window`` words is an edge between its first and its last ``window - 1`` words,
as in a De Bruijn graph. Edges are dealt by their hash, so all places of an edge meet, and each
place learns one in a document with a smaller key: its source. Neighbouring edges whose sources
are neighbours too form one path. Spark then joins the paths to the texts of their sources, and
the source's words to the texts that repeat them. Only words that are the same are removed.

A corpus has about as many edges as words. They travel as blocks of numbers, which compress to
some 9 bytes an edge. If a batch of documents has an edge in several of them, only the smallest
one's place is dealt. The other places have their source already.

Edges are told apart by 56 to 64 bits of their hash, more for larger corpora. If a smaller
document has another edge with the same bits, it can hide the real source: about one repeated edge
in 10**8, or one in 10**6 for 100 TB. That matters only at the ends of a passage, where a word is
then kept; no word is ever removed because of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.config import checkpoint_root
from candlekit.llm.runs import grouped
from candlekit.llm.text_arrays import chains, find_words, slices, text_bytes, whole_runs

BATCH_BYTES = 6 << 20  # text searched at once
BUCKET_BYTES = 16 << 20  # text whose edges make a bucket, about
LEAST_BUCKETS = 256
HASH_BITS = 48  # that tell the edges of a bucket apart
FLUSHED = 1 << 20  # places sent back, or bytes of source text sent on, at once

BLOCKS = "bucket int, numbers array<binary>"
PATHS = "doc bigint, start bigint, n bigint, source bigint, at bigint"
PASSAGES = "source bigint, at bigint, n bigint, part int, words string"


def pack(bucket: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """A row for each run of equal ``bucket``, with that run's columns of ``numbers``, whose first
    line ascends. Each line's lowest bytes are compressed together, then the next ones, and so on."""
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]))
    blocks = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = numbers[:, a:b]
        least = part.min(axis=1, keepdims=True)
        part = part - least
        part[0, 1:] = np.diff(part[0])
        planes = np.ascontiguousarray(part).view(np.uint8).reshape(-1, b - a, 8).transpose(0, 2, 1).reshape(-1, b - a)
        used = planes.any(axis=1)
        blocks.append([
            np.append(least, b - a).tobytes(),
            *(pa.compress(np.ascontiguousarray(p), codec="zstd", asbytes=True) if u else b"" for p, u in zip(planes, used, strict=True)),
        ])
    return pa.record_batch([pa.array(bucket[cuts[:-1]], pa.int32()), pa.array(blocks, pa.list_(pa.binary()))], names=["bucket", "numbers"])


def unpack(blocks: Iterable[list[bytes]]) -> np.ndarray:
    """The numbers of all blocks, side by side."""
    parts = []
    for head, *packed in blocks:
        *least, n = np.frombuffer(head, np.int64)
        planes = np.zeros((len(packed), n), dtype=np.uint8)
        for plane, data in zip(planes, packed, strict=True):
            if data:
                plane[:] = np.frombuffer(pa.decompress(data, int(n), codec="zstd"), np.uint8)
        part = np.ascontiguousarray(planes.reshape(len(least), 8, n).transpose(0, 2, 1)).view(np.int64)[..., 0]
        np.cumsum(part[0], out=part[0])
        parts.append(part + np.array(least)[:, None])
    return np.concatenate(parts, axis=1)


def find_sources(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (hash, doc, place) without and with the same edge in a smaller document. The latter
    as stretches of one edge: (doc, source, place in the source less place, place, 1)."""
    order = np.lexsort((docs, hashes))
    hashes, docs, places = hashes[order], docs[order], places[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = docs > docs[first]
    source = first[later]
    found = np.stack((docs[later], docs[source], places[source] - places[later], places[later], np.ones_like(source)))
    return np.stack((hashes, docs, places))[:, ~later], found


def join_stretches(found: np.ndarray) -> np.ndarray:
    """Paths: stretches (doc, source, offset, start, n) that touch or overlap become one."""
    found = found[:, np.lexsort(found[3::-1])]
    start, n = found[3:]
    line = np.cumsum(np.any(np.diff(found[:3], prepend=found[:3, :1]) != 0, axis=0)) * (int((start + n).max(initial=0)) + 1)
    ends = np.maximum.accumulate(line + start + n)
    opens = np.flatnonzero(np.concatenate(([True], (line + start)[1:] > ends[:-1]))[: len(ends)])
    stops = ends[np.append(opens[1:], len(ends))[: len(opens)] - 1] - line[opens]
    return np.concatenate((found[:4, opens], [stops - start[opens]]))


def same_runs(own: list[bytes], source: list[bytes], window: int) -> list[tuple[int, int]]:
    """The stretches of at least ``window`` words in which both agree, place by place."""
    if own == source:
        return [(0, len(own))] if len(own) >= window else []
    same = np.array([False, *(a == b for a, b in zip(own, source)), False])
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    return [(a, b) for a, b in edges.tolist() if b - a >= window]


def without_repeats(text: bytes, found: list[tuple[int, bytes]], window: int) -> tuple[int, int, list, bytes]:
    """(words, removed words, removed spans, what stays) of a text, where ``found`` has the
    words of sources and where in the text they should stand too."""
    words = text.split()
    gone = np.zeros(len(words) + 2, dtype=bool)
    for start, source in found:
        theirs = source.split()
        for a, b in same_runs(words[start : start + len(theirs)], theirs, window):
            gone[start + a + 1 : start + b + 1] = True
    edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
    spans = [{"start": a, "stop": b} for a, b in edges.tolist()]
    kept = compress(words, ~gone[1:-1]) if spans else words
    return len(words), int(gone.sum()), spans, b" ".join(kept).decode()


def repeated_paths(rows: DataFrame, window: int, bits: int) -> DataFrame:
    """(doc, start, n, source, at) for ``rows`` (doc, text): ``n`` neighbouring edges from word
    ``start`` of a document that by their hashes also start at word ``at`` of a smaller one."""
    groups = (1 << bits) + 1  # odd, so that ids with a common factor of two spread as well
    spare = max(64 - bits - HASH_BITS, 0)

    def by_document(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = found[:, np.lexsort((*found[3::-1], found[0] % groups))]
        return found[0] % groups, found

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                words = find_words(*text_bytes(part.column(1)))
                inside = whole_runs(words.first, window)
                text = words.texts()[: len(inside)][inside]
                places = np.flatnonzero(inside) - words.first[text]
                hashes = (chains(words.hashes, window)[inside] >> np.uint64(spare)).view(np.int64)
                first, found = find_sources(hashes, part.column(0).to_numpy()[text], places)
                if first.size:
                    yield pack((first[0] >> (64 - spare - bits)) & ((1 << bits) - 1), first)
                if found.size:  # has its source already: only passes through
                    group, found = by_document(join_stretches(found))
                    yield pack(-1 - group, found)

    def sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for bucket in grouped(batches, ["bucket"]):
            blocks = bucket.column("numbers").to_pylist()
            known = bucket.column("bucket")[0].as_py() < 0
            waiting.append(unpack(blocks) if known else find_sources(*unpack(blocks))[1])
            if sum(found.shape[1] for found in waiting) >= FLUSHED:
                yield pack(*by_document(np.concatenate(waiting, axis=1)))
                waiting = []
        if sum(found.shape[1] for found in waiting):
            yield pack(*by_document(np.concatenate(waiting, axis=1)))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["bucket"]):
            doc, source, offset, start, n = join_stretches(unpack(group.column("numbers").to_pylist()))
            columns = doc, start, n, source, start + offset
            yield pa.record_batch([pa.array(c) for c in columns], names=["doc", "start", "n", "source", "at"])

    by_hash = rows.mapInArrow(edges, BLOCKS).repartition("bucket").sortWithinPartitions("bucket")
    by_group = by_hash.mapInArrow(sources, BLOCKS).repartition("bucket").sortWithinPartitions("bucket")
    return by_group.mapInArrow(paths, PATHS)


def source_passages(texts: DataFrame, asked: DataFrame, window: int) -> DataFrame:
    """The words of each path in ``asked`` (source, at, n, part), read from ``texts`` (doc, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            columns[-1] = columns[-1].cast(pa.string())
            return pa.record_batch(columns, names=["source", "at", "n", "part", "words"])

        rows, size = [], 0
        for batch in batches:
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words, source = text.as_py().split(), batch.column("source")[i].as_py()
                for place in batch.column("asked")[i].as_py():
                    at, n = place["at"], place["n"]
                    rows.append((source, at, n, place["part"], b" ".join(words[at : at + n + window - 1])))
                    size += len(rows[-1][-1]) + 40
                    if size >= FLUSHED:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    places = asked.groupBy("source").agg(F.collect_list(F.struct("at", "n", "part")).alias("asked"))
    return texts.join(places, texts["doc"] == places["source"]).select("source", "text", "asked").mapInArrow(read, PASSAGES)


def repeated_spans(
    docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: (key, n_words, n_removed, spans, text).

    A word is removed if it lies in a run of ``window`` words that also stands in a document
    with a smaller key. ``spans`` are the removed stretches (start, stop) in words from 0, and
    ``text`` the words that stay, joined by single spaces. Words are what ASCII white space
    separates. NULL texts have no words; a document with a NULL key keeps all its words and
    takes none from others; rows that repeat a key count as one document with either text.
    Texts of any length are searched whole. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(size // BUCKET_BYTES, LEAST_BUCKETS - 1).bit_length()
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = rows.where("doc is not null")
    # A passage with many copies is read once for each part of them, so no task gets them all.
    part = F.pmod(F.xxhash64("doc"), F.lit(1 << bits)).cast("int")
    paths = repeated_paths(texts, window, bits).withColumn("part", part).checkpoint()
    passage = ["source", "at", "n", "part"]
    passages = source_passages(texts, paths.select(passage).distinct(), window)
    found = paths.join(passages, passage).groupBy("doc").agg(F.collect_list(F.struct("start", "words")).alias("found"))

    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    types = [pa.int64(), pa.int64(), span, pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                found = some.column("found").to_pylist()
                parts = [
                    without_repeats(t.as_py(), [(f["start"], f["words"].encode()) for f in places or []], window)
                    for t, places in zip(some.column("text").cast(pa.binary()), found, strict=True)
                ]
                columns = [pa.array(c, t) for c, t in zip(zip(*parts, strict=True), types, strict=True)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.record_batch([some.column("doc"), *columns], names=[key, "n_words", "n_removed", "spans", "text"])

    nothing = F.lit(None).cast(found.schema["found"].dataType).alias("found")
    both = texts.join(found, "doc", "left").union(rows.where("doc is null").select("doc", "text", nothing))
    return both.mapInArrow(
        cut, f"`{key}` bigint, n_words bigint, n_removed bigint, spans array<struct<start:int,stop:int>>, text string"
    )
