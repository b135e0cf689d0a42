"""Exact duplicates, decided on whole texts by Patricia tries.

Texts are dealt by length and content hash. A task reads its texts in that order and inserts
the full bytes of those with equal length and hash into a compressed radix trie, whose
terminal nodes keep the owner's id and the number of copies; when the next length and hash
begin, the subtree is written out and dropped, and Spark's external sort holds the rest.
Before that, each batch of the input goes through a trie of its own, so a text with very many
copies is sent once a batch and not once a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.runs import grouped
from candlekit.llm.text_arrays import slices


class Trie:
    """A compressed radix trie from byte strings to (owner, copies)."""

    __slots__ = ("edge", "below", "owner", "copies")

    def __init__(self, edge: bytes = b""):
        self.edge, self.below = edge, {}
        self.owner, self.copies = None, 0

    def insert(self, text: bytes, owner: int | None, copies: int, better: Callable) -> None:
        node, at = self, 0
        while at < len(text):
            following = node.below.get(text[at])
            if following is None:
                following = node.below[text[at]] = Trie(text[at:])
            rest = text[at : at + len(following.edge)]
            if rest != following.edge:
                shared = len(commonprefix([rest, following.edge]))
                upper = Trie(rest[:shared])
                following.edge = following.edge[shared:]
                upper.below[following.edge[0]] = following
                node.below[text[at]] = following = upper
            node, at = following, at + len(following.edge)
        if node.owner is None or (owner is not None and better(owner, node.owner) == owner):
            node.owner = owner
        node.copies += copies

    def terminals(self) -> Iterator[tuple[bytes, int | None, int]]:
        """(text, owner, copies) of every string inserted."""
        waiting = [(b"", self)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.edge
            if node.copies:
                yield text, node.owner, node.copies
            waiting += [(text, child) for child in node.below.values()]


def _owners(rows: pa.Table | pa.RecordBatch, better: Callable) -> list[tuple[bytes, int | None, int]]:
    trie = Trie()
    for text, owner, copies in zip(*(rows.column(c).to_pylist() for c in ("text", "owner", "copies")), strict=True):
        trie.insert(text, owner, copies, better)
    return list(trie.terminals())


def exact_groups(
    docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: (key, keep_id, group_size, kept, text_sha256).

    Documents with identical texts form a group; NULL counts as empty. The one with the
    ``smallest`` or ``largest`` id stays. Rows that repeat an id as well as the text share
    its fate, and each counts in ``group_size``; a NULL id stays only if the whole group has
    none. Other columns are not read.
    """
    better = {"smallest": min, "largest": max}[keep]
    fields = "text binary, owner bigint, copies bigint"

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                part = part.set_column(0, "text", part.column(0).cast(pa.binary()))
                found = list(zip(*_owners(part, better), strict=True))
                yield pa.record_batch(
                    [pa.array(found[0], pa.binary()), *(pa.array(c, pa.int64()) for c in found[1:])],
                    names=["text", "owner", "copies"],
                )

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def full() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.record_batch(
                [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["digest", "keep_id", "group_size"],
            )

        for group in grouped(batches, ["length", "hash"]):
            rows += [(sha256(found).digest(), owner, n) for found, owner, n in _owners(group, better)]
            if len(rows) >= 10_000:
                yield full()
                rows = []
        if rows:
            yield full()

    content = F.coalesce(F.col(text), F.lit(""))
    partial = docs.select(
        content.alias("text"), F.col(key).cast("bigint").alias("owner"), F.lit(1).cast("bigint").alias("copies")
    ).mapInArrow(combine, fields)
    dealt = partial.select("*", F.length("text").alias("length"), F.xxhash64("text").alias("hash"))
    owners = (
        dealt.repartition("length", "hash").sortWithinPartitions("length", "hash")
        .mapInArrow(decide, "digest binary, keep_id bigint, group_size bigint")
    )
    rows = docs.select(F.col(key), F.unhex(F.sha2(content, 256)).alias("digest"))
    return rows.join(owners, "digest").select(
        key, "keep_id", "group_size",
        F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
