"""Packing documents into training sequences of a fixed length, in their given order.

Documents of a partition form one stream of token ids. Dynamic programming chooses where to
cut it: the cost of a sequence is its padding plus a penalty for what its end cuts through
(nothing at a document's end, little at a sentence's end, more inside a sentence). The best
predecessor of a cut is the cheapest one at most a sequence length before it, which a
monotone queue gives in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.tokens import Encoder

END_OF_DOCUMENT = 0
SENTENCE_PENALTY = 2
INNER_PENALTY = 8
INNER_STEP = 32  # tokens between the cuts tried inside sentences
STREAM_TOKENS = 1 << 18  # planned together; the last sequence is carried on

PIECES = pa.schema([
    ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def choose_cuts(cuts: list[int], penalties: list[int], capacity: int) -> list[int]:
    """The cheapest way through ``cuts`` (ascending, from 0 to the stream's end, no two
    neighbours over ``capacity`` apart) in steps of at most ``capacity``."""
    before = [0] * len(cuts)
    queue = deque([(0, 0, 0)])  # (cost so far + position, position, index), costs ascending
    for j in range(1, len(cuts)):
        at = cuts[j]
        while queue[0][1] < at - capacity:
            queue.popleft()
        cost, _, before[j] = queue[0]
        # The padding is capacity - (at - position); adding `at` again makes it comparable.
        cost += penalties[j] + capacity
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, at, j))
    chosen, j = [], len(cuts) - 1
    while j:
        chosen.append(cuts[j])
        j = before[j]
    return [0, *reversed(chosen)]


class Packer:
    """Takes documents one by one and gives rows (document, start, length, crc32, document's
    tokens, sequence, offset)."""

    def __init__(self, sentence_end: np.ndarray, capacity: int, first_sequence: int):
        self.sentence_end, self.capacity = sentence_end, capacity
        self.sequence = first_sequence
        self.waiting: list[tuple] = []  # (document, start in it, its bytes from there, its tokens)
        self.size = 0

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        self.waiting.append((doc, 0, memoryview(ids), len(ids) // 4))
        self.size += len(ids) // 4
        if self.size >= STREAM_TOKENS:
            yield from self.pack(last=False)

    def _cuts(self) -> tuple[list[int], list[int]]:
        ids = np.frombuffer(b"".join(w[2] for w in self.waiting), dtype="<u4")
        price = np.full(self.size + 1, -1, dtype=np.int8)
        price[::INNER_STEP] = INNER_PENALTY
        price[1:][self.sentence_end[ids]] = SENTENCE_PENALTY
        price[np.cumsum([len(w[2]) // 4 for w in self.waiting])] = 0
        price[0] = 0
        cuts = np.flatnonzero(price >= 0)
        return cuts.tolist(), price[cuts].tolist()

    def pack(self, last: bool = True) -> Iterator[tuple]:
        if not self.waiting:
            return
        bounds = choose_cuts(*self._cuts(), self.capacity)
        stop = len(bounds) - (1 if last else 2)
        docs = iter(self.waiting)
        doc, start, ids, tokens = next(docs)
        for at, to in zip(bounds[:stop], bounds[1 : stop + 1], strict=True):
            offset = 0
            while at + offset < to:
                if not ids:
                    doc, start, ids, tokens = next(docs)
                length = min(len(ids) // 4, to - at - offset)
                yield doc, start, length, zlib.crc32(ids[: 4 * length]), tokens, self.sequence, offset
                start, ids, offset = start + length, ids[4 * length :], offset + length
            self.sequence += 1
        self.size -= bounds[stop]
        self.waiting = [(doc, start, ids, tokens)] * bool(ids) + list(docs)


def pack_documents(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it starts and how long it is in tokens, its
    ids' CRC-32 (little-endian uint32), and its sequence and offset there.

    Each document ends with id 0, so a NULL or empty text is one piece of one token. Repeated
    rows are packed each; other columns are not read. Documents stay in the order of their
    partition, a sequence holds rows of one partition, and only a partition's last sequence
    can be short. ``ranks_file`` must be readable under this path on every executor.
    """
    schema = pa.schema([(key, pa.int64()), *PIECES])
    names = ", ".join(f"`{f.name}` bigint" for f in schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_file)
        ends = np.zeros(max(encoder.tokens.values()) + 1, dtype=bool)
        for token, i in encoder.tokens.items():
            ends[i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))
        packer = Packer(ends, capacity, TaskContext.get().partitionId() << 32)
        closing = END_OF_DOCUMENT.to_bytes(4, "little")
        rows: list[tuple] = []

        def full() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=schema)

        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1), strict=True):
                rows += packer.add(doc.as_py(), encoder.encode(value.as_py() or "") + closing)
                if len(rows) >= 10_000:
                    yield full()
                    rows = []
        rows += packer.pack()
        if rows:
            yield full()

    return docs.select(F.col(key).cast("bigint"), F.col(text)).mapInArrow(pack, names)
