"""Whole columns of text as numpy arrays: word boundaries and word hashes without a Python
loop over words.

Arrow keeps a column's texts as one run of UTF-8 bytes with offsets. The functions here work
on that run block by block, so temporary arrays stay near ``BLOCK_BYTES`` times a small
factor however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

#: Byte tables: 0 marks a separator, any other value is what the hash sees.
SPACE_SEPARATED = np.arange(256, dtype=np.uint8)
SPACE_SEPARATED[0] = 255  # a NUL byte is part of a word; 0xFF never occurs in UTF-8
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = 0

ALPHANUMERIC = np.arange(256, dtype=np.uint8)
ALPHANUMERIC[0x41:0x5B] += 0x20
ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0

_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the start of each text in them (one more at the end).
    NULL counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; one longer text makes
    a run of its own."""
    _, bounds = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1
        to = min(max(to, at + 1), batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


@dataclass
class Words:
    """Words of a column of texts: ``hashes``, byte ``starts`` and ``ends``, and ``first``,
    the index of each text's first word (one more at the end). ``openings`` has, for each
    length asked for, the hash of each word's first bytes, 0 if the word is no longer."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    openings: dict[int, np.ndarray]

    def texts(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(
    data: np.ndarray, bounds: np.ndarray, table: np.ndarray = SPACE_SEPARATED,
    openings: tuple[int, ...] = (),
) -> Words:
    """Split texts into words at the bytes that ``table`` maps to 0 and hash each word."""
    hashes, starts, ends = [], [], []
    opened = {n: [] for n in openings}
    cuts = np.unique(bounds)
    at, n = 0, len(data)
    while at < n:
        to = min(at + BLOCK_BYTES, n)
        if to < n:
            gaps = np.flatnonzero(table[data[at:to]] == 0)
            if len(gaps):
                to = at + int(gaps[-1]) + 1
            else:  # one word fills the block: take all of it
                while to < n and table[data[to]]:
                    to += 1
        block = table[data[at:to]]
        inside = np.zeros(to - at + 2, dtype=bool)
        inside[1:-1] = block != 0
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edge = cuts[np.searchsorted(cuts, at, "left") : np.searchsorted(cuts, to, "left")] - at
        opens[edge] = inside[1:-1][edge]
        edge = edge[edge > 0] - 1
        closes[edge] = inside[1:-1][edge]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _power_tables(to - at + 1)
        sums = np.zeros(to - at + 1, dtype=np.uint64)
        np.cumsum(block * up[: to - at], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        for size, found in opened.items():
            part = mix((sums[np.minimum(s + size, e)] - sums[s]) * down[s] + np.uint64(size))
            found.append(np.where(e - s > size, part, np.uint64(0)))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    none = np.zeros(0, np.int64)
    starts = np.concatenate(starts or [none])
    return Words(
        np.concatenate(hashes or [none.astype(np.uint64)]),
        starts,
        np.concatenate(ends or [none]),
        np.searchsorted(starts, bounds, side="left"),
        {size: np.concatenate(found or [none.astype(np.uint64)]) for size, found in opened.items()},
    )


def chains(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring words, ignoring where texts end."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + hashes[k : k + size]
    return mix(out)


def whole_runs(first: np.ndarray, n: int) -> np.ndarray:
    """For each start of :func:`chains`, whether its ``n`` words lie in one text."""
    total = int(first[-1])
    size = max(total - n + 1, 0)
    end = np.repeat(first[1:], np.diff(first))[:size]
    return np.arange(size) + n <= end
