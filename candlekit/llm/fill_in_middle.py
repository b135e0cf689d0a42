"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end,
behind markers. Cuts fall between tokens: runs of ASCII letters, or single other characters.
Texts stay UTF-8 bytes. Only characters of several bytes are recorded, with the bytes they take
beyond one; a cut's place in code points is its place in bytes less what stands before it there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.text_arrays import BLOCK_BYTES, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARKER = "<[PSM]>"

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Bytes that a character takes beyond the first, by its first byte.
EXCESS = np.zeros(256, dtype=np.uint8)
EXCESS[0xC0:0xE0], EXCESS[0xE0:0xF0], EXCESS[0xF0:] = 1, 2, 3


@dataclass
class WideCharacters:
    """Where UTF-8 bytes hold characters of several bytes, and the excess up to each."""

    starts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> WideCharacters:
        starts = np.flatnonzero(data >= 0xC0)
        return cls(starts, np.concatenate(([0], np.cumsum(EXCESS[data[starts]], dtype=np.int64))))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters begin before each of these bytes."""
        return at - self.excess[np.searchsorted(self.starts, at)]


def token_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte where each token begins, for texts that lie between ``bounds``."""
    found, first = [], bounds[:-1][np.diff(bounds) > 0]
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        letter = LETTER[data[max(at - 1, 0) : at + len(block)]]
        before = letter[:-1] if at else np.concatenate(([False], letter[:-1]))
        begins = ((block & 0xC0) != 0x80) & ~(letter[-len(block) :] & before)
        begins[first[np.searchsorted(first, at) : np.searchsorted(first, at + len(block))] - at] = True
        found.append(np.flatnonzero(begins) + at)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def draws(seed: str, key: object) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on seed and key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def _rearranged(
    keys: list, texts: pa.Array, seed: str, share: int, suffix_first: int
) -> Iterator[tuple[int, str, int | None, int | None, bytes]]:
    data, bounds = text_bytes(texts)
    tokens, wide = token_starts(data, bounds), WideCharacters.of(data)
    first = np.searchsorted(tokens, bounds)
    ends = np.append(tokens, len(data))
    drawn = [draws(seed, key) for key in keys]
    n = np.diff(first)
    cuts = np.array([[a % (k + 1), b % (k + 1)] for (a, b, _, _), k in zip(drawn, n.tolist(), strict=True)]).reshape(-1, 2)
    cuts.sort(axis=1)
    #: the byte after a text's last token is where the next text begins
    places = np.where(cuts == n[:, None], bounds[1:, None], ends[np.minimum(first[:-1, None] + cuts, len(tokens))])
    chars = wide.characters(np.column_stack((bounds[:-1], places)))
    lengths = np.diff(chars, axis=1).tolist()
    raw = data.tobytes()
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    for i, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        text = raw[start:stop]
        if not text or drawn[i][2] % 100 >= share or any(mark in text for mark in marks):
            yield int(n[i]), PLAIN, None, None, text
            continue
        a, b = places[i].tolist()
        p, s, m = (mark + part for mark, part in zip(marks, (raw[start:a], raw[b:stop], raw[a:b]), strict=True))
        turned = drawn[i][3] % 100 < suffix_first
        yield int(n[i]), SUFFIX_FIRST if turned else PREFIX_FIRST, *lengths[i], (s + p if turned else p + s) + m


def fill_in_middle(
    docs: DataFrame, seed: str = "1", share: int = 90, suffix_first: int = 20,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, tokens ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and the rearranged text as ``output``.

    About ``share`` percent of the texts are rearranged, ``suffix_first`` percent of these with
    the suffix ahead (form "spm", else "psm"). Cuts and forms depend on ``seed`` and ``key``
    alone, so a repeated run gives the same. The other texts stay as they are, with form "plain"
    and no lengths; so do empty ones, NULL included, and those that hold a marker themselves.
    A text is cut as a whole, however long. Repeated rows each give a row, rows without a key
    share their draws, and other columns are not read.
    """
    kept = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    types = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    names = [part.split()[0] for part in types.split(", ")]
    schema = f"`{key}` {kept.schema[0].dataType.simpleString()}, {types}"

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for part in slices(batch, "_text"):
                rows = _rearranged(part.column(0).to_pylist(), part.column(1), seed, share, suffix_first)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow, strict=True)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.record_batch([part.column(0), *columns], names=[key, *names])

    return kept.mapInArrow(rearrange, schema)


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, MARKER)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(output)
    )
