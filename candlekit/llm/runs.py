"""Sorted rows of a partition as groups, without holding more than one group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _changes(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return values[1:] != values[:-1]


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with equal non-NULL ``keys``; a group may span batches."""
    open_parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            changed[1:] |= _changes(batch.column(key))
        if open_parts:
            last = open_parts[-1]
            changed[0] = any(last.column(k)[-1] != batch.column(k)[0] for k in keys)
        cuts = [*np.flatnonzero(changed).tolist(), batch.num_rows]
        at = 0
        for to in cuts:
            if to > at:
                open_parts.append(batch.slice(at, to - at))
            if to < batch.num_rows and open_parts:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            at = to
    if open_parts:
        yield pa.Table.from_batches(open_parts)
