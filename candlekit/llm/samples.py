"""Bounded training samples. Models are fitted on the driver from a sample whose size is a
parameter; scoring runs over every row. Texts are turned into numbers where they lie, so the
driver gets no text, however long one is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.text_arrays import slices


def _picked(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows by a hash of their key, so the same ones each time."""
    return rows.orderBy(F.xxhash64(key), F.col(key)).limit(most)


def _described(found: DataFrame, key: str, most: int, describe: Callable[[pa.Array], pa.Array], kind: str) -> pa.Table:
    """(features, label) for ``found`` (key, text, label), in the order of :func:`_picked`."""
    rows = found.select("text", "label", F.struct(F.xxhash64(key), F.col(key), F.xxhash64("text")).alias("order"))
    schema = rows.select(F.lit(None).cast(kind).alias("features"), "label", "order").schema

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([describe(part.column(0)), part.column(1), part.column(2)], names=schema.names)

    return rows.mapInArrow(numbers, schema).orderBy("order").limit(most).select("features", "label").toArrow()


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, use: Column, most: int,
    describe: Callable[[pa.Array], pa.Array], kind: str, key: str = "doc_id", text: str = "text",
) -> pa.Table:
    """At most ``most`` rows (features, label) of documents with a non-NULL label for which
    ``use`` (over ``key``) holds. ``describe`` makes features of SQL type ``kind`` from texts;
    NULL counts as an empty one.

    A document labelled more than once counts with its largest label. Only the picked keys
    meet the documents, so no other text moves.
    """
    known = labels.where(use & F.col(label).isNotNull()).select(key, label).groupBy(key).agg(F.max(label).alias("label"))
    found = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(_picked(known, key, most)), key
    )
    return _described(found, key, most, describe, kind)


def features_with_column(
    docs: DataFrame, label: str, use: Column, most: int, describe: Callable[[pa.Array], pa.Array], kind: str,
    key: str = "doc_id", text: str = "text",
) -> pa.Table:
    """The same for a label that the documents carry themselves; NULL texts are left out."""
    rows = docs.where(use & F.col(label).isNotNull() & F.col(text).isNotNull())
    picked = _picked(rows.select(key).distinct(), key, most)
    found = rows.select(F.col(key), F.col(text).alias("text"), F.col(label).alias("label")).join(F.broadcast(picked), key)
    return _described(found, key, most, describe, kind)
