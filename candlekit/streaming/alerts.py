"""Live alerts: tell traders as soon as a coin's newest candle crosses to BUY or SELL.

Each coin keeps a small state: its newest candles, as many as one signal looks at, and the last
candle with an alert. Candles only become older, so nothing that left the state can matter again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import groupby
from math import sqrt
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import ArrayType, DecimalType

from candlekit import schemas
from candlekit.operators.bronze import type_bronze_rows
from candlekit.operators.first_seen import UNITS, signal_at
from candlekit.operators.signals import EXACT_CLOSE, SLOW
from candlekit.streaming.jobs import append_to_folder, read_if_present

ALERTS = schemas.StructType([
    schemas.StructField("symbol", schemas.StringType()),
    schemas.StructField("open_time", schemas.TimestampType()),
    schemas.StructField("signal", schemas.StringType()),
    schemas.StructField("close", schemas.DoubleType()),
    schemas.StructField("z_score", schemas.DoubleType()),
    schemas.StructField("alerted_at", schemas.TimestampType()),
])
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: The fields that tell copies of a candle apart, the most complete one being the largest.
COPY = schemas.StructType([
    schemas.StructField(c, schemas.LongType() if c in ("num_trades", "close_time") else schemas.DoubleType())
    for c in schemas.COMPLETENESS_ORDER
])
CANDLE = schemas.StructType([
    schemas.StructField("opened", schemas.LongType()),
    schemas.StructField("exact", DecimalType(38, 18)),
    schemas.StructField("copy", COPY),
])
NEWEST = schemas.StructType([schemas.StructField("candles", ArrayType(CANDLE))])


CLOSE = COPY.names.index("close")


def _candle(row) -> tuple:
    """A row of the state or the stream as (opened, exact, copy)."""
    return row["opened"], row["exact"], tuple(row["copy"][name] for name in COPY.names)


def _order(copy: tuple) -> tuple:
    """A key by which copies compare as Spark compares structs: NULL is the smallest."""
    return tuple((value is not None, value or 0) for value in copy)


def z_score(closes: list[float | None]) -> float | None:
    """How many sample deviations the last close lies from the mean of all, to four places."""
    known = [close for close in closes if close is not None]
    if closes[-1] is None or len(known) < 2:
        return None
    mean = spread = 0.0
    for n, close in enumerate(known, 1):
        off = close - mean
        mean += off / n
        spread += off * (off - off / n)
    deviation = sqrt(spread / (len(known) - 1))
    if not deviation:
        return None
    score = (closes[-1] - sum(known) / len(known)) / deviation
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


class NewestCandles(StatefulProcessor):
    """Follows one coin: keeps its newest candles and alerts once for each that crosses."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", NEWEST)
        self.alerted = handle.getValueState("alerted", "opened bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state, last = self.newest.get(), self.alerted.get()
        candles = [_candle(row) for row in state[0]] if state else []
        told = last[0] if last else None
        for landed, batch in groupby(sorted(rows, key=lambda row: row.landed), lambda row: row.landed):
            touched = set()
            for new in map(_candle, batch):
                at = bisect_left(candles, new[0], key=itemgetter(0))
                if at == len(candles) or candles[at][0] != new[0]:
                    candles.insert(at, new)
                elif _order(new[2]) > _order(candles[at][2]):
                    candles[at] = new
                touched.add(new[0])
            del candles[: -SLOW - 1]
            opened = candles[-1][0]
            if opened not in touched or opened == told:
                continue
            closes = [None if exact is None else int(Fraction(exact) * UNITS) for _, exact, _ in candles]
            signal = signal_at(closes, len(closes) - 1)
            if signal != "HOLD":
                told = opened
                values = [copy[CLOSE] for _, _, copy in candles[-SLOW:]]
                yield Row(symbol=key[0], opened=opened, signal=signal, close=values[-1], z_score=z_score(values), landed=landed)
        self.newest.update((candles,))
        if told is not None:
            self.alerted.update((told,))

    def close(self) -> None:
        pass


def signal_alerts(bronze_stream: DataFrame) -> DataFrame:
    """One row per newest candle that crosses to BUY or SELL when it lands.

    Rows that landed at one instant count together, and a candle is judged by what had landed
    by then, as gold would. Later rows never change an alert, and repairs of older candles give
    none. Files must arrive in order of landing, with each instant in one micro-batch. Rows
    without symbol or landing time are left out.
    """
    copy = F.struct(*[
        (F.unix_micros(c) if c == "close_time" else F.col(c)).alias(c) for c in schemas.COMPLETENESS_ORDER
    ])
    rows = type_bronze_rows(bronze_stream).where("symbol is not null and landed_at is not null").select(
        "symbol", F.unix_micros("open_time").alias("opened"), F.unix_micros("landed_at").alias("landed"),
        F.col("close").cast(EXACT_CLOSE).alias("exact"), copy.alias("copy"),
    )
    found = rows.groupBy("symbol").transformWithState(
        NewestCandles(), "symbol string, opened bigint, signal string, close double, z_score double, landed bigint",
        "Append", "None",
    )
    return found.select(
        "symbol", F.timestamp_micros("opened").alias("open_time"), "signal", "close", "z_score",
        F.timestamp_micros("landed").alias("alerted_at"),
    )


def stream_signal_alerts(
    bronze_stream: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each alert to a folder when it arises; a restart neither loses nor repeats one.

    Keyed state of this kind needs Spark's RocksDB store, which is chosen for this query alone.
    """
    conf = bronze_stream.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return append_to_folder(signal_alerts(bronze_stream), alerts_path, checkpoint, available_now)
    finally:
        conf.set(PROVIDER, before)


def read_alerts(spark, path: str) -> DataFrame:
    """All alerts so far."""
    return read_if_present(spark, path, ALERTS)
