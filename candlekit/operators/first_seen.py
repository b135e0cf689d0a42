"""Signals as they looked when their candle first landed, beside what later repairs made of them.

A candle's first signal depends on the closes known at that moment: gaps not yet filled and
candles not yet completed. So each symbol's landings are replayed in order. Only changes of a
close take part, about one a candle, and a series holds at most one candle an hour, so a
symbol's replay fits a task.
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.operators.signals import EXACT_CLOSE, FAST, SLOW
from candlekit.operators.silver import completeness_rank

UNITS = 10**18  # closes are compared to 18 decimal places, as gold does


def close_changes(typed: DataFrame) -> DataFrame:
    """(symbol, opened, landed, first, close, exact) for each landing that changed the close of
    the most complete copy of a candle so far; times in microseconds."""
    landings = typed.where(F.col("landed_at").isNotNull()).groupBy("symbol", "open_time", "landed_at").agg(
        F.max(completeness_rank()).alias("_copy")
    )
    candle = Window.partitionBy("symbol", "open_time").orderBy("landed_at")
    known = landings.select(
        "symbol", "open_time", "landed_at",
        F.max("_copy").over(candle)["close"].alias("close"),
        (F.row_number().over(candle) == 1).alias("first"),
    )
    before = F.lag("close").over(candle)
    return known.withColumn("_before", before).where(
        F.col("first") | ~F.col("close").eqNullSafe(F.col("_before"))
    ).select(
        "symbol", F.unix_micros("open_time").alias("opened"), F.unix_micros("landed_at").alias("landed"),
        "first", "close", F.col("close").cast(EXACT_CLOSE).alias("exact"),
    )


def _fast_above_slow(closes: list[int | None]) -> int:
    """Positive if the fast mean of the last closes is above the slow one, negative if below."""
    fast, slow = ([c for c in closes[-n:] if c is not None] for n in (FAST, SLOW))
    return sum(fast) * len(slow) - sum(slow) * len(fast)


def signal_at(closes: list[int | None], at: int) -> str:
    """The signal of the candle at ``at`` in a series of closes."""
    frame = closes[max(at - SLOW, 0) : at + 1]
    before, now = _fast_above_slow(frame[:-1]), _fast_above_slow(frame)
    return "BUY" if before < 0 < now else "SELL" if before > 0 > now else "HOLD"


def first_looks(changes: pd.DataFrame) -> pd.DataFrame:
    """Replay one symbol's close changes; each candle's signal and close when it first landed."""
    opened, closes, looks = [], [], []
    for landed, batch in changes.sort_values("landed").groupby("landed"):
        new = []
        for time, first, close, exact in zip(batch["opened"], batch["first"], batch["close"], batch["exact"], strict=True):
            units = None if exact is None else int(Fraction(exact) * UNITS)
            at = bisect_left(opened, time)
            if first:
                opened.insert(at, time)
                closes.insert(at, units)
                new.append((time, close))
            else:
                closes[at] = units
        looks += [(time, landed, signal_at(closes, bisect_left(opened, time)), close) for time, close in new]
    found = pd.DataFrame(looks, columns=["opened", "landed", "live_signal", "live_close"])
    found.insert(0, "symbol", changes["symbol"].iloc[0])
    return found


def signals_as_first_seen(typed: DataFrame, gold: DataFrame) -> DataFrame:
    """One row per candle that signals BUY or SELL now or did when it first landed.

    ``seen_at`` is that landing. Candles of one landing count together. A candle without a
    landing time was never seen live, so its live columns are NULL.
    """
    looks = close_changes(typed).groupBy("symbol").applyInPandas(
        first_looks, "symbol string, opened bigint, landed bigint, live_signal string, live_close double"
    ).select(
        F.col("symbol").alias("_sym"), F.timestamp_micros("opened").alias("_t"),
        F.timestamp_micros("landed").alias("seen_at"), "live_signal", "live_close",
    )
    both = gold.select("symbol", "open_time", "signal", "close").join(
        looks, F.col("symbol").eqNullSafe(F.col("_sym")) & (F.col("open_time") == F.col("_t")), "left"
    )
    return both.where((F.col("signal") != "HOLD") | (F.col("live_signal") != "HOLD")).select(
        "symbol", "open_time", "seen_at", "live_signal", "live_close",
        F.col("signal").alias("final_signal"), F.col("close").alias("final_close"),
    )
