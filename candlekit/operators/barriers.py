"""Which comes first after a BUY: the profit target or the stop loss.

The search can run over any number of candles. Going backwards through a series, a stack keeps
only the candles that no nearer one overtops, so the first candle to reach a price is found by
bisection. A series has at most one candle an hour and fits a task.
"""

from __future__ import annotations

from bisect import bisect_right
from decimal import Decimal
from math import inf, nextafter

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOTH, TARGET, STOP, OPEN = "both", "target", "stop", "open"


class Summits:
    """The candles ahead that are higher than all nearer ones."""

    def __init__(self):
        self.places: list[int] = []  # furthest first
        self.depths: list[float] = []  # heights below zero, so that they ascend

    def add(self, place: int, height: float | None) -> None:
        if height is None:
            return
        while self.depths and self.depths[-1] >= -height:
            self.places.pop()
            self.depths.pop()
        self.places.append(place)
        self.depths.append(-height)

    def first_reaching(self, height: float) -> float:
        """The nearest place at least that high, infinity if there is none."""
        found = bisect_right(self.depths, -height)
        return self.places[found - 1] if found else inf


def least_double(price: Decimal) -> float:
    """The smallest double whose shortest decimal form is at least ``price``."""
    near = float(price)
    return near if Decimal(repr(near)) >= price else nextafter(near, inf)


def outcomes(
    closes: list[float | None], highs: list[float | None], lows: list[float | None], buys: list[bool], pct: Decimal
) -> dict[int, tuple[str, int | None]]:
    """For each place with a BUY and a positive close, what came first and where."""
    found, above, below = {}, Summits(), Summits()
    for i in range(len(closes) - 1, -1, -1):
        close = closes[i]
        if buys[i] and close is not None and close > 0:
            exact = Decimal(repr(close))
            up = above.first_reaching(least_double(exact * (100 + pct) / 100))
            down = below.first_reaching(least_double(-exact * (100 - pct) / 100))
            place = min(up, down)
            name = OPEN if place == inf else BOTH if up == down else TARGET if up < down else STOP
            found[i] = name, None if place == inf else int(place)
        above.add(i, highs[i])
        below.add(i, None if lows[i] is None else -lows[i])
    return found


def stop_or_target_first(gold: DataFrame, pct: int | str = 5) -> DataFrame:
    """Each BUY with a positive close, and whether a later candle's high first reached a price
    ``pct`` percent above it (``target``) or its low one as far below (``stop``).

    ``outcome`` is ``both`` if one candle reached both first, and ``open`` if none has reached
    either. A missing high or low reaches nothing. Both prices are taken as exact decimals.
    """
    percent = Decimal(str(pct))

    def decide(series: pa.Table) -> pa.Table:
        series = series.sort_by("open_time")
        columns = {name: series.column(name).to_pylist() for name in ("close", "high", "low", "buy")}
        found = sorted(outcomes(*columns.values(), percent).items())
        places = pa.array([i for i, _ in found], pa.int64())
        reached = pa.array([place for _, (_, place) in found], pa.int64())
        times = series.column("open_time")
        return pa.table({
            "symbol": series.column("symbol").take(places), "open_time": times.take(places),
            "close": series.column("close").take(places),
            "outcome": pa.array([name for _, (name, _) in found], pa.string()), "exit_time": times.take(reached),
            "n_candles": pa.compute.subtract(reached, places),
        })

    rows = gold.select("symbol", "open_time", "close", "high", "low", (F.col("signal") == "BUY").alias("buy"))
    return rows.groupBy("symbol").applyInArrow(
        decide, "symbol string, open_time timestamp, close double, outcome string, exit_time timestamp, n_candles bigint"
    )
