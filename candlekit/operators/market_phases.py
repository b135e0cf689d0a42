"""Calm and volatile phases of each coin, and how golden crosses did in them.

The cuts between phases are those with the lowest total cost over a whole series, found by
dynamic programming. A start that is already no better than a later one is dropped, which
changes no result. A series has at most one candle an hour and fits a task.
"""

from __future__ import annotations

from collections import deque
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions import rate_pct
from candlekit.operators.signals import series_window

PHASES = (
    "symbol string, phase int, start_time timestamp, end_time timestamp, n_changes bigint, volatility_pct double, "
    "n_evaluated bigint, n_wins bigint"
)


def phase_ends(squares: np.ndarray, least: int, floor: float = 1e-4) -> list[int]:
    """Where the phases of a series of squared changes end.

    A phase of n changes has a cost of n * ln(their mean + ``floor``), and each phase adds
    2 * ln(all changes). Phases have ``least`` changes or more, unless the series is too short
    for two.
    """
    size = len(squares)
    if size < 2 * least:
        return [size] if size else []
    sums = np.concatenate(([0.0], np.cumsum(squares)))
    cost, previous = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
    cost[0] = 0
    starts, leaving = np.array([0]), deque()
    for end in range(least, size + 1):
        if end >= 2 * least:
            starts = np.append(starts, end - least)
        while leaving and leaving[0][0] == end:
            starts = np.setdiff1d(starts, leaving.popleft()[1], assume_unique=True)
        n = end - starts
        total = cost[starts] + n * np.log((sums[end] - sums[starts]) / n + floor)
        best = total.argmin()
        cost[end], previous[end] = total[best] + 2 * log(size), starts[best]
        worse = starts[total >= cost[end]]
        if len(worse):  # a phase that begins here is as good, once it can be long enough
            leaving.append((end + least, worse))
    ends = [size]
    while previous[ends[-1]]:
        ends.append(int(previous[ends[-1]]))
    return ends[::-1]


def market_phase_win_rates(gold: DataFrame, least: int = 168, horizon: int = 24) -> DataFrame:
    """Each coin's phases, numbered from 1, with the win rate of the BUYs inside them.

    A phase runs from its first to its last change, the percent change of close from row to
    row; rows without one lie in a phase if they lie between the two. ``volatility_pct`` is the
    root of the mean squared change. Coins without any change have no row.
    """
    before = F.lag("close").over(series_window())
    won = F.col(f"is_profit_{horizon}h")
    rows = gold.where("symbol is not null").select(
        "symbol", "open_time", (F.try_divide(F.col("close") - before, before) * 100).alias("change"),
        ((F.col("signal") == "BUY") & won.isNotNull()).alias("evaluated"),
        ((F.col("signal") == "BUY") & F.coalesce(won, F.lit(False))).alias("won"),
    )

    def cut(series: pa.Table) -> pa.Table:
        series = series.sort_by("open_time")
        places = np.flatnonzero(series.column("change").is_valid().to_numpy())
        squares = series.column("change").to_numpy()[places] ** 2
        ends = np.array(phase_ends(squares, least), dtype=int)
        starts = np.concatenate(([0], ends[:-1])).astype(int)[: len(ends)]
        first, last = places[starts], places[ends - 1]
        counts = [np.concatenate(([0], np.cumsum(series.column(c).to_numpy()))) for c in ("evaluated", "won")]
        volatility = [squares[a:b].mean() ** 0.5 for a, b in zip(starts, ends, strict=True)]
        times = series.column("open_time")
        return pa.table({
            "symbol": series.column("symbol").slice(0, len(ends)), "phase": pa.array(np.arange(1, len(ends) + 1), pa.int32()),
            "start_time": times.take(pa.array(first)), "end_time": times.take(pa.array(last)),
            "n_changes": pa.array(ends - starts, pa.int64()), "volatility_pct": pa.array(volatility, pa.float64()),
            "n_evaluated": pa.array(counts[0][last + 1] - counts[0][first], pa.int64()),
            "n_wins": pa.array(counts[1][last + 1] - counts[1][first], pa.int64()),
        })

    rate = rate_pct(F.col("n_wins"), F.col("n_evaluated")).alias(f"win_rate_{horizon}h")
    return rows.groupBy("symbol").applyInArrow(cut, PHASES).select("*", rate)
