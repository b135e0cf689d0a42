"""Which coins are really one bet: how closely their hourly returns move together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.operators.signals import series_window

HOUR_US = 3_600_000_000


def hourly_returns(gold: DataFrame) -> DataFrame:
    """(symbol, open_time, change, buy): percent change of close from the candle that opened
    exactly one hour earlier, NULL without one, and whether the candle signals BUY."""
    hour_before = series_window().orderBy(F.unix_micros("open_time")).rangeBetween(-HOUR_US, -HOUR_US)
    before = F.first("close").over(hour_before)
    return gold.where("symbol is not null").select(
        "symbol", "open_time", (F.try_divide(F.col("close") - before, before) * 100).alias("change"),
        (F.col("signal") == "BUY").alias("buy"),
    )


BLOCKS = 12  # groups that the coins are dealt to; any two groups meet in one task
HOURS_AT_ONCE = 8192
PAIRS = "x string, y string, n_hours bigint, correlation double, n_buy_x bigint, n_buy_y bigint, n_buy_both bigint"


def _exact_correlation(a: tuple, b: tuple) -> float | None:
    """The correlation of two coins' (times, returns) over their common times."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][i], b[1][j]
    if len(np.unique(x)) < 2 or len(np.unique(y)) < 2:
        return None
    spread = x.std() * y.std()
    return None if spread == 0 else ((x - x.mean()) * (y - y.mean())).mean() / spread


def _compare_groups(coins: pa.Table) -> pa.Table:
    """Every pair between two groups of coins, or within one, from sums over all hours that
    matrix products give for all pairs at once."""
    series = coins.column("series").combine_chunks()
    ends = np.cumsum(series.value_lengths().to_numpy())
    parts = [slice(start, end) for start, end in zip([0, *ends[:-1]], ends, strict=True)]
    coin = np.repeat(np.arange(len(parts)), [part.stop - part.start for part in parts])
    time, change, buy = (series.flatten().field(k) for k in range(3))
    has = change.is_valid().to_numpy(zero_copy_only=False)
    time, buy = time.to_numpy(), buy.to_numpy(zero_copy_only=False).astype(float)
    change = change.fill_null(0.0).to_numpy()

    # Returns count from the coin's mean, in its deviations, so that the sums keep their digits.
    def per_coin(values):
        return np.bincount(coin, values, len(parts))

    with np.errstate(all="ignore"):
        n = per_coin(has)
        centred = np.where(has, change - (per_coin(change) / n)[coin], 0)
        deviation = np.sqrt(per_coin(centred**2) / n)
        plain = np.isfinite(deviation) & (deviation > 0)
        scaled = np.where(plain[coin], centred / deviation[coin], 0)

    first = coins.column("in_low").to_numpy().astype(bool)
    left = np.flatnonzero(first)
    within = coins.column("low")[0] == coins.column("high")[0]
    right = left if within else np.flatnonzero(~first)
    times, hour = np.unique(time, return_inverse=True)
    by_hour = np.argsort(hour, kind="stable")
    sums = np.zeros((7, len(left), len(right)))
    for start in range(0, len(times), HOURS_AT_ONCE):
        rows = by_hour[slice(*np.searchsorted(hour[by_hour], [start, start + HOURS_AT_ONCE]))]
        there, value, buys = np.zeros((3, len(parts), HOURS_AT_ONCE))
        for table, column in ((there, has), (value, scaled), (buys, buy)):
            table[coin[rows], hour[rows] - start] = column[rows]
        a, b = ([m[side] for m in (there, value, value**2, buys)] for side in (left, right))
        for k, (i, j) in enumerate(((0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2), (3, 3))):
            sums[k] += a[i] @ b[j].T

    i, j = np.triu_indices(len(left), 1) if within else np.indices((len(left), len(right))).reshape(2, -1)
    n, x, y, xy, xx, yy, both = sums[:, i, j]
    i, j = left[i], right[j]
    with np.errstate(all="ignore"):
        var_x, var_y = xx - x * x / n, yy - y * y / n
        correlation = (xy - x * y / n) / np.sqrt(var_x * var_y)
        # Where hardly any variance is left, it may be rounding: these pairs are looked at alone.
        sure = plain[i] & plain[j] & (var_x > 1e-4 * xx) & (var_y > 1e-4 * yy)
    known = sure & (n > 1)
    for k in np.flatnonzero(~sure & (n > 1)):
        with np.errstate(all="ignore"):
            found = _exact_correlation(*((time[p][has[p]], change[p][has[p]]) for p in (parts[i[k]], parts[j[k]])))
        if found is not None:
            correlation[k], known[k] = found, True
    n_buy = per_coin(buy).astype("int64")
    symbols = coins.column("symbol").combine_chunks()
    return pa.table({
        "x": symbols.take(pa.array(i)), "y": symbols.take(pa.array(j)), "n_hours": n.astype("int64"),
        "correlation": pa.array(correlation, mask=~known, from_pandas=False),
        "n_buy_x": n_buy[i], "n_buy_y": n_buy[j], "n_buy_both": both.astype("int64"),
    })


def coins_moving_together(gold: DataFrame) -> DataFrame:
    """One row for each pair of coins: the hours in which both have a return, the correlation of
    these returns, and how many BUYs each has and both have at once.

    The correlation is NULL for fewer than two hours or if a coin's returns do not vary over
    them. A row for each pair and hour would grow with the square of the coins, so coins are
    dealt to groups and each two groups are compared in one task. What moves is each coin's
    series, once for each group.
    """
    candle = F.struct(F.unix_micros("open_time").alias("time"), "change", "buy")
    series = hourly_returns(gold).groupBy("symbol").agg(F.collect_list(candle).alias("series"))
    own = F.pmod(F.hash("symbol"), F.lit(BLOCKS))
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    groups = dealt.select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") <= F.col("other")).cast("int").alias("in_low"), "symbol", "series",
    )
    pairs = groups.groupBy("low", "high").applyInArrow(_compare_groups, PAIRS)
    ordered = F.col("x") < F.col("y")
    return pairs.select(
        F.least("x", "y").alias("symbol_a"), F.greatest("x", "y").alias("symbol_b"), "n_hours", "correlation",
        F.when(ordered, F.col("n_buy_x")).otherwise(F.col("n_buy_y")).alias("n_buy_a"),
        F.when(ordered, F.col("n_buy_y")).otherwise(F.col("n_buy_x")).alias("n_buy_b"), "n_buy_both",
    )
