"""Whether a coin's best pair of moving averages is better than chance would make it.

Trying many pairs and keeping the best one gives a good win rate even on noise. To see how good,
outcomes are moved along the series against the signals, by every possible number of candles,
and the best pair is chosen again each time. One Fourier transform counts the wins of a pair at
all shifts at once. A series has at most one candle an hour and fits a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlekit.operators.signals import SWEEP_FAST, SWEEP_SLOW, pair_signals

FOUND = (
    "symbol string, fast int, slow int, n_evaluated bigint, win_rate_24h double, n_shifts bigint, p_value double"
)


def wins_by_shift(buys: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """For each row of ``buys`` and each shift, how many BUYs meet a win that many places on,
    going round at the end."""
    spectrum = np.conj(np.fft.rfft(buys.astype(float))) * np.fft.rfft(wins.astype(float))
    return np.rint(np.fft.irfft(spectrum, len(wins))).astype(np.int64)


def best_ma_pair_luck(silver: DataFrame, fasts=SWEEP_FAST, slows=SWEEP_SLOW) -> DataFrame:
    """Each coin's best (fast, slow) pair by the share of its BUYs that win after 24 candles,
    and the share of shifts at which some pair does at least as well (``p_value``).

    Candles without a close now or 24 rows later take no part. Ties go to more BUYs, then
    shorter averages. Coins without a BUY in any pair have no row.
    """
    pairs = [(fast, slow) for fast in sorted(fasts) for slow in sorted(slows)]

    def judge(series: pa.Table) -> pa.Table:
        series = series.sort_by("open_time").combine_chunks()
        wins = series.column("rose").to_numpy()
        buys = series.column("buys").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        buys = buys.reshape(len(wins), len(pairs)).T
        used = np.flatnonzero(buys.any(axis=1))
        rows = []
        if len(used):
            total, won = buys[used].sum(axis=1), wins_by_shift(buys[used], wins)
            best = min(range(len(used)), key=lambda i: (-won[i, 0] / total[i], -total[i], i))
            as_good = (won * total[best] >= won[best, 0] * total[:, None]).any(axis=0)
            rate = 100 * won[best, 0] / total[best]
            rows = [(series.column("symbol")[0].as_py(), *pairs[used[best]], total[best], rate, len(wins), as_good.mean())]
        types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        names = [part.split()[0] for part in FOUND.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return pair_signals(silver, pairs).where("rose is not null").groupBy("symbol").applyInArrow(judge, FOUND)
