"""Gold: moving averages, rolling z-score, crossover signals and forward returns.

Every window is one symbol's series ordered by open time and counts rows, not hours, so
gaps are not filled. All window expressions share one partitioning and ordering; rounding
happens last, because the crossover tests compare the unrounded averages.

A series holds at most one candle an hour (8,760 a year), so it fits a task however large the
table is; the table grows with the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.functions import round_half_up, safe_divide

FAST = 7
SLOW = 20


def series_window():
    return Window.partitionBy("symbol").orderBy("open_time")


def _trailing(n: int):
    return series_window().rowsBetween(-(n - 1), 0)


# The crossover tests compare averages exactly, as sums of decimal closes: avg_a > avg_b
# exactly when sum_a * n_b > sum_b * n_a. Equal averages (a flat stretch) then compare equal,
# where doubles would differ by noise. Closes keep 18 decimal places, and the closes of one
# frame may sum to just under 10**16.
EXACT_CLOSE, EXACT_SUM, EXACT_COUNT = "decimal(38,18)", "decimal(34,18)", "decimal(3,0)"


def _exact_close() -> Column:
    return F.col("close").cast(EXACT_CLOSE)


def _mean_parts(n: int, name: str) -> list:
    """Exact sum and count of the non-NULL closes over the trailing ``n`` rows."""
    frame = _trailing(n)
    return [
        F.sum("_exact").over(frame).cast(EXACT_SUM).alias(f"_sum_{name}"),
        F.count("_exact").over(frame).cast(EXACT_COUNT).alias(f"_cnt_{name}"),
    ]


def _above(a: str, b: str, prev: bool = False) -> Column:
    """mean ``a`` > mean ``b`` exactly (NULL when either has no values)."""
    p = "_prev" if prev else ""
    return (F.col(f"{p}_sum_{a}") * F.col(f"{p}_cnt_{b}")) > (
        F.col(f"{p}_sum_{b}") * F.col(f"{p}_cnt_{a}")
    )


def with_indicators(
    df: DataFrame,
    fast: int = FAST,
    slow: int = SLOW,
    horizons=schemas.HORIZONS,
    zscore: bool = True,
) -> DataFrame:
    """Add unrounded ``_ma_fast``, ``_ma_slow``, ``_sd_slow``, ``price_after_Nh``, the exact
    sums and counts of both averages and, from a second window pass over the same
    ordering, their previous values. Both passes share one partitioning and ordering."""
    w = series_window()
    cols = [
        F.avg("close").over(_trailing(fast)).alias("_ma_fast"),
        F.avg("close").over(_trailing(slow)).alias("_ma_slow"),
        *_mean_parts(fast, "fast"),
        *_mean_parts(slow, "slow"),
    ]
    if zscore:
        cols.append(F.stddev_samp("close").over(_trailing(slow)).alias("_sd_slow"))
    cols += [F.lead("close", n).over(w).alias(f"price_after_{n}h") for n in horizons]
    first = df.withColumn("_exact", _exact_close()).select("*", *cols)
    return first.select(
        "*",
        *[
            F.lag(f"_{part}_{name}").over(w).alias(f"_prev_{part}_{name}")
            for part in ("sum", "cnt")
            for name in ("fast", "slow")
        ],
    )


def _golden():
    return F.coalesce(
        _above("slow", "fast", prev=True) & _above("fast", "slow"), F.lit(False)
    )


def _death():
    return F.coalesce(
        _above("fast", "slow", prev=True) & _above("slow", "fast"), F.lit(False)
    )


def _signal():
    return F.when(_golden(), F.lit("BUY")).when(_death(), F.lit("SELL")).otherwise(F.lit("HOLD"))


def _zscore():
    return round_half_up(
        safe_divide(F.col("close") - F.col("_ma_slow"), F.col("_sd_slow")), 4
    )


def _return_pct(n: int):
    return round_half_up(
        safe_divide(F.col(f"price_after_{n}h") - F.col("close"), F.col("close")) * F.lit(100), 4
    )


def _is_profit(n: int):
    return F.col(f"price_after_{n}h") > F.col("close")


def gold_trading_signal(silver: DataFrame, *carry: str) -> DataFrame:
    """The gold model: one row per silver row, 23 columns, then the columns named in ``carry``."""
    base = silver.select(
        "open_time", "close_time", "symbol", "open", "high", "low", "close", "volume", *carry
    )
    ind = with_indicators(base)
    return ind.select(
        "open_time", "close_time", "symbol", "open", "high", "low", "close", "volume",
        round_half_up(F.col("_ma_fast"), 6).alias("ma7"),
        round_half_up(F.col("_ma_slow"), 6).alias("ma20"),
        _zscore().alias("z_score"),
        _golden().alias("golden_cross"),
        _death().alias("death_cross"),
        _signal().alias("signal"),
        *[F.col(f"price_after_{n}h") for n in schemas.HORIZONS],
        *[_return_pct(n).alias(f"return_pct_{n}h") for n in schemas.HORIZONS],
        *[_is_profit(n).alias(f"is_profit_{n}h") for n in schemas.HORIZONS],
        *carry,
    )


def moving_averages(silver: DataFrame) -> DataFrame:
    """Fast (7) and slow (20) simple moving averages of close, rounded to 6 places."""
    return silver.select(
        "symbol", "open_time", "close",
        round_half_up(F.avg("close").over(_trailing(FAST)), 6).alias("ma7"),
        round_half_up(F.avg("close").over(_trailing(SLOW)), 6).alias("ma20"),
    )


def rolling_zscore(silver: DataFrame) -> DataFrame:
    """Rolling 20-row sample deviation (unrounded) and z-score (4 places) of close."""
    staged = silver.select(
        "symbol", "open_time", "close",
        F.avg("close").over(_trailing(SLOW)).alias("_ma_slow"),
        F.stddev_samp("close").over(_trailing(SLOW)).alias("_sd_slow"),
    )
    return staged.select(
        "symbol", "open_time", "close", F.col("_sd_slow").alias("sd20"),
        _zscore().alias("z_score"),
    )


def cross_signals(silver: DataFrame) -> DataFrame:
    """Golden and death crosses of the 7- and 20-row averages and the resulting signal."""
    series = silver.select("symbol", "open_time", "close")
    ind = with_indicators(series, horizons=(), zscore=False)
    return ind.select(
        "symbol", "open_time",
        round_half_up(F.col("_ma_fast"), 6).alias("ma7"),
        round_half_up(F.col("_ma_slow"), 6).alias("ma20"),
        _golden().alias("golden_cross"),
        _death().alias("death_cross"),
        _signal().alias("signal"),
    )


def forward_returns(silver: DataFrame, horizons=schemas.HORIZONS) -> DataFrame:
    """Close N rows later, percent return to it (4 places) and whether price rose."""
    w = series_window()
    staged = silver.select(
        "symbol", "open_time", "close",
        *[F.lead("close", n).over(w).alias(f"price_after_{n}h") for n in horizons],
    )
    return staged.select(
        "symbol", "open_time", "close",
        *[F.col(f"price_after_{n}h") for n in horizons],
        *[_return_pct(n).alias(f"return_pct_{n}h") for n in horizons],
        *[_is_profit(n).alias(f"is_profit_{n}h") for n in horizons],
    )


SWEEP_FAST = (5, 7, 10, 12)
SWEEP_SLOW = (20, 26, 50)


def _with_sweep_averages(silver: DataFrame, lengths, horizon: int) -> DataFrame:
    """Each candle's exact averages of all ``lengths``, now and one candle before, and the
    close ``horizon`` rows later as ``_future``."""
    w = series_window()
    staged = silver.select("symbol", "open_time", "close", _exact_close().alias("_exact"))
    staged = staged.select(
        "*",
        *[c for n in lengths for c in _mean_parts(n, str(n))],
        F.lead("close", horizon).over(w).alias("_future"),
    )
    return staged.select(
        "*",
        *[
            F.lag(f"_{part}_{n}").over(w).alias(f"_prev_{part}_{n}")
            for part in ("sum", "cnt")
            for n in lengths
        ],
    )


def _pair_buy(fast: int, slow: int) -> Column:
    """Whether the average of ``fast`` candles has just crossed above that of ``slow``."""
    crossed = _above(str(slow), str(fast), prev=True) & _above(str(fast), str(slow))
    return F.coalesce(crossed, F.lit(False))


def pair_signals(silver: DataFrame, pairs, horizon: int = 24) -> DataFrame:
    """(symbol, open_time, buys, rose): for each candle which (fast, slow) ``pairs`` signal BUY,
    in their order, and whether the price rose over ``horizon`` rows."""
    staged = _with_sweep_averages(silver, sorted({n for pair in pairs for n in pair}), horizon)
    buys = F.array(*[_pair_buy(fast, slow) for fast, slow in pairs])
    return staged.select("symbol", "open_time", buys.alias("buys"), (F.col("_future") > F.col("close")).alias("rose"))


def ma_window_sweep(
    silver: DataFrame, fasts=SWEEP_FAST, slows=SWEEP_SLOW, horizon: int = 24
) -> DataFrame:
    """BUY win rates after ``horizon`` rows per symbol for every (fast, slow) pair.

    All averages, their previous values and the forward close come from windows sharing one
    partitioning and ordering. Each symbol is then aggregated once with
    conditional counts for every pair, and only the aggregated rows are unpivoted.
    """
    staged = _with_sweep_averages(silver, sorted(set(fasts) | set(slows)), horizon)
    rose = F.col("_future") > F.col("close")
    aggs = []
    pairs = [(f, s) for f in fasts for s in slows]
    for f, s in pairs:
        buy = _pair_buy(f, s)
        aggs += [
            F.count_if(buy).alias(f"_n_{f}_{s}"),
            F.count_if(buy & rose.isNotNull()).alias(f"_e_{f}_{s}"),
            F.count_if(buy & rose).alias(f"_w_{f}_{s}"),
        ]
    agg = staged.groupBy("symbol").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).cast("int").alias("fast"),
                    F.lit(s).cast("int").alias("slow"),
                    F.col(f"_n_{f}_{s}").alias("n_signals"),
                    F.col(f"_e_{f}_{s}").alias("n_evaluated"),
                    F.col(f"_w_{f}_{s}").alias("n_wins"),
                )
                for f, s in pairs
            ]
        )
    )
    out = agg.select("symbol", rows.alias("_p"))
    return out.select(
        F.col("_p.fast").alias("fast"),
        F.col("_p.slow").alias("slow"),
        "symbol",
        F.col("_p.n_signals").alias("n_signals"),
        F.col("_p.n_evaluated").alias("n_evaluated"),
        F.col("_p.n_wins").alias("n_wins"),
        F.try_divide(
            F.col("_p.n_wins").cast("double") * F.lit(100.0), F.col("_p.n_evaluated").cast("double")
        ).alias("win_rate_24h"),
    )
