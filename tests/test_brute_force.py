"""Jobs without a SQL statement of their result, checked against plain Python over the
same rows: approximate percentiles against exact ones, the moving-average sweep against a
loop over every series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from candlekit.plans import reports, series, ticks

TABLES = ["odd", "sf0.001"]


def _group(df: pd.DataFrame, col: str, key):
    """Rows of ``df`` whose ``col`` equals ``key``, NULL matching NULL."""
    return df[df[col].isna()] if key is None else df[df[col] == key]


def _within_rank(values, q: float, got: float, slack: float = 0.005) -> bool:
    """``got`` lies between the exact quantiles at ``q - slack`` and ``q + slack``."""
    lo = np.quantile(values, max(0.0, q - slack), method="lower")
    hi = np.quantile(values, min(1.0, q + slack), method="higher")
    return lo - 1e-9 <= got <= hi + 1e-9


@pytest.mark.parametrize("tables", TABLES)
def test_trade_arrival_lag_quantiles(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    got = ticks.trade_arrival_lag_quantiles(spark, data_dir).toPandas()
    t = pd.read_parquet(f"{data_dir}/trades.parquet")
    t["recv_ms"] = t["received_at"].astype("datetime64[us, UTC]").astype("int64") / 1000
    first = t.sort_values("recv_ms").groupby(["symbol", "trade_id"], as_index=False).first()
    first["lag"] = (first["recv_ms"] - first["trade_time"]).astype("float64")
    assert sorted(got["symbol"]) == sorted(first["symbol"].unique())
    for rec in got.itertuples():
        lag = np.sort(_group(first, "symbol", rec.symbol)["lag"].to_numpy())
        assert rec.n == len(lag)
        assert rec.max_lag_ms == lag.max()
        assert math.isclose(rec.late_pct, 100.0 * (lag > 60_000).sum() / len(lag), rel_tol=1e-9)
        for q, v in ((0.5, rec.p50_ms), (0.99, rec.p99_ms), (0.999, rec.p999_ms)):
            assert _within_rank(lag, q, v)


@pytest.mark.parametrize("tables", TABLES)
def test_return_quantiles_by_symbol(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    got = reports.return_quantiles_by_symbol(spark, data_dir).toPandas()
    gold = series.build_gold_signals(spark, data_dir).toPandas()
    buys = gold[(gold["signal"] == "BUY") & gold["return_pct_24h"].notna()]
    assert len(got) == buys["symbol"].nunique(dropna=False)
    for rec in got.itertuples():
        r = np.sort(_group(buys, "symbol", rec.symbol)["return_pct_24h"].to_numpy())
        assert rec.n == len(r)
        for q, v in ((0.1, rec.p10), (0.5, rec.p50), (0.9, rec.p90)):
            assert _within_rank(r, q, v, slack=0.01)


def _sweep_brute_force(silver: pd.DataFrame, fast: int, slow: int, horizon: int = 24) -> dict:
    """Per symbol (n_signals, n_evaluated, n_wins) by walking each series in open-time
    order, with means compared exactly on closes scaled to integers."""
    out = {}
    for sym, grp in silver.groupby("symbol", dropna=False):
        closes = list(grp.sort_values("open_time")["close"])
        scaled = [None if c is None or math.isnan(c) else int(round(c * 1e8)) for c in closes]

        def mean(i, n):
            vals = [v for v in scaled[max(0, i - n + 1): i + 1] if v is not None]
            return (sum(vals), len(vals)) if vals else None

        def above(a, b):
            if a is None or b is None:
                return False
            return a[0] * b[1] > b[0] * a[1]

        n_sig = n_eval = n_win = 0
        for i in range(len(closes)):
            if i == 0:
                continue
            buy = above(mean(i - 1, slow), mean(i - 1, fast)) and above(mean(i, fast), mean(i, slow))
            if not buy:
                continue
            n_sig += 1
            c, fut = closes[i], closes[i + horizon] if i + horizon < len(closes) else None
            if c is None or fut is None or math.isnan(c) or math.isnan(fut):
                continue
            n_eval += 1
            n_win += int(fut > c)
        out[None if isinstance(sym, float) and math.isnan(sym) else sym] = (n_sig, n_eval, n_win)
    return out


@pytest.mark.parametrize("tables", TABLES)
def test_ma_window_sweep(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    got = series.ma_window_sweep(spark, data_dir).toPandas()
    silver = series.build_fact_ohlcv(spark, data_dir).toPandas()
    silver["symbol"] = silver["symbol"].astype(object).where(silver["symbol"].notna(), None)
    for (fast, slow), grp in got.groupby(["fast", "slow"]):
        expected = _sweep_brute_force(silver, fast, slow)
        rows = {
            (None if r.symbol is None else r.symbol): (r.n_signals, r.n_evaluated, r.n_wins)
            for r in grp.itertuples()
        }
        assert rows == expected, (fast, slow)


@pytest.mark.parametrize("tables", TABLES)
def test_sweep_contains_the_gold_strategy(spark, data_root, tables):
    """The sweep's 7/20 row per symbol is the research report's win rate."""
    data_dir = f"{data_root}/{tables}"
    sweep = series.ma_window_sweep(spark, data_dir).where("fast = 7 AND slow = 20").toPandas()
    report = reports.win_rate_by_symbol(spark, data_dir).toPandas()
    a = {r.symbol: (r.n_signals, r.n_evaluated, r.n_wins) for r in sweep.itertuples() if r.n_signals}
    b = {r.symbol: (r.n_signals, r.n_evaluated, r.n_wins) for r in report.itertuples()}
    assert a == b
