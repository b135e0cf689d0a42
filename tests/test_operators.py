"""Operators on small rows built here, each with a hand-worked expected result.

All rows are made up for the tests: symbols, prices and file names only look like
exchange data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.operators.bronze import scan_bronze
from candlekit.operators.signals import gold_trading_signal
from candlekit.operators.silver import fact_ohlcv, missing_hours, refetch_plan
from candlekit.operators.trades import hourly_candles_from_trades, unique_trades

H = 3_600_000
T0 = 1_735_689_600_000  # 2025-01-01 00:00 UTC
UTC = dt.timezone.utc


def _ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def _ms(d: dt.datetime) -> int:
    """Epoch ms of a collected timestamp (naive values are in the process's zone)."""
    return round(d.timestamp() * 1000)


def _kline(open_time, close, trades=10, volume="1.00000000"):
    return [open_time, close, close, close, close, volume, None if open_time is None else open_time + H - 1,
            volume, trades, "0", "0", "0"]


def _bronze(spark, rows):
    """rows: (file_name, kline) pairs."""
    data = [tuple(k) + (f, _ts(T0)) for f, k in rows]
    return spark.createDataFrame(data, schemas.BRONZE)


def test_symbol_and_feed_from_file_name(spark):
    rows = [
        ("bronze/ohlcv/AAAUSDT_incremental_20250101_0100.parquet", _kline(T0, "1.0")),
        ("manual/aaausdt_manual_20250101_0100.parquet", _kline(T0, "1.0")),
        ("bronze/ohlcv/1000BBUSDT_backfill_20250101_0100.parquet", _kline(T0, "1.0")),
        ("bronze/ohlcv/CCBTC_daily_backup_20250101_0100.parquet", _kline(T0, "1.0")),
    ]
    got = {r.file_name.split("/")[-1]: (r.symbol, r.feed) for r in scan_bronze(_bronze(spark, rows)).collect()}
    assert got == {
        "AAAUSDT_incremental_20250101_0100.parquet": ("AAAUSDT", "incremental"),
        "aaausdt_manual_20250101_0100.parquet": (None, "manual"),
        "1000BBUSDT_backfill_20250101_0100.parquet": ("BBUSDT", "backfill"),
        "CCBTC_daily_backup_20250101_0100.parquet": (None, "daily_backup"),
    }


def test_dedup_keeps_most_complete_copy(spark):
    f1 = "bronze/ohlcv/AAAUSDT_backfill_20250101_0100.parquet"
    f2 = "bronze/ohlcv/AAAUSDT_daily_backup_20250102_0000.parquet"
    rows = [
        (f1, _kline(T0, "1.00000000", trades=3, volume="0.50000000")),  # unfinished copy
        (f2, _kline(T0, "1.20000000", trades=9, volume="2.00000000")),
        (f2, _kline(None, "9.00000000")),  # no open time: dropped
        (f1, _kline(T0 + H, "1.10000000")),
    ]
    silver = fact_ohlcv(_bronze(spark, rows)).orderBy("open_time").collect()
    assert [(_ms(r.open_time), r.close, r.num_trades) for r in silver] == [
        (T0, 1.2, 9), (T0 + H, 1.1, 10)
    ]


def _silver(spark, closes, symbol="AAAUSDT", gaps=()):
    """One candle per hour for each close; hours listed in ``gaps`` are skipped."""
    rows, hour = [], 0
    for c in closes:
        while hour in gaps:
            hour += 1
        t = T0 + hour * H
        rows.append((_ts(t), _ts(t + H - 1), symbol, c, c, c, c, 1.0, 1.0, 1))
        hour += 1
    return spark.createDataFrame(rows, schemas.SILVER)


def test_gold_crosses_returns_and_nulls(spark):
    # Falls for 20 hours, then rises: the 7-row mean crosses above the 20-row mean once.
    closes = [100.0 - i for i in range(20)] + [81.0 + 3 * i for i in range(30)]
    gold = gold_trading_signal(_silver(spark, closes)).orderBy("open_time").collect()
    assert len(gold) == 50
    first = gold[0]
    assert first.ma7 == 100.0 and first.ma20 == 100.0 and first.z_score is None
    assert first.signal == "HOLD" and not first.golden_cross and not first.death_cross
    buys = [i for i, r in enumerate(gold) if r.signal == "BUY"]
    assert len(buys) == 1 and gold[buys[0]].golden_cross
    i = buys[0]
    prev7 = sum(closes[i - 7:i]) / 7
    prev20 = sum(closes[max(0, i - 20):i]) / len(closes[max(0, i - 20):i])
    now7 = sum(closes[i - 6:i + 1]) / 7
    now20 = sum(closes[i - 19:i + 1]) / 20
    assert prev7 < prev20 and now7 > now20
    assert gold[0].price_after_7h == closes[7]
    assert gold[0].return_pct_7h == round((closes[7] - closes[0]) / closes[0] * 100, 4)
    assert gold[0].is_profit_7h is False
    last = gold[-1]
    assert last.price_after_7h is None and last.return_pct_7h is None and last.is_profit_7h is None
    assert all(r.price_after_168h is None for r in gold)


def test_gold_flat_window_and_zero_close(spark):
    gold = gold_trading_signal(_silver(spark, [5.0] * 10 + [0.0] * 10)).orderBy("open_time").collect()
    assert all(r.z_score is None for r in gold[:10])  # flat frame: no deviation
    zero = gold[10]
    assert zero.close == 0.0 and gold[12].return_pct_7h is None  # division by a zero close
    assert all(r.signal in ("BUY", "SELL", "HOLD") for r in gold)


def test_forward_price_is_a_row_offset_across_gaps(spark):
    silver = _silver(spark, [float(i) for i in range(1, 11)], gaps=(3, 4, 5))
    gold = gold_trading_signal(silver).orderBy("open_time").collect()
    assert gold[0].price_after_7h == 8.0  # seven rows later, not seven hours


def test_missing_hours_and_refetch_windows(spark):
    silver = _silver(spark, [1.0] * 5, gaps=tuple(range(2, 2502)))
    gaps = missing_hours(silver)
    assert [(_ms(r.gap_start), _ms(r.gap_end), r.n_hours) for r in gaps.collect()] == [
        (T0 + 2 * H, T0 + 2501 * H, 2500)
    ]
    plan = refetch_plan(gaps).orderBy("request_start").collect()
    assert [r.n_hours for r in plan] == [1000, 1000, 500]
    assert plan[0].request_start == T0 + 2 * H
    assert plan[-1].request_end == T0 + 2501 * H


def test_tick_candles_count_redeliveries_once(spark):
    # Made-up ticks: trade 2 arrives twice, trade 4 lands a day late in the first hour.
    rows = [
        (1, "AAAUSDT", "10.00000000", "1.00000000", None, T0 + 1000, False, _ts(T0 + 2000)),
        (2, "AAAUSDT", "12.00000000", "2.00000000", "24.00000000", T0 + 5000, True, _ts(T0 + 6000)),
        (2, "AAAUSDT", "12.00000000", "2.00000000", "24.00000000", T0 + 5000, True, _ts(T0 + 9000)),
        (3, "AAAUSDT", "11.00000000", "1.00000000", "11.00000000", T0 + H + 10, None, _ts(T0 + H + 20)),
        (4, "AAAUSDT", "9.00000000", "1.00000000", "9.00000000", T0 + 3000, False, _ts(T0 + 24 * H)),
    ]
    trades = spark.createDataFrame(rows, schemas.TRADES)
    got = hourly_candles_from_trades(trades).orderBy("open_time").collect()
    assert len(got) == 2
    c = got[0]
    assert (c.open, c.high, c.low, c.close) == (10.0, 12.0, 9.0, 12.0)
    assert (c.volume, c.quote_volume, c.num_trades) == (4.0, 43.0, 3)
    assert (c.taker_buy_base, c.taker_buy_quote) == (2.0, 19.0)
    assert got[1].num_trades == 1 and got[1].taker_buy_base == 0.0
    assert _ms(c.close_time) == T0 + H - 1


def test_signal_equity_curve_trades(spark):
    from candlekit.operators.reports import signal_equity_curve

    def at(h):
        return _ts(T0 + h * H)

    rows = [
        ("AAAUSDT", at(0), 10.0, "SELL"),   # a SELL while flat opens nothing
        ("AAAUSDT", at(1), 100.0, "BUY"),
        ("AAAUSDT", at(2), 120.0, "BUY"),   # already holding: ignored
        ("AAAUSDT", at(3), 130.0, "HOLD"),
        ("AAAUSDT", at(4), 110.0, "SELL"),
        ("AAAUSDT", at(5), 50.0, "BUY"),
        ("AAAUSDT", at(6), 40.0, "SELL"),
        ("AAAUSDT", at(7), 45.0, "SELL"),
        ("AAAUSDT", at(8), None, "BUY"),    # unknown entry price
        ("AAAUSDT", at(9), 60.0, "SELL"),
        ("AAAUSDT", at(10), 70.0, "BUY"),   # still open at the end
        ("BBBUSDT", at(0), 0.0, "BUY"),     # zero entry price
        ("BBBUSDT", at(1), 5.0, "SELL"),
        (None, at(0), 1.0, "BUY"),
        (None, at(2), 2.0, "SELL"),
    ]
    gold = spark.createDataFrame(rows, "symbol string, open_time timestamp, close double, signal string")
    got = signal_equity_curve(gold).orderBy(F.col("symbol").asc_nulls_first(), "trade_no").collect()
    out = [
        (r.symbol, r.trade_no, _ms(r.entry_time), r.entry_close, _ms(r.exit_time), r.exit_close,
         r.hours_held, r.trade_return_pct, None if r.equity is None else round(r.equity, 12))
        for r in got
    ]
    assert out == [
        (None, 1, T0, 1.0, T0 + 2 * H, 2.0, 2.0, 100.0, 2.0),
        ("AAAUSDT", 1, T0 + H, 100.0, T0 + 4 * H, 110.0, 3.0, 10.0, 1.1),
        ("AAAUSDT", 2, T0 + 5 * H, 50.0, T0 + 6 * H, 40.0, 1.0, -20.0, 0.88),
        ("AAAUSDT", 3, T0 + 8 * H, None, T0 + 9 * H, 60.0, 1.0, None, 0.88),
        ("BBBUSDT", 1, T0, 0.0, T0 + H, 5.0, 1.0, None, None),
    ]


def test_cross_frequency_by_volatility(spark):
    from candlekit.operators.reports import cross_frequency_by_volatility

    rows = [
        ("AAAUSDT", _ts(T0), 100.0, False),
        ("AAAUSDT", _ts(T0 + H), 110.0, True),
        ("AAAUSDT", _ts(T0 + 3 * H), 99.0, None),  # after a gap: still the next candle
        ("BBBUSDT", _ts(T0), 5.0, False),          # one candle: no change to measure
    ]
    gold = spark.createDataFrame(rows, "symbol string, open_time timestamp, close double, golden_cross boolean")
    got = {r.symbol: r for r in cross_frequency_by_volatility(gold).collect()}
    a, b = got["AAAUSDT"], got["BBBUSDT"]
    assert (a.n_candles, a.n_golden_crosses) == (3, 1)
    assert abs(a.crosses_per_1000 - 1000.0 / 3) < 1e-9
    assert abs(a.volatility_pct - 200 ** 0.5) < 1e-9  # changes +10 % and -10 %
    assert (b.n_candles, b.n_golden_crosses, b.crosses_per_1000, b.volatility_pct) == (1, 0, 0.0, None)


def test_trades_of_an_hour_meet_in_few_tasks(spark):
    """Trades numbered as they happen; one comes again with another time, in another hour."""
    rows = [(i, "AAAUSDT", "10.0", "1.0", None, T0 + i * H // 200, False, _ts(T0)) for i in range(4000)]
    again = (7, "AAAUSDT", "99.0", "1.0", None, T0 + 5 * H, False, _ts(T0 + H))
    trades = spark.createDataFrame([*rows, again], schemas.TRADES)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        hour = F.floor(F.col("trade_time") / H)
        places = unique_trades(trades).groupBy(hour, F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert sum(r["count"] for r in places) == 4000
    assert len(places) <= 20 + 4
