"""Reference SQL (DuckDB dialect) for the tick jobs, over the view ``trades``."""

from __future__ import annotations

from candlekit.plans.series_sql import gold_ctes, silver_ctes

# One row per trade: its first delivery and the number of copies.
DEDUP_TRADES_SQL = """SELECT trade_id, symbol, price, qty, quote_qty, trade_time, is_buyer_maker,
       received_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS copies,
             row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at) AS r
      FROM trades)
WHERE r = 1"""

# Unique trades (the earliest delivery of each) with exact decimal sizes.
_UNIQUE = """unique_trades AS (
  SELECT symbol, trade_id, received_at AS first_received,
         CAST(price AS DECIMAL(38,8)) AS p, CAST(qty AS DECIMAL(38,8)) AS q,
         CAST(quote_qty AS DECIMAL(38,8)) AS qq, trade_time, is_buyer_maker
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at) AS r
        FROM trades)
  WHERE r = 1
)"""

_CANDLE_SELECT = """SELECT symbol, make_timestamp(hour * 1000) AS open_time,
       make_timestamp((hour + 3599999) * 1000) AS close_time,
       CAST(arg_min(p, (trade_time, trade_id)) AS DOUBLE) AS open, CAST(max(p) AS DOUBLE) AS high,
       CAST(min(p) AS DOUBLE) AS low, CAST(arg_max(p, (trade_time, trade_id)) AS DOUBLE) AS close,
       CAST(sum(q) AS DOUBLE) AS volume, CAST(sum(coalesce(qq, p * q)) AS DOUBLE) AS quote_volume,
       count(*) AS num_trades,
       CAST(coalesce(sum(CASE WHEN is_buyer_maker = false THEN q END), 0) AS DOUBLE) AS taker_buy_base,
       CAST(coalesce(sum(CASE WHEN is_buyer_maker = false THEN coalesce(qq, p * q) END), 0) AS DOUBLE) AS taker_buy_quote
FROM (SELECT *, trade_time - (trade_time % 3600000) AS hour FROM unique_trades) GROUP BY symbol, hour"""

_CANDLES = f"""{_UNIQUE},
candles AS ({_CANDLE_SELECT})"""

# Hourly candles from ticks, redeliveries counted once.
HOURLY_CANDLES_FROM_TRADES_SQL = f"WITH {_CANDLES} SELECT * FROM candles"

# Lateness cut-off impact: hours holding a trade received over two hours after the hour ends.
LATE_TRADE_IMPACT_SQL = f"""WITH {_UNIQUE},
t AS (SELECT *, trade_time - (trade_time % 3600000) AS hour,
             epoch_ms(first_received) > trade_time - (trade_time % 3600000) + 3 * 3600000 AS late
      FROM unique_trades)
SELECT symbol, make_timestamp(hour * 1000) AS open_time, count(*) FILTER (WHERE late) AS late_trades,
       count(*) AS full_num_trades,
       CASE WHEN count(*) FILTER (WHERE NOT late) = 0 THEN NULL ELSE count(*) FILTER (WHERE NOT late) END AS on_time_num_trades,
       CAST(arg_max(p, (trade_time, trade_id)) AS DOUBLE) AS full_close,
       CAST(arg_max(CASE WHEN NOT late THEN p END, CASE WHEN NOT late THEN (trade_time, trade_id) END) AS DOUBLE) AS on_time_close
FROM t GROUP BY symbol, hour HAVING count(*) FILTER (WHERE late) > 0"""

# Crossover signals on tick-built candles and the 24-hour BUY win rate per symbol.
TRADE_SIGNAL_WIN_RATES_SQL = f"""WITH {_CANDLES},
{gold_ctes("candles", "gold")}
SELECT symbol, count(*) AS n_signals, count(is_profit_24h) AS n_evaluated,
       count(*) FILTER (WHERE is_profit_24h) AS n_wins,
       CASE WHEN count(is_profit_24h) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE is_profit_24h) / count(is_profit_24h) END AS win_rate_24h
FROM gold WHERE signal = 'BUY' GROUP BY symbol"""

# Landed candles against tick candles per symbol and hour.
CANDLE_RECONCILIATION_SQL = f"""WITH {silver_ctes()},
{_CANDLES}
SELECT symbol, open_time, s.open_time IS NOT NULL AS in_silver, t.open_time IS NOT NULL AS in_ticks,
       s.num_trades AS silver_trades, t.num_trades AS tick_trades,
       s.close AS silver_close, t.close AS tick_close,
       CASE WHEN s.close = 0 THEN NULL ELSE (t.close - s.close) / s.close * 100.0 END AS close_gap_pct
FROM (SELECT * FROM silver WHERE symbol IS NOT NULL) s FULL OUTER JOIN candles t USING (symbol, open_time)"""
