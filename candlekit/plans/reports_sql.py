"""Reference SQL (DuckDB dialect) for the reports over gold.

Each constant is a complete statement over the table ``bronze_klines`` (and ``markets``),
registered as a view; gold is built from it as the gold model defines it.
"""

from __future__ import annotations

from candlekit.plans.series_sql import (
    COMPLETENESS_ORDER_SQL,
    GOLD_COLUMNS_SQL,
    SILVER_COLUMNS_SQL,
    gold_ctes,
    with_gold,
)

_OUTCOMES = (
    "count(*) AS n_signals, count(is_profit_24h) AS n_evaluated, "
    "count(*) FILTER (WHERE is_profit_24h) AS n_wins, "
    "CASE WHEN count(is_profit_24h) = 0 THEN NULL "
    "ELSE 100.0 * count(*) FILTER (WHERE is_profit_24h) / count(is_profit_24h) END AS win_rate_24h"
)

_BUCKET = "CAST(floor(z_score / 1.0) AS BIGINT)"
_WEEK = "CAST(date_trunc('week', open_time) AS DATE)"


def _buy_outcomes(keys: str, key_exprs: str) -> str:
    return with_gold(
        f"SELECT {key_exprs}, {_OUTCOMES} FROM gold WHERE signal = 'BUY' GROUP BY {keys}"
    )


# Dashboard headline numbers.
KPI_SUMMARY_SQL = with_gold(
    """SELECT avg(close) AS avg_close, count_if(signal = 'BUY') AS n_buy,
       count_if(signal = 'SELL') AS n_sell,
       CASE WHEN count_if(signal = 'BUY' AND is_profit_24h IS NOT NULL) = 0 THEN NULL
            ELSE 100.0 * count_if(signal = 'BUY' AND is_profit_24h)
                 / count_if(signal = 'BUY' AND is_profit_24h IS NOT NULL) END AS win_rate_24h
FROM gold"""
)

# Headline numbers per symbol.
KPI_BY_SYMBOL_SQL = with_gold(
    """SELECT symbol, count(*) AS n_rows, min(open_time) AS first_open, max(open_time) AS last_open,
       avg(close) AS avg_close, count_if(signal = 'BUY') AS n_buy, count_if(signal = 'SELL') AS n_sell,
       CASE WHEN count_if(signal = 'BUY' AND is_profit_24h IS NOT NULL) = 0 THEN NULL
            ELSE 100.0 * count_if(signal = 'BUY' AND is_profit_24h)
                 / count_if(signal = 'BUY' AND is_profit_24h IS NOT NULL) END AS win_rate_24h
FROM gold GROUP BY symbol"""
)

# Golden-cross 24-hour win rate per symbol.
WIN_RATE_BY_SYMBOL_SQL = _buy_outcomes("symbol", "symbol")

# Per z-score bucket.
WIN_RATE_BY_ZSCORE_SQL = _buy_outcomes("1", f"{_BUCKET} AS z_bucket")

# Per symbol and z-score bucket.
WIN_RATE_BY_SYMBOL_AND_ZSCORE_SQL = _buy_outcomes("1, 2", f"symbol, {_BUCKET} AS z_bucket")

# Per symbol and week.
WIN_RATE_BY_PERIOD_SQL = _buy_outcomes("1, 2", f"symbol, {_WEEK} AS week_start")

# Per week and z-score bucket.
WIN_RATE_BY_ZSCORE_PERIOD_SQL = _buy_outcomes("1, 2", f"{_WEEK} AS week_start, {_BUCKET} AS z_bucket")

# Per sign of the z-score.
WIN_RATE_BY_REGIME_SQL = _buy_outcomes(
    "1",
    "CASE WHEN z_score < 0 THEN 'oversold' WHEN z_score > 0 THEN 'overbought' "
    "ELSE 'neutral' END AS regime",
)

# BUY outcomes per symbol at each horizon.
WIN_RATE_BY_HORIZON_SQL = with_gold(
    " UNION ALL ".join(
        f"""SELECT symbol, CAST({n} AS INTEGER) AS horizon_hours, count(*) AS n_signals,
       count(is_profit_{n}h) AS n_evaluated, count(*) FILTER (WHERE is_profit_{n}h) AS n_wins,
       CASE WHEN count(is_profit_{n}h) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE is_profit_{n}h) / count(is_profit_{n}h) END AS win_rate,
       avg(return_pct_{n}h) AS avg_return_pct
FROM gold WHERE signal = 'BUY' GROUP BY symbol"""
        for n in (7, 24, 168)
    )
)

# Count, mean return and rise share per symbol and BUY / SELL.
SIGNAL_PERFORMANCE_SQL = with_gold(
    "SELECT symbol, signal, count(*) AS n_signals, "
    + ", ".join(f"avg(return_pct_{n}h) AS avg_return_{n}h" for n in (7, 24, 168))
    + ", "
    + ", ".join(
        f"CASE WHEN count(is_profit_{n}h) = 0 THEN NULL "
        f"ELSE 100.0 * count(*) FILTER (WHERE is_profit_{n}h) / count(is_profit_{n}h) END AS rise_rate_{n}h"
        for n in (7, 24, 168)
    )
    + " FROM gold WHERE signal IN ('BUY', 'SELL') GROUP BY symbol, signal"
)

_BY_SYMBOL = f"SELECT symbol, {_OUTCOMES} FROM gold WHERE signal = 'BUY' GROUP BY symbol"

# The best symbol by 24-hour win rate.
BEST_PERFORMERS_SQL = with_gold(
    f"""SELECT CAST(1 AS INTEGER) AS rank, symbol, win_rate_24h, n_evaluated FROM ({_BY_SYMBOL})
WHERE symbol IS NOT NULL AND win_rate_24h IS NOT NULL
ORDER BY win_rate_24h DESC, n_evaluated DESC, symbol ASC LIMIT 1"""
)

# The best symbol of every week.
BEST_SYMBOL_PER_WEEK_SQL = with_gold(
    f"""SELECT week_start, symbol, win_rate_24h, n_evaluated FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start
                               ORDER BY win_rate_24h DESC, n_evaluated DESC, symbol ASC) AS r
  FROM (SELECT symbol, {_WEEK} AS week_start, {_OUTCOMES} FROM gold WHERE signal = 'BUY' GROUP BY 1, 2)
  WHERE symbol IS NOT NULL AND win_rate_24h IS NOT NULL) WHERE r = 1"""
)

# The best z-score bucket.
BEST_ZSCORE_BUCKET_SQL = with_gold(
    f"""SELECT z_bucket, win_rate_24h, n_evaluated FROM (
  SELECT {_BUCKET} AS z_bucket, {_OUTCOMES} FROM gold WHERE signal = 'BUY' GROUP BY 1)
WHERE z_bucket IS NOT NULL AND win_rate_24h IS NOT NULL
ORDER BY win_rate_24h DESC, n_evaluated DESC, z_bucket ASC LIMIT 1"""
)

# Latest state per symbol.
LATEST_STATE_BY_SYMBOL_SQL = with_gold(
    """SELECT symbol, max(open_time) AS open_time, arg_max(close, open_time) AS close,
       arg_max(ma7, open_time) AS ma7, arg_max(ma20, open_time) AS ma20,
       arg_max(z_score, open_time) AS z_score, arg_max(signal, open_time) AS signal,
       max(CASE WHEN signal = 'BUY' THEN open_time END) AS last_buy_time,
       max(CASE WHEN signal = 'SELL' THEN open_time END) AS last_sell_time
FROM gold GROUP BY symbol"""
)

# Candles, BUYs and SELLs per symbol and day.
DAILY_SIGNAL_COUNTS_SQL = with_gold(
    """SELECT symbol, CAST(open_time AS DATE) AS day, count(*) AS n_rows,
       count_if(signal = 'BUY') AS n_buy, count_if(signal = 'SELL') AS n_sell
FROM gold GROUP BY 1, 2"""
)

_FILTERED = """SELECT * FROM gold
WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)
  AND open_time >= CAST((SELECT min(CAST(open_time AS DATE)) FROM gold) + INTERVAL 1 DAY AS TIMESTAMP)
  AND open_time < CAST((SELECT max(CAST(open_time AS DATE)) FROM gold) AS TIMESTAMP)"""

# Gold rows of tracked symbols from the day after the first to the day before the last.
REPORT_FILTER_SQL = with_gold(f"SELECT {GOLD_COLUMNS_SQL} FROM ({_FILTERED})")

# Close with its averages over the default report range.
PRICE_MA_SERIES_SQL = with_gold(f"SELECT symbol, open_time, close, ma7, ma20 FROM ({_FILTERED})")

# The fair-price series.
FAIR_PRICE_TREND_SQL = with_gold("SELECT symbol, open_time, ma20 AS fair_price FROM gold")

# SELL outcomes per coin: a fall in price N candles later is a hit.
DEATH_CROSS_OUTCOMES_SQL = with_gold(
    "SELECT symbol, count(*) AS n_signals, "
    + ", ".join(
        f"count(*) FILTER (WHERE price_after_{n}h IS NOT NULL AND close IS NOT NULL) AS n_evaluated_{n}h, "
        f"count(*) FILTER (WHERE price_after_{n}h < close) AS n_hits_{n}h, "
        f"100.0 * count(*) FILTER (WHERE price_after_{n}h < close) "
        f"/ NULLIF(count(*) FILTER (WHERE price_after_{n}h IS NOT NULL AND close IS NOT NULL), 0) "
        f"AS hit_rate_{n}h"
        for n in (7, 24, 168)
    )
    + " FROM gold WHERE signal = 'SELL' GROUP BY symbol"
)

# Trades from each BUY taken while flat to the next SELL, with the running equity.
SIGNAL_EQUITY_CURVE_SQL = with_gold(
    """, sig AS (
    SELECT symbol, open_time, close, signal,
           count(*) FILTER (WHERE signal = 'SELL') OVER (
               PARTITION BY symbol ORDER BY open_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS segment
    FROM gold WHERE signal IN ('BUY', 'SELL')
), legs AS (
    SELECT symbol, segment,
           min(open_time) FILTER (WHERE signal = 'BUY') AS entry_time,
           min(open_time) FILTER (WHERE signal = 'SELL') AS exit_time
    FROM sig GROUP BY symbol, segment
), trades AS (
    SELECT l.symbol, l.entry_time, b.close AS entry_close, l.exit_time, s.close AS exit_close
    FROM legs l
    JOIN sig b ON b.symbol IS NOT DISTINCT FROM l.symbol AND b.open_time = l.entry_time
    JOIN sig s ON s.symbol IS NOT DISTINCT FROM l.symbol AND s.open_time = l.exit_time
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY entry_time) AS trade_no,
       entry_time, entry_close, exit_time, exit_close,
       (epoch_us(exit_time) - epoch_us(entry_time)) / 3600000000.0 AS hours_held,
       round(CASE WHEN entry_close = 0 THEN NULL
                  ELSE (exit_close - entry_close) / entry_close END * 100, 4) AS trade_return_pct,
       product(CASE WHEN entry_close = 0 THEN NULL ELSE exit_close / entry_close END) OVER (
           PARTITION BY symbol ORDER BY entry_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM trades"""
)

# Golden crosses per 1,000 candles per coin beside the deviation of its percent changes.
CROSS_FREQUENCY_BY_VOLATILITY_SQL = with_gold(
    """, changes AS (
    SELECT symbol, golden_cross,
           (close - lag(close) OVER (PARTITION BY symbol ORDER BY open_time))
           / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY open_time), 0) * 100 AS change_pct
    FROM gold
)
SELECT symbol, count(*) AS n_candles, count_if(golden_cross) AS n_golden_crosses,
       1000.0 * count_if(golden_cross) / count(*) AS crosses_per_1000,
       stddev_samp(change_pct) AS volatility_pct
FROM changes GROUP BY symbol"""
)

# BUY win rate per symbol against that of all its candles.
GOLDEN_CROSS_EDGE_SQL = with_gold(
    """SELECT symbol, n_evaluated, n_wins, 100.0 * n_wins / n_evaluated AS win_rate_24h,
       base_evaluated, 100.0 * p AS base_rate_24h,
       round(100.0 * n_wins / n_evaluated - 100.0 * p, 6) AS edge,
       CASE WHEN p > 0 AND p < 1
            THEN round((n_wins - n_evaluated * p) / sqrt(n_evaluated * p * (1 - p)), 6) END AS z_stat
FROM (SELECT symbol, count(is_profit_24h) FILTER (WHERE signal = 'BUY') AS n_evaluated,
             count_if(signal = 'BUY' AND is_profit_24h) AS n_wins,
             count(is_profit_24h) AS base_evaluated,
             count_if(is_profit_24h) / count(is_profit_24h) AS p
      FROM gold GROUP BY symbol)
WHERE n_evaluated > 0"""
)

# Counts and sums behind the dashboard's numbers.
DASHBOARD_EXTRACT_SQL = with_gold(
    f"SELECT symbol, CAST(open_time AS DATE) AS day, signal, {_BUCKET} AS z_bucket, "
    "count(*) AS n_rows, count(close) AS n_close, coalesce(sum(close), 0) AS sum_close, "
    + ", ".join(
        f"count(return_pct_{n}h) AS n_return_{n}h, "
        f"round(coalesce(sum(return_pct_{n}h), 0), 4) AS sum_return_{n}h, "
        f"count(is_profit_{n}h) AS n_evaluated_{n}h, count(*) FILTER (WHERE is_profit_{n}h) AS n_wins_{n}h"
        for n in (7, 24, 168)
    )
    + " FROM gold GROUP BY 1, 2, 3, 4"
)

# Each week, coins and z-score buckets ranked by the outcomes known when it began.
WALK_FORWARD_RANKING_SQL = with_gold(
    f""", ends AS (
    SELECT *, lead(open_time, 24) OVER (PARTITION BY symbol ORDER BY open_time) AS known_at FROM gold
), buys AS (
    SELECT *, {_WEEK} AS week FROM ends WHERE signal = 'BUY' AND is_profit_24h IS NOT NULL
), asked AS (
    SELECT 'symbol' AS question, symbol AS value, week, known_at, is_profit_24h AS win FROM buys
    UNION ALL SELECT 'z_bucket', CAST({_BUCKET} AS VARCHAR), week, known_at, is_profit_24h FROM buys
), totals AS (
    SELECT w.week AS week_start, question, value,
           count(*) FILTER (WHERE known_at < w.week) AS past_evaluated,
           100.0 * count(*) FILTER (WHERE known_at < w.week AND win)
               / count(*) FILTER (WHERE known_at < w.week) AS past_win_rate,
           count(*) FILTER (WHERE a.week = w.week) AS n_evaluated,
           100.0 * count(*) FILTER (WHERE a.week = w.week AND win)
               / nullif(count(*) FILTER (WHERE a.week = w.week), 0) AS win_rate_24h
    FROM (SELECT DISTINCT week FROM buys) w, asked a
    WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE known_at < w.week) > 0
)
SELECT week_start, question, value,
       CAST(rank() OVER (PARTITION BY week_start, question
                         ORDER BY past_win_rate DESC, past_evaluated DESC) AS INTEGER) AS past_rank,
       past_evaluated, past_win_rate, n_evaluated, win_rate_24h
FROM totals"""
)

# Signals at a candle's first landing: gold over a copy of bronze as it was at each landing.
SIGNALS_AS_FIRST_SEEN_SQL = with_gold(
    f""", seen AS (
    SELECT symbol, open_time, min(landed_at) AS seen_at FROM silver_typed GROUP BY 1, 2
), moments AS (
    SELECT DISTINCT symbol, seen_at, concat(symbol, ' ', seen_at) AS id FROM seen
), copies AS (
    SELECT t.* REPLACE (m.id AS symbol),
           row_number() OVER (PARTITION BY m.id, t.open_time ORDER BY {COMPLETENESS_ORDER_SQL}) AS rn
    FROM silver_typed t JOIN moments m ON t.symbol IS NOT DISTINCT FROM m.symbol AND t.landed_at <= m.seen_at
), known AS (SELECT {SILVER_COLUMNS_SQL} FROM copies WHERE rn = 1),
{gold_ctes("known", "live")}
SELECT g.symbol, g.open_time, s.seen_at, l.signal AS live_signal, l.close AS live_close,
       g.signal AS final_signal, g.close AS final_close
FROM gold g
JOIN seen s ON s.symbol IS NOT DISTINCT FROM g.symbol AND s.open_time = g.open_time
JOIN live l ON l.symbol = concat(g.symbol, ' ', s.seen_at) AND l.open_time = g.open_time
WHERE g.signal <> 'HOLD' OR l.signal <> 'HOLD'"""
)
