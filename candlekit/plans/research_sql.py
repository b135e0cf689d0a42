"""Reference SQL (DuckDB dialect) for the research jobs, over ``bronze_klines`` and ``trades``.

The statements search and compare row by row, so they suit small tables.
"""

from __future__ import annotations

from candlekit.plans.series_sql import gold_ctes, silver_ctes, with_gold

# Each BUY at the first trade after its candle, and after the candle 24 rows later, closes.
SIGNAL_EXECUTION_PRICES_SQL = with_gold(
    """, buys AS (
    SELECT * FROM (SELECT *, epoch_ms(close_time) AS entry,
                          lead(epoch_ms(close_time), 24) OVER (PARTITION BY symbol ORDER BY open_time) AS leave
                   FROM gold) WHERE signal = 'BUY'
), deals AS (
    SELECT symbol, trade_id, trade_time, CAST(price AS DOUBLE) AS price
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at) AS r FROM trades)
    WHERE r = 1
), moments AS (
    SELECT symbol, entry AS moment FROM buys UNION SELECT symbol, leave FROM buys
), priced AS (
    SELECT m.symbol, moment, min(trade_time) AS t, arg_min(price, (trade_time, trade_id)) AS price
    FROM moments m JOIN deals d ON d.symbol = m.symbol AND trade_time > moment GROUP BY 1, 2
)
SELECT b.symbol, open_time, close, make_timestamp(a.t * 1000) AS entry_time, a.price AS entry_price,
       make_timestamp(z.t * 1000) AS exit_time, z.price AS exit_price,
       (z.price - a.price) / nullif(a.price, 0) * 100 AS traded_return_pct, return_pct_24h AS candle_return_pct
FROM buys b LEFT JOIN priced a ON a.symbol = b.symbol AND a.moment = entry
LEFT JOIN priced z ON z.symbol = b.symbol AND z.moment = leave"""
)

# The first later candle that reaches 5 % above or below each BUY's close.
STOP_OR_TARGET_FIRST_SQL = with_gold(
    """, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS n,
           CAST(CAST(close AS VARCHAR) AS DECIMAL(32,16)) AS c, CAST(CAST(high AS VARCHAR) AS DECIMAL(32,16)) AS h,
           CAST(CAST(low AS VARCHAR) AS DECIMAL(32,16)) AS l
    FROM gold
), hits AS (
    SELECT b.symbol, b.open_time, b.close, b.n, x.n AS hit, x.open_time AS exit_time,
           coalesce(x.h >= b.c * 1.05, false) AS up, coalesce(x.l <= b.c * 0.95, false) AS down
    FROM numbered b LEFT JOIN numbered x
      ON x.symbol IS NOT DISTINCT FROM b.symbol AND x.n > b.n AND (x.h >= b.c * 1.05 OR x.l <= b.c * 0.95)
    WHERE b.signal = 'BUY' AND b.close > 0
)
SELECT symbol, open_time, close,
       CASE WHEN hit IS NULL THEN 'open' WHEN up AND down THEN 'both' WHEN up THEN 'target' ELSE 'stop' END AS outcome,
       exit_time, hit - n AS n_candles
FROM hits QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY hit) = 1"""
)

_PAIRS = [(fast, slow) for fast in (5, 7, 10, 12) for slow in (20, 26, 50)]
_PAIR_GOLD = ",\n".join(gold_ctes("silver", f"g{fast}_{slow}", fast, slow) for fast, slow in _PAIRS)
_PAIR_ROWS = " UNION ALL ".join(
    f"SELECT {fast} AS fast, {slow} AS slow, symbol, open_time, golden_cross AS buy, is_profit_24h AS win FROM g{fast}_{slow}"
    for fast, slow in _PAIRS
)

# Each coin's best pair of averages, beside the best one at every shift of outcomes.
BEST_MA_PAIR_LUCK_SQL = f"""WITH {silver_ctes()},
{_PAIR_GOLD},
pairs AS (
    SELECT *, row_number() OVER (PARTITION BY fast, slow, symbol ORDER BY open_time) - 1 AS i,
           count(*) OVER (PARTITION BY fast, slow, symbol) AS m
    FROM ({_PAIR_ROWS}) WHERE win IS NOT NULL
), shifts AS (
    SELECT b.symbol, b.fast, b.slow, k.i AS k, b.m, count(*) AS n, count(*) FILTER (WHERE w.win) AS won
    FROM pairs b
    JOIN pairs k ON k.symbol IS NOT DISTINCT FROM b.symbol AND k.fast = 5 AND k.slow = 20
    JOIN pairs w ON w.symbol IS NOT DISTINCT FROM b.symbol AND w.fast = 5 AND w.slow = 20 AND w.i = (b.i + k.i) % b.m
    WHERE b.buy GROUP BY ALL
), best AS (
    SELECT * FROM shifts WHERE k = 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY won / n DESC, n DESC, fast, slow) = 1
)
SELECT b.symbol, b.fast, b.slow, b.n AS n_evaluated, 100.0 * b.won / b.n AS win_rate_24h, b.m AS n_shifts,
       count(DISTINCT s.k) FILTER (WHERE s.won * b.n >= b.won * s.n) / max(b.m) AS p_value
FROM best b JOIN shifts s ON s.symbol IS NOT DISTINCT FROM b.symbol GROUP BY ALL"""

# Correlation of hourly returns and shared BUYs of every two coins.
COINS_MOVING_TOGETHER_SQL = with_gold(
    """, moves AS (
    SELECT g.symbol, g.open_time, g.signal = 'BUY' AS buy,
           CASE WHEN p.close <> 0 THEN (g.close - p.close) / p.close * 100 END AS change
    FROM gold g LEFT JOIN gold p ON p.symbol = g.symbol AND p.open_time = g.open_time - INTERVAL 1 HOUR
    WHERE g.symbol IS NOT NULL
), coins AS (SELECT symbol, count(*) FILTER (WHERE buy) AS n FROM moves GROUP BY 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(x.change + y.change) AS n_hours,
       CASE WHEN max(x.change) FILTER (WHERE y.change IS NOT NULL) > min(x.change) FILTER (WHERE y.change IS NOT NULL)
             AND max(y.change) FILTER (WHERE x.change IS NOT NULL) > min(y.change) FILTER (WHERE x.change IS NOT NULL)
            THEN corr(x.change, y.change) END AS correlation,
       a.n AS n_buy_a, b.n AS n_buy_b, count(*) FILTER (WHERE x.buy AND y.buy) AS n_buy_both
FROM coins a JOIN coins b ON a.symbol < b.symbol
LEFT JOIN moves x ON x.symbol = a.symbol
LEFT JOIN moves y ON y.symbol = b.symbol AND y.open_time = x.open_time
GROUP BY ALL"""
)
