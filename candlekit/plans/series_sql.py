"""Reference SQL (DuckDB dialect) for the silver and gold models and the series jobs.

Each constant is a complete statement over the tables ``bronze_klines``, ``markets`` and
``trades``, registered as views under those names. Tests run them in DuckDB and compare
the results with the Spark jobs; they state what each job returns, independently of how
the job computes it.
"""

from __future__ import annotations

# Typed bronze rows: symbol from the file name, epoch ms as timestamps, text as doubles.
TYPED_CTE = """
typed AS (
  SELECT file_name,
         make_timestamp(open_time * 1000) AS open_time,
         make_timestamp(close_time * 1000) AS close_time,
         nullif(regexp_extract(file_name, '([A-Z]+USDT)_', 1), '') AS symbol,
         CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
         CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
         CAST(volume AS DOUBLE) AS volume, CAST(quote_volume AS DOUBLE) AS quote_volume,
         num_trades, landed_at
  FROM {source}
  WHERE open_time IS NOT NULL
)"""

# The most complete copy per (symbol, open_time).
COMPLETENESS_ORDER_SQL = (
    "num_trades DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST, "
    "high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, "
    "quote_volume DESC NULLS LAST, close_time DESC NULLS LAST"
)

SILVER_COLUMNS_SQL = (
    "open_time, close_time, symbol, open, high, low, close, volume, quote_volume, num_trades"
)


def silver_ctes(source: str = "bronze_klines", name: str = "silver") -> str:
    """CTEs ``{name}_typed`` and ``{name}``: silver built from a bronze relation."""
    typed = TYPED_CTE.replace("typed AS", f"{name}_typed AS").format(source=source)
    return f"""{typed},
{name}_ranked AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, open_time) AS copies,
         row_number() OVER (PARTITION BY symbol, open_time ORDER BY {COMPLETENESS_ORDER_SQL}) AS rn
  FROM {name}_typed
),
{name} AS (
  SELECT {SILVER_COLUMNS_SQL} FROM {name}_ranked WHERE rn = 1
)"""


GOLD_COLUMNS_SQL = (
    "open_time, close_time, symbol, open, high, low, close, volume, ma7, ma20, z_score, "
    "golden_cross, death_cross, signal, price_after_7h, price_after_24h, price_after_168h, "
    "return_pct_7h, return_pct_24h, return_pct_168h, is_profit_7h, is_profit_24h, is_profit_168h"
)


def gold_ctes(source: str = "silver", name: str = "gold", fast: int = 7, slow: int = 20) -> str:
    """CTEs ending in ``{name}``: the gold model over a silver-shaped relation.

    Crosses compare the averages exactly, through sums of decimal closes: mean a > mean b
    exactly when sum_a * n_b > sum_b * n_a.
    """
    w = "PARTITION BY symbol ORDER BY open_time"
    return f"""{name}_a AS (
  SELECT *, CAST(CAST(close AS VARCHAR) AS DECIMAL(34,18)) AS sc FROM {source}
),
{name}_b AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW) AS m_f,
    avg(close) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW) AS m_s,
    stddev_samp(close) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW) AS sd,
    CAST(sum(sc) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW) AS DECIMAL(34,18)) AS s_f,
    CAST(count(sc) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW) AS DECIMAL(3,0)) AS c_f,
    CAST(sum(sc) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW) AS DECIMAL(34,18)) AS s_s,
    CAST(count(sc) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW) AS DECIMAL(3,0)) AS c_s,
    lead(close, 7) OVER ({w}) AS p7, lead(close, 24) OVER ({w}) AS p24, lead(close, 168) OVER ({w}) AS p168
  FROM {name}_a
),
{name}_c AS (
  SELECT *, lag(s_f) OVER ({w}) AS ps_f, lag(c_f) OVER ({w}) AS pc_f,
            lag(s_s) OVER ({w}) AS ps_s, lag(c_s) OVER ({w}) AS pc_s
  FROM {name}_b
),
{name}_d AS (
  SELECT *,
    coalesce(ps_f * pc_s < ps_s * pc_f AND s_f * c_s > s_s * c_f, false) AS gc,
    coalesce(ps_f * pc_s > ps_s * pc_f AND s_f * c_s < s_s * c_f, false) AS dc
  FROM {name}_c
),
{name} AS (
  SELECT open_time, close_time, symbol, open, high, low, close, volume,
    round(m_f, 6) AS ma7, round(m_s, 6) AS ma20,
    round(CASE WHEN sd = 0 THEN NULL ELSE (close - m_s) / sd END, 4) AS z_score,
    gc AS golden_cross, dc AS death_cross,
    CASE WHEN gc THEN 'BUY' WHEN dc THEN 'SELL' ELSE 'HOLD' END AS signal,
    p7 AS price_after_7h, p24 AS price_after_24h, p168 AS price_after_168h,
    round(CASE WHEN close = 0 THEN NULL ELSE (p7 - close) / close END * 100, 4) AS return_pct_7h,
    round(CASE WHEN close = 0 THEN NULL ELSE (p24 - close) / close END * 100, 4) AS return_pct_24h,
    round(CASE WHEN close = 0 THEN NULL ELSE (p168 - close) / close END * 100, 4) AS return_pct_168h,
    p7 > close AS is_profit_7h, p24 > close AS is_profit_24h, p168 > close AS is_profit_168h
  FROM {name}_d
)"""


def with_gold(select: str) -> str:
    """A statement over ``gold`` built from bronze."""
    return f"WITH {silver_ctes()},\n{gold_ctes()}\n{select}"


def with_silver(select: str, extra: str = "") -> str:
    """A statement over ``silver`` (and ``silver_ranked``, ``silver_typed``), with optional
    further CTEs."""
    more = f",\n{extra}" if extra else ""
    return f"WITH {silver_ctes()}{more}\n{select}"


# Silver: one typed, deduplicated candle per symbol and hour.
BUILD_FACT_OHLCV_SQL = with_silver("SELECT * FROM silver")

# Silver columns of the winning copy with the number of copies.
DEDUP_CANDLES_SQL = with_silver(
    f"SELECT {SILVER_COLUMNS_SQL}, copies FROM silver_ranked WHERE rn = 1"
)

# Typed bronze rows, copies kept.
TYPE_BRONZE_ROWS_SQL = with_silver(
    "SELECT file_name, open_time, close_time, symbol, open, high, low, close, volume, "
    "quote_volume, num_trades, landed_at FROM silver_typed"
)

# Gold: indicators, signals and forward returns for every silver candle.
BUILD_GOLD_SIGNALS_SQL = with_gold(f"SELECT {GOLD_COLUMNS_SQL} FROM gold")

# Silver of tracked markets.
SELECT_SYMBOLS_SQL = with_silver(
    "SELECT s.* FROM silver s WHERE s.symbol IN (SELECT symbol FROM markets WHERE tracked)"
)

# The earliest 1000 candles per symbol over silver's whole span.
FIRST_CANDLES_SQL = with_silver(
    """SELECT symbol, open_time, close, CAST(rk AS INTEGER) AS rank FROM (
  SELECT symbol, open_time, close, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS rk
  FROM silver) WHERE rk <= 1000"""
)

# Runs of whole hours missing strictly inside each symbol's series.
MISSING_HOURS_CTES = """hrs AS (
  SELECT symbol, epoch_ms(open_time) AS t FROM silver WHERE symbol IS NOT NULL
),
bounds AS (
  SELECT symbol, min(t) AS lo, max(t) AS hi FROM hrs GROUP BY symbol
),
grid AS (
  SELECT symbol, lo, hi, unnest(generate_series(
      CAST(floor(lo / 3600000.0) AS BIGINT) * 3600000 + 3600000,
      CAST(ceil(hi / 3600000.0) AS BIGINT) * 3600000 - 3600000, 3600000)) AS h
  FROM bounds
),
missing AS (
  SELECT g.symbol, g.h FROM grid g
  WHERE g.h > g.lo AND g.h < g.hi
    AND NOT EXISTS (SELECT 1 FROM hrs WHERE hrs.symbol = g.symbol AND hrs.t = g.h)
),
runs AS (
  SELECT symbol, h, h - 3600000 * row_number() OVER (PARTITION BY symbol ORDER BY h) AS grp
  FROM missing
),
gaps AS (
  SELECT symbol, min(h) AS s, max(h) AS e, count(*) AS n_hours FROM runs GROUP BY symbol, grp
)"""

MISSING_HOURS_SQL = with_silver(
    "SELECT symbol, make_timestamp(s * 1000) AS gap_start, make_timestamp(e * 1000) AS gap_end, "
    "n_hours FROM gaps",
    MISSING_HOURS_CTES,
)

# Request windows of at most 1000 hours covering every gap.
REFETCH_PLAN_SQL = with_silver(
    """SELECT symbol, s + k * 1000 * 3600000 AS request_start,
       s + k * 1000 * 3600000 + (least(1000, n_hours - k * 1000) - 1) * 3600000 AS request_end,
       least(1000, n_hours - k * 1000) AS n_hours
FROM (SELECT symbol, s, n_hours, unnest(generate_series(0, (n_hours - 1) // 1000)) AS k FROM gaps)""",
    MISSING_HOURS_CTES,
)

# Markets entries against candle and tick presence.
SYMBOL_RECONCILIATION_SQL = with_silver(
    """SELECT symbol,
       coalesce(m.in_markets, false) AS in_markets, m.tracked, m.status,
       coalesce(s.silver_rows, 0) AS silver_rows, coalesce(t.trade_count, 0) AS trade_count,
       s.first_candle, s.last_candle
FROM (SELECT symbol, true AS in_markets, tracked, status FROM markets) m
FULL OUTER JOIN (SELECT symbol, count(*) AS silver_rows, min(open_time) AS first_candle,
                        max(open_time) AS last_candle
                 FROM silver WHERE symbol IS NOT NULL GROUP BY symbol) s USING (symbol)
FULL OUTER JOIN (SELECT symbol, count(DISTINCT trade_id) AS trade_count FROM trades GROUP BY symbol) t
  USING (symbol)"""
)

# Candles whose landed copies disagree.
CONFLICTING_COPIES_SQL = with_silver(
    """SELECT r.symbol, r.open_time, count(*) AS copies,
       count(DISTINCT (r.open, r.high, r.low, r.close, r.volume, r.quote_volume, r.num_trades)) AS versions,
       min(r.num_trades) AS min_trades, max(r.num_trades) AS max_trades,
       max(CASE WHEN r.rn = 1 THEN r.close END) AS kept_close
FROM silver_ranked r GROUP BY r.symbol, r.open_time
HAVING count(DISTINCT (r.open, r.high, r.low, r.close, r.volume, r.quote_volume, r.num_trades)) > 1"""
)

# Moving averages per candle.
MOVING_AVERAGES_SQL = with_gold("SELECT symbol, open_time, close, ma7, ma20 FROM gold")

# Rolling deviation and z-score per candle.
ROLLING_ZSCORE_SQL = with_gold(
    "SELECT symbol, open_time, close, sd AS sd20, round(CASE WHEN sd = 0 THEN NULL "
    "ELSE (close - m_s) / sd END, 4) AS z_score FROM gold_d"
)

# Crosses and signal per candle.
CROSS_SIGNALS_SQL = with_gold(
    "SELECT symbol, open_time, ma7, ma20, golden_cross, death_cross, signal FROM gold"
)

# Forward prices, returns and rise flags per candle.
FORWARD_RETURNS_SQL = with_gold(
    "SELECT symbol, open_time, close, price_after_7h, price_after_24h, price_after_168h, "
    "return_pct_7h, return_pct_24h, return_pct_168h, is_profit_7h, is_profit_24h, is_profit_168h "
    "FROM gold"
)

# First landing of a daily repair file, else the last landing.
REPAIR_CUTOFF_SQL = """(SELECT coalesce(min(CASE WHEN contains(file_name, '_daily_backup_') THEN landed_at END),
                  max(landed_at)) FROM bronze_klines)"""

# Final silver keys with insert / update / keep against silver of the early rows.
MERGE_REPAIR_INTO_SILVER_SQL = (
    "WITH early AS (SELECT * FROM bronze_klines WHERE landed_at < "
    + REPAIR_CUTOFF_SQL
    + "),\n"
    + silver_ctes("early", "s0")
    + ",\n"
    + silver_ctes("bronze_klines", "s1")
    + """
SELECT s1.*, CASE WHEN s0.open_time IS NULL THEN 'insert'
  WHEN (s1.close_time, s1.open, s1.high, s1.low, s1.close, s1.volume, s1.quote_volume, s1.num_trades)
       IS DISTINCT FROM (s0.close_time, s0.open, s0.high, s0.low, s0.close, s0.volume, s0.quote_volume, s0.num_trades)
  THEN 'update' ELSE 'keep' END AS action
FROM s1 LEFT JOIN s0 ON s1.symbol IS NOT DISTINCT FROM s0.symbol AND s1.open_time = s0.open_time"""
)

# Gold keys that the late rows add or change.
REFRESH_GOLD_FOR_CHANGES_SQL = (
    "WITH early AS (SELECT * FROM bronze_klines WHERE landed_at < "
    + REPAIR_CUTOFF_SQL
    + "),\n"
    + silver_ctes("early", "s0")
    + ",\n"
    + silver_ctes("bronze_klines", "s1")
    + ",\n"
    + gold_ctes("s0", "g0")
    + ",\n"
    + gold_ctes("s1", "g1")
    + """
SELECT g1.symbol, g1.open_time,
  CASE WHEN g0.open_time IS NULL THEN 'new' ELSE 'changed' END AS change
FROM g1 LEFT JOIN g0 ON g1.symbol IS NOT DISTINCT FROM g0.symbol AND g1.open_time = g0.open_time
WHERE g0.open_time IS NULL
   OR (g1.close_time, g1.open, g1.high, g1.low, g1.close, g1.volume, g1.ma7, g1.ma20, g1.z_score,
       g1.golden_cross, g1.death_cross, g1.signal, g1.price_after_7h, g1.price_after_24h,
       g1.price_after_168h, g1.return_pct_7h, g1.return_pct_24h, g1.return_pct_168h,
       g1.is_profit_7h, g1.is_profit_24h, g1.is_profit_168h)
      IS DISTINCT FROM
      (g0.close_time, g0.open, g0.high, g0.low, g0.close, g0.volume, g0.ma7, g0.ma20, g0.z_score,
       g0.golden_cross, g0.death_cross, g0.signal, g0.price_after_7h, g0.price_after_24h,
       g0.price_after_168h, g0.return_pct_7h, g0.return_pct_24h, g0.return_pct_168h,
       g0.is_profit_7h, g0.is_profit_24h, g0.is_profit_168h)"""
)


def _failing(table: str, test: str, column: str, failed: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{test}' AS test, '{column}' AS column_name, "
        f"count(*) AS n_failed FROM {table} t WHERE {failed}"
    )


_REPEATED = (
    "(SELECT count(*) FROM {0} o WHERE o.symbol IS NOT DISTINCT FROM t.symbol "
    "AND o.open_time IS NOT DISTINCT FROM t.open_time)"
)

# Rows of silver and gold that fail each data test.
WAREHOUSE_TESTS_SQL = with_gold(
    " UNION ALL ".join(
        [_failing("silver", "not_null", c.strip(), f"{c} IS NULL") for c in SILVER_COLUMNS_SQL.split(",")]
        + [
            _failing("gold", "not_null", c, f"{c} IS NULL")
            for c in ("open_time", "symbol", "close", "golden_cross", "death_cross", "signal")
        ]
        + [
            _failing(name, "unique", "symbol,open_time", f"{_REPEATED.format(name)} > 1")
            for name in ("silver", "gold")
        ]
        + [
            _failing(name, "relationships", "symbol",
                     "symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets m WHERE m.symbol = t.symbol)")
            for name in ("silver", "gold")
        ]
        + [
            _failing("gold", "relationships", "symbol,open_time", f"{_REPEATED.format('silver')} = 0"),
            _failing("gold", "accepted_values", "signal", "signal NOT IN ('BUY', 'SELL', 'HOLD')"),
        ]
    )
)
