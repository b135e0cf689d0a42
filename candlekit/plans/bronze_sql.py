"""Reference SQL (DuckDB dialect) for the bronze jobs, over the view ``bronze_klines``."""

from __future__ import annotations

_SYMBOL = "nullif(regexp_extract(file_name, '([A-Z]+USDT)_', 1), '')"
_FEED_PATTERN = "_(backfill|incremental|daily_backup|manual)_([0-9]{8}_[0-9]{4})[.]parquet$"
_FEED = f"nullif(regexp_extract(file_name, '{_FEED_PATTERN}', 1), '')"
_STAMP = f"nullif(regexp_extract(file_name, '{_FEED_PATTERN}', 2), '')"
_WIRE = (
    "open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, "
    "taker_buy_base, taker_buy_quote, ignore"
)

# Every bronze row with symbol and feed from its file name.
SCAN_BRONZE_SQL = f"SELECT {_WIRE}, file_name, landed_at, {_SYMBOL} AS symbol, {_FEED} AS feed FROM bronze_klines"

# The compacted table holds exactly the bronze rows.
COMPACT_BRONZE_SQL = f"SELECT {_WIRE}, file_name, landed_at FROM bronze_klines"

# The symbol of each landed file.
SYMBOL_FROM_FILE_NAME_SQL = f"SELECT DISTINCT file_name, {_SYMBOL} AS symbol FROM bronze_klines"

# Inventory of landed files.
LANDED_BATCHES_SQL = f"""SELECT file_name, {_SYMBOL} AS symbol, {_FEED} AS feed,
       CAST(try_strptime({_STAMP}, '%Y%m%d_%H%M') AS TIMESTAMP) AS batch_time,
       count(*) AS n_rows, count(open_time) AS n_timed,
       make_timestamp(min(open_time) * 1000) AS first_open,
       make_timestamp(max(open_time) * 1000) AS last_open, max(landed_at) AS landed_at
FROM bronze_klines GROUP BY file_name"""

_PLAIN = "'^-?[0-9]+([.][0-9]+)?$'"
_PRICES = ("open", "high", "low", "close", "volume", "quote_volume")

# Per-file validation counts.
BRONZE_QUALITY_REPORT_SQL = f"""SELECT file_name, {_SYMBOL} AS symbol, {_FEED} AS feed, count(*) AS n_rows,
       count_if(open_time IS NULL) AS null_open_time, count_if(close IS NULL) AS null_close,
       count_if({' OR '.join(f'{c} IS NULL' for c in _PRICES)}) AS null_price,
       count_if({' OR '.join(f'({c} IS NOT NULL AND NOT regexp_matches({c}, {_PLAIN}))' for c in _PRICES)}) AS bad_number,
       count_if(coalesce(TRY_CAST(low AS DOUBLE) > least(TRY_CAST(open AS DOUBLE), TRY_CAST(close AS DOUBLE))
                OR TRY_CAST(high AS DOUBLE) < greatest(TRY_CAST(open AS DOUBLE), TRY_CAST(close AS DOUBLE)), false)
                AND TRY_CAST(open AS DOUBLE) IS NOT NULL AND TRY_CAST(high AS DOUBLE) IS NOT NULL
                AND TRY_CAST(low AS DOUBLE) IS NOT NULL AND TRY_CAST(close AS DOUBLE) IS NOT NULL) AS bad_ohlc,
       count_if(coalesce(open_time % 3600000 <> 0 OR close_time <> open_time + 3599999, false)) AS off_grid
FROM bronze_klines GROUP BY file_name"""

# Files, rows, hours and span per symbol and feed.
FEED_COVERAGE_SQL = f"""SELECT symbol, feed, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       count(DISTINCT open_time) AS n_hours, make_timestamp(min(open_time) * 1000) AS first_open,
       make_timestamp(max(open_time) * 1000) AS last_open
FROM (SELECT *, {_SYMBOL} AS symbol, {_FEED} AS feed FROM bronze_klines)
WHERE symbol IS NOT NULL AND feed IS NOT NULL AND open_time IS NOT NULL
GROUP BY symbol, feed"""
