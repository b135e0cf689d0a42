"""Reference SQL (DuckDB dialect) for the landing jobs, over the view ``kline_pages``."""

from __future__ import annotations

from candlekit.plans.series_sql import (
    COMPLETENESS_ORDER_SQL,
    GOLD_COLUMNS_SQL,
    SILVER_COLUMNS_SQL,
    gold_ctes,
    silver_ctes,
)

# Each page's class: NULL reason for a decodable page.
_CLASSIFIED = """classified AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'no_body'
         WHEN NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(payload, '$[*]'),
                                                         lambda e: json_type(e) = 'ARRAY')), true)
           THEN 'bad_element'
    END AS reason
  FROM kline_pages
)"""

_FIELDS = ", ".join(
    [
        "TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT) AS open_time",
        "json_extract_string(e, '$[1]') AS open",
        "json_extract_string(e, '$[2]') AS high",
        "json_extract_string(e, '$[3]') AS low",
        "json_extract_string(e, '$[4]') AS close",
        "json_extract_string(e, '$[5]') AS volume",
        "TRY_CAST(json_extract_string(e, '$[6]') AS BIGINT) AS close_time",
        "json_extract_string(e, '$[7]') AS quote_volume",
        "TRY_CAST(json_extract_string(e, '$[8]') AS BIGINT) AS num_trades",
        "json_extract_string(e, '$[9]') AS taker_buy_base",
        "json_extract_string(e, '$[10]') AS taker_buy_quote",
        "json_extract_string(e, '$[11]') AS ignore",
    ]
)

_DECODED = f"""{_CLASSIFIED},
elements AS (
  SELECT page_id, symbol, feed, fetched_at, request_start, request_end,
         unnest(json_extract(payload, '$[*]')) AS e,
         unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos
  FROM classified WHERE reason IS NULL
),
decoded AS (
  SELECT page_id, symbol, feed, fetched_at, CAST(pos AS INTEGER) AS pos, {_FIELDS},
         request_start, request_end
  FROM elements
)"""

# One row per kline element of every decodable page.
DECODE_KLINE_PAGES_SQL = f"""WITH {_DECODED}
SELECT page_id, symbol, feed, fetched_at, pos, open_time, open, high, low, close, volume,
       close_time, quote_volume, num_trades, taker_buy_base, taker_buy_quote, ignore
FROM decoded"""

# Pages that cannot be decoded.
QUARANTINE_BAD_PAGES_SQL = f"""WITH {_CLASSIFIED}
SELECT page_id, symbol, feed, fetched_at, status_code, reason,
       CASE WHEN reason IN ('not_array') AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(payload, '$.code') AS BIGINT) END AS error_code
FROM classified WHERE reason IS NOT NULL"""

# Decodable pages with at least one kline.
SKIP_EMPTY_PAGES_SQL = f"""WITH {_CLASSIFIED}
SELECT page_id, symbol, feed, request_start, request_end,
       CAST(json_array_length(payload) AS INTEGER) AS n_candles
FROM classified WHERE reason IS NULL AND json_array_length(payload) > 0"""

# Fetch health per symbol and feed.
PAGE_FETCH_HEALTH_SQL = f"""WITH {_CLASSIFIED},
runs AS (
  SELECT symbol, feed, request_start, request_end, count(*) AS pages,
         count_if(reason IS NULL AND n > 0) AS good,
         count_if(reason IS NULL AND n = 0) AS empty,
         count_if(reason IS NOT NULL) AS bad
  FROM (SELECT *, CASE WHEN reason IS NULL THEN json_array_length(payload) END AS n FROM classified)
  GROUP BY 1, 2, 3, 4
)
SELECT symbol, feed, count(*) AS n_runs, sum(pages) AS n_pages, sum(good) AS good_pages,
       sum(empty) AS empty_pages, sum(bad) AS bad_pages, count_if(good + empty = 0) AS lost_runs,
       count_if(pages > 1) AS retried_runs
FROM runs GROUP BY symbol, feed"""

_TYPED_PAGES = """typed AS (
  SELECT make_timestamp(open_time * 1000) AS open_time, make_timestamp(close_time * 1000) AS close_time,
         symbol, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
         CAST(quote_volume AS DOUBLE) AS quote_volume, num_trades
  FROM decoded WHERE open_time IS NOT NULL
)"""

# Silver-shaped candles straight from the pages.
SILVER_FROM_PAGES_SQL = f"""WITH {_DECODED},
{_TYPED_PAGES}
SELECT {SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY {COMPLETENESS_ORDER_SQL}) AS rn
  FROM typed) WHERE rn = 1"""

_TRACKED = "symbol IN (SELECT symbol FROM markets WHERE tracked)"
_WIRE = (
    "open_time, open, high, low, close, volume, close_time, quote_volume, num_trades, "
    "taker_buy_base, taker_buy_quote, ignore"
)
_LATEST_COPY = "fetched_at DESC, page_id DESC"

# Backfill batch: tracked symbols' distinct candles from the 365 days up to the last backfill fetch.
_BACKFILL = f"""backfill AS (
  SELECT DISTINCT symbol, {_WIRE}, 'backfill' AS feed,
         symbol || '_backfill_' || strftime(a.as_of, '%Y%m%d_%H%M') AS batch
  FROM decoded, (SELECT max(fetched_at) AS as_of FROM kline_pages WHERE feed = 'backfill') a
  WHERE feed = 'backfill' AND {_TRACKED} AND fetched_at <= a.as_of
    AND open_time BETWEEN epoch_ms(a.as_of) - CAST(365 AS BIGINT) * 86400000 AND epoch_ms(a.as_of)
)"""

_HOURLY = f"""hourly AS (
  SELECT symbol, {_WIRE}, 'incremental' AS feed,
         symbol || '_incremental_' || strftime(make_timestamp(request_end * 1000), '%Y%m%d_%H%M') AS batch
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, request_end
                                     ORDER BY open_time ASC, {_LATEST_COPY}) AS r
        FROM decoded WHERE feed = 'incremental' AND {_TRACKED}
          AND open_time BETWEEN request_end - 3600000 AND request_end)
  WHERE r = 1
)"""

_DAILY = f"""daily AS (
  SELECT symbol, {_WIRE}, 'daily_backup' AS feed,
         symbol || '_daily_backup_' || strftime(make_timestamp(request_end * 1000), '%Y%m%d_%H%M') AS batch
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, request_end, open_time
                                     ORDER BY {_LATEST_COPY}) AS r
        FROM decoded WHERE feed = 'daily_backup' AND {_TRACKED}
          AND open_time BETWEEN request_end - 24 * 3600000 AND request_end)
  WHERE r = 1
)"""

# Landed backfill batch.
INGEST_BACKFILL_SQL = f"WITH {_DECODED},\n{_BACKFILL}\nSELECT * FROM backfill"

# Landed hourly runs.
INGEST_HOURLY_SQL = f"WITH {_DECODED},\n{_HOURLY}\nSELECT * FROM hourly"

# Landed daily repair runs.
INGEST_DAILY_REPAIR_SQL = f"WITH {_DECODED},\n{_DAILY}\nSELECT * FROM daily"

# The three feeds concatenated.
UNION_FEEDS_SQL = (
    f"WITH {_DECODED},\n{_BACKFILL},\n{_HOURLY},\n{_DAILY}\n"
    "SELECT * FROM backfill UNION ALL SELECT * FROM hourly UNION ALL SELECT * FROM daily"
)

# Gold over the landed files and the three feeds' batches, which replace files of their name.
_FILE_COLUMNS = "open_time, close_time, open, high, low, close, volume, quote_volume, num_trades, file_name"
LAND_AND_REBUILD_SQL = f"""WITH {_DECODED},
{_BACKFILL},
{_HOURLY},
{_DAILY},
fresh AS (
  SELECT *, 'bronze/ohlcv/' || batch || '.parquet' AS file_name
  FROM (SELECT * FROM backfill UNION ALL SELECT * FROM hourly UNION ALL SELECT * FROM daily)
), files AS (
  SELECT {_FILE_COLUMNS}, landed_at FROM bronze_klines b
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.file_name = b.file_name)
  UNION ALL SELECT {_FILE_COLUMNS}, NULL FROM fresh
),
{silver_ctes("files")},
{gold_ctes()}
SELECT {GOLD_COLUMNS_SQL} FROM gold"""
