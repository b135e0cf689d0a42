"""candlekit: hourly candle (OHLCV) warehouse and crossover-signal research on Spark.

Layers:

* ``sources``   - fixed-schema readers for landed pages, bronze files, ticks and markets,
                  and writers for stored tables.
* ``functions`` - column expressions shared by every job (file-name parsing, strict casts,
                  rounding, week and batch stamps).
* ``operators`` - DataFrame -> DataFrame transformations: page decoding, bronze checks,
                  silver dedup, gold indicators and signals, reports, tick candles.
* ``plans``     - runnable jobs that read tables from a data folder and chain operators.
* ``streaming`` - Structured Streaming versions of the landing, silver and gold jobs.
"""

__all__ = ["config", "schemas"]
