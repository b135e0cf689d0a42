"""The inputs every job starts from, read from a data folder of Parquet tables.

Each reader names its schema and pins the session to UTC, so every job sees the same typed
columns and the same hour, day and week boundaries whatever the session's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit.config import use_utc
from candlekit.operators.signals import gold_trading_signal
from candlekit.operators.silver import fact_ohlcv
from candlekit.sources import (
    read_bronze,
    read_markets,
    read_pages,
    read_trades,
    table_path,
)

BRONZE_TABLE = "bronze_klines"
PAGES_TABLE = "kline_pages"
TRADES_TABLE = "trades"
MARKETS_TABLE = "markets"


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bronze rows."""
    use_utc(spark)
    return read_bronze(spark, table_path(data_dir, BRONZE_TABLE))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed exchange responses."""
    use_utc(spark)
    return read_pages(spark, table_path(data_dir, PAGES_TABLE))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticks."""
    use_utc(spark)
    return read_trades(spark, table_path(data_dir, TRADES_TABLE))


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol universe."""
    use_utc(spark)
    return read_markets(spark, table_path(data_dir, MARKETS_TABLE))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver computed from bronze in the same plan (no stored copy)."""
    return fact_ohlcv(bronze(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed from bronze in the same plan (no stored copy)."""
    return gold_trading_signal(silver(spark, data_dir))
