"""Tick jobs: redelivery dedup, tick-built candles, arrival lag and their research answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit.operators import reports
from candlekit.operators import trades as trade_ops
from candlekit.operators.signals import gold_trading_signal
from candlekit.plans import inputs


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trade, its first delivery, with its number of copies."""
    return trade_ops.dedup_trades(inputs.trades(spark, data_dir))


def hourly_candles_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles per symbol built from ticks, redeliveries counted once."""
    return trade_ops.hourly_candles_from_trades(inputs.trades(spark, data_dir))


def trade_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag from trade time to first receipt per symbol."""
    return trade_ops.trade_arrival_lag_quantiles(inputs.trades(spark, data_dir))


def late_trade_impact(spark: SparkSession, data_dir: str, cutoff_hours: int = 2) -> DataFrame:
    """Tick candles that a lateness cut-off of ``cutoff_hours`` would change."""
    return trade_ops.late_trade_impact(inputs.trades(spark, data_dir), cutoff_hours)


def trade_signal_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick-built candles, their crossover signals and the 24-hour BUY win rate per symbol."""
    candles = trade_ops.hourly_candles_from_trades(inputs.trades(spark, data_dir))
    return reports.win_rate_by_symbol(gold_trading_signal(candles))


def candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed candles against candles rebuilt from ticks, per symbol and hour."""
    candles = trade_ops.hourly_candles_from_trades(inputs.trades(spark, data_dir))
    return trade_ops.candle_reconciliation(inputs.silver(spark, data_dir), candles)
