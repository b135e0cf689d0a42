"""Research jobs: what the golden cross is worth beyond its plain win rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit.operators import barriers, comovement, execution, market_phases, pair_luck, portfolio
from candlekit.plans import inputs


def signal_execution_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each BUY at the prices of the first trades after its candles close."""
    return execution.signal_execution_prices(inputs.gold(spark, data_dir), inputs.trades(spark, data_dir))


def stop_or_target_first(spark: SparkSession, data_dir: str, pct: int = 5) -> DataFrame:
    """Whether each BUY first rose or fell by ``pct`` percent, and how soon."""
    return barriers.stop_or_target_first(inputs.gold(spark, data_dir), pct)


def market_phase_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden-cross win rates in each coin's calm and volatile phases."""
    return market_phases.market_phase_win_rates(inputs.gold(spark, data_dir))


def best_ma_pair_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's best pair of moving averages, and how often chance does as well."""
    return pair_luck.best_ma_pair_luck(inputs.silver(spark, data_dir))


def coins_moving_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the returns of every two coins move together."""
    return comovement.coins_moving_together(inputs.gold(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """An account that follows every signal, day by day, beside holding all coins."""
    return portfolio.portfolio_backtest(inputs.gold(spark, data_dir))
