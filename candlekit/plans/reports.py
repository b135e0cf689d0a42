"""Report jobs over gold: the dashboard's numbers and the two research questions.

Gold is computed in the same plan as the report, so Catalyst prunes every column the report
does not read back to the bronze scan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.config import run_folder
from candlekit.functions import millis_to_timestamp
from candlekit.operators import first_seen, outcome_model, reports
from candlekit.operators.bronze import type_bronze_rows
from candlekit.plans import inputs


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average close, BUY and SELL counts and 24-hour BUY win rate."""
    return reports.kpi_summary(inputs.gold(spark, data_dir))


def kpi_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers per symbol."""
    return reports.kpi_by_symbol(inputs.gold(spark, data_dir))


def win_rate_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden-cross 24-hour win rate per symbol."""
    return reports.win_rate_by_symbol(inputs.gold(spark, data_dir))


def win_rate_by_zscore(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    """Golden-cross 24-hour win rate per z-score bucket."""
    return reports.win_rate_by_zscore(inputs.gold(spark, data_dir), width)


def win_rate_by_symbol_and_zscore(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    """Golden-cross 24-hour win rate per symbol and z-score bucket."""
    return reports.win_rate_by_symbol_and_zscore(inputs.gold(spark, data_dir), width)


def win_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden-cross 24-hour win rate per symbol and week."""
    return reports.win_rate_by_period(inputs.gold(spark, data_dir))


def win_rate_by_zscore_period(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    """Golden-cross 24-hour win rate per week and z-score bucket."""
    return reports.win_rate_by_zscore_period(inputs.gold(spark, data_dir), width)


def win_rate_by_regime(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Golden-cross outcomes when oversold, overbought or neutral."""
    return reports.win_rate_by_regime(inputs.gold(spark, data_dir), threshold)


def win_rate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY outcomes and mean return per symbol at 7, 24 and 168 candles."""
    return reports.win_rate_by_horizon(inputs.gold(spark, data_dir))


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean return and rise share per symbol and BUY / SELL."""
    return reports.signal_performance(inputs.gold(spark, data_dir))


def best_performers(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The symbols whose golden crosses won most often at 24 hours."""
    return reports.best_performers(reports.win_rate_by_symbol(inputs.gold(spark, data_dir)), k)


def best_symbol_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the symbol whose golden crosses won most often at 24 hours."""
    return reports.best_symbol_per_week(reports.win_rate_by_period(inputs.gold(spark, data_dir)))


def best_zscore_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-score bucket whose golden crosses won most often at 24 hours."""
    return reports.best_zscore_bucket(reports.win_rate_by_zscore(inputs.gold(spark, data_dir)))


def latest_state_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest candle state and last BUY and SELL times."""
    return reports.latest_state_by_symbol(inputs.gold(spark, data_dir))


def daily_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles, BUYs and SELLs per symbol and day."""
    return reports.daily_signal_counts(inputs.gold(spark, data_dir))


def return_quantiles_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of 24-hour returns after golden crosses per symbol."""
    return reports.return_quantiles_by_symbol(inputs.gold(spark, data_dir))


def report_filter(
    spark: SparkSession, data_dir: str, start_date=None, end_date=None, symbols=None
) -> DataFrame:
    """Gold rows of the tracked or the chosen symbols in a date range, both dates inclusive."""
    times = inputs.bronze(spark, data_dir).select(millis_to_timestamp("open_time").alias("open_time"))
    return reports.report_filter(
        inputs.gold(spark, data_dir), inputs.markets(spark, data_dir), start_date, end_date,
        symbols, times,
    )


def price_ma_series(
    spark: SparkSession, data_dir: str, start_date=None, end_date=None, symbols=None
) -> DataFrame:
    """Close with its averages for the dashboard's symbols and dates."""
    return reports.price_ma_series(report_filter(spark, data_dir, start_date, end_date, symbols))


def fair_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-candle average as the fair price of every symbol over time."""
    return reports.fair_price_trend(inputs.gold(spark, data_dir))


def death_cross_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELL-signal outcomes per coin: how often price fell 7, 24 and 168 candles later."""
    return reports.death_cross_outcomes(inputs.gold(spark, data_dir))


def signal_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each BUY-to-next-SELL trade per coin with its return and the running equity."""
    return reports.signal_equity_curve(inputs.gold(spark, data_dir))


def cross_frequency_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden crosses per 1,000 candles per coin beside its candle-to-candle volatility."""
    return reports.cross_frequency_by_volatility(inputs.gold(spark, data_dir))


def golden_cross_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's BUY win rate against buying it at any hour."""
    return reports.golden_cross_edge(inputs.gold(spark, data_dir))


def walk_forward_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week, coins and z-score buckets ranked by what was known by then."""
    return reports.walk_forward_ranking(inputs.gold(spark, data_dir))


def signals_as_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals when their candle first landed against those after later repairs."""
    typed = type_bronze_rows(inputs.bronze(spark, data_dir))
    return first_seen.signals_as_first_seen(typed, inputs.gold(spark, data_dir))


def signal_outcome_model(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """How likely each BUY is to win at 24 hours, learned from signals decided before ``cutoff``
    (by default the middle of gold's time span).

    Stores the scored signals, the fitted model (``model``, for ``PipelineModel.load``) and its log
    losses (``losses``) in one folder, and reads the scores back.
    """
    root = run_folder(spark, "outcome-model")
    if cutoff is None:
        opened = F.unix_micros(millis_to_timestamp("open_time"))
        middle = F.timestamp_micros(F.floor((F.min(opened) + F.max(opened)) / 2).cast("bigint"))
        cutoff = inputs.bronze(spark, data_dir).select(middle).scalar()
    else:
        cutoff = F.lit(cutoff).cast("timestamp")
    found = outcome_model.outcome_signals(inputs.gold(spark, data_dir), cutoff)
    found.write.parquet(f"{root}/signals")  # fitting reads them several times
    signals = spark.read.schema(found.schema).parquet(f"{root}/signals")
    model = outcome_model.fit_outcomes(signals)
    if isinstance(model, PipelineModel):
        model.save(f"{root}/model")
    scored = outcome_model.score_outcomes(signals, model)
    scored.write.parquet(f"{root}/scores")
    scored = spark.read.schema(scored.schema).parquet(f"{root}/scores")
    outcome_model.log_losses(scored).write.parquet(f"{root}/losses")
    return scored


def dashboard_extract(
    spark: SparkSession, data_dir: str, symbols=None, start_date=None, end_date=None
) -> DataFrame:
    """Store the dashboard's counts and sums, and read them back."""
    path = f"{run_folder(spark, 'dashboard')}/extract"
    extract = reports.dashboard_extract(inputs.gold(spark, data_dir), symbols, start_date, end_date)
    extract.write.parquet(path)
    return spark.read.schema(extract.schema).parquet(path)
