"""Series jobs: stored silver and gold, incremental merges, gaps and per-candle indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.config import run_folder
from candlekit.operators import bronze as bronze_ops
from candlekit.operators import signals
from candlekit.operators import silver as silver_ops
from candlekit.operators import table_tests
from candlekit.plans import inputs
from candlekit.plans import warehouse
from candlekit.sources import read_series_table


def build_fact_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store silver from all landed bronze files; read the stored table back."""
    path = f"{run_folder(spark, 'silver')}/silver"
    warehouse.build_silver(inputs.bronze(spark, data_dir), path)
    return read_series_table(spark, path, schemas.SILVER)


def build_gold_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver, build gold from the stored silver and store it; read gold back."""
    root = run_folder(spark, "gold")
    warehouse.build_silver(inputs.bronze(spark, data_dir), f"{root}/silver")
    warehouse.build_gold(spark, f"{root}/silver", f"{root}/gold")
    return read_series_table(spark, f"{root}/gold", schemas.GOLD)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild: bronze to stored silver to stored gold."""
    return warehouse.refresh_warehouse(
        spark, inputs.bronze(spark, data_dir), run_folder(spark, "warehouse")
    )


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver candles of tracked markets."""
    return silver_ops.select_symbols(inputs.silver(spark, data_dir), inputs.markets(spark, data_dir))


def first_candles(spark: SparkSession, data_dir: str, start=None, end=None, limit: int = 1000) -> DataFrame:
    """The earliest candles per symbol in a range; by default silver's whole span."""
    return silver_ops.first_candles(inputs.silver(spark, data_dir), start, end, limit)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours with no candle inside each symbol's series."""
    return silver_ops.missing_hours(inputs.silver(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str, max_hours: int = 1000) -> DataFrame:
    """Request windows of at most ``max_hours`` hours covering every gap."""
    return silver_ops.refetch_plan(silver_ops.missing_hours(inputs.silver(spark, data_dir)), max_hours)


def symbol_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets entries against candle and tick presence."""
    return silver_ops.symbol_reconciliation(
        inputs.markets(spark, data_dir), inputs.silver(spark, data_dir), inputs.trades(spark, data_dir)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast and slow moving averages of close per candle."""
    return signals.moving_averages(inputs.silver(spark, data_dir))


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 20-candle deviation and z-score per candle."""
    return signals.rolling_zscore(inputs.silver(spark, data_dir))


def cross_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden and death crosses and the signal per candle."""
    return signals.cross_signals(inputs.silver(spark, data_dir))


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward closes, returns and rise flags per candle."""
    return signals.forward_returns(inputs.silver(spark, data_dir))


def ma_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY win rates per symbol over a grid of fast and slow average lengths."""
    return signals.ma_window_sweep(inputs.silver(spark, data_dir))


def repair_cutoff(bronze: DataFrame):
    """The first landing of a daily repair file, or the last landing when there is none,
    as a scalar subquery evaluated inside the plan."""
    first_repair = F.min(F.when(F.col("file_name").contains("_daily_backup_"), F.col("landed_at")))
    return bronze.select(F.coalesce(first_repair, F.max("landed_at"))).scalar()


def merge_repair_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver from the rows landed before the first repair, merge the later rows
    into it, and report every final key with its action."""
    bronze = inputs.bronze(spark, data_dir)
    cutoff = repair_cutoff(bronze)
    path = f"{run_folder(spark, 'merge-repair')}/silver"
    warehouse.build_silver(bronze.where(F.col("landed_at") < cutoff), path)
    late = bronze_ops.type_bronze_rows(bronze.where(F.col("landed_at") >= cutoff))
    merged = warehouse.merge_into_silver(spark, path, late)
    final = read_series_table(spark, path, schemas.SILVER)
    actions = merged.select(
        F.col("symbol").alias("_sym"), F.col("open_time").alias("_t"), "action"
    )
    joined = final.join(
        actions,
        final["symbol"].eqNullSafe(actions["_sym"]) & (final["open_time"] == actions["_t"]),
        "left",
    )
    return joined.select(
        *schemas.SILVER_COLUMNS, F.coalesce("action", F.lit(warehouse.KEEP)).alias("action")
    )


def refresh_gold_for_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver and gold from the rows landed before the first repair, merge the later
    rows into silver, and rewrite only the gold rows they can reach; returns the gold keys
    that are new or changed."""
    bronze = inputs.bronze(spark, data_dir)
    cutoff = repair_cutoff(bronze)
    root = run_folder(spark, "refresh-gold")
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    warehouse.build_silver(bronze.where(F.col("landed_at") < cutoff), silver_path)
    warehouse.build_gold(spark, silver_path, gold_path)
    late = bronze_ops.type_bronze_rows(bronze.where(F.col("landed_at") >= cutoff))
    warehouse.merge_into_silver(spark, silver_path, late)
    return warehouse.refresh_gold_range(spark, silver_path, gold_path, late)


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver and gold, then count the stored rows that fail each data test."""
    root = run_folder(spark, "table-tests")
    gold = warehouse.refresh_warehouse(spark, inputs.bronze(spark, data_dir), root)
    silver = read_series_table(spark, f"{root}/silver", schemas.SILVER)
    return table_tests.warehouse_tests(silver, gold, inputs.markets(spark, data_dir))
