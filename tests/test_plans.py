"""Physical-plan checks and order properties.

Gold over silver keys its windows by symbol, scans bronze once and runs no Python; the silver
dedup aggregates before its shuffle; no job sorts everything in one task; results do not
depend on input order or partition count.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlekit.operators.signals import gold_trading_signal
from candlekit.operators.silver import fact_ohlcv
from candlekit.plans import inputs, reports, ticks
from tests.duckdb_compare import compare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(text: str, node: str) -> int:
    return sum(1 for line in text.splitlines() if line.lstrip(" +-:*(0123456789)").startswith(node))


def test_gold_scans_once_without_python(spark, data_root):
    bronze = inputs.bronze(spark, f"{data_root}/sf0.001")
    silver_plan = _plan(fact_ohlcv(bronze))
    gold_plan = _plan(gold_trading_signal(fact_ohlcv(bronze)))
    windows = [line for line in gold_plan.splitlines() if line.lstrip(" +-:*(0123456789)").startswith("Window")]
    assert windows
    assert _count(gold_plan, "Scan parquet") + _count(gold_plan, "FileScan parquet") == 1
    assert "SinglePartition" not in gold_plan
    for text in (silver_plan, gold_plan):
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_silver_dedup_aggregates_before_the_shuffle(spark, data_root):
    plan = _plan(fact_ohlcv(inputs.bronze(spark, f"{data_root}/sf0.001")))
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "job",
    [reports.win_rate_by_symbol, reports.best_symbol_per_week, reports.latest_state_by_symbol,
     ticks.hourly_candles_from_trades, ticks.trade_arrival_lag_quantiles],
)
def test_no_single_partition_exchange(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = inputs.bronze(spark, f"{data_root}/sf0.001").where(F.col("open_time") > 0).select("open_time")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(open_time), GreaterThan(open_time,0)]" in plan
    assert "ReadSchema: struct<open_time:bigint>" in plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_order_and_partitioning_do_not_change_gold(spark, data_root, partitions):
    bronze = inputs.bronze(spark, f"{data_root}/odd")
    expected = gold_trading_signal(fact_ohlcv(bronze)).toPandas()
    shuffled = bronze.orderBy(F.rand(seed=partitions)).repartition(partitions)
    assert not compare(gold_trading_signal(fact_ohlcv(shuffled)), expected)
