"""Every job with a DuckDB statement of its result, run on the small and the odd tables.

The odd tables hold NULL keys and prices, repeated rows and repeated keys; the DuckDB
statements are written independently from the Spark jobs, in plain SQL.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlekit.operators import reports as operators
from candlekit.plans import inputs, reports
from tests.duckdb_compare import compare


def test_the_extract_alone_gives_the_headline_numbers(spark, data_root):
    folder = f"{data_root}/odd"
    totals = operators.extract_totals(reports.dashboard_extract(spark, folder))
    assert not compare(totals, reports.kpi_summary(spark, folder).toPandas(), rel=1e-9)


def test_the_extract_alone_gives_the_tables_of_chosen_coins_and_dates(spark, data_root):
    folder, choice = f"{data_root}/odd", (["DAREUSDT", "ORVAUSDT"], "2025-03-10", "2025-03-30")
    extract = operators.chosen(reports.dashboard_extract(spark, folder), F.col("day"), *choice)
    gold = operators.chosen(inputs.gold(spark, folder), F.to_date("open_time"), *choice).cache()
    zscores, coins = operators.win_rate_by_zscore(gold), operators.signal_performance(gold)
    assert zscores.count() > 1 and coins.count() == 4
    assert not compare(operators.extract_zscore_table(extract), zscores.toPandas())
    assert not compare(operators.extract_coin_table(extract), coins.toPandas())
    by_coin = operators.extract_zscore_table(extract, "symbol")
    assert not compare(by_coin, operators.win_rate_by_symbol(gold).toPandas())
