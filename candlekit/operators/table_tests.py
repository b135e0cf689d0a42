"""Data tests of the stored silver and gold tables, to run after each rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit import schemas

KEY = ("symbol", "open_time")
KEY_NAME = ",".join(KEY)
GOLD_REQUIRED = ("open_time", "symbol", "close", "golden_cross", "death_cross", "signal")
SIGNALS = ("BUY", "SELL", "HOLD")


def _counts(table: DataFrame, name: str, tests: dict[tuple[str, str], Column]) -> DataFrame:
    """One row per (test, column) with the rows failing it, all counted in one pass."""
    counts = table.agg(*[F.count_if(failed).alias(f"_{i}") for i, failed in enumerate(tests.values())])
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(test).alias("test"),
            F.lit(column).alias("column_name"), F.col(f"_{i}").alias("n_failed"),
        )
        for i, (test, column) in enumerate(tests)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _required(columns: Sequence[str]) -> dict[tuple[str, str], Column]:
    return {("not_null", c): F.col(c).isNull() for c in columns}


def _shared(table: DataFrame, name: str, markets: DataFrame) -> list[DataFrame]:
    """Repeated keys, and symbols that the market list does not have."""
    copies = table.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = copies.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_failed")).select(
        F.lit(name).alias("table_name"), F.lit("unique").alias("test"),
        F.lit(KEY_NAME).alias("column_name"), "n_failed",
    )
    unknown = table.where(F.col("symbol").isNotNull()).join(
        markets.select("symbol"), "symbol", "left_anti"
    )
    return [repeated, _counts(unknown, name, {("relationships", "symbol"): F.lit(True)})]


def warehouse_tests(silver: DataFrame, gold: DataFrame, markets: DataFrame) -> DataFrame:
    """How many rows of each table fail each test: required values, unique keys, symbols known
    to the market list, gold keys that silver has, and valid signals. A test that nothing
    fails has its row too."""
    keys = silver.select(F.col("symbol").alias("_sym"), F.col("open_time").alias("_t"))
    orphans = gold.join(
        keys,
        F.col("symbol").eqNullSafe(F.col("_sym")) & F.col("open_time").eqNullSafe(F.col("_t")),
        "left_anti",
    )
    gold_tests = _required(GOLD_REQUIRED) | {("accepted_values", "signal"): ~F.col("signal").isin(*SIGNALS)}
    parts = [
        _counts(silver, "silver", _required(schemas.SILVER_COLUMNS)),
        *_shared(silver, "silver", markets),
        _counts(gold, "gold", gold_tests),
        *_shared(gold, "gold", markets),
        _counts(orphans, "gold", {("relationships", KEY_NAME): F.lit(True)}),
    ]
    return reduce(DataFrame.unionByName, parts)
