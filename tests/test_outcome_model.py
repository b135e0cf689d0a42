"""The model of BUY outcomes: which signals it learns from, how well it fits, and what later
candles can change."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlekit.operators import outcome_model
from candlekit.operators.signals import gold_trading_signal
from candlekit.plans import inputs, reports


def _loss(rows):
    return sum(-math.log(max(p if won else 1 - p, 1e-15)) for won, p in rows) / len(rows)


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.1"])
def test_fits_past_signals_about_as_well_as_their_regimes(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    scored = reports.signal_outcome_model(spark, folder).toPandas()
    gold = inputs.gold(spark, folder).select("symbol", "open_time", "signal", "z_score", "is_profit_24h").toPandas()
    gold = gold.sort_values("open_time")
    gold["known"] = gold.groupby("symbol", dropna=False)["open_time"].shift(-24)
    cutoff = gold["open_time"].min() + (gold["open_time"].max() - gold["open_time"].min()) / 2
    buys = gold[gold["signal"] == "BUY"]
    train = buys[buys["is_profit_24h"].notna() & (buys["known"] < cutoff)]
    assert (scored["part"] == "train").sum() == len(train)
    assert (scored["part"] == "test").sum() == (buys["open_time"] >= cutoff).sum()
    if len(train):
        assert scored["win_probability"].between(0, 1).all()
        regime = train["z_score"].fillna(0).apply(lambda z: (z > 0) - (z < 0))
        won = train["is_profit_24h"].astype(float)
        shares = won.groupby(regime).transform("mean")
        own = scored[scored["part"] == "train"]
        assert _loss(list(zip(own["is_profit_24h"], own["win_probability"]))) <= _loss(list(zip(won, shares))) + 0.01


def test_later_candles_leave_earlier_probabilities_alone(spark, data_root):
    gold = inputs.gold(spark, f"{data_root}/sf0.01")
    cutoff, end = dt.datetime(2025, 3, 20), dt.datetime(2025, 3, 30)
    silver = inputs.silver(spark, f"{data_root}/sf0.01").where(F.col("open_time") < F.lit(end))
    found = []
    for table in (gold, gold_trading_signal(silver)):
        signals = outcome_model.outcome_signals(table, F.lit(cutoff))
        model = outcome_model.fit_outcomes(signals)
        rows = outcome_model.score_outcomes(signals, model).where(F.col("open_time") < F.lit(end)).collect()
        found.append({(r.symbol, r.open_time): r.win_probability for r in rows})
    assert found[0] and found[0] == pytest.approx(found[1], abs=1e-9)


def test_outcomes_that_are_all_alike_or_missing(spark):
    schema = "symbol string, open_time timestamp, part string, is_profit_24h boolean, regime int"
    day = dt.datetime(2025, 1, 1)
    rows = [("A", day, "train", True, 1), ("A", day, "train", True, -1), ("A", day, "test", None, 0)]
    for signals, expected in ((rows, 1.0), (rows[2:], None)):
        table = spark.createDataFrame(signals, schema)
        model = outcome_model.fit_outcomes(table)
        assert {r.win_probability for r in outcome_model.score_outcomes(table, model).collect()} == {expected}
