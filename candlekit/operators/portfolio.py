"""One account that follows every signal, day by day, beside simply holding all coins.

What the account can spend on a BUY depends on all its trades before, so these are replayed in
order. Only trades that take effect come to that one task, some 120 a coin and year. Everything
that grows with the candles stays spread by coin.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.operators.reports import BUY, SELL
from candlekit.operators.signals import series_window


def effective_trades(candles: DataFrame) -> DataFrame:
    """(symbol, open_time, close, buys): each BUY of a coin not held and each SELL of a held one."""
    before = F.lag("signal", 1, SELL).over(series_window())
    signals = candles.where(F.col("signal").isin(BUY, SELL)).withColumn("before", before)
    return signals.where("signal != before").select(
        "symbol", "open_time", "close", (F.col("signal") == BUY).alias("buys")
    )


def account_after(trades: DataFrame, cash: float, share: float) -> DataFrame:
    """(symbol, open_time, place, units, cash) after each trade: the units then held of its coin,
    and the account's cash. Of trades at one time SELLs come first, then the order is by symbol."""

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, held, place = cash, {}, 0
        for batch in batches:
            units, after = [], []
            for symbol, close, buys in zip(*(batch.column(c).to_pylist() for c in ("symbol", "close", "buys")), strict=True):
                if buys:
                    held[symbol] = left * share / close
                    left -= left * share
                else:
                    left += held.pop(symbol) * close
                units.append(held.get(symbol, 0.0))
                after.append(left)
            places = pa.array(range(place, place + len(units)), pa.int64())
            place += len(units)
            yield pa.record_batch(
                [batch.column("symbol"), batch.column("open_time"), places, pa.array(units, pa.float64()), pa.array(after, pa.float64())],
                names=["symbol", "open_time", "place", "units", "cash"],
            )

    in_order = trades.repartition(1).sortWithinPartitions("open_time", "buys", "symbol")
    return in_order.mapInArrow(replay, "symbol string, open_time timestamp, place bigint, units double, cash double")


def portfolio_backtest(gold: DataFrame, cash: float = 10_000.0, share: float = 0.1) -> DataFrame:
    """One row per UTC date from the first candle to the last, days without candles too.

    The account starts with ``cash`` and trades at each signal's close, without fees. A BUY of a
    coin not held spends ``share`` of the cash then left, a SELL turns the whole holding into
    cash, and other signals do nothing. ``value`` is its cash and its ``n_held`` coins at their
    latest closes when the day ends. ``hold_value`` is what the same start is worth if split
    equally over all coins, each bought at its first close. Candles without a symbol or a
    positive close take no part.
    """
    candles = gold.where("symbol is not null and close > 0 and not isnan(close)").select(
        "symbol", "open_time", "close", "signal", F.to_date("open_time").alias("day")
    )
    after = account_after(effective_trades(candles), cash, share)
    traded = after.groupBy("symbol", F.to_date("open_time").alias("day")).agg(
        F.max_by("units", "place").alias("units"), F.max(F.struct("place", "cash")).alias("account")
    )
    daily = candles.groupBy("symbol", "day").agg(
        F.max_by("close", "open_time").alias("close"), F.min_by("close", "open_time").alias("opening")
    )
    table = daily.agg(F.max("day").alias("end"), F.count_distinct("symbol").alias("coins"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    known = daily.join(traded, ["symbol", "day"], "left").crossJoin(F.broadcast(table)).select(
        "day", "close", "account", "coins",
        F.coalesce(F.last("units", ignorenulls=True).over(by_day), F.lit(0.0)).alias("units"),
        F.first("opening").over(by_day).alias("first_close"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "end").alias("until"),
    )
    # A coin's latest close holds until the day before its next one.
    each_day = known.select(
        F.posexplode(F.sequence("day", "until")).alias("later", "day"), "close", "account", "coins", "units", "first_close"
    )
    totals = each_day.groupBy("day").agg(
        F.count_if(F.col("units") > 0).alias("n_held"), F.sum(F.col("units") * F.col("close")).alias("holdings"),
        F.sum(F.col("close") / F.col("first_close")).alias("growth"), 
        (F.max("coins") - F.count("*")).alias("waiting"), F.max("coins").alias("coins"),
        F.max(F.when(F.col("later") == 0, F.col("account")))["cash"].alias("cash"),
    )
    left = F.coalesce(F.last("cash", ignorenulls=True).over(Window.orderBy("day")), F.lit(cash))  # a row a day
    return totals.select(
        "day", "n_held", left.alias("cash"), (left + F.col("holdings")).alias("value"),
        (F.lit(cash) * (F.col("growth") + F.col("waiting")) / F.col("coins")).alias("hold_value"),
    )
