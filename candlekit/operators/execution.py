"""Prices a trader could have had: the first trade after a candle closes.

Trades are reduced to the first of each hour before they meet the signals. A search forward in
time then passes over one row an hour, however many trades a coin has, and only moments inside
an hour look at that hour's own trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions import HOUR_MS, hour_start_ms
from candlekit.operators.signals import series_window
from candlekit.operators.trades import EXACT, unique_trades


def first_trades_after(moments: DataFrame, trades: DataFrame) -> DataFrame:
    """(symbol, moment, trade_time, price) for every distinct row of ``moments`` (symbol,
    moment in epoch ms) that a trade of the symbol follows.

    That is the first later trade by (trade_time, trade_id), however long it takes. Of
    redelivered trades the first delivery counts.
    """
    found = F.struct("trade_time", "trade_id", F.col("price").cast(EXACT).cast("double").alias("price"))
    unique = unique_trades(trades).select(
        "symbol", F.coalesce(hour_start_ms("trade_time"), F.lit(0)).alias("hour"), found.alias("trade")
    )
    asked = moments.where("symbol is not null and moment is not null").select("symbol", "moment").distinct()

    own_hour = asked.where(F.pmod(F.col("moment") + 1, F.lit(HOUR_MS)) != 0)
    within = own_hour.withColumn("hour", hour_start_ms("moment")).join(unique, ["symbol", "hour"])
    within = within.where("trade.trade_time > moment").groupBy("symbol", "moment").agg(F.min("trade").alias("near"))

    none = F.lit(None)
    openings = unique.where("symbol is not null").groupBy("symbol", "hour").agg(F.min("trade").alias("trade"))
    timeline = openings.select(
        "symbol", F.col("trade.trade_time").alias("time"), none.cast("bigint").alias("moment"), "trade"
    ).unionByName(asked.select("symbol", F.col("moment").alias("time"), "moment"), allowMissingColumns=True)
    #: backwards in time, and a trade at the very moment comes after it, since it is not later
    back = Window.partitionBy("symbol").orderBy(F.desc("time"), F.col("moment").isNull())
    later = timeline.withColumn("far", F.last("trade", ignorenulls=True).over(back)).where("moment is not null")

    both = later.select("symbol", "moment", "far").join(within, ["symbol", "moment"], "left")
    first = both.select("symbol", "moment", F.least("near", "far").alias("trade")).where("trade is not null")
    return first.select("symbol", "moment", "trade.trade_time", "trade.price")


def signal_execution_prices(gold: DataFrame, trades: DataFrame, horizon: int = 24) -> DataFrame:
    """Each BUY with the trades that could have opened it and closed it ``horizon`` candles
    later, and the return between them beside the one from close to close.

    Entry and exit are the first trades after their candle's close. They are NULL where no
    trade followed, the candle is missing or it has no close time.
    """
    close_ms = F.unix_millis("close_time")
    buys = gold.select(
        "symbol", "open_time", "close", "signal", F.col(f"return_pct_{horizon}h").alias("candle_return_pct"),
        close_ms.alias("entry"), F.lead(close_ms, horizon).over(series_window()).alias("exit"),
    ).where(F.col("signal") == "BUY")
    moments = buys.select("symbol", F.explode(F.array("entry", "exit")).alias("moment"))
    priced = first_trades_after(moments, trades)
    for name in ("entry", "exit"):
        trade = priced.select(
            "symbol", F.col("moment").alias(name), F.timestamp_millis("trade_time").alias(f"{name}_time"),
            F.col("price").alias(f"{name}_price"),
        )
        buys = buys.join(trade, ["symbol", name], "left")
    return buys.select(
        "symbol", "open_time", "close", "entry_time", "entry_price", "exit_time", "exit_price",
        _change_pct(F.col("entry_price"), F.col("exit_price")).alias("traded_return_pct"), "candle_return_pct",
    )


def _change_pct(before: Column, after: Column) -> Column:
    return F.try_divide(after - before, before) * 100
