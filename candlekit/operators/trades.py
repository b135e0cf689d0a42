"""Raw ticks: redelivery dedup, hourly candles, arrival lag and lateness impact.

Ticks are the largest table and one symbol can hold a large share of them. Every shuffle
here is keyed by symbol and trade ids or hour, never by symbol alone, so a hot
symbol spreads over many tasks; per-symbol reports aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.functions import HOUR_MS, hour_start_ms, rate_pct

# Exact type of prices and sizes: 16 decimal places and sums up to 10**22.
EXACT = "decimal(38,16)"


def _dec(c: str) -> Column:
    return F.col(c).cast(EXACT)


def _quote_size() -> Column:
    """The recorded quote size, else price times quantity. The product is taken of doubles,
    which hold more than the eight places that either side carries at any size, and is exact
    from then on, so sums do not depend on the order of rows."""
    product = F.col("price").cast("double") * F.col("qty").cast("double")
    return F.coalesce(_dec("quote_qty"), product.cast(EXACT))


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id): the earliest delivery, plus the number of copies."""
    first = F.min(
        F.struct("received_at", "price", "qty", "quote_qty", "trade_time", "is_buyer_maker")
    )
    agg = trades.groupBy("symbol", "trade_id").agg(
        first.alias("_f"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "trade_id", "symbol",
        *[F.col(f"_f.{c}").alias(c) for c in ("price", "qty", "quote_qty", "trade_time", "is_buyer_maker", "received_at")],
        "copies",
    )


def unique_trades(trades: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id) with its earliest arrival time ``first_received``.

    An exchange numbers a symbol's trades as they happen. So blocks of 1,024 ids are kept
    together: an hour's trades then lie in few tasks, which sum most of them before a shuffle by
    hour. Copies of a trade have the same id and meet in one task, whatever their times.
    """
    blocks = trades.withColumn("_block", F.shiftright("trade_id", 10)).repartition("symbol", "_block")
    agg = blocks.groupBy("symbol", "_block", "trade_id").agg(
        F.min(F.struct("received_at", "price", "qty", "quote_qty", "trade_time", "is_buyer_maker")).alias("_f")
    )
    return agg.select(
        "symbol", "trade_id",
        *[F.col(f"_f.{c}").alias(c) for c in ("price", "qty", "quote_qty", "trade_time", "is_buyer_maker")],
        F.col("_f.received_at").alias("first_received"),
    )


def _candle_aggs(keep: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates of one hourly candle over the rows where ``keep`` holds (all if None)."""

    def only(c: Column) -> Column:
        return c if keep is None else F.when(keep, c)

    price, qty = _dec("price"), _dec("qty")
    quote = _quote_size()
    taker = F.col("is_buyer_maker") == F.lit(False)
    order = F.struct("trade_time", "trade_id", price.alias("p"))
    return [
        F.min(only(order)).alias(f"{prefix}_first"),
        F.max(only(order)).alias(f"{prefix}_last"),
        F.max(only(price)).alias(f"{prefix}high"),
        F.min(only(price)).alias(f"{prefix}low"),
        F.sum(only(qty)).alias(f"{prefix}volume"),
        F.sum(only(quote)).alias(f"{prefix}quote_volume"),
        F.count(only(F.lit(1))).alias(f"{prefix}num_trades"),
        F.sum(only(F.when(taker, qty))).alias(f"{prefix}_tb_base"),
        F.sum(only(F.when(taker, quote))).alias(f"{prefix}_tb_quote"),
    ]


def _candle_columns(prefix: str = "") -> list[Column]:
    zero = F.lit(0).cast("double")
    return [
        F.col(f"{prefix}_first.p").cast("double").alias(f"{prefix}open"),
        F.col(f"{prefix}high").cast("double").alias(f"{prefix}high"),
        F.col(f"{prefix}low").cast("double").alias(f"{prefix}low"),
        F.col(f"{prefix}_last.p").cast("double").alias(f"{prefix}close"),
        F.col(f"{prefix}volume").cast("double").alias(f"{prefix}volume"),
        F.col(f"{prefix}quote_volume").cast("double").alias(f"{prefix}quote_volume"),
        F.col(f"{prefix}num_trades").cast("bigint").alias(f"{prefix}num_trades"),
        F.coalesce(F.col(f"{prefix}_tb_base").cast("double"), zero).alias(f"{prefix}taker_buy_base"),
        F.coalesce(F.col(f"{prefix}_tb_quote").cast("double"), zero).alias(f"{prefix}taker_buy_quote"),
    ]


def hourly_candles(unique: DataFrame) -> DataFrame:
    """Hourly OHLCV candles per symbol from one row per trade.

    open / close are the first and last price by (trade_time, trade_id); sizes are summed
    as exact decimals, so the result does not depend on row order; quote size falls back to
    price * qty; taker-buy sums cover trades whose buyer was not the maker.
    """
    staged = unique.withColumn("_hour", hour_start_ms("trade_time"))
    agg = staged.groupBy("symbol", "_hour").agg(*_candle_aggs())
    return agg.select(
        "symbol",
        F.timestamp_millis("_hour").alias("open_time"),
        F.timestamp_millis(F.col("_hour") + F.lit(HOUR_MS - 1)).alias("close_time"),
        *_candle_columns(),
    )


def hourly_candles_from_trades(trades: DataFrame) -> DataFrame:
    """Hourly candles from raw ticks, counting each redelivered trade once."""
    return hourly_candles(unique_trades(trades))


def trade_arrival_lag_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: approximate p50 / p99 / p99.9 of the lag from trade time to first
    receipt, with exact count, maximum and share over one minute."""
    lag = (F.unix_micros("first_received") - F.col("trade_time") * 1000) / F.lit(1000.0)
    rows = unique_trades(trades).select("symbol", lag.alias("lag_ms"))
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_ms", [0.5, 0.99, 0.999], accuracy).alias("_q"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > 60_000).alias("_late"),
    )
    return agg.select(
        "symbol", "n",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"), F.col("_q")[2].alias("p999_ms"),
        "max_lag_ms",
        rate_pct(F.col("_late"), F.col("n")).alias("late_pct"),
    )


def late_trade_impact(trades: DataFrame, cutoff_hours: int = 2) -> DataFrame:
    """Candles that change when trades arriving more than ``cutoff_hours`` after their
    hour ends are ignored.

    Both the full and the on-time candle come from one aggregation with conditional
    aggregates, so no join is needed. Any late trade raises the full trade count above the
    on-time one, so exactly the hours holding a late trade differ.
    """
    unique = unique_trades(trades).withColumn("_hour", hour_start_ms("trade_time"))
    late = F.unix_micros("first_received") > (F.col("_hour") + F.lit(HOUR_MS * (1 + cutoff_hours))) * 1000
    staged = unique.withColumn("_late", late)
    agg = staged.groupBy("symbol", "_hour").agg(
        F.count_if("_late").alias("late_trades"),
        F.count(F.lit(1)).alias("full_num_trades"),
        F.count_if(~F.col("_late")).alias("_on_time_n"),
        F.max(F.struct("trade_time", "trade_id", _dec("price").alias("p"))).alias("_full_last"),
        F.max(F.when(~F.col("_late"), F.struct("trade_time", "trade_id", _dec("price").alias("p")))).alias("_ot_last"),
    )
    return agg.where(F.col("late_trades") > 0).select(
        "symbol",
        F.timestamp_millis("_hour").alias("open_time"),
        "late_trades",
        "full_num_trades",
        F.when(F.col("_on_time_n") > 0, F.col("_on_time_n")).cast("bigint").alias("on_time_num_trades"),
        F.col("_full_last.p").cast("double").alias("full_close"),
        F.col("_ot_last.p").cast("double").alias("on_time_close"),
    )


def candle_reconciliation(silver: DataFrame, tick_candles: DataFrame) -> DataFrame:
    """Landed candles against candles rebuilt from ticks, per symbol and hour.

    Both sides hold at most one row per (symbol, hour), so the full outer join is keyed and
    evenly spread."""
    s = silver.where(F.col("symbol").isNotNull()).select(
        "symbol", "open_time",
        F.col("num_trades").alias("silver_trades"), F.col("close").alias("silver_close"),
        F.lit(True).alias("_s"),
    )
    t = tick_candles.select(
        "symbol", "open_time",
        F.col("num_trades").alias("tick_trades"), F.col("close").alias("tick_close"),
        F.lit(True).alias("_t"),
    )
    j = s.join(t, ["symbol", "open_time"], "full_outer")
    return j.select(
        "symbol", "open_time",
        F.coalesce("_s", F.lit(False)).alias("in_silver"),
        F.coalesce("_t", F.lit(False)).alias("in_ticks"),
        "silver_trades", "tick_trades", "silver_close", "tick_close",
        (
            F.try_divide(F.col("tick_close") - F.col("silver_close"), F.col("silver_close"))
            * F.lit(100.0)
        ).alias("close_gap_pct"),
    )
