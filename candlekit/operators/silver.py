"""Silver: one typed candle per (symbol, open_time), and the checks built on it.

A silver series holds at most one row per hour per symbol, so one symbol's series is
bounded by its time span (8,760 rows a year) however many copies landed; windows that
partition by symbol therefore never see an outsized group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.functions import HOUR_MS
from candlekit.operators.bronze import type_bronze_rows

KEY = ("symbol", "open_time")


def completeness_rank() -> Column:
    """A struct whose maximum is the most complete copy of a candle.

    Fields follow the dedup order: num_trades, volume, close, high, low, open,
    quote_volume, close_time. Struct ordering puts NULL below any value, so ``max`` reads
    as "each descending, NULLs last"; copies equal in all fields are whole-row equal.
    """
    return F.struct(*[F.col(c) for c in schemas.COMPLETENESS_ORDER])


def dedup_candles(typed: DataFrame) -> DataFrame:
    """Collapse typed copies to the most complete one per (symbol, open_time), with the
    number of copies. One hash-partitioned aggregation keyed by symbol and hour; a partial
    aggregation before the shuffle folds copies that share a task."""
    agg = typed.groupBy(*KEY).agg(
        F.max(completeness_rank()).alias("_best"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "open_time",
        F.col("_best.close_time").alias("close_time"),
        "symbol",
        *[F.col(f"_best.{c}").alias(c) for c in schemas.PRICE_FIELDS],
        F.col("_best.num_trades").alias("num_trades"),
        "copies",
    )


def fact_ohlcv(bronze: DataFrame) -> DataFrame:
    """The silver model: drop rows without open time, type, deduplicate, 10 columns."""
    return dedup_candles(type_bronze_rows(bronze)).select(*schemas.SILVER_COLUMNS)


def conflicting_copies(typed: DataFrame) -> DataFrame:
    """Candles whose landed copies disagree, with the close of the copy silver keeps."""
    version = F.struct(
        "open", "high", "low", "close", "volume", "quote_volume", "num_trades"
    )
    agg = typed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min("num_trades").alias("min_trades"),
        F.max("num_trades").alias("max_trades"),
        F.max(completeness_rank()).alias("_best"),
    )
    return agg.where(F.col("versions") > 1).select(
        "symbol", "open_time", "copies", "versions", "min_trades", "max_trades",
        F.col("_best.close").alias("kept_close"),
    )


def tracked_symbols(markets: DataFrame) -> DataFrame:
    """Symbols of the configured universe."""
    return markets.where(F.col("tracked")).select("symbol").distinct()


def select_symbols(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Rows whose symbol is a tracked market, matched exactly; NULL symbols drop out.

    A left-semi join: the planner broadcasts the universe when its measured size is under
    the broadcast threshold and falls back to a shuffled join beyond it.
    """
    return df.join(tracked_symbols(markets), on="symbol", how="left_semi").select(*df.columns)


def first_candles(
    silver: DataFrame, start=None, end=None, limit: int = 1000
) -> DataFrame:
    """The earliest ``limit`` candles per symbol (NULL included) with open time in
    [start, end], both inclusive; no bound when ``start`` / ``end`` is None.

    The limit is per symbol: a ranked window whose limit Spark applies before and after the
    shuffle.
    """
    rows = silver
    if start is not None:
        rows = rows.where(F.col("open_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("open_time") <= F.lit(end).cast("timestamp"))
    w = Window.partitionBy("symbol").orderBy("open_time")
    ranked = rows.select("symbol", "open_time", "close", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= limit).select(
        "symbol", "open_time", "close", F.col("rank").cast("int").alias("rank")
    )


def missing_hours(silver: DataFrame) -> DataFrame:
    """Maximal runs of whole hours with no candle strictly inside each symbol's series.

    Consecutive candles a < b leave the whole hours strictly between them missing; runs
    that touch across an off-grid candle are merged, so each output row is maximal.
    """
    w = Window.partitionBy("symbol").orderBy("open_time")
    ms = F.unix_millis("open_time")
    pairs = silver.where(F.col("symbol").isNotNull()).select(
        "symbol", ms.alias("a"), F.lead(ms).over(w).alias("b")
    )
    hour = F.lit(HOUR_MS)
    first_missing = F.floor(F.col("a") / hour) * hour + hour
    last_missing = F.ceil(F.col("b") / hour) * hour - hour
    gaps = pairs.where(F.col("b").isNotNull()).select(
        "symbol", first_missing.alias("s"), last_missing.alias("e")
    ).where(F.col("s") <= F.col("e"))
    wg = Window.partitionBy("symbol").orderBy("s")
    starts_run = F.coalesce(F.lag("e").over(wg) + hour != F.col("s"), F.lit(True))
    islands = gaps.select(
        "symbol", "s", "e", starts_run.cast("int").alias("_new")
    ).select(
        "symbol", "s", "e",
        F.sum("_new").over(wg.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
    )
    runs = islands.groupBy("symbol", "_run").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    return runs.select(
        "symbol",
        F.timestamp_millis("s").alias("gap_start"),
        F.timestamp_millis("e").alias("gap_end"),
        ((F.col("e") - F.col("s")) / hour + 1).cast("bigint").alias("n_hours"),
    )


def refetch_plan(gaps: DataFrame, max_hours: int = 1000) -> DataFrame:
    """Split each gap, from its first hour on, into request windows of at most
    ``max_hours`` hours; only the last window of a gap may be shorter."""
    n_windows = F.ceil(F.col("n_hours") / F.lit(max_hours)).cast("int")
    windows = gaps.select(
        "symbol",
        F.unix_millis("gap_start").alias("_start"),
        "n_hours",
        F.explode(F.sequence(F.lit(0), n_windows - 1)).alias("_k"),
    )
    n = F.least(F.lit(max_hours).cast("bigint"), F.col("n_hours") - F.col("_k") * max_hours)
    start = F.col("_start") + F.col("_k").cast("bigint") * F.lit(max_hours * HOUR_MS)
    return windows.select(
        "symbol",
        start.alias("request_start"),
        (start + (n - 1) * F.lit(HOUR_MS)).alias("request_end"),
        n.cast("bigint").alias("n_hours"),
    )


def symbol_reconciliation(
    markets: DataFrame, silver: DataFrame, trades: DataFrame
) -> DataFrame:
    """Markets entries against candle and tick presence, per symbol.

    Each side is first reduced to one row per symbol (trade ids are counted distinct with a
    partial aggregation keyed by symbol and trade id, so a hot symbol is spread over many
    tasks); the three small per-symbol tables are then joined.
    """
    m = markets.select(
        "symbol", F.lit(True).alias("in_markets"), "tracked", "status"
    ).dropDuplicates(["symbol"])
    s = silver.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.min("open_time").alias("first_candle"),
        F.max("open_time").alias("last_candle"),
    )
    t = trades.groupBy("symbol").agg(F.count_distinct("trade_id").alias("trade_count"))
    joined = m.join(s, "symbol", "full_outer").join(t, "symbol", "full_outer")
    return joined.select(
        "symbol",
        F.coalesce("in_markets", F.lit(False)).alias("in_markets"),
        "tracked",
        "status",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("trade_count", F.lit(0)).cast("bigint").alias("trade_count"),
        "first_candle",
        "last_candle",
    )
