"""Bronze: landed kline rows as they arrived, copies included.

The symbol of a bronze row is recorded only in the name of the file it landed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.functions import (
    PLAIN_DECIMAL,
    batch_time_from_path,
    feed_from_path,
    millis_to_timestamp,
    strict_double,
    symbol_from_path,
)


def scan_bronze(bronze: DataFrame) -> DataFrame:
    """All bronze rows unchanged, plus ``symbol`` and ``feed`` parsed from the file name."""
    return bronze.select(
        *schemas.BRONZE.fieldNames(),
        symbol_from_path("file_name").alias("symbol"),
        feed_from_path("file_name").alias("feed"),
    )


def bronze_from_batches(batches: DataFrame) -> DataFrame:
    """Landed batches as bronze rows: the batch name is the file's name, and its stamp the
    time of landing."""
    file_name = F.concat("batch", F.lit(".parquet"))
    return batches.select(
        *schemas.WIRE_FIELDS,
        file_name.alias("file_name"),
        batch_time_from_path(file_name).alias("landed_at"),
    )


def symbol_from_file_name(bronze: DataFrame) -> DataFrame:
    """One row per distinct landed file with the symbol its name carries (NULL if none)."""
    files = bronze.select("file_name").distinct()
    return files.select("file_name", symbol_from_path("file_name").alias("symbol"))


def type_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Typed bronze: rows with an open time, times as timestamps, prices as doubles.

    Copies of a candle in several files all stay. Text that is not a number fails the job.
    """
    return bronze.where(F.col("open_time").isNotNull()).select(
        "file_name",
        millis_to_timestamp("open_time").alias("open_time"),
        millis_to_timestamp("close_time").alias("close_time"),
        symbol_from_path("file_name").alias("symbol"),
        *[strict_double(c, c).alias(c) for c in schemas.PRICE_FIELDS],
        F.col("num_trades").cast("bigint").alias("num_trades"),
        "landed_at",
    )


def landed_batches(bronze: DataFrame) -> DataFrame:
    """Inventory of landed files: symbol, feed, batch stamp, row counts and covered hours."""
    per_file = bronze.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("open_time").alias("n_timed"),
        F.min("open_time").alias("_first"),
        F.max("open_time").alias("_last"),
        F.max("landed_at").alias("landed_at"),
    )
    return per_file.select(
        "file_name",
        symbol_from_path("file_name").alias("symbol"),
        feed_from_path("file_name").alias("feed"),
        batch_time_from_path("file_name").alias("batch_time"),
        "n_rows",
        "n_timed",
        millis_to_timestamp("_first").alias("first_open"),
        millis_to_timestamp("_last").alias("last_open"),
        "landed_at",
    )


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Per landed file: missing keys and prices, unparsable numbers, impossible candles and
    off-grid times. Never fails on bad rows; it counts them."""
    prices = [F.col(c) for c in schemas.PRICE_FIELDS]
    any_null_price = F.lit(False)
    any_bad_number = F.lit(False)
    for c in prices:
        any_null_price = any_null_price | c.isNull()
        any_bad_number = any_bad_number | (c.isNotNull() & ~c.rlike(PLAIN_DECIMAL))
    o, h, lo, cl = (F.col(c).try_cast("double") for c in ("open", "high", "low", "close"))
    parsed = o.isNotNull() & h.isNotNull() & lo.isNotNull() & cl.isNotNull()
    bad_ohlc = parsed & ((lo > F.least(o, cl)) | (h < F.greatest(o, cl)))
    off_grid = (F.pmod(F.col("open_time"), F.lit(3_600_000)) != 0) | (
        F.col("close_time") != F.col("open_time") + F.lit(3_599_999)
    )
    per_file = bronze.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("open_time").isNull()).alias("null_open_time"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(any_null_price).alias("null_price"),
        F.count_if(any_bad_number).alias("bad_number"),
        F.count_if(F.coalesce(bad_ohlc, F.lit(False))).alias("bad_ohlc"),
        F.count_if(F.coalesce(off_grid, F.lit(False))).alias("off_grid"),
    )
    return per_file.select(
        "file_name",
        symbol_from_path("file_name").alias("symbol"),
        feed_from_path("file_name").alias("feed"),
        "n_rows", "null_open_time", "null_close", "null_price", "bad_number", "bad_ohlc",
        "off_grid",
    )


def feed_coverage(bronze: DataFrame) -> DataFrame:
    """Per symbol and feed: files, rows and distinct hours landed, and the span covered."""
    tagged = scan_bronze(bronze).where(
        F.col("symbol").isNotNull() & F.col("feed").isNotNull() & F.col("open_time").isNotNull()
    )
    agg = tagged.groupBy("symbol", "feed").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("open_time").alias("n_hours"),
        F.min("open_time").alias("_first"),
        F.max("open_time").alias("_last"),
    )
    return agg.select(
        "symbol", "feed", "n_files", "n_rows", "n_hours",
        millis_to_timestamp("_first").alias("first_open"),
        millis_to_timestamp("_last").alias("last_open"),
    )


def landing_delay_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Seconds from a candle's close to its landing, per feed: approximate p50 / p90 / p99
    (rank error at most 1/accuracy of the group) with exact count and maximum."""
    delay = (
        F.unix_micros("landed_at") - (F.col("close_time") + F.lit(1)) * F.lit(1000)
    ).cast("double") / F.lit(1_000_000.0)
    rows = bronze.where(F.col("close_time").isNotNull()).select(
        feed_from_path("file_name").alias("feed"), delay.alias("delay_s")
    )
    agg = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return agg.select(
        "feed", "n",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
        "max_delay_s",
    )
