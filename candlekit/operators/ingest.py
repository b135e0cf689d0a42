"""Landing loads: turn decoded exchange pages into bronze batches.

The loaders ask the exchange for fixed open-time ranges; here the same selections run over
the landed pages. ``as_of`` is always a parameter or derived from the data, never the
clock. Every selection is keyed by (symbol, run) or (symbol, run, hour), so it spreads
evenly however many symbols there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.functions import batch_name
from candlekit.operators.silver import tracked_symbols

BATCH_COLUMNS = ("symbol",) + schemas.WIRE_FIELDS + ("feed", "batch")
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _tracked(decoded: DataFrame, markets: DataFrame) -> DataFrame:
    return decoded.join(tracked_symbols(markets), on="symbol", how="left_semi")


def ingest_backfill(
    decoded: DataFrame, markets: DataFrame, as_of=None, days: int = 365, pages: DataFrame = None
) -> DataFrame:
    """A backfill batch: tracked symbols' backfill candles opening in
    [as_of - days, as_of] from pages fetched at or before ``as_of``.

    Copies from retried or twice-landed pages collapse; copies that differ (an unfinished
    candle and its later form) both stay. ``as_of`` defaults to the latest fetch time of a
    backfill page (of ``pages`` when given, else of the decoded rows).
    """
    rows = decoded.where(F.col("feed") == "backfill")
    if as_of is None:
        source = (pages if pages is not None else decoded).where(F.col("feed") == "backfill")
        as_of_col = source.select(F.max("fetched_at")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    hi = F.unix_millis(as_of_col)
    lo = hi - F.lit(days * DAY_MS)
    kept = _tracked(rows, markets).where(
        (F.col("fetched_at") <= as_of_col) & F.col("open_time").between(lo, hi)
    )
    distinct = kept.select("symbol", *schemas.WIRE_FIELDS).distinct()
    return distinct.select(
        "symbol", *schemas.WIRE_FIELDS,
        F.lit("backfill").alias("feed"),
        batch_name("symbol", "backfill", as_of_col).alias("batch"),
    )


def _latest_copy_order():
    return [F.col("fetched_at").desc(), F.col("page_id").desc()]


def ingest_hourly(decoded_with_request: DataFrame, markets: DataFrame) -> DataFrame:
    """Each hourly run's candle: per tracked symbol and run (``as_of`` = request end), the
    candle with the smallest open time in [as_of - 1 h, as_of]. When the run's pages
    disagree on it, the copy fetched last wins, then the higher page id."""
    rows = _tracked(decoded_with_request.where(F.col("feed") == "incremental"), markets)
    in_range = rows.where(
        F.col("open_time").between(F.col("request_end") - F.lit(HOUR_MS), F.col("request_end"))
    )
    w = Window.partitionBy("symbol", "request_end").orderBy(
        F.col("open_time").asc(), *_latest_copy_order()
    )
    first = in_range.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") == 1)
    as_of = F.timestamp_millis("request_end")
    return first.select(
        "symbol", *schemas.WIRE_FIELDS,
        F.lit("incremental").alias("feed"),
        batch_name("symbol", "incremental", as_of).alias("batch"),
    )


def ingest_daily_repair(decoded_with_request: DataFrame, markets: DataFrame) -> DataFrame:
    """Each daily repair run: per tracked symbol and run, every distinct candle opening in
    [as_of - 24 h, as_of]; the copy fetched last (then the higher page id) wins."""
    rows = _tracked(decoded_with_request.where(F.col("feed") == "daily_backup"), markets)
    in_range = rows.where(
        F.col("open_time").between(F.col("request_end") - F.lit(24 * HOUR_MS), F.col("request_end"))
    )
    w = Window.partitionBy("symbol", "request_end", "open_time").orderBy(*_latest_copy_order())
    latest = in_range.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") == 1)
    as_of = F.timestamp_millis("request_end")
    return latest.select(
        "symbol", *schemas.WIRE_FIELDS,
        F.lit("daily_backup").alias("feed"),
        batch_name("symbol", "daily_backup", as_of).alias("batch"),
    )


def union_feeds(*batches: DataFrame) -> DataFrame:
    """Concatenate landed batches by column name; a candle delivered twice appears twice."""
    out = batches[0].select(*BATCH_COLUMNS)
    for b in batches[1:]:
        out = out.unionByName(b.select(*BATCH_COLUMNS))
    return out


def typed_page_rows(decoded: DataFrame) -> DataFrame:
    """Decoded page rows typed like silver, symbol taken from the page as given."""
    from candlekit.functions import millis_to_timestamp, strict_double

    return decoded.where(F.col("open_time").isNotNull()).select(
        millis_to_timestamp("open_time").alias("open_time"),
        millis_to_timestamp("close_time").alias("close_time"),
        "symbol",
        *[strict_double(c, c).alias(c) for c in schemas.PRICE_FIELDS],
        F.col("num_trades").cast("bigint").alias("num_trades"),
    )


def silver_from_pages(decoded: DataFrame) -> DataFrame:
    """Silver-shaped candles straight from decoded pages: type and keep the most complete
    copy per (symbol, open_time), as the silver model does."""
    from candlekit.operators.silver import dedup_candles

    return dedup_candles(typed_page_rows(decoded)).select(*schemas.SILVER_COLUMNS)
