"""Fixed schemas of every layer. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 12 positional fields of one exchange kline, in wire order.
WIRE_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "num_trades",
    "taker_buy_base",
    "taker_buy_quote",
    "ignore",
)
WIRE_INTEGER_FIELDS = ("open_time", "close_time", "num_trades")

WIRE = StructType(
    [
        StructField(name, LongType() if name in WIRE_INTEGER_FIELDS else StringType())
        for name in WIRE_FIELDS
    ]
)

# Landed bronze rows: the wire fields, then the facts of the file they landed in.
BRONZE = StructType(
    WIRE.fields
    + [StructField("file_name", StringType()), StructField("landed_at", TimestampType())]
)

# Raw exchange responses, one row per landed HTTP reply.
PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("symbol", StringType()),
        StructField("feed", StringType()),
        StructField("request_start", LongType()),
        StructField("request_end", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status_code", IntegerType()),
        StructField("payload", StringType()),
    ]
)

# Raw ticks from the trade stream.
TRADES = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("symbol", StringType()),
        StructField("price", StringType()),
        StructField("qty", StringType()),
        StructField("quote_qty", StringType()),
        StructField("trade_time", LongType()),
        StructField("is_buyer_maker", BooleanType()),
        StructField("received_at", TimestampType()),
    ]
)

# The symbol universe.
MARKETS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("base_asset", StringType()),
        StructField("quote_asset", StringType()),
        StructField("status", StringType()),
        StructField("listed_at", TimestampType()),
        StructField("delisted_at", TimestampType()),
        StructField("tick_size", StringType()),
        StructField("tracked", BooleanType()),
    ]
)

PRICE_FIELDS = ("open", "high", "low", "close", "volume", "quote_volume")

# Silver: one typed candle per (symbol, open_time).
SILVER = StructType(
    [
        StructField("open_time", TimestampType()),
        StructField("close_time", TimestampType()),
        StructField("symbol", StringType()),
    ]
    + [StructField(name, DoubleType()) for name in PRICE_FIELDS]
    + [StructField("num_trades", LongType())]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

HORIZONS = (7, 24, 168)

# Gold: silver's first 8 columns, indicators, signal, forward prices, returns and flags.
GOLD = StructType(
    [f for f in SILVER.fields if f.name not in ("quote_volume", "num_trades")]
    + [
        StructField("ma7", DoubleType()),
        StructField("ma20", DoubleType()),
        StructField("z_score", DoubleType()),
        StructField("golden_cross", BooleanType()),
        StructField("death_cross", BooleanType()),
        StructField("signal", StringType()),
    ]
    + [StructField(f"price_after_{n}h", DoubleType()) for n in HORIZONS]
    + [StructField(f"return_pct_{n}h", DoubleType()) for n in HORIZONS]
    + [StructField(f"is_profit_{n}h", BooleanType()) for n in HORIZONS]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD.fields)

# Shared events table used as a stand-in trade feed.
EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

# Dedup order for copies of one candle: the most complete copy first.
COMPLETENESS_ORDER = (
    "num_trades",
    "volume",
    "close",
    "high",
    "low",
    "open",
    "quote_volume",
    "close_time",
)
