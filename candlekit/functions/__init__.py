"""Shared column expressions."""

from candlekit.functions.columns import (
    FEED_PATTERN,
    HOUR_MS,
    PLAIN_DECIMAL,
    STAMP_FORMAT,
    SYMBOL_PATTERN,
    batch_name,
    batch_time_from_path,
    feed_from_path,
    hour_start_ms,
    millis_to_timestamp,
    null_safe_differs,
    rate_pct,
    round_half_up,
    safe_divide,
    strict_double,
    symbol_from_path,
    week_start,
)

__all__ = [
    "FEED_PATTERN",
    "HOUR_MS",
    "PLAIN_DECIMAL",
    "STAMP_FORMAT",
    "SYMBOL_PATTERN",
    "batch_name",
    "batch_time_from_path",
    "feed_from_path",
    "hour_start_ms",
    "millis_to_timestamp",
    "null_safe_differs",
    "rate_pct",
    "round_half_up",
    "safe_divide",
    "strict_double",
    "symbol_from_path",
    "week_start",
]
