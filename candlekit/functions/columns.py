"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The symbol is the first run of capitals followed by USDT and an underscore in a landed
# file's name; the pattern has no digits, so a leading multiplier such as 1000 is dropped.
SYMBOL_PATTERN = r"([A-Z]+USDT)_"

# Feed names and the yyyyMMdd_HHmm stamp that end every landed bronze file name.
FEED_PATTERN = r"_(backfill|incremental|daily_backup|manual)_([0-9]{8}_[0-9]{4})[.]parquet$"

# Format of the batch stamp in file and batch names.
STAMP_FORMAT = "yyyyMMdd_HHmm"

# A plain decimal number as prices and sizes arrive on the wire.
PLAIN_DECIMAL = r"^-?[0-9]+([.][0-9]+)?$"

HOUR_MS = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_from_path(path: str | Column, pattern: str = SYMBOL_PATTERN) -> Column:
    """Group 1 of the first match of ``pattern`` in a file path, or NULL when none matches."""
    return F.nullif(F.regexp_extract(_col(path), pattern, 1), F.lit(""))


def feed_from_path(path: str | Column) -> Column:
    """The feed named at the end of a landed bronze file name, or NULL."""
    return F.nullif(F.regexp_extract(_col(path), FEED_PATTERN, 1), F.lit(""))


def batch_time_from_path(path: str | Column) -> Column:
    """The batch stamp at the end of a landed bronze file name as a UTC timestamp, or NULL."""
    stamp = F.nullif(F.regexp_extract(_col(path), FEED_PATTERN, 2), F.lit(""))
    return F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT))


def millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c))


def strict_double(c: str | Column, name: str | None = None) -> Column:
    """Decimal text to DOUBLE; NULL stays NULL and text that is not a number fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    c = _col(c)
    # The cast also takes type suffixes, as in 1.5d, and drops control characters at the ends.
    parsed = F.when(~c.rlike(r"[dDfF][\x00-\x20\x7F]*$"), c.try_cast("double"))
    label = name or "value"
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{label} is not a number: "), c)),
    ).otherwise(parsed)


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(a, b)


def round_half_up(c: Column, places: int) -> Column:
    """Round to ``places`` decimals with halves going away from zero."""
    return F.round(c, places)


def rate_pct(hits: Column, total: Column) -> Column:
    """``100 * hits / total`` as a double, NULL when ``total`` is zero."""
    return F.try_divide(hits.cast("double") * F.lit(100.0), total.cast("double"))


def week_start(ts: str | Column) -> Column:
    """The Monday (as a DATE) of the UTC week holding ``ts``."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def hour_start_ms(ms: str | Column) -> Column:
    """Epoch ms floored to the start of its hour."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(HOUR_MS))


def batch_name(symbol: str | Column, feed: str, as_of: Column) -> Column:
    """Lineage label ``{symbol}_{feed}_{yyyyMMdd_HHmm}`` of a landed batch."""
    return F.concat_ws("_", _col(symbol), F.lit(feed), F.date_format(as_of, STAMP_FORMAT))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair of columns differs, NULL counting as equal to NULL."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
