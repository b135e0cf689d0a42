"""Fixed-schema readers and table writers."""

from candlekit.sources.tables import (
    months_in,
    read_bronze,
    read_events,
    read_landed_files,
    read_markets,
    month_of,
    read_pages,
    read_series_months,
    read_series_table,
    read_table,
    read_trades,
    replace_landed_files,
    replace_months,
    stream_landed_files,
    table_path,
    write_landed_files,
    write_series_table,
)

__all__ = [
    "months_in",
    "read_bronze",
    "read_events",
    "read_landed_files",
    "read_markets",
    "month_of",
    "read_pages",
    "read_series_months",
    "read_series_table",
    "read_table",
    "read_trades",
    "replace_landed_files",
    "replace_months",
    "table_path",
    "write_landed_files",
    "write_series_table",
]
