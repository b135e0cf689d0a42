"""Live alerts over candles that land one by one. Rows are made up for the tests."""

import datetime as dt
from math import sin
from candlekit.operators.signals import gold_trading_signal
from candlekit.operators.silver import fact_ohlcv
from candlekit.streaming import alerts
from tests.duckdb_compare import compare

HOUR = 3_600_000
START = 1_735_689_600_000


def row(symbol, hour, landed, close=None, trades=10):
    opened = START + hour * HOUR
    price = close or f"{100 + 10 * sin(hour / 4) + hour % 3:.8f}"
    landed_at = dt.datetime.fromtimestamp(START / 1000, tz=dt.timezone.utc) + dt.timedelta(hours=landed)
    name = f"bronze/ohlcv/{symbol}_incremental_20250101_0000.parquet"
    return opened, price, price, price, price, "1", opened + HOUR - 1, "1", trades, "0", "0", "0", name, landed_at


def test_a_z_score_needs_two_different_closes():
    assert alerts.z_score([5.0]) is None and alerts.z_score([5.0, 5.0]) is None and alerts.z_score([5.0, None]) is None
    assert alerts.z_score([1.0, None, 3.0]) == 0.7071
