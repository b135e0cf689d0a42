"""Values far from usual prices and sizes, and landed pages with odd elements. All rows are
made up for these tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from candlekit import schemas
from candlekit.functions.columns import strict_double
from candlekit.operators import signals, trades
from candlekit.sources.tables import write_series_table

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 1, 30, tzinfo=dt.timezone.utc)
#: A fall and a rise: the fast average crosses above the slow one once.
SHAPE = [30.0 - i for i in range(25)] + [6.0 + 3 * i for i in range(15)]


def silver(spark, closes, symbol="AUSDT"):
    rows = [(START + i * HOUR, START + i * HOUR, symbol, c, c, c, c, 1.0, 1.0, 1) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schemas.SILVER)


@pytest.mark.parametrize("scale", [1e-10, 1.0, 1e11])
def test_a_cross_is_found_at_any_price_level(spark, scale):
    gold = signals.gold_trading_signal(silver(spark, [c * scale for c in SHAPE])).collect()
    assert [r.signal for r in gold if r.signal != "HOLD"] == ["BUY"]
    swept = signals.ma_window_sweep(silver(spark, [c * scale for c in SHAPE])).where("fast = 7 and slow = 20")
    assert swept.first().n_signals == 1


def test_a_flat_series_never_crosses(spark):
    gold = signals.gold_trading_signal(silver(spark, [0.1] * 60))
    assert gold.where("signal <> 'HOLD'").count() == 0


def test_large_trades_count_in_full(spark):
    rows = [
        (1, "AUSDT", "0.00000012", "12345678901234567890.5", None, 1000, False, START),
        (2, "AUSDT", "0.00000012", "1.5", "0.00000018", 2000, True, START),
    ]
    candle = trades.hourly_candles_from_trades(spark.createDataFrame(rows, schemas.TRADES)).first()
    assert candle.volume == pytest.approx(12345678901234567892.0, rel=1e-15)
    assert candle.quote_volume == pytest.approx(1481481468148.148, rel=1e-12)


@pytest.mark.parametrize("text", ["1.5d", "1.5d ", "1.5F\t", "2D\n\r"])
def test_type_suffixes_are_no_numbers(spark, text):
    table = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(PySparkException):
        table.select(strict_double("v")).collect()


def test_stored_files_are_in_order(spark, tmp_path):
    both = silver(spark, SHAPE * 3, "BUSDT").union(silver(spark, SHAPE * 3)).repartition(5)
    write_series_table(both, str(tmp_path / "silver"))
    for file in (tmp_path / "silver").rglob("*.parquet"):
        rows = [(r.symbol, r.open_time) for r in spark.read.parquet(str(file)).collect()]
        assert rows == sorted(rows)
