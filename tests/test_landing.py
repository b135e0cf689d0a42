"""Landing batches into a bronze folder: re-runs replace their own batch only.

Rows are made up for the tests.
"""

from __future__ import annotations

T0 = 1_735_689_600_000
H = 3_600_000


def _rows(symbol, feed, stamp, hours, close="1.00000000"):
    out = []
    for h in hours:
        t = T0 + h * H
        out.append((symbol, t, close, close, close, close, "1", t + H - 1, "1", 5, "0", "0", "0",
                    feed, f"{symbol}_{feed}_{stamp}"))
    return out


def _candles(spark, hours, close=100.0):
    import datetime as dt

    from candlekit import schemas

    rows = []
    for h in hours:
        t = dt.datetime.fromtimestamp((T0 + h * H) / 1000, tz=dt.timezone.utc)
        c = close + (h * 37) % 11
        rows.append((t, t + dt.timedelta(milliseconds=H - 1), "AAAUSDT", c, c, c, c, 1.0, 1.0, 3))
    return spark.createDataFrame(rows, schemas.SILVER)


def test_the_report_takes_chosen_symbols(spark, data_root):
    from candlekit.plans import inputs, reports

    folder = f"{data_root}/sf0.001"
    one = inputs.silver(spark, folder).where("symbol is not null").first().symbol
    shown = reports.report_filter(spark, folder, symbols=[one])
    assert [r.symbol for r in shown.select("symbol").distinct().collect()] == [one]
