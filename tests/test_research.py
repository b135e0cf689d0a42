"""Research on golden crosses: every job against its SQL, and each search against a plain one.
All series are drawn or made up for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations
from math import log

import numpy as np
import pytest

from candlekit.operators import barriers, comovement, execution, market_phases, pair_luck, portfolio
from candlekit.plans import inputs, research, research_sql
from tests.duckdb_compare import compare, duckdb_result

JOBS = {
    "signal_execution_prices": (research.signal_execution_prices, research_sql.SIGNAL_EXECUTION_PRICES_SQL),
    "stop_or_target_first": (research.stop_or_target_first, research_sql.STOP_OR_TARGET_FIRST_SQL),
    "coins_moving_together": (research.coins_moving_together, research_sql.COINS_MOVING_TOGETHER_SQL),
    "best_ma_pair_luck": (research.best_ma_pair_luck, research_sql.BEST_MA_PAIR_LUCK_SQL),
}
TRADE = (
    "trade_id bigint, symbol string, price string, qty string, quote_qty string, trade_time bigint, "
    "is_buyer_maker boolean, received_at timestamp"
)
START = datetime(2025, 1, 6)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(spark, data_root, name, tables):
    job, sql = JOBS[name]
    data_dir = f"{data_root}/{tables}"
    problems = compare(job(spark, data_dir), duckdb_result(data_dir, sql))
    assert not problems, problems


def test_first_trades_match_a_search_in_order(spark):
    draw = random.Random(4)
    hour = 3_600_000
    times = [draw.choice([hour * draw.randint(1, 30), hour * draw.randint(1, 30) - 1, draw.randint(1, 30 * hour)]) for _ in range(300)]
    trades = [(i, draw.choice(["A", "B"]), f"{i}.5", t) for i, t in enumerate(times)]
    rows = [(i, s, p, "1", None, t, None, START) for i, s, p, t in trades]
    later_copies = [(i, s, "9", "1", None, 1, None, START + timedelta(days=1)) for i, s, _, _ in trades[:50]]
    moments = [(s, t + d) for _, s, _, t in trades for d in (-1, 0, 1)] + [("C", 5), (None, 5), ("A", None), ("A", 40 * hour)]
    got = execution.first_trades_after(
        spark.createDataFrame(moments, "symbol string, moment bigint"), spark.createDataFrame(rows + later_copies, TRADE)
    )
    want = set()
    for symbol, moment in moments:
        later = [(t, i, float(p)) for i, s, p, t in trades if s == symbol and moment is not None and t > moment]
        if later:
            want.add((symbol, moment, min(later)[0], min(later)[2]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_first_barrier_matches_a_walk_through_the_series():
    draw = random.Random(1)
    for _ in range(60):
        closes = [draw.choice([None, 0.0, 0.2, 0.21, 0.19, 0.2205, round(draw.uniform(0.15, 0.25), 3)]) for _ in range(40)]
        highs = [None if draw.random() < 0.1 else round((c or 0.2) + draw.choice([0, 0.01, 0.02]), 3) for c in closes]
        lows = [None if draw.random() < 0.1 else round((c or 0.2) - draw.choice([0, 0.01, 0.02]), 3) for c in closes]
        buys = [draw.random() < 0.5 for _ in closes]
        want = {}
        for i, close in enumerate(closes):
            if buys[i] and close:
                up, down = Decimal(str(close)) * Decimal("1.05"), Decimal(str(close)) * Decimal("0.95")
                want[i] = "open", None
                for j in range(i + 1, len(closes)):
                    hit = highs[j] is not None and Decimal(str(highs[j])) >= up
                    fell = lows[j] is not None and Decimal(str(lows[j])) <= down
                    if hit or fell:
                        want[i] = "both" if hit and fell else "target" if hit else "stop", j
                        break
        assert barriers.outcomes(closes, highs, lows, buys, Decimal(5)) == want


def test_exact_prices_count_as_reached():
    assert barriers.outcomes([0.2, 0.2], [None, 0.21], [None, 0.2], [True, False], Decimal(5)) == {0: ("target", 1)}
    assert barriers.outcomes([0.2, 0.2], [None, 0.2], [None, 0.19], [True, False], Decimal(5)) == {0: ("stop", 1)}
    assert barriers.outcomes([0.2, 0.2], [None, 0.2099999999], [None, 0.1900000001], [True, False], Decimal(5)) == {0: ("open", None)}


def cost_of(squares, cuts):
    edges = [0, *cuts, len(squares)]
    parts = [squares[a:b] for a, b in zip(edges, edges[1:])]
    return sum(len(p) * log(p.mean() + 1e-4) + 2 * log(len(squares)) for p in parts)


def test_phases_have_the_lowest_cost():
    draw = np.random.default_rng(7)
    for _ in range(40):
        squares = np.concatenate([draw.normal(0, scale, draw.integers(2, 8)) ** 2 for scale in draw.choice([0.01, 1, 5], 3)])
        least = int(draw.integers(2, 5))
        ways = [
            cuts for n in range(len(squares) // least) for cuts in combinations(range(1, len(squares)), n)
            if all(b - a >= least for a, b in zip((0, *cuts), (*cuts, len(squares))))
        ]
        found = market_phases.phase_ends(squares, least)
        assert found[-1] == len(squares)
        best = min([cost_of(squares, cuts) for cuts in ways], default=cost_of(squares, ()))
        assert cost_of(squares, found[:-1]) == pytest.approx(best)


def test_planted_phases_are_found(spark):
    draw = np.random.default_rng(2)
    moves = np.concatenate([draw.normal(0, 0.2, 400), draw.normal(0, 3, 300), draw.normal(0, 0.2, 250)])
    closes = 100 * np.cumprod(np.concatenate(([1.0], 1 + moves / 100)))
    rows = [
        ("A", START + timedelta(hours=i), float(c), "BUY" if i % 10 == 5 else "HOLD", None if i > 940 else i % 20 == 5)
        for i, c in enumerate(closes)
    ] + [("B", START, 1.0, "BUY", True), (None, START, 1.0, "BUY", True), ("C", START, 1.0, "HOLD", None), ("C", START + timedelta(hours=3), 2.0, "BUY", True)]
    gold = spark.createDataFrame(rows, "symbol string, open_time timestamp, close double, signal string, is_profit_24h boolean")
    *found, short = sorted(market_phases.market_phase_win_rates(gold).collect(), key=lambda r: (r.symbol, r.phase))
    assert [r.n_changes for r in found] == pytest.approx([400, 300, 250], abs=6)
    assert sum(r.n_changes for r in found) == 950 and [r.phase for r in found] == [1, 2, 3]
    assert sum(r.n_evaluated for r in found) == 94 and sum(r.n_wins for r in found) == 47
    assert (short.symbol, short.phase, short.n_changes, short.volatility_pct, short.win_rate_24h) == ("C", 1, 1, 100.0, 100.0)


def test_wins_are_counted_at_every_shift():
    draw = np.random.default_rng(3)
    buys, wins = draw.random((3, 101)) < 0.2, draw.random(101) < 0.5
    want = [[sum(wins[(i + k) % 101] for i in np.flatnonzero(row)) for k in range(101)] for row in buys]
    assert pair_luck.wins_by_shift(buys, wins).tolist() == want


def test_pairs_of_coins_without_varying_returns_have_no_correlation(spark):
    closes = {"A": [1, 2, 3, 5, 4], "B": [10, 20, 30, 50, 40], "C": [5, 5, 5, 5, 5], "D": [None, 0, 1, 2, None], None: [1, 2, 3, 4, 5]}
    rows = [
        (symbol, START + timedelta(hours=i), None if c is None else float(c), "BUY" if i == 2 else "HOLD")
        for symbol, series in closes.items() for i, c in enumerate(series)
    ] + [("E", START + timedelta(minutes=30), 1.0, "BUY")]
    gold = spark.createDataFrame(rows, "symbol string, open_time timestamp, close double, signal string")
    found = {(r.symbol_a, r.symbol_b): tuple(r)[2:] for r in comovement.coins_moving_together(gold).collect()}
    assert len(found) == 10
    assert found["A", "B"] == (4, pytest.approx(1.0), 1, 1, 1)
    assert found["A", "C"] == (4, None, 1, 1, 1)
    assert found["A", "D"] == (1, None, 1, 1, 1)  # a return from zero is none
    assert found["A", "E"] == (0, None, 1, 1, 0)


def test_pairs_are_compared_without_a_row_for_each_shared_hour(spark):
    """Rows for each pair and hour would grow with the square of the coins."""
    import numpy as np

    draw = np.random.default_rng(5)
    closes = draw.lognormal(0, 0.02, (30, 60)).cumprod(axis=1)
    closes[3] *= 1e9
    closes[4, 1:] = closes[4, 0]  # returns that do not vary
    closes[5, 30:] = 2.0 ** np.arange(30)  # nor do these, over the hours that coin 6 shares
    there = draw.random((30, 60)) < 0.9
    there[6, :32] = False
    rows = [
        (f"C{i:02}", START + timedelta(hours=h), float(closes[i, h]), "BUY" if (i + h) % 7 == 0 else "HOLD")
        for i in range(30) for h in range(60) if there[i, h]
    ]
    together = comovement.coins_moving_together(
        spark.createDataFrame(rows, "symbol string, open_time timestamp, close double, signal string")
    )
    assert "Join" not in together._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.symbol_a, r.symbol_b): tuple(r)[2:] for r in together.collect()}
    assert len(found) == 435
    returns = np.full((30, 60), np.nan)
    both = there[:, 1:] & there[:, :-1]
    returns[:, 1:][both] = ((closes[:, 1:] - closes[:, :-1]) / closes[:, :-1] * 100)[both]
    buys = there & ((np.arange(30)[:, None] + np.arange(60)) % 7 == 0)
    for (a, b), got in found.items():
        i, j = int(a[1:]), int(b[1:])
        shared = ~np.isnan(returns[i]) & ~np.isnan(returns[j])
        x, y = returns[i][shared], returns[j][shared]
        varies = np.ptp(x) > 0 and np.ptp(y) > 0
        expected = pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) if varies else None
        assert got == (shared.sum(), expected, buys[i].sum(), buys[j].sum(), (buys[i] & buys[j]).sum())
    assert found["C05", "C06"][1] is None and found["C04", "C07"][1] is None


def replayed_account(candles, cash=10_000.0):
    """(day, n_held, cash, value, hold_value) by walking through all candles in order."""
    candles = [c for c in candles if c[0] is not None and c[2] is not None and c[2] > 0]
    coins, held, latest, first, rows = {c[0] for c in candles}, {}, {}, {}, []
    day, end = (f(c[1].date() for c in candles) for f in (min, max))
    while day <= end:
        today = [c for c in candles if c[1].date() == day]
        for symbol, _, close, signal in sorted(today, key=lambda c: (c[1], c[3] != "SELL", c[0])):
            latest[symbol] = close
            first.setdefault(symbol, close)
            if signal == "SELL" and symbol in held:
                cash += held.pop(symbol) * close
            if signal == "BUY" and symbol not in held:
                held[symbol] = cash / 10 / close
                cash -= cash / 10
        value = cash + sum(units * latest[symbol] for symbol, units in held.items())
        share = 10_000 / len(coins)
        rows.append((day, len(held), cash, value, sum(share * latest[c] / first[c] if c in first else share for c in coins)))
        day += timedelta(days=1)
    return rows


def test_account_matches_a_walk_through_all_candles(spark, data_root):
    draw = random.Random(8)
    made_up = [
        (symbol, START + timedelta(hours=hour), draw.choice([None, 0.0, 2.5, 3.0, 4.0, 1e-5]), draw.choice(["BUY", "SELL", "HOLD"]))
        for symbol in ("A", "B", "C", None) for hour in range(300) if draw.random() < (0.01 if 60 < hour < 150 else 0.3)
    ]
    schema = "symbol string, open_time timestamp, close double, signal string"
    odd = inputs.gold(spark, f"{data_root}/odd").select("symbol", "open_time", "close", "signal")
    for gold in (spark.createDataFrame(made_up, schema), odd):
        got = portfolio.portfolio_backtest(gold).orderBy("day").collect()
        want = replayed_account([tuple(row) for row in gold.collect()])
        assert [row[:2] for row in got] == [row[:2] for row in want]
        assert np.allclose([row[2:] for row in got], [row[2:] for row in want], rtol=1e-9)
    assert not portfolio.portfolio_backtest(spark.createDataFrame([], schema)).count()
