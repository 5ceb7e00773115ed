"""Strategy and risk measures where the stored tables don't reach: several blocks, constant series, exact months."""

import datetime
import random

import numpy as np
import pytest

from quotelake.operators.risk import value_at_risk_backtest
from quotelake.operators.selection import _block_size, correlated_peers, momentum_backtest

DAY = datetime.date(2020, 1, 1)


def frame(spark, rows):
    return spark.createDataFrame([(d, t, None if c is None else str(c)) for d, t, c in rows],
                                 "Date date, Ticker string, c string").selectExpr(
        "Date", "Ticker", "cast(c as decimal(38,10)) as ClosingPrice")


@pytest.mark.parametrize("block", [3, 100])
def test_peers_are_the_same_however_tickers_are_split(spark, block):
    rnd, prices = random.Random(5), {}
    for t in range(11):
        level = 100.0
        for d in range(60):
            level *= 1 + rnd.choice([-0.02, 0.01, 0.03])
            if t == 7 and d < 30 or rnd.random() < 0.9:
                prices[f"T{t}", d] = 50.0 if t == 7 and d >= 5 else 1e7 if (t, d) == (2, 9) else round(level, 4)
    returns = {}
    for t in {t for t, _ in prices}:
        days = sorted(d for u, d in prices if u == t)
        returns[t] = {d: prices[t, d] / prices[t, p] - 1 for p, d in zip(days, days[1:])}
    expected = {}
    for t, own in returns.items():
        found = []
        for u, other in returns.items():
            common = sorted(own.keys() & other.keys())
            a, b = np.array([own[d] for d in common]), np.array([other[d] for d in common])
            if u != t and len(common) >= 20 and np.ptp(a) > 0 and np.ptp(b) > 0:
                found.append((-round(np.corrcoef(a, b)[0, 1], 8), u, len(common)))
        expected[t] = [(u, n, -c) for c, u, n in sorted(found)[:5]]
    rows = [(DAY + datetime.timedelta(d), t, c) for (t, d), c in prices.items()]
    actual = {}
    for r in sorted(correlated_peers(frame(spark, rows), block=block).collect(), key=lambda r: (r.Ticker, r.Rank)):
        actual.setdefault(r.Ticker, []).append((r.Peer, r.Days, round(r.Correlation, 8)))
    assert actual == {t: [(u, n, pytest.approx(c, abs=1e-7)) for u, n, c in p] for t, p in expected.items() if p}


def test_ten_times_the_tickers_are_not_shuffled_ten_times_as_often():
    copies = {n: -(-n // _block_size(n)) for n in (600, 3_000, 6_000, 36_000)}
    assert copies == {600: 3, 3_000: 4, 6_000: 4, 36_000: 24}


def test_momentum_holds_the_risen_tenth_and_counts_delisted_tickers_as_flat(spark):
    rows = []
    for i in range(11):
        rows += [(datetime.date(2020, 1, 5), f"T{i:02}", 100), (datetime.date(2021, 1, 5), f"T{i:02}", 100 + i)]
    rows += [(datetime.date(2021, 2, 1), "T10", 220), (datetime.date(2021, 2, 1), "new", 7), (datetime.date(2021, 2, 2), "T10", 0)]
    row, = momentum_backtest(frame(spark, rows)).collect()
    assert (row.Year, row.Month, row.Candidates, row.Held) == (2021, 2, 11, 2)
    assert row.PortfolioReturn == pytest.approx(0.5) and row.MarketReturn == pytest.approx(1 / 11)
    assert row.PortfolioLevel == pytest.approx(150)


def test_a_return_equal_to_its_limit_is_no_breach(spark):
    closes = [100.0]
    for i in range(11):
        closes.append(closes[-1] * (0.5 if i in (3, 10) else 1.0))
    rows = [(DAY + datetime.timedelta(i), "A", c) for i, c in enumerate(closes)]
    row, = value_at_risk_backtest(frame(spark, rows), window=10, confidence=0.9).collect()
    assert (row.Days, row.Breaches, row.MeanValueAtRisk) == (1, 0, 0.5)
