"""Properties over generated quotes: agreement with plain Python and independence from partitioning."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import market as M
from tests.fixtures import QUOTE_SCHEMA

DAY0 = dt.date(2024, 1, 1)
prices = st.one_of(st.none(), st.decimals(min_value=D("0"), max_value=D("500"), places=6))
volumes = st.one_of(st.none(), st.integers(min_value=-(2 ** 62), max_value=2 ** 62))
quote = st.tuples(
    st.one_of(st.none(), st.integers(0, 5).map(lambda i: DAY0 + dt.timedelta(days=i))),
    st.sampled_from(["A", "a", "B ", "HOT"]),
    prices, prices, prices, prices, volumes,
    st.integers(0, 6),                      # seq: small range so ties happen
    st.integers(0, 3).map(lambda h: dt.datetime(2024, 2, 1, h)),
)


def _rows(batch):
    return [(d, t, o, h, lo, c, c, v, s, "f.csv", la) for d, t, o, h, lo, c, v, s, la in batch]


def _expected_bars(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    out = {}
    for key, g in groups.items():
        first = min(g, key=lambda r: (r[8], -r[10].timestamp()))
        last = max(g, key=lambda r: (r[8], r[10].timestamp()))
        vols = [r[7] for r in g if r[7] is not None]
        mean = None if not vols else int(abs(sum(vols)) // len(vols)) * (1 if sum(vols) >= 0 else -1)
        highs = [r[3] for r in g if r[3] is not None]
        lows = [r[4] for r in g if r[4] is not None]
        out[key] = (max(highs) if highs else None, min(lows) if lows else None, mean, len(g), first, last)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(quote, min_size=1, max_size=40))
def test_daily_bars_agree_with_python_and_ignore_partitioning(spark, batch):
    rows = _rows(batch)
    df = spark.createDataFrame(rows, QUOTE_SCHEMA)
    expected = _expected_bars(rows)
    for frame in (df, df.repartition(7), df.repartition(3, "Ticker").sortWithinPartitions("Seq")):
        got = {(r.Date, r.Ticker): r for r in B.daily_bars(frame).collect()}
        assert got.keys() == expected.keys()
        for key, (hi, lo, mean, _, first, last) in expected.items():
            r = got[key]
            assert (r.HighPrice, r.LowPrice, r.AverageVolume) == (hi, lo, mean)
            # Rows tied on (seq, load time) may differ; the chosen value must come from one of them.
            firsts = [x[2] for x in rows if (x[0], x[1]) == key and (x[8], x[10]) == (first[8], first[10])]
            lasts = [x[5] for x in rows if (x[0], x[1]) == key and (x[8], x[10]) == (last[8], last[10])]
            assert r.OpeningPrice in firsts and r.ClosingPrice in lasts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(quote, min_size=1, max_size=40))
def test_volume_is_conserved_from_quotes_to_market_days(spark, batch):
    rows = _rows(batch)
    df = spark.createDataFrame(rows, QUOTE_SCHEMA)
    per_ticker = {}
    for r in rows:
        if r[0] is not None and r[7] is not None:
            per_ticker[(r[0], r[1])] = per_ticker.get((r[0], r[1]), 0) + r[7]
    fitting = {k: v for k, v in per_ticker.items() if -(2 ** 63) <= v < 2 ** 63}
    day_volume = {}
    for (d, _), v in fitting.items():
        day_volume[d] = day_volume.get(d, 0) + v
    shares = M.daily_volume_share(B.daily_trend(df)).collect()
    for r in shares:
        assert r.Volume == fitting.get((r.Date, r.Ticker))
        assert r.DayVolume == day_volume.get(r.Date)
    market = {r.Date: r for r in M.market_daily(B.daily_trend(df)).collect()}
    assert set(market) == {r[0] for r in rows if r[0] is not None}
    for d, r in market.items():
        total = day_volume.get(d)
        expected = total if total is not None and -(2 ** 63) <= total < 2 ** 63 else None
        assert r.TotalVolume == expected
