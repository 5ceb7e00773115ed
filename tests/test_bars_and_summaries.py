"""Daily bars, trend, monthly summary and returns on hand-sized quotes with known answers."""

import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quotelake.functions.numeric import mean_price
from quotelake.operators import bars as B
from quotelake.operators import market as M
from quotelake.operators import returns as R
from quotelake.operators import summary as S
from tests.fixtures import QUOTE_SCHEMA, quotes_small


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_daily_bars_first_last_and_truncated_mean(spark):
    bars = _by(B.daily_bars(quotes_small(spark)), "Ticker", "Date")
    assert len(bars) == 6
    aaa = [r for (t, d), r in bars.items() if t == "AAA" and str(d) == "2024-01-02"][0]
    assert (aaa.OpeningPrice, aaa.ClosingPrice, aaa.HighPrice, aaa.LowPrice) == (D(10), D(12), D(13), D(9))
    assert aaa.AverageVolume == 101


def test_daily_trend_means_and_totals(spark):
    trend = _by(B.daily_trend(quotes_small(spark)), "Ticker", "Date")
    aaa = [r for (t, d), r in trend.items() if t == "AAA" and str(d) == "2024-01-02"][0]
    assert aaa.TotalMarketVolume == 203
    assert (aaa.MarketOpening, aaa.MarketClosing) == (D("10.5"), D("11.5"))


def test_monthly_summary_and_returns(spark):
    bars = B.daily_bars(quotes_small(spark))
    gold = _by(S.monthly_summary(bars), "Ticker", "Year", "Month")
    assert gold[("AAA", 2024, 1)].AverageROI == D(13)
    assert float(gold[("AAA", 2024, 1)].Volatility) == pytest.approx(1.732051, abs=1e-6)
    assert gold[("AAA", 2024, 2)].Volatility is None
    assert gold[("BBB", 2024, 1)].Volatility == D(0)
    roi = _by(R.monthly_roi(bars), "Ticker", "Year", "Month")
    assert roi[("AAA", 2024, 1)].MeanDailyReturn == pytest.approx(0.025)
    assert roi[("AAA", 2024, 1)].PeriodReturn == pytest.approx(0.2)
    assert roi[("AAA", 2024, 2)].MeanDailyReturn == pytest.approx(0.5)
    assert roi[("BBB", 2024, 1)].PeriodReturn == pytest.approx(0.0)
    vol = _by(R.return_volatility(bars), "Ticker", "Year", "Month")
    assert vol[("AAA", 2024, 1)].ReturnVolatility == pytest.approx(0.318198, abs=1e-6)
    assert vol[("AAA", 2024, 1)].AnnualizedVolatility == pytest.approx(0.318198 * math.sqrt(252), abs=1e-5)
    assert vol[("AAA", 2024, 2)].ReturnVolatility is None


def test_market_daily_across_tickers(spark):
    daily = _by(M.market_daily(B.daily_trend(quotes_small(spark))), "Date")
    assert len(daily) == 4
    d = [r for (k,), r in daily.items() if str(k) == "2024-01-02"][0]
    assert (d.Tickers, d.TotalVolume, d.MarketHigh, d.MarketLow) == (2, 253, D(21), D(9))
    assert (d.MarketOpening, d.MarketClosing) == (D("15.25"), D("15.75"))


def test_ties_on_seq_go_to_latest_load_and_nulls_are_kept(spark):
    import datetime as dt
    rows = [  # made-up restated delivery: same seq, later load, NULL close
        (dt.date(2024, 1, 2), "AAA", D(1), D(2), D(1), D(2), D(2), 10, 5, "a.csv", dt.datetime(2024, 1, 3)),
        (dt.date(2024, 1, 2), "AAA", D(1), D(2), D(1), None, D(2), 10, 5, "a.restated.csv", dt.datetime(2024, 1, 9)),
        (dt.date(2024, 1, 2), "AAA", D(3), D(2), D(1), D(7), D(2), None, 1, "a.csv", dt.datetime(2024, 1, 3)),
    ]
    bar = B.daily_bars(spark.createDataFrame(rows, QUOTE_SCHEMA)).first()
    assert bar.ClosingPrice is None
    assert bar.OpeningPrice == D(3)
    assert bar.AverageVolume == 10


def test_volume_sum_overflow_gives_null(spark):
    import datetime as dt
    big = 2 ** 62
    rows = [(dt.date(2024, 1, 2), "AAA", None, None, None, None, None, v, i, "a.csv", dt.datetime(2024, 1, 3))
            for i, v in enumerate([big, big, big])]
    trend = B.daily_trend(spark.createDataFrame(rows, QUOTE_SCHEMA)).first()
    assert trend.TotalMarketVolume is None
    bar = B.daily_bars(spark.createDataFrame(rows, QUOTE_SCHEMA)).first()
    assert bar.AverageVolume == big


def test_summary_rollup_levels(spark):
    rolled = S.summary_rollup(B.daily_bars(quotes_small(spark)))
    levels = {r.Level: 0 for r in rolled.collect()}
    counts = {lvl: rolled.where(F.col("Level") == lvl).count() for lvl in levels}
    assert counts == {"month": 3, "year": 2, "ticker": 2}
    aaa = rolled.where((F.col("Level") == "ticker") & (F.col("Ticker") == "AAA")).first()
    assert aaa.Bars == 4


def test_silver_tables_carry_the_validity_stamp(spark):
    import datetime as dt
    for table in (B.asset_silver(quotes_small(spark)), B.trend_silver(quotes_small(spark))):
        rows = table.collect()
        assert len(rows) == 6
        assert all(r.IsActive and r.Version == 1 and r.ValidFrom == r.Date and r.ValidTo == dt.date(2099, 1, 1)
                   for r in rows)


def test_mean_is_rounded_once(spark):
    # 9,999 of 20,001 values are the smallest price, so the mean is 0.49993 of it and rounds to zero.
    rows = spark.range(20001).select(F.when(F.col("id") < 9999, 1e-10).otherwise(0).cast("decimal(38,10)").alias("p"))
    assert rows.agg(mean_price(F.col("p"))).first()[0] == 0
