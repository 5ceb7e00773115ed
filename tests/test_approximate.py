"""Approximate queries stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from quotelake.jobs import analytics, daily
from quotelake.sources.tables import read_quotes
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_tickers_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {r.Date: r.ApproxTickers for r in daily.approx_distinct_tickers_daily(spark, data_dir).collect()}
    exact = {r.Date: r.n for r in read_quotes(spark, data_dir).where(F.col("Date").isNotNull())
             .groupBy("Date").agg(F.countDistinct("Ticker").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_return_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(data_dir, f"""
        SELECT CAST(year(d) AS INT), CAST(month(d) AS INT), list(ret ORDER BY ret)
        FROM ({analytics.RETURNS_SQL}) WHERE ret IS NOT NULL GROUP BY 1, 2""")
    sorted_returns = {(y, m): vals for y, m, vals in rows}
    got = analytics.approx_return_quantiles(spark, data_dir).collect()
    assert {(r.Year, r.Month) for r in got} == set(sorted_returns)
    for r in got:
        vals = sorted_returns[(r.Year, r.Month)]
        n = len(vals)
        assert r.Returns == n
        for q, v in ((0.05, r.P05), (0.5, r.P50), (0.95, r.P95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
