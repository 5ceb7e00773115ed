"""Strategies and risk limits tested on the whole quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.analytics import SETTLED_RETURNS_SQL
from quotelake.operators import risk, selection
from quotelake.operators.bars import settled_closes
from quotelake.sources.tables import read_quotes

VALUE_AT_RISK_SQL = f"""
WITH r AS (SELECT * FROM ({SETTLED_RETURNS_SQL}) WHERE ret IS NOT NULL),
w AS (SELECT t, d, ret, list_sort(list(ret) OVER (PARTITION BY t ORDER BY d ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)) AS l
      FROM r)
SELECT t AS "Ticker", CAST(year(d) AS INT) AS "Year", COUNT(*) AS "Days", COUNT(*) FILTER (WHERE ret < l[5]) AS "Breaches",
       -AVG(l[5]) AS "MeanValueAtRisk"
FROM w WHERE len(l) = 100 GROUP BY 1, 2
"""

VOLATILITY_FORECAST_SQL = f"""
WITH m AS (SELECT t, date_trunc('month', d) AS m, stddev_samp(ret) AS v FROM ({SETTLED_RETURNS_SQL})
           GROUP BY 1, 2 HAVING COUNT(ret) >= 10),
f AS (SELECT *, lag(v) OVER w AS p, median(v) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS f
      FROM m WINDOW w AS (PARTITION BY t ORDER BY m))
SELECT t AS "Ticker", CAST(year(m) AS INT) AS "Year", CAST(month(m) AS INT) AS "Month", f AS "Forecast", p AS "Previous",
       v AS "Actual"
FROM f WHERE m >= DATE '2024-01-01' AND p IS NOT NULL
"""

MOMENTUM_SQL = f"""
WITH c AS (SELECT t, year(d) * 12 + month(d) - 1 AS m, CAST(last(c ORDER BY d) AS DOUBLE) AS c
           FROM ({SETTLED_RETURNS_SQL}) WHERE c > 0 GROUP BY 1, 2),
k AS (SELECT a.t, a.m + 1 AS m, a.c / b.c AS momentum, COALESCE(n.c / a.c - 1, 0) AS ret
      FROM c a JOIN c b ON a.t = b.t AND a.m = b.m + 12 LEFT JOIN c n ON n.t = a.t AND n.m = a.m + 1
      WHERE a.m + 1 IN (SELECT m FROM c)),
p AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY momentum DESC, t) AS place,
             (COUNT(*) OVER (PARTITION BY m) + 9) // 10 AS held FROM k),
s AS (SELECT m, COUNT(*) AS n, MAX(held) AS h, AVG(ret) FILTER (WHERE place <= held) AS pr, AVG(ret) AS mr FROM p GROUP BY m)
SELECT CAST(m // 12 AS INT) AS "Year", CAST(m % 12 + 1 AS INT) AS "Month", n AS "Candidates", h AS "Held",
       pr AS "PortfolioReturn", mr AS "MarketReturn", 100 * product(1 + pr) OVER (ORDER BY m) AS "PortfolioLevel",
       100 * product(1 + mr) OVER (ORDER BY m) AS "MarketLevel"
FROM s
"""

CORRELATED_PEERS_SQL = f"""
WITH r AS (SELECT t, d, ret FROM ({SETTLED_RETURNS_SQL}) WHERE ret IS NOT NULL),
p AS (SELECT a.t, b.t AS peer, COUNT(*) AS n, corr(a.ret, b.ret) AS c FROM r a JOIN r b ON a.d = b.d AND a.t <> b.t
      GROUP BY 1, 2
      HAVING COUNT(*) >= 20 AND MIN(a.ret) < MAX(a.ret) AND MIN(b.ret) < MAX(b.ret))
SELECT t AS "Ticker", CAST(row_number() OVER (PARTITION BY t ORDER BY round(c, 8) DESC, peer) AS INT) AS "Rank",
       peer AS "Peer", n AS "Days", c AS "Correlation"
FROM p QUALIFY "Rank" <= 5
"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year, the loss that 95 of the 100 days before stayed above, and how often it was exceeded."""
    return risk.value_at_risk_backtest(settled_closes(read_quotes(spark, data_dir)))


def volatility_forecast(spark: SparkSession, data_dir: str, first: str = "2024-01-01") -> DataFrame:
    """Each ticker's monthly return volatility from first on, beside its forecast from earlier months."""
    return risk.volatility_forecast(settled_closes(read_quotes(spark, data_dir)), first)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly result of holding the tenth of the tickers that rose most over a year, beside the market's."""
    return selection.momentum_backtest(settled_closes(read_quotes(spark, data_dir)))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ticker the five others whose daily returns follow its own most closely."""
    return selection.correlated_peers(settled_closes(read_quotes(spark, data_dir)))
