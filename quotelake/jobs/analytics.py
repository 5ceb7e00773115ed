"""Monthly summaries, returns and risk measures over the daily bars of the quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import bars as B
from quotelake.operators import returns as R
from quotelake.operators import summary as S
from quotelake.sources.tables import read_quotes


def _bars(spark: SparkSession, data_dir: str, with_adj_close: bool = False) -> DataFrame:
    return B.dated_bars(read_quotes(spark, data_dir), with_adj_close)


# Reference SQL: bars with a date and their daily close-to-close returns.
RETURNS_SQL = """
WITH b AS (
  SELECT quote_date AS d, ticker AS t,
         first(open_price ORDER BY seq, loaded_at DESC) AS o,
         first(close_price ORDER BY seq DESC, loaded_at DESC) AS c
  FROM quotes WHERE quote_date IS NOT NULL GROUP BY quote_date, ticker),
r AS (
  SELECT *, lag(c) OVER (PARTITION BY t ORDER BY d) AS pc FROM b)
SELECT *, CASE WHEN pc <> 0 THEN CAST(c AS DOUBLE) / CAST(pc AS DOUBLE) - 1 END AS ret FROM r
"""

MONTHLY_ROI_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker",
       AVG(ret) AS "MeanDailyReturn",
       CASE WHEN first(o ORDER BY d) <> 0 THEN CAST(first(c ORDER BY d DESC) AS DOUBLE) / CAST(first(o ORDER BY d) AS DOUBLE) - 1 END
         AS "PeriodReturn"
FROM r GROUP BY 1, 2, 3
"""

RETURN_VOLATILITY_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker",
       stddev_samp(ret) AS "ReturnVolatility", stddev_samp(ret) * sqrt(252) AS "AnnualizedVolatility"
FROM r GROUP BY 1, 2, 3
"""

GOLD_SQL = """
WITH b AS (
  SELECT quote_date AS d, ticker AS t, first(close_price ORDER BY seq DESC, loaded_at DESC) AS c
  FROM quotes GROUP BY quote_date, ticker)
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker",
       CAST(SUM(c) / COUNT(c) AS DECIMAL(38,10)) AS "AverageROI",
       CAST(stddev_samp(CAST(c AS DOUBLE)) AS DECIMAL(38,10)) AS "Volatility"
FROM b GROUP BY 1, 2, 3
"""

MARKET_BREADTH_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT d AS "Date",
       COUNT(*) FILTER (WHERE c > pc) AS "Advancers",
       COUNT(*) FILTER (WHERE c < pc) AS "Decliners",
       COUNT(*) FILTER (WHERE c = pc) AS "Unchanged",
       COUNT(*) FILTER (WHERE c IS NULL OR pc IS NULL) AS "Unknown"
FROM r GROUP BY d
"""

RANGE_RETURN_SQL = """
WITH b AS (
  SELECT quote_date AS d, ticker AS t,
         first(open_price ORDER BY seq, loaded_at DESC) AS o,
         first(close_price ORDER BY seq DESC, loaded_at DESC) AS c
  FROM quotes WHERE quote_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' GROUP BY quote_date, ticker)
SELECT t AS "Ticker", MIN(d) AS "StartDate", MAX(d) AS "EndDate",
       first(o ORDER BY d) AS "StartOpen", first(c ORDER BY d DESC) AS "EndClose",
       CASE WHEN first(o ORDER BY d) <> 0
            THEN CAST(first(c ORDER BY d DESC) AS DOUBLE) / CAST(first(o ORDER BY d) AS DOUBLE) - 1 END AS "RangeReturn"
FROM b GROUP BY t
"""

ANNUAL_VOLATILITY_RANK_SQL = f"""
WITH r AS ({RETURNS_SQL}),
v AS (SELECT CAST(year(d) AS INT) AS y, t, stddev_samp(ret) * sqrt(252) AS av FROM r
      GROUP BY 1, 2 HAVING COUNT(ret) >= 20)
SELECT y AS "Year", t AS "Ticker", av AS "AnnualizedVolatility",
       CAST(row_number() OVER (PARTITION BY y ORDER BY av DESC NULLS LAST, t) AS INT) AS "Rank"
FROM v
"""

TOP_MONTHLY_MOVERS_SQL = f"""
WITH m AS (
  SELECT CAST(year(d) AS INT) AS y, CAST(month(d) AS INT) AS mo, t,
         CASE WHEN first(o ORDER BY d) <> 0
              THEN CAST(first(c ORDER BY d DESC) AS DOUBLE) / CAST(first(o ORDER BY d) AS DOUBLE) - 1 END AS pr
  FROM ({RETURNS_SQL}) GROUP BY 1, 2, 3),
k AS (
  SELECT *, row_number() OVER (PARTITION BY y, mo ORDER BY pr DESC, t) AS top,
            row_number() OVER (PARTITION BY y, mo ORDER BY pr ASC, t) AS bottom
  FROM m WHERE pr IS NOT NULL)
SELECT y AS "Year", mo AS "Month", 'top' AS "Direction", CAST(top AS INT) AS "Rank", t AS "Ticker", pr AS "PeriodReturn"
FROM k WHERE top <= 10
UNION ALL
SELECT y, mo, 'bottom', CAST(bottom AS INT), t, pr FROM k WHERE bottom <= 10
"""

ADJUSTED_RETURNS_SQL = """
WITH b AS (
  SELECT quote_date AS d, ticker AS t, first(adj_close ORDER BY seq DESC, loaded_at DESC) AS a
  FROM quotes WHERE quote_date IS NOT NULL GROUP BY quote_date, ticker),
r AS (SELECT *, lag(a) OVER (PARTITION BY t ORDER BY d) AS pa FROM b)
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker",
       AVG(CASE WHEN pa <> 0 THEN CAST(a AS DOUBLE) / CAST(pa AS DOUBLE) - 1 END) AS "MeanDailyReturn",
       stddev_samp(CASE WHEN pa <> 0 THEN CAST(a AS DOUBLE) / CAST(pa AS DOUBLE) - 1 END) AS "ReturnVolatility"
FROM r GROUP BY 1, 2, 3
"""

MONTHLY_RETURN_REPORT_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker", COUNT(*) AS "TradingDays",
       CAST(SUM(c) / COUNT(c) AS DECIMAL(38,10)) AS "AverageROI",
       CAST(stddev_samp(CAST(c AS DOUBLE)) AS DECIMAL(38,10)) AS "Volatility",
       AVG(ret) AS "MeanDailyReturn",
       CASE WHEN first(o ORDER BY d) <> 0 THEN CAST(first(c ORDER BY d DESC) AS DOUBLE) / CAST(first(o ORDER BY d) AS DOUBLE) - 1 END
         AS "PeriodReturn",
       stddev_samp(ret) AS "ReturnVolatility", stddev_samp(ret) * sqrt(252) AS "AnnualizedVolatility"
FROM r GROUP BY 1, 2, 3
"""

MOVING_AVERAGE_CLOSE_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT d AS "Date", t AS "Ticker", c AS "Close",
       CASE WHEN row_number() OVER w >= 20
            THEN AVG(CAST(c AS DOUBLE)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS "Sma20",
       CASE WHEN row_number() OVER w >= 50
            THEN AVG(CAST(c AS DOUBLE)) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS "Sma50"
FROM r WINDOW w AS (PARTITION BY t ORDER BY d)
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT d AS "Date", t AS "Ticker",
       CASE WHEN row_number() OVER w >= 20
            THEN stddev_samp(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS "Vol20"
FROM r WINDOW w AS (PARTITION BY t ORDER BY d)
"""

EQUAL_WEIGHT_INDEX_SQL = f"""
WITH r AS ({RETURNS_SQL}),
m AS (SELECT d, COUNT(ret) AS n, AVG(ret) AS mr FROM r GROUP BY d),
f AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY d) = 1 THEN 0.0 ELSE ln(1 + COALESCE(mr, 0)) END AS lf FROM m)
SELECT d AS "Date", n AS "Tickers", mr AS "MeanReturn", 100 * exp(SUM(lf) OVER (ORDER BY d)) AS "IndexLevel" FROM f
"""

# Reference SQL: as RETURNS_SQL, with ties settled by value and the volume traded.
SETTLED_RETURNS_SQL = """
WITH b AS (
  SELECT quote_date AS d, ticker AS t,
         first(close_price ORDER BY seq DESC, loaded_at DESC, close_price DESC NULLS LAST) AS c,
         CAST(SUM(CAST(volume AS HUGEINT)) FILTER (WHERE volume > 0) AS DOUBLE) AS v
  FROM quotes WHERE quote_date IS NOT NULL GROUP BY quote_date, ticker),
r AS (
  SELECT *, lag(c) OVER (PARTITION BY t ORDER BY d) AS pc FROM b)
SELECT *, CASE WHEN pc <> 0 THEN CAST(c AS DOUBLE) / CAST(pc AS DOUBLE) - 1 END AS ret FROM r
"""

VOLUME_WEIGHTED_INDEX_SQL = f"""
WITH r AS ({SETTLED_RETURNS_SQL}),
m AS (SELECT d, COUNT(ret) FILTER (WHERE v > 0) AS n, AVG(ret) AS mr,
             SUM(v * ret) / SUM(v) FILTER (WHERE ret IS NOT NULL) AS wr
      FROM r GROUP BY d),
f AS (SELECT *, row_number() OVER (ORDER BY d) = 1 AS base FROM m)
SELECT d AS "Date", n AS "Tickers", wr AS "WeightedReturn",
       100 * product(CASE WHEN base THEN 1 ELSE 1 + COALESCE(wr, 0) END) OVER (ORDER BY d) AS "WeightedLevel",
       100 * product(CASE WHEN base THEN 1 ELSE 1 + COALESCE(mr, 0) END) OVER (ORDER BY d) AS "EqualLevel"
FROM f
"""

MARKET_BETA_SQL = f"""
WITH r AS (SELECT * FROM ({SETTLED_RETURNS_SQL}) WHERE ret IS NOT NULL),
m AS (SELECT d, AVG(ret) AS mr FROM r GROUP BY d)
SELECT t AS "Ticker", CAST(year(d) AS INT) AS "Year", COUNT(*) AS "Days",
       CASE WHEN MIN(mr) < MAX(mr) THEN covar_samp(ret, mr) / var_samp(mr) END AS "Beta",
       CASE WHEN MIN(mr) < MAX(mr) AND MIN(ret) < MAX(ret) THEN corr(ret, mr) END AS "Correlation"
FROM r JOIN m USING (d) GROUP BY 1, 2
"""

SUMMARY_ROLLUP_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT CASE GROUPING(t, year(d), month(d)) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'ticker' END AS "Level",
       t AS "Ticker", CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", COUNT(*) AS "Bars",
       CAST(SUM(c) / COUNT(c) AS DECIMAL(38,10)) AS "MeanClose",
       CAST(stddev_samp(CAST(c AS DOUBLE)) AS DECIMAL(38,10)) AS "CloseStdDev"
FROM r GROUP BY GROUPING SETS ((t, year(d), month(d)), (t, year(d)), (t))
"""

RETURN_OUTLIERS_SQL = f"""
WITH r AS ({RETURNS_SQL}), p AS (SELECT *, lag(d) OVER (PARTITION BY t ORDER BY d) AS pd FROM r)
SELECT d AS "Date", t AS "Ticker", pd AS "PrevDate", pc AS "PrevClose", c AS "Close", ret AS "DailyReturn"
FROM p WHERE abs(ret) > 0.5
"""

MAX_DRAWDOWN_YEARLY_SQL = f"""
WITH b AS (SELECT d, t, c, CAST(year(d) AS INT) AS y FROM ({RETURNS_SQL}) WHERE c > 0),
p AS (SELECT *, MAX(c) OVER (PARTITION BY t, y ORDER BY d ROWS UNBOUNDED PRECEDING) AS pk FROM b),
dd AS (SELECT *, 1 - CAST(c AS DOUBLE) / CAST(pk AS DOUBLE) AS x FROM p),
m AS (SELECT t, y, MAX(x) AS mx FROM dd GROUP BY 1, 2),
tr AS (SELECT dd.t, dd.y, m.mx, MIN(dd.d) AS td FROM dd JOIN m USING (t, y) WHERE dd.x = m.mx GROUP BY 1, 2, 3),
tp AS (SELECT tr.*, dd.pk AS tpk FROM tr JOIN dd ON dd.t = tr.t AND dd.y = tr.y AND dd.d = tr.td)
SELECT tp.t AS "Ticker", tp.y AS "Year", tp.mx AS "MaxDrawdown",
       (SELECT MIN(d) FROM dd WHERE dd.t = tp.t AND dd.y = tp.y AND dd.c = tp.tpk AND dd.d <= tp.td) AS "PeakDate",
       tp.td AS "TroughDate"
FROM tp
"""

ADJUSTMENT_EVENTS_SQL = """
WITH b AS (
  SELECT quote_date AS d, ticker AS t,
         first(close_price ORDER BY seq DESC, loaded_at DESC) AS c,
         first(adj_close ORDER BY seq DESC, loaded_at DESC) AS a
  FROM quotes WHERE quote_date IS NOT NULL GROUP BY quote_date, ticker),
f AS (SELECT *, CASE WHEN c <> 0 THEN CAST(a AS DOUBLE) / CAST(c AS DOUBLE) END AS k FROM b),
p AS (SELECT *, lag(d) OVER (PARTITION BY t ORDER BY d) AS pd, lag(k) OVER (PARTITION BY t ORDER BY d) AS pk FROM f)
SELECT t AS "Ticker", d AS "Date", pd AS "PrevDate", pk AS "PrevFactor", k AS "Factor",
       k / pk - 1 AS "FactorChange"
FROM p WHERE pk <> 0 AND abs(k / pk - 1) > 1e-4
"""

RANGE_START, RANGE_END = "2020-01-01", "2023-12-31"


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gold summary (mean closing price and its deviation) without storing it."""
    return S.monthly_summary(B.daily_bars(read_quotes(spark, data_dir)))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing-price summary at month, year and whole-history levels."""
    return S.summary_rollup(_bars(spark, data_dir))


def monthly_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily return and period return per ticker and month."""
    return R.monthly_roi(_bars(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volatility of daily returns, sample and annualized."""
    return R.return_volatility(_bars(spark, data_dir))


def monthly_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and volatility of daily total returns on the adjusted close."""
    return R.monthly_adjusted_returns(_bars(spark, data_dir, with_adj_close=True))


def monthly_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report combining price statistics, returns and return volatility."""
    return R.monthly_return_report(_bars(spark, data_dir))


def annual_volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked within each year by annualized return volatility."""
    return R.annual_volatility_rank(_bars(spark, data_dir))


def top_monthly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten best and ten worst period returns."""
    return R.top_monthly_movers(_bars(spark, data_dir))


def range_return(spark: SparkSession, data_dir: str, first: str = RANGE_START, last: str = RANGE_END) -> DataFrame:
    """Per ticker, the return over the days first to last, by default 2020-01-01 to 2023-12-31."""
    return R.range_return(_bars(spark, data_dir), first, last)


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close-to-close moves above 50% in either direction."""
    return R.return_outliers(_bars(spark, data_dir))


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-bar simple moving averages of the close."""
    return R.moving_average_close(_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar rolling volatility of daily returns."""
    return R.rolling_volatility(_bars(spark, data_dir))


def max_drawdown_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of the close per ticker and year."""
    return R.max_drawdown_yearly(_bars(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted daily index compounded from 100."""
    return R.equal_weight_index(_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancers, decliners, unchanged and unknown per market day."""
    return R.market_breadth(_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentiles of daily returns per month."""
    return R.approx_return_quantiles(_bars(spark, data_dir))


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where a ticker's adjusted-to-raw close factor moves: dividends and splits."""
    return R.adjustment_events(_bars(spark, data_dir, with_adj_close=True))


def volume_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market index weighted by traded volume, beside the equal-weighted one."""
    return R.volume_weighted_index(B.settled_closes(read_quotes(spark, data_dir)))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each ticker's daily returns followed the market, by calendar year."""
    return R.market_beta(B.settled_closes(read_quotes(spark, data_dir)))
