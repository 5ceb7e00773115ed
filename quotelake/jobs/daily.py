"""Daily jobs over the loaded quote history: silver tables and cross-ticker views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import bars as B
from quotelake.operators import market as M
from quotelake.sources.tables import read_quotes

# Reference SQL for the per-ticker daily trend (DuckDB over the stored tables).
DAILY_TREND_SQL = """
SELECT quote_date AS "Date", ticker AS "Ticker",
       CAST(CASE WHEN SUM(CAST(volume AS HUGEINT)) BETWEEN -9223372036854775808 AND 9223372036854775807
                 THEN SUM(CAST(volume AS HUGEINT)) END AS BIGINT) AS "TotalMarketVolume",
       CAST(SUM(open_price) / COUNT(open_price) AS DECIMAL(38,10)) AS "MarketOpening",
       CAST(SUM(close_price) / COUNT(close_price) AS DECIMAL(38,10)) AS "MarketClosing",
       MAX(high_price) AS "MarketHigh", MIN(low_price) AS "MarketLow"
FROM quotes GROUP BY quote_date, ticker
"""

# Reference SQL for the daily asset bars: first open and last close by (seq, loaded_at).
DAILY_BARS_SQL = """
SELECT quote_date AS "Date", ticker AS "Ticker",
       first(open_price ORDER BY seq, loaded_at DESC) AS "OpeningPrice",
       first(close_price ORDER BY seq DESC, loaded_at DESC) AS "ClosingPrice",
       MAX(high_price) AS "HighPrice", MIN(low_price) AS "LowPrice",
       CAST((SUM(CAST(volume AS HUGEINT)) - SUM(CAST(volume AS HUGEINT)) % COUNT(volume)) // COUNT(volume) AS BIGINT) AS "AverageVolume"
FROM quotes GROUP BY quote_date, ticker
"""

LATEST_BARS_SQL = f"""
WITH b AS ({DAILY_BARS_SQL})
SELECT "Ticker", "Date", "OpeningPrice", "ClosingPrice", "HighPrice", "LowPrice", "AverageVolume"
FROM b WHERE "Date" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "Ticker" ORDER BY "Date" DESC) = 1
"""

MARKET_DAILY_SQL = f"""
WITH t AS ({DAILY_TREND_SQL})
SELECT "Date", COUNT(*) AS "Tickers",
       CAST(CASE WHEN SUM(CAST("TotalMarketVolume" AS HUGEINT)) BETWEEN -9223372036854775808 AND 9223372036854775807
                 THEN SUM(CAST("TotalMarketVolume" AS HUGEINT)) END AS BIGINT) AS "TotalVolume",
       CAST(SUM("MarketOpening") / COUNT("MarketOpening") AS DECIMAL(38,10)) AS "MarketOpening",
       CAST(SUM("MarketClosing") / COUNT("MarketClosing") AS DECIMAL(38,10)) AS "MarketClosing",
       MAX("MarketHigh") AS "MarketHigh", MIN("MarketLow") AS "MarketLow"
FROM t WHERE "Date" IS NOT NULL GROUP BY "Date"
"""

DAILY_VOLUME_SHARE_SQL = f"""
WITH t AS ({DAILY_TREND_SQL}), v AS (
  SELECT "Date", "Ticker", "TotalMarketVolume" AS "Volume" FROM t WHERE "Date" IS NOT NULL),
d AS (SELECT "Date", CAST(SUM(CAST("Volume" AS HUGEINT)) AS DECIMAL(38,0)) AS "DayVolume" FROM v GROUP BY "Date")
SELECT v."Date", v."Ticker", v."Volume", d."DayVolume",
       CASE WHEN d."DayVolume" <> 0 THEN CAST(v."Volume" AS DOUBLE) / CAST(d."DayVolume" AS DOUBLE) END AS "Share"
FROM v JOIN d USING ("Date")
"""


LATE_ARRIVALS_SQL = """
SELECT ticker AS "Ticker", CAST(year(quote_date) AS INT) AS "Year", CAST(month(quote_date) AS INT) AS "Month",
       COUNT(*) AS "Rows",
       COUNT(*) FILTER (WHERE loaded_at >= CAST(quote_date AS TIMESTAMP) + INTERVAL 4 DAY) AS "LateRows",
       CAST(MAX(floor(epoch(loaded_at - CAST(quote_date AS TIMESTAMP)) / 86400)) AS INT) AS "MaxDelayDays"
FROM quotes WHERE quote_date IS NOT NULL GROUP BY 1, 2, 3
"""


TICKER_COVERAGE_SQL = """
WITH days AS (SELECT DISTINCT quote_date AS d FROM quotes WHERE quote_date IS NOT NULL),
s AS (SELECT ticker, MIN(quote_date) AS f, MAX(quote_date) AS l, COUNT(DISTINCT quote_date) AS n
      FROM quotes GROUP BY ticker)
SELECT ticker AS "Ticker", f AS "FirstDate", l AS "LastDate", n AS "TradingDays",
       COALESCE((SELECT COUNT(*) FROM days WHERE d BETWEEN f AND l), 0) - n AS "MissingDays"
FROM s
"""

MISSING_TRADING_DAYS_SQL = """
WITH days AS (SELECT DISTINCT quote_date AS d FROM quotes WHERE quote_date IS NOT NULL),
s AS (SELECT ticker, MIN(quote_date) AS f, MAX(quote_date) AS l FROM quotes WHERE quote_date IS NOT NULL GROUP BY ticker)
SELECT s.ticker AS "Ticker", days.d AS "Date" FROM s JOIN days ON days.d BETWEEN s.f AND s.l
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = s.ticker AND q.quote_date = days.d)
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and trading day: total volume, mean open/close, high and low."""
    return B.daily_trend(read_quotes(spark, data_dir)).select(*B.TREND_COLUMNS)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent daily bar."""
    return B.latest_bars(B.daily_bars(read_quotes(spark, data_dir)))


def market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-ticker market trend per trading day."""
    return M.market_daily(B.daily_trend(read_quotes(spark, data_dir)))


def daily_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's share of the day's traded volume."""
    return M.daily_volume_share(B.daily_trend(read_quotes(spark, data_dir)))


def approx_distinct_tickers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers per trading day."""
    return M.approx_distinct_tickers_daily(read_quotes(spark, data_dir))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: span of trading days and market days missing within it."""
    return M.ticker_coverage(read_quotes(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the market days without a quote inside its span."""
    return M.missing_trading_days(read_quotes(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month: rows loaded more than three days after their trading day."""
    return M.late_arrivals(read_quotes(spark, data_dir))
