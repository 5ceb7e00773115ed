"""Cross-ticker daily views and history completeness checks.

Per-day aggregates have one row per market day, a set bounded by the calendar
rather than by data volume; joining them back is a broadcast of a proven size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import numeric as N

_DAY_MICROS = 86_400_000_000


def market_daily(trend: DataFrame) -> DataFrame:
    """Per market day over the per-ticker trend rows: tickers, total volume, means, extremes."""
    return (trend.where(F.col("Date").isNotNull())
            .groupBy("Date")
            .agg(F.count(F.lit(1)).alias("Tickers"),
                 N.exact_long_sum(F.col("TotalMarketVolume")).alias("TotalVolume"),
                 N.mean_price(F.col("MarketOpening")).alias("MarketOpening"),
                 N.mean_price(F.col("MarketClosing")).alias("MarketClosing"),
                 F.max("MarketHigh").alias("MarketHigh"),
                 F.min("MarketLow").alias("MarketLow")))


def daily_volume_share(trend: DataFrame) -> DataFrame:
    """Each ticker's share of the day's total volume across all tickers."""
    per_ticker = (trend.where(F.col("Date").isNotNull())
                  .select("Date", "Ticker", F.col("TotalMarketVolume").alias("Volume")))
    per_day = per_ticker.groupBy("Date").agg(N.exact_decimal_sum(F.col("Volume")).alias("DayVolume"))
    share = F.when(F.col("DayVolume") != 0, F.col("Volume").cast("double") / F.col("DayVolume").cast("double"))
    return (per_ticker.join(F.broadcast(per_day), "Date")
            .select("Date", "Ticker", "Volume", "DayVolume", share.alias("Share")))


def approx_distinct_tickers_daily(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per trading day (relative std. error ``rsd``)."""
    return (quotes.where(F.col("Date").isNotNull())
            .groupBy("Date")
            .agg(F.approx_count_distinct("Ticker", rsd).alias("ApproxTickers")))


def ticker_days(quotes: DataFrame) -> DataFrame:
    """Distinct (Ticker, Date) pairs, NULL dates included; the shared input of completeness checks."""
    return quotes.select("Ticker", "Date").distinct()


def market_days(days_of_tickers: DataFrame) -> DataFrame:
    """Distinct trading days with any quote, numbered in date order (``DayIndex``).

    Takes ``ticker_days`` output. The numbering runs over one row per market
    day, a set bounded by the calendar.
    """
    days = days_of_tickers.where(F.col("Date").isNotNull()).select("Date").distinct()
    return days.withColumn("DayIndex", F.row_number().over(Window.orderBy("Date")))


def ticker_coverage(quotes: DataFrame) -> DataFrame:
    """Per ticker: first and last trading day, days traded, and market days missing in between.

    Everything derives from one distinct (Ticker, Date) frame, so the quotes
    are scanned and shuffled once; market-day numbers turn "market days in
    the span" into a subtraction instead of a range join.
    """
    td = ticker_days(quotes)
    days = market_days(td)
    spans = (td.groupBy("Ticker")
             .agg(F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate"),
                  F.count("Date").alias("TradingDays")))
    first = F.broadcast(days.select(F.col("Date").alias("FirstDate"), F.col("DayIndex").alias("_fi")))
    last = F.broadcast(days.select(F.col("Date").alias("LastDate"), F.col("DayIndex").alias("_li")))
    return (spans.join(first, "FirstDate", "left")
            .join(last, "LastDate", "left")
            .select("Ticker", "FirstDate", "LastDate", "TradingDays",
                    F.coalesce(F.col("_li") - F.col("_fi") + 1 - F.col("TradingDays"), F.lit(0))
                    .cast("bigint").alias("MissingDays")))


def missing_trading_days(quotes: DataFrame) -> DataFrame:
    """Per ticker, the market days within its first..last span on which it has no quote.

    Output-sensitive: consecutive trading days of a ticker are compared by
    their market-day numbers, and only gaps are expanded into the missing
    days, so the work follows the number of gaps, not tickers times days.
    """
    td = ticker_days(quotes)
    days = market_days(td)
    traded = td.join(F.broadcast(days), "Date")
    following = Window.partitionBy("Ticker").orderBy("DayIndex")
    gaps = (traded.withColumn("_next", F.lead("DayIndex").over(following))
            .where(F.col("_next") - F.col("DayIndex") > 1)
            .select("Ticker", F.col("DayIndex").alias("_from"), "_next"))
    absent = F.explode(F.sequence(F.col("_from") + 1, F.col("_next") - 1)).alias("DayIndex")
    return gaps.select("Ticker", absent).join(F.broadcast(days), "DayIndex").select("Ticker", "Date")


def late_arrivals(quotes: DataFrame, max_delay_days: int = 3) -> DataFrame:
    """Per (Ticker, Year, Month): rows, rows loaded more than ``max_delay_days`` late, worst delay."""
    delay = F.floor(N.epoch_micros(F.col("LoadedAt")) / F.lit(_DAY_MICROS)) - F.unix_date(F.col("Date"))
    return (quotes.where(F.col("Date").isNotNull())
            .withColumn("_delay", delay)
            .groupBy("Ticker", F.year("Date").alias("Year"), F.month("Date").alias("Month"))
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.count(F.when(F.col("_delay") > max_delay_days, F.lit(1))).alias("LateRows"),
                 F.max("_delay").cast("int").alias("MaxDelayDays")))
