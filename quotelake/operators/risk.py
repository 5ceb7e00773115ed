"""Risk forecasts and their test against what happened, from daily closes.

Closes are one row per (Date, Ticker) with ``ClosingPrice``. Windows are
partitioned by ticker, so they hold at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.returns import with_daily_returns


def _known_returns(closes: DataFrame) -> DataFrame:
    return with_daily_returns(closes).where(F.col("DailyReturn").isNotNull()).select("Date", "Ticker", "DailyReturn")


def value_at_risk_backtest(closes: DataFrame, window: int = 100, confidence: float = 0.95) -> DataFrame:
    """Per (Ticker, Year): the mean one-day loss limit, and how often a return fell below its limit.

    A return's limit is taken from the ``window`` non-NULL returns before it,
    whatever their year: the lowest but for the share ``1 - confidence`` of
    them. Returns with fewer predecessors are not tested. ``MeanValueAtRisk``
    is positive for a loss.
    """
    before = Window.partitionBy("Ticker").orderBy("Date").rowsBetween(-window, -1)
    place = max(round(window * (1 - confidence)), 1)
    earlier = F.collect_list("DailyReturn").over(before)
    tested = (_known_returns(closes).withColumn("_earlier", earlier).where(F.size("_earlier") == window)
              .withColumn("_limit", F.sort_array("_earlier")[place - 1]))
    return (tested.groupBy("Ticker", F.year("Date").alias("Year"))
            .agg(F.count(F.lit(1)).alias("Days"), F.count_if(F.col("DailyReturn") < F.col("_limit")).alias("Breaches"),
                 (-F.avg("_limit")).alias("MeanValueAtRisk")))


def _median(values: Column) -> Column:
    """The median of a non-empty array."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def volatility_forecast(closes: DataFrame, first: str = "2024-01-01", min_returns: int = 10,
                        months: int = 24) -> DataFrame:
    """Per ticker and month from ``first`` on: volatility as forecast, of the month before, and as it was.

    A month's volatility is the sample deviation of its daily returns; months
    with fewer than ``min_returns`` of them are left out. The forecast is the
    median over the latest ``months`` earlier months: a ticker's volatility
    returns to its own level, and a median is not moved by a single wild month.
    """
    month = F.trunc("Date", "month")
    monthly = (_known_returns(closes).groupBy("Ticker", month.alias("_month"))
               .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("DailyReturn").alias("Actual"))
               .where(F.col("_n") >= min_returns))
    by_month = Window.partitionBy("Ticker").orderBy("_month")
    return (monthly.withColumn("Previous", F.lag("Actual").over(by_month))
            .withColumn("_earlier", F.collect_list("Actual").over(by_month.rowsBetween(-months, -1)))
            .where((F.col("_month") >= F.lit(first).cast("date")) & F.col("Previous").isNotNull())
            .select("Ticker", F.year("_month").alias("Year"), F.month("_month").alias("Month"),
                    _median(F.col("_earlier")).alias("Forecast"), "Previous", "Actual"))
