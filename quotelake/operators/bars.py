"""Daily aggregates of quote rows: asset bars and the per-ticker trend.

Quote rows use bronze names: ``Date, Ticker, Open, High, Low, Close, AdjClose,
Volume, Seq`` and optionally ``LoadedAt``. Within a (Date, Ticker) group rows
are ordered by ``Seq``; rows sharing a ``Seq`` are ordered by ``LoadedAt``, the
latest winning. NULL keys form their own groups and tickers compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import numeric as N
from quotelake.schemas import OPEN_VALID_TO

BAR_COLUMNS = ["Date", "Ticker", "OpeningPrice", "ClosingPrice", "HighPrice", "LowPrice",
               "AverageVolume"]
TREND_COLUMNS = ["Date", "Ticker", "TotalMarketVolume", "MarketOpening", "MarketClosing",
                 "MarketHigh", "MarketLow"]
VALIDITY_COLUMNS = ["IsActive", "Version", "ValidFrom", "ValidTo"]


def normalize_prices(quotes: DataFrame) -> DataFrame:
    """Cast Open, High, Low and Close to DECIMAL(38,10); NULL where a value does not fit."""
    return quotes.withColumns({c: N.to_price(F.col(c)) for c in ("Open", "High", "Low", "Close")})


def _order_keys(quotes: DataFrame):
    loaded = F.col("LoadedAt") if "LoadedAt" in quotes.columns else None
    return (N.latest_first_key(F.col("Seq"), loaded), N.latest_last_key(F.col("Seq"), loaded))


def _bar_aggs(quotes: DataFrame, with_adj_close: bool = False) -> list:
    first_key, last_key = _order_keys(quotes)
    aggs = [F.min_by("Open", first_key).alias("OpeningPrice"),
            F.max_by("Close", last_key).alias("ClosingPrice"),
            F.max("High").alias("HighPrice"),
            F.min("Low").alias("LowPrice"),
            N.truncated_mean("Volume").alias("AverageVolume")]
    if with_adj_close:
        aggs.append(F.max_by("AdjClose", last_key).alias("AdjClose"))
    return aggs


def _trend_aggs() -> list:
    return [N.exact_long_sum(F.col("Volume")).alias("TotalMarketVolume"),
            N.mean_price(F.col("Open")).alias("MarketOpening"),
            N.mean_price(F.col("Close")).alias("MarketClosing"),
            F.max("High").alias("MarketHigh"),
            F.min("Low").alias("MarketLow")]


def daily_bars(quotes: DataFrame, with_adj_close: bool = False) -> DataFrame:
    """One bar per (Date, Ticker): first open, last close (even if NULL), high, low, mean volume.

    ``AverageVolume`` is the mean of non-NULL volumes truncated toward zero.
    """
    return quotes.groupBy("Date", "Ticker").agg(*_bar_aggs(quotes, with_adj_close))


def dated_bars(quotes: DataFrame, with_adj_close: bool = False) -> DataFrame:
    """Daily bars of rows with a trading day; the input of return and window analytics."""
    return daily_bars(quotes.where(F.col("Date").isNotNull()), with_adj_close)


def settled(value: str, last: bool) -> Column:
    """A struct whose maximum holds, as ``value``, that of the row with the highest (else lowest) ``Seq``.

    Equal sequence numbers go to the latest load, then to the larger value;
    NULL comes last. Struct keys take the sort-based aggregate, so this is for
    results that must not depend on row order even where two deliveries share
    number and load time.
    """
    seq = F.col("Seq") if last else F.bitwise_not(F.col("Seq"))
    return F.struct(seq.alias("seq"), F.col("LoadedAt").alias("loaded_at"), F.col(value).alias("value"))


def settled_closes(quotes: DataFrame) -> DataFrame:
    """Per dated (Date, Ticker): ``ClosingPrice`` with all ties settled, and ``TradedVolume``.

    ``TradedVolume`` is the exact sum of the volumes above 0, NULL without any.
    """
    traded = F.when(F.col("Volume") > 0, F.col("Volume"))
    return (quotes.where(F.col("Date").isNotNull()).groupBy("Date", "Ticker")
            .agg(F.max(settled("Close", last=True))["value"].alias("ClosingPrice"),
                 N.exact_decimal_sum(traded).alias("TradedVolume")))


def daily_trend(quotes: DataFrame) -> DataFrame:
    """Per (Date, Ticker): exact total volume, mean open and close, high and low."""
    return quotes.groupBy("Date", "Ticker").agg(*_trend_aggs())


def daily_aggregates(quotes: DataFrame, settle_ties: bool = False) -> DataFrame:
    """Bars and trend columns from a single aggregation (one shuffle for both tables).

    ``settle_ties`` picks open and close by ``settled``, so that recomputing a
    day from rows in another order gives the same bar; it needs ``LoadedAt``.
    """
    bars = _bar_aggs(quotes)
    if settle_ties:
        bars[:2] = [F.max(settled("Open", last=False))["value"].alias("OpeningPrice"),
                    F.max(settled("Close", last=True))["value"].alias("ClosingPrice")]
    return quotes.groupBy("Date", "Ticker").agg(*bars, *_trend_aggs())


def stamp_validity(df: DataFrame) -> DataFrame:
    """Stamp rows as the first, open version: active, version 1, valid from their date."""
    return df.withColumns({
        "IsActive": F.lit(True),
        "Version": F.lit(1),
        "ValidFrom": F.col("Date"),
        "ValidTo": F.lit(OPEN_VALID_TO).cast("date"),
    })


def asset_silver(quotes: DataFrame) -> DataFrame:
    """The asset-performance silver rows: daily bars with the validity stamp."""
    return stamp_validity(daily_bars(quotes)).select(*BAR_COLUMNS, *VALIDITY_COLUMNS)


def trend_silver(quotes: DataFrame) -> DataFrame:
    """The market-trend silver rows: daily trend with the validity stamp."""
    return stamp_validity(daily_trend(quotes)).select(*TREND_COLUMNS, *VALIDITY_COLUMNS)


def latest_bars(bars: DataFrame) -> DataFrame:
    """Each ticker's bar with the greatest non-NULL date."""
    dated = bars.where(F.col("Date").isNotNull())
    # Dates are unique within a ticker's bars, so per-column max_by picks one bar
    # and every aggregate stays on the hash path.
    values = ["OpeningPrice", "ClosingPrice", "HighPrice", "LowPrice", "AverageVolume"]
    return (dated.groupBy("Ticker")
            .agg(F.max("Date").alias("Date"), *[F.max_by(c, "Date").alias(c) for c in values])
            .select("Ticker", "Date", *values))
