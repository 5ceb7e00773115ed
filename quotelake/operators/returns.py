"""Return and risk analytics over daily bars.

Bars are one row per (Date, Ticker) with ``OpeningPrice`` and ``ClosingPrice``.
A ticker's bars number at most one per calendar day, so windows partitioned by
ticker stay bounded however much quote data there is. Ratios are computed in
double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import numeric as N
from quotelake.operators.ranking import ranked

TRADING_PERIODS = 252


def _by_ticker() -> Window:
    return Window.partitionBy("Ticker").orderBy("Date")


def with_daily_returns(bars: DataFrame, price: str = "ClosingPrice") -> DataFrame:
    """Add ``PrevDate``, ``PrevPrice`` and ``DailyReturn`` = price / previous bar's price - 1.

    The previous bar is the ticker's bar with the next-lower date, across month
    and year boundaries. The return is NULL without a previous bar, when either
    price is NULL or when the previous price is 0.
    """
    w = _by_ticker()
    return (bars
            .withColumn("PrevDate", F.lag("Date").over(w))
            .withColumn("PrevPrice", F.lag(price).over(w))
            .withColumn("DailyReturn", N.ratio_minus_one(F.col(price), F.col("PrevPrice"))))


def _month_keys() -> list[Column]:
    return [F.year("Date").alias("Year"), F.month("Date").alias("Month"), F.col("Ticker")]


def period_return() -> Column:
    """Last bar's close over first bar's open, minus 1, within an aggregation group."""
    return N.ratio_minus_one(F.max_by("ClosingPrice", "Date"), F.min_by("OpeningPrice", "Date"))


def monthly_roi(bars: DataFrame) -> DataFrame:
    """Per (Year, Month, Ticker): mean daily return and open-to-close period return."""
    return (with_daily_returns(bars)
            .groupBy(*_month_keys())
            .agg(F.avg("DailyReturn").alias("MeanDailyReturn"),
                 period_return().alias("PeriodReturn")))


def return_volatility(bars: DataFrame, periods: int = TRADING_PERIODS) -> DataFrame:
    """Per (Year, Month, Ticker): sample deviation of daily returns, and annualized."""
    return (with_daily_returns(bars)
            .groupBy(*_month_keys())
            .agg(F.stddev_samp("DailyReturn").alias("ReturnVolatility"))
            .withColumn("AnnualizedVolatility",
                        F.col("ReturnVolatility") * F.lit(math.sqrt(periods))))


def monthly_adjusted_returns(bars: DataFrame) -> DataFrame:
    """Monthly mean and sample deviation of daily total returns on the adjusted close."""
    return (with_daily_returns(bars, price="AdjClose")
            .groupBy(*_month_keys())
            .agg(F.avg("DailyReturn").alias("MeanDailyReturn"),
                 F.stddev_samp("DailyReturn").alias("ReturnVolatility")))


def monthly_return_report(bars: DataFrame, periods: int = TRADING_PERIODS) -> DataFrame:
    """Price statistics, real returns and return volatility per month in one aggregation."""
    return (with_daily_returns(bars)
            .groupBy(*_month_keys())
            .agg(F.count(F.lit(1)).alias("TradingDays"),
                 N.mean_price(F.col("ClosingPrice")).alias("AverageROI"),
                 N.stddev_price(F.col("ClosingPrice")).alias("Volatility"),
                 F.avg("DailyReturn").alias("MeanDailyReturn"),
                 period_return().alias("PeriodReturn"),
                 F.stddev_samp("DailyReturn").alias("ReturnVolatility"))
            .withColumn("AnnualizedVolatility",
                        F.col("ReturnVolatility") * F.lit(math.sqrt(periods))))


def annual_volatility_rank(bars: DataFrame, min_returns: int = 20,
                           periods: int = TRADING_PERIODS) -> DataFrame:
    """Rank tickers within each year by annualized volatility of daily returns (1 = highest).

    Only ticker-years with at least ``min_returns`` non-NULL returns take part.
    Ties go to the smaller ticker. Ranking is distributed, not one task per year.
    """
    vol = (with_daily_returns(bars)
           .groupBy(F.year("Date").alias("Year"), "Ticker")
           .agg(F.count("DailyReturn").alias("_n"),
                F.stddev_samp("DailyReturn").alias("_sd"))
           .where(F.col("_n") >= min_returns)
           .select("Year", "Ticker",
                   (F.col("_sd") * F.lit(math.sqrt(periods))).alias("AnnualizedVolatility")))
    out = ranked(vol, ["Year"], [F.col("AnnualizedVolatility").desc_nulls_last(),
                                 F.col("Ticker").asc()], "Rank")
    return out.select("Year", "Ticker", "AnnualizedVolatility", F.col("Rank").cast("int"))


def top_k(df: DataFrame, group_by: list[str], order_by: list[Column], k: int, name: str,
          salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order_by``, numbered 1..k in ``name``.

    Two bounded windows: each group is split by a hash salt and the local
    top ``k`` of every split is kept; the final ranking sees at most
    ``k * salts`` candidates per group. ``order_by`` must be a total order.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    local = Window.partitionBy(*group_by, "_salt").orderBy(*order_by)
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (df.withColumn("_salt", salt)
            .withColumn("_local", F.row_number().over(local))
            .where(F.col("_local") <= k)
            .withColumn(name, F.row_number().over(final))
            .where(F.col(name) <= k)
            .drop("_salt", "_local"))


def top_and_bottom_k(df: DataFrame, group_by: list[str], value: str, tie: str, k: int,
                     salts: int = 64) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows of each group by ``value`` (ties by ``tie`` ascending).

    Returns the rows with ``Direction`` ('top' or 'bottom') and ``Rank``. Both
    directions come from one pass: each salted split of a group keeps its
    local top and bottom ``k``; every global top-``k`` row is among them, so
    ranking the survivors gives exact global ranks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    high = [F.col(value).desc(), F.col(tie).asc()]
    low = [F.col(value).asc(), F.col(tie).asc()]
    local = Window.partitionBy(*group_by, "_salt")
    final = Window.partitionBy(*group_by)
    ranked_rows = (df.withColumn("_salt", salt)
                   .withColumn("_lh", F.row_number().over(local.orderBy(*high)))
                   .withColumn("_ll", F.row_number().over(local.orderBy(*low)))
                   .where((F.col("_lh") <= k) | (F.col("_ll") <= k))
                   .withColumn("_gh", F.row_number().over(final.orderBy(*high)))
                   .withColumn("_gl", F.row_number().over(final.orderBy(*low))))
    sides = F.explode(F.array(
        F.when(F.col("_gh") <= k, F.struct(F.lit("top").alias("Direction"), F.col("_gh").alias("Rank"))),
        F.when(F.col("_gl") <= k, F.struct(F.lit("bottom").alias("Direction"), F.col("_gl").alias("Rank")))))
    return (ranked_rows.select(*df.columns, sides.alias("_side"))
            .where(F.col("_side").isNotNull())
            .select(*df.columns, "_side.Direction", "_side.Rank"))


def top_monthly_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` highest and ``k`` lowest period returns (ties by ticker)."""
    monthly = (bars.groupBy(*_month_keys())
               .agg(period_return().alias("PeriodReturn"))
               .where(F.col("PeriodReturn").isNotNull()))
    return (top_and_bottom_k(monthly, ["Year", "Month"], "PeriodReturn", "Ticker", k)
            .select("Year", "Month", "Direction", F.col("Rank").cast("int").alias("Rank"), "Ticker",
                    "PeriodReturn"))


def range_return(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Per ticker, last close over first open within ``start..end`` (inclusive), minus 1."""
    inside = bars.where(F.col("Date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (inside.groupBy("Ticker")
            .agg(F.min("Date").alias("StartDate"), F.max("Date").alias("EndDate"),
                 F.min_by("OpeningPrice", "Date").alias("StartOpen"),
                 F.max_by("ClosingPrice", "Date").alias("EndClose"))
            .withColumn("RangeReturn", N.ratio_minus_one(F.col("EndClose"), F.col("StartOpen"))))


def return_outliers(bars: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Bars whose daily close-to-close move exceeds ``threshold`` in absolute value."""
    return (with_daily_returns(bars)
            .where(F.abs("DailyReturn") > F.lit(threshold))
            .select("Date", "Ticker", "PrevDate", F.col("PrevPrice").alias("PrevClose"),
                    F.col("ClosingPrice").alias("Close"), "DailyReturn"))


def moving_average_close(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Simple moving averages of the close over the last ``short`` and ``long`` bars."""
    w = _by_ticker()
    n = F.row_number().over(w)

    def sma(length: int) -> Column:
        frame = w.rowsBetween(-(length - 1), 0)
        return F.when(n >= length, F.avg("ClosingPrice").over(frame).cast("double"))

    return bars.select("Date", "Ticker", F.col("ClosingPrice").alias("Close"),
                       sma(short).alias(f"Sma{short}"), sma(long).alias(f"Sma{long}"))


def rolling_volatility(bars: DataFrame, length: int = 20) -> DataFrame:
    """Sample deviation of daily returns over the last ``length`` bars."""
    w = _by_ticker()
    frame = w.rowsBetween(-(length - 1), 0)
    return (with_daily_returns(bars)
            .select("Date", "Ticker",
                    F.when(F.row_number().over(w) >= length,
                           F.stddev_samp("DailyReturn").over(frame)).alias(f"Vol{length}")))


def max_drawdown_yearly(bars: DataFrame) -> DataFrame:
    """Per (Ticker, Year): largest fall of the close from its running peak within the year."""
    counted = (bars.where(F.col("ClosingPrice") > 0)
               .withColumn("Year", F.year("Date")))
    run = Window.partitionBy("Ticker", "Year").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("Ticker", "Year")
    steps = (counted
             .withColumn("_peak", F.max("ClosingPrice").over(run))
             .withColumn("_dd", F.lit(1.0) - F.col("ClosingPrice").cast("double") / F.col("_peak").cast("double"))
             .withColumn("MaxDrawdown", F.max("_dd").over(whole))
             .withColumn("TroughDate", F.min(F.when(F.col("_dd") == F.col("MaxDrawdown"), F.col("Date"))).over(whole))
             .withColumn("_trough_peak", F.max(F.when(F.col("Date") == F.col("TroughDate"), F.col("_peak"))).over(whole)))
    return (steps.groupBy("Ticker", "Year")
            .agg(F.max("MaxDrawdown").alias("MaxDrawdown"),
                 F.min(F.when((F.col("ClosingPrice") == F.col("_trough_peak"))
                              & (F.col("Date") <= F.col("TroughDate")), F.col("Date"))).alias("PeakDate"),
                 F.max("TroughDate").alias("TroughDate"))
            .select("Ticker", F.col("Year").cast("int"), "MaxDrawdown", "PeakDate", "TroughDate"))


def equal_weight_index(bars: DataFrame, base: float = 100.0) -> DataFrame:
    """Daily equal-weighted index: mean daily return across tickers, compounded from ``base``.

    The per-day aggregation is distributed; the compounding runs over one row
    per market day, a set bounded by the calendar rather than by data volume.
    """
    daily = (with_daily_returns(bars)
             .groupBy("Date")
             .agg(F.count("DailyReturn").alias("Tickers"),
                  F.avg("DailyReturn").alias("MeanReturn")))
    return (_with_levels(daily, {"IndexLevel": "MeanReturn"}, base)
            .select("Date", "Tickers", "MeanReturn", "IndexLevel"))


def _with_levels(daily: DataFrame, levels: dict[str, str], base: float) -> DataFrame:
    """Adds levels compounded from ``base`` over one row per market day; a NULL return counts as 0."""
    w = Window.orderBy("Date")
    first = F.lag("Date").over(w).isNull()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    factors = {f"_{level}": F.when(first, F.lit(1.0)).otherwise(F.lit(1.0) + F.coalesce(F.col(mean), F.lit(0.0)))
               for level, mean in levels.items()}
    return daily.withColumns(factors).withColumns(
        {level: F.lit(base) * F.product(f"_{level}").over(running) for level in levels})


def volume_weighted_index(closes: DataFrame, base: float = 100.0) -> DataFrame:
    """Daily index weighted by ``TradedVolume``, beside the equal-weighted one.

    ``Tickers`` counts the returns that have a weight.
    """
    returns = with_daily_returns(closes).withColumn(
        "_weight", F.when(F.col("DailyReturn").isNotNull(), F.col("TradedVolume").cast("double")))
    daily = returns.groupBy("Date").agg(
        F.count("_weight").alias("Tickers"),
        F.try_divide(F.sum(F.col("_weight") * F.col("DailyReturn")), F.sum("_weight")).alias("WeightedReturn"),
        F.avg("DailyReturn").alias("_mean"))
    return (_with_levels(daily, {"WeightedLevel": "WeightedReturn", "EqualLevel": "_mean"}, base)
            .select("Date", "Tickers", "WeightedReturn", "WeightedLevel", "EqualLevel"))


def market_beta(closes: DataFrame) -> DataFrame:
    """Per (Ticker, Year): beta and correlation of daily returns against the market's mean return.

    The market's return of a day is the mean over all tickers, the ticker's own
    included. Both measures are NULL for fewer than two returns or a market
    that didn't vary, ``Correlation`` also for a ticker that didn't. The joined
    market table has one row per trading day.
    """
    returns = with_daily_returns(closes).where(F.col("DailyReturn").isNotNull()).select("Date", "Ticker", "DailyReturn")
    market = returns.groupBy("Date").agg(F.avg("DailyReturn").alias("_market"))
    varies = {c: F.min(c) < F.max(c) for c in ("DailyReturn", "_market")}
    return (returns.join(F.broadcast(market), "Date")
            .groupBy("Ticker", F.year("Date").alias("Year"))
            .agg(F.count(F.lit(1)).alias("Days"),
                 F.when(varies["_market"], F.try_divide(F.covar_samp("DailyReturn", "_market"), F.var_samp("_market")))
                 .alias("Beta"),
                 F.when(varies["_market"] & varies["DailyReturn"], F.corr("DailyReturn", "_market"))
                 .alias("Correlation")))


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per market day: tickers closing up, down, unchanged or unknown against their previous bar."""
    w = _by_ticker()
    prev = F.lag("ClosingPrice").over(w)
    cmp = (bars.withColumn("_prev", prev)
           .withColumn("_cmp", F.when(F.col("_prev").isNull() | F.col("ClosingPrice").isNull(), "u")
                       .when(F.col("ClosingPrice") > F.col("_prev"), "a")
                       .when(F.col("ClosingPrice") < F.col("_prev"), "d")
                       .otherwise("e")))

    def n(tag: str) -> Column:
        return F.count(F.when(F.col("_cmp") == tag, F.lit(1)))

    return cmp.groupBy("Date").agg(n("a").alias("Advancers"), n("d").alias("Decliners"),
                                   n("e").alias("Unchanged"), n("u").alias("Unknown"))


def approx_return_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily returns per calendar month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is a
    partial/final aggregation; rank error is at most ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("DailyReturn", [0.05, 0.5, 0.95], accuracy)
    return (with_daily_returns(bars)
            .where(F.col("DailyReturn").isNotNull())
            .groupBy(F.year("Date").alias("Year"), F.month("Date").alias("Month"))
            .agg(F.count(F.lit(1)).alias("Returns"), q.alias("_q"))
            .select("Year", "Month", "Returns", F.col("_q")[0].alias("P05"),
                    F.col("_q")[1].alias("P50"), F.col("_q")[2].alias("P95")))


def adjustment_events(bars: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Bars where the adjustment factor (adjusted close over close) moves against the previous bar.

    A change of the factor marks a distribution or a split that the adjusted
    close accounts for. ``FactorChange`` is the factor over the previous
    factor minus 1; bars with a missing or zero price on either side are
    skipped, and only changes above ``tolerance`` in absolute value are kept.
    """
    w = _by_ticker()
    factor = F.when(F.col("ClosingPrice") != 0, F.col("AdjClose").cast("double") / F.col("ClosingPrice").cast("double"))
    steps = (bars.withColumn("Factor", factor)
             .withColumn("PrevDate", F.lag("Date").over(w))
             .withColumn("PrevFactor", F.lag("Factor").over(w))
             .withColumn("FactorChange", N.ratio_minus_one(F.col("Factor"), F.col("PrevFactor"))))
    return (steps.where(F.abs("FactorChange") > F.lit(tolerance))
            .select("Ticker", "Date", "PrevDate", "PrevFactor", "Factor", "FactorChange"))
