"""Choosing tickers: a momentum strategy tested on the past, and tickers that move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.ranking import ranked
from quotelake.operators.returns import with_daily_returns

#: Fewest and most tickers compared with as many others in one task; their returns fill two matrices of that height.
SMALL_BLOCK, LARGE_BLOCK = 256, 1536
#: Between the two sizes, the tickers are split into so many blocks. Every return is shuffled once per block.
BLOCKS = 4


def momentum_backtest(closes: DataFrame, lookback: int = 12, parts: int = 10, base: float = 100.0) -> DataFrame:
    """Per month: return and level of holding the tickers that rose most, and of all candidates.

    Candidates for a month have a close above 0 in the month before and in the
    one ``lookback`` months earlier; their momentum is the ratio of the two. One
    of ``parts`` of them, rounded up, is held, ties going to the smaller ticker.
    A held ticker without a close in the month returns 0. Levels compound from
    ``base`` over one row per month.
    """
    month = F.year("Date") * 12 + F.month("Date") - 1
    last = (closes.where(F.col("ClosingPrice") > 0).groupBy("Ticker", month.alias("_at"))
            .agg(F.max_by("ClosingPrice", "Date").cast("double").alias("_close")))

    def role(number: int, name: str):
        return F.max(F.when(F.col("_role") == number, F.col("_close"))).alias(name)

    # Each month's close serves three months: as the result, as the latest close and as the earlier one.
    lined = (last.select("Ticker", "_close", F.posexplode(F.array(
        "_at", F.col("_at") + 1, F.col("_at") + 1 + lookback)).alias("_role", "_month"))
             .groupBy("_month", "Ticker").agg(role(0, "_now"), role(1, "_latest"), role(2, "_earlier"))
             .withColumn("_momentum", F.col("_latest") / F.col("_earlier"))
             .withColumn("_return", F.coalesce(F.col("_now") / F.col("_latest") - 1, F.lit(0.0))))
    placed = ranked(lined, ["_month"], [F.col("_momentum").desc_nulls_last(), F.col("Ticker").asc()], "_rank")
    months = (placed.groupBy("_month").agg(F.count("_momentum").alias("Candidates"), F.count("_now").alias("_traded"))
              .where((F.col("Candidates") > 0) & (F.col("_traded") > 0))
              .select("_month", "Candidates", F.ceil(F.col("Candidates") / parts).alias("Held")))
    results = (placed.where(F.col("_momentum").isNotNull()).join(F.broadcast(months), "_month")
               .groupBy("_month", "Candidates", "Held")
               .agg(F.avg(F.when(F.col("_rank") <= F.col("Held"), F.col("_return"))).alias("PortfolioReturn"),
                    F.avg("_return").alias("MarketReturn")))
    until = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    return results.select(
        F.floor(F.col("_month") / 12).cast("int").alias("Year"), (F.col("_month") % 12 + 1).cast("int").alias("Month"),
        "Candidates", "Held", "PortfolioReturn", "MarketReturn",
        (base * F.product(1 + F.col("PortfolioReturn")).over(until)).alias("PortfolioLevel"),
        (base * F.product(1 + F.col("MarketReturn")).over(until)).alias("MarketLevel"))


def _matrix(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, scaled so that sums of products stay exact enough, and where there are any."""
    values, known = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for row, (at, returns) in enumerate(zip(series["days"], series["returns"], strict=True)):
        at = np.searchsorted(days, at)
        centred = returns - np.median(returns)
        values[row, at] = centred / np.abs(centred).max()
        known[row, at] = 1
    return values, known


def _correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray,
                  min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation on them for each row of ``x`` with each row of ``y``; NaN where there is none."""
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = (x * x) @ in_y.T, in_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        out = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
        unsure = (spread_x <= 1e-6 * np.maximum(square_x, 1e-3)) | (spread_y <= 1e-6 * np.maximum(square_y, 1e-3))
    for i, j in np.argwhere(unsure & (n >= min_days)):
        common = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = x[i, common], y[j, common]
        out[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    out[n < min_days] = np.nan
    return n, np.clip(out, -1, 1)


def _block_size(tickers: int) -> int:
    """How many tickers form a block, so that more tickers make larger blocks before they make more of them."""
    return min(max(-(-tickers // BLOCKS), SMALL_BLOCK), LARGE_BLOCK)


def correlated_peers(closes: DataFrame, k: int = 5, min_days: int = 20, block: int | None = None) -> DataFrame:
    """For each ticker the ``k`` others whose daily returns correlate most with its own.

    Two tickers are compared on the days on which both have a return, if there
    are ``min_days`` of them and neither's returns there are all equal.
    Correlations are ranked after rounding to 8 places; ties go to the smaller
    ticker. Every ticker is compared with every other, in blocks: a task
    multiplies the returns of two blocks and keeps the best ``k`` per ticker,
    so what is ranked afterwards stays small. ``block`` sets how many tickers
    form a block; by default that depends on their number.
    """
    series = (with_daily_returns(closes).where(F.col("DailyReturn").isNotNull())
              .groupBy("Ticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("Date").alias("day"), "DailyReturn")))
                                     .alias("_all"), F.min("DailyReturn").alias("_low"), F.max("DailyReturn").alias("_high"))
              .where((F.size("_all") >= min_days) & (F.col("_low") < F.col("_high"))))
    tickers = closes.select("Ticker").distinct().count()
    blocks = max(-(-tickers // (block or _block_size(tickers))), 1)
    own = F.pmod(F.xxhash64("Ticker"), F.lit(blocks)).cast("int")
    paired = (series.select("Ticker", own.alias("own"), F.col("_all.day").alias("days"),
                            F.col("_all.DailyReturn").alias("returns"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")).drop("_other"))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        group = group.iloc[np.argsort(np.array([t.encode() for t in group["Ticker"]], object), kind="stable")]
        days = np.unique(np.concatenate(group["days"].to_list()))
        low, high = group[group["own"] == group["low"]], group[group["own"] == group["high"]]
        n, found = _correlations(*_matrix(low, days), *_matrix(high, days), min_days)
        sides = [(low, high, n, found)]
        if group["low"].iat[0] == group["high"].iat[0]:
            np.fill_diagonal(found, np.nan)
        else:
            sides.append((high, low, n.T, found.T))
        out = []
        for one, others, common, values in sides:
            order = np.argsort(-np.round(values, 8), axis=1, kind="stable")[:, :k]
            rows = np.repeat(np.arange(len(one)), order.shape[1])
            peers = order.ravel()
            out.append(pd.DataFrame({
                "Ticker": one["Ticker"].to_numpy()[rows], "Peer": others["Ticker"].to_numpy()[peers],
                "Days": common[rows, peers].astype("int64"), "Correlation": values[rows, peers]}))
        return pd.concat(out).dropna(subset="Correlation")

    found = paired.groupBy("low", "high").applyInPandas(
        best, "Ticker string, Peer string, Days bigint, Correlation double")
    order = Window.partitionBy("Ticker").orderBy(F.round("Correlation", 8).desc(), "Peer")
    return (found.withColumn("Rank", F.row_number().over(order)).where(F.col("Rank") <= k)
            .select("Ticker", "Rank", "Peer", "Days", "Correlation"))
