"""Monthly summaries of daily bars (the gold layer) and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import numeric as N

GOLD_COLUMNS = ["Year", "Month", "Ticker", "AverageROI", "Volatility"]


def active_only(bars: DataFrame) -> DataFrame:
    """Current versions only, when the bars carry a validity stamp."""
    if "IsActive" in bars.columns:
        return bars.where(F.col("IsActive"))
    return bars


def monthly_summary(bars: DataFrame) -> DataFrame:
    """Per calendar (Year, Month, Ticker): mean closing price and its sample deviation.

    ``AverageROI`` is the mean of non-NULL ``ClosingPrice`` (a price level, the
    published name is kept) rounded half-up to 10 places; ``Volatility`` is the
    sample standard deviation of the same values, NULL below two values. Bars
    with a NULL date form one group per ticker with NULL Year and Month.
    """
    return (active_only(bars)
            .groupBy(F.year("Date").alias("Year"), F.month("Date").alias("Month"), "Ticker")
            .agg(N.mean_price(F.col("ClosingPrice")).alias("AverageROI"),
                 N.stddev_price(F.col("ClosingPrice")).alias("Volatility"))
            .select(*GOLD_COLUMNS))


def summary_rollup(bars: DataFrame) -> DataFrame:
    """Closing-price summary at ticker-month, ticker-year and whole-history levels.

    One ``rollup`` aggregation; the grouping id tells the level apart so that a
    NULL key is never mistaken for a subtotal.
    """
    dated = active_only(bars).where(F.col("Date").isNotNull())
    rolled = (dated
              .withColumns({"Year": F.year("Date"), "Month": F.month("Date")})
              .rollup("Ticker", "Year", "Month")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("Bars"),
                   N.mean_price(F.col("ClosingPrice")).alias("MeanClose"),
                   N.stddev_price(F.col("ClosingPrice")).alias("CloseStdDev")))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year")
             .when(F.col("_gid") == 3, "ticker"))
    return (rolled.withColumn("Level", level)
            .where(F.col("Level").isNotNull())
            .select("Level", "Ticker", F.col("Year").cast("int").alias("Year"),
                    F.col("Month").cast("int").alias("Month"), "Bars", "MeanClose", "CloseStdDev"))
