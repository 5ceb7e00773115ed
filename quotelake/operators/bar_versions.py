"""Builds the versioned history of daily bars from the quotes and the days they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import numeric as N
from quotelake.operators.bars import BAR_COLUMNS, VALIDITY_COLUMNS, settled
from quotelake.schemas import OPEN_VALID_TO

_VALUES = BAR_COLUMNS[2:]


def bar_versions(quotes: DataFrame) -> DataFrame:
    """One row per version of each (Date, Ticker) bar; NULL dates are one bar per ticker.

    A row counts from the day it was loaded, or from its trading day if that is
    later. Each such day on which any value of the bar changes opens a version.
    Quotes are first reduced to one row per bar and load day, so the windows
    run over at most one row per calendar day, however many quotes a bar has.
    """
    loads = (quotes.withColumn("_day", F.greatest(F.to_date("LoadedAt"), "Date"))
             .groupBy("Date", "Ticker", "_day")
             .agg(F.max(settled("Open", last=False)).alias("_open"), F.max(settled("Close", last=True)).alias("_close"),
                  F.max("High").alias("_high"), F.min("Low").alias("_low"),
                  N.exact_decimal_sum(F.col("Volume")).alias("_volume"), F.count("Volume").alias("_volumes")))
    order = Window.partitionBy("Date", "Ticker").orderBy("_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = loads.select(
        "Date", "Ticker", "_day",
        F.max("_open").over(so_far)["value"].alias("OpeningPrice"),
        F.max("_close").over(so_far)["value"].alias("ClosingPrice"),
        F.max("_high").over(so_far).alias("HighPrice"), F.min("_low").over(so_far).alias("LowPrice"),
        F.sum("_volume").over(so_far).alias("_total"), F.sum("_volumes").over(so_far).alias("_count"),
    ).withColumn("AverageVolume", F.expr("_total div _count"))
    bar = F.struct(*_VALUES)
    first = F.lag("_day").over(order).isNull()
    changed = states.withColumn("_new", first | ~bar.eqNullSafe(F.lag(bar).over(order))).where("_new")
    following = F.lead("_day").over(order)
    version = F.row_number().over(order)
    return changed.select(
        *BAR_COLUMNS, following.isNull().alias("IsActive"), version.alias("Version"),
        F.when(version == 1, F.col("Date")).otherwise(F.col("_day")).alias("ValidFrom"),
        F.coalesce(following, F.lit(OPEN_VALID_TO).cast("date")).alias("ValidTo"),
    ).select(*BAR_COLUMNS, *VALIDITY_COLUMNS)
