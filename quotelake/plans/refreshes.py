"""A lake that keeps the tables of every refresh, so that a bad load can be undone.

Each refresh stores all four tables in a folder of its own, and nothing is ever
rewritten there. Which refresh readers see is told by the newest entry of a
small log of empty files. Adding an entry is a single step, so readers get
either all tables of one refresh or all of another. One writer at a time is
assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import summary as S
from quotelake.operators.sets import union_by_name
from quotelake.plans import catalog, medallion
from quotelake.plans.layers import write_table

TABLES = [catalog.BRONZE_TABLE, catalog.ASSET_TABLE, catalog.TREND_TABLE, catalog.GOLD_TABLE]
_LOG = "_published"


def _path(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def published(spark: SparkSession, root: str) -> list[str]:
    """The refreshes that readers have seen, in order; the last is the current one."""
    fs, log = _path(spark, f"{root}/{_LOG}")
    names = sorted(status.getPath().getName() for status in fs.listStatus(log)) if fs.exists(log) else []
    return [name.split("-", 1)[1] for name in names]


def _publish(spark: SparkSession, root: str, refresh: str) -> None:
    fs, entry = _path(spark, f"{root}/{_LOG}/{len(published(spark, root)):010d}-{refresh}")
    fs.create(entry, False).close()


def restore(spark: SparkSession, root: str, refresh: str) -> None:
    """Let readers see the tables of ``refresh``, an earlier or an undone one; nothing happens if they do already."""
    seen = published(spark, root)
    if refresh not in seen:
        raise ValueError(f"no complete refresh {refresh} in {root}")
    if seen[-1] != refresh:
        _publish(spark, root, refresh)


def refresh_from(quotes: DataFrame, root: str, refresh: str) -> None:
    """Store the four tables that ``quotes`` give as ``refresh``, and let readers see them.

    A refresh that stopped half-way was never visible; running it again
    replaces its tables. One that readers have seen can't be stored again.
    """
    spark, folder = quotes.sparkSession, f"{root}/{refresh}"
    if refresh in published(spark, root):
        raise ValueError(f"refresh {refresh} is already in {root}")
    # Sorted by day, files tell their range of days, so that readers of some days skip the others.
    by_day = ["Date", "Ticker", "Seq"]
    write_table(quotes.repartitionByRange(*by_day).sortWithinPartitions(*by_day), f"{folder}/{catalog.BRONZE_TABLE}")
    bronze = spark.read.parquet(f"{folder}/{catalog.BRONZE_TABLE}")
    # Dealt out by ranges of days, the sorted rows are shuffled nearly as they lie. That compresses better than sums
    # dealt out by hash.
    by_range = B.normalize_prices(bronze).repartitionByRange("Date", "Ticker")
    days = B.daily_aggregates(by_range, settle_ties="LoadedAt" in bronze.columns).persist()
    try:
        for table, rows in medallion.silver_tables(days).items():
            write_table(rows, f"{folder}/{table}")
    finally:
        days.unpersist()
    write_table(S.monthly_summary(spark.read.parquet(f"{folder}/{catalog.ASSET_TABLE}")), f"{folder}/{catalog.GOLD_TABLE}")
    _publish(spark, root, refresh)


def read_refresh(spark: SparkSession, root: str, refresh: str | None = None) -> dict[str, DataFrame]:
    """All four tables by name, as ``refresh`` (by default the current one) left them."""
    refresh = refresh or published(spark, root)[-1]
    return {table: spark.read.parquet(f"{root}/{refresh}/{table}") for table in TABLES}


def contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Per trading month and ticker: rows of bronze and of both silver tables, and gold's ``AverageROI``.

    Rows without a date form one group per ticker.
    """
    counted = dict(zip(TABLES[:3], ["QuoteRows", "AssetBars", "TrendBars"], strict=True))
    month = [F.year("Date").alias("Year"), F.month("Date").alias("Month"), "Ticker"]
    counts = [tables[t].groupBy(*month).agg(F.count(F.lit(1)).alias(name)) for t, name in counted.items()]
    gold = tables[catalog.GOLD_TABLE].select("Year", "Month", "Ticker", "AverageROI")
    return union_by_name([*counts, gold]).groupBy("Year", "Month", "Ticker").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counted.values()], F.max("AverageROI").alias("AverageROI"))
