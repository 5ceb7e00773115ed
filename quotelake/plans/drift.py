"""Finds stored silver and gold rows of a lake that no longer agree with its bronze quotes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import summary as S
from quotelake.operators.sets import union_by_name
from quotelake.plans import catalog, lake, medallion
from quotelake.session import ensure_checkpoint_dir

#: Deviations computed in another order of rows may differ in their last places.
TOLERANCE = 1e-6
KEYS = {catalog.ASSET_TABLE: ["Date", "Ticker"], catalog.TREND_TABLE: ["Date", "Ticker"],
        catalog.GOLD_TABLE: ["Year", "Month", "Ticker"]}


def _differs(name: str) -> Column:
    """Whether the rows of a group hold different values of a column; NULL equals only NULL."""
    low, high = F.min(name), F.max(name)
    apart = high.cast("double") - low.cast("double") > TOLERANCE * high.cast("double") if name == "Volatility" else low != high
    return F.coalesce(apart, F.lit(False)) | ~F.count(name).isin(0, F.count(F.lit(1)))


def _disagreeing(stored: DataFrame, fresh: DataFrame, table: str) -> DataFrame:
    """Keys whose stored row is ``missing``, ``extra`` or ``changed``; one aggregation over both sides, no join."""
    keys, columns = KEYS[table], fresh.columns
    both = (stored.select(*columns, F.lit(1).alias("_stored"), F.lit(0).alias("_fresh"))
            .union(fresh.select(*columns, F.lit(0), F.lit(1))))
    changed = reduce(or_, [_differs(c) for c in columns if c not in keys], F.sum("_stored") > 1)
    problem = (F.when(F.sum("_stored") == 0, "missing").when(F.sum("_fresh") == 0, "extra").when(changed, "changed"))
    # A key has hardly more than two rows, which are smaller than partial lows, highs and counts of all their columns.
    found = both.repartition(*keys).groupBy(*keys).agg(problem.alias("Problem")).where(F.col("Problem").isNotNull())
    return found.withColumn("TableName", F.lit(table))


def drift(spark: SparkSession, root: str, database: str) -> DataFrame:
    """``TableName, Date, Year, Month, Ticker, Problem``: every stored row that bronze would now give differently.

    Silver and gold are computed again from the lake's bronze rows and compared
    with what is stored; nothing is changed. ``Problem`` is ``missing`` if the
    stored table lacks the key, ``extra`` if bronze no longer gives it, and
    ``changed`` if another column differs or the key is stored more than once.
    Silver rows are named by ``Date`` and ``Ticker``, gold rows by ``Year``,
    ``Month`` and ``Ticker``; the other key columns are NULL. Columns that users
    have added to the tables are not compared.
    """
    ensure_checkpoint_dir(spark)
    tables = lake.open_lake(spark, root, database)
    bronze = tables[catalog.BRONZE_TABLE]
    by_range = B.normalize_prices(bronze).repartitionByRange("Date", "Ticker")
    days = B.daily_aggregates(by_range, settle_ties="LoadedAt" in bronze.columns).checkpoint(eager=True)
    fresh = medallion.silver_tables(days)
    fresh[catalog.GOLD_TABLE] = S.monthly_summary(fresh[catalog.ASSET_TABLE])
    return union_by_name([_disagreeing(tables[table], rows, table) for table, rows in fresh.items()]).select(
        "TableName", "Date", "Year", "Month", "Ticker", "Problem")
