"""A lasting lake: the four layer tables at a storage path of the user's choice, maintained by run after run.

The tables are external, so their rows outlive the session that wrote them. A
later run registers the same tables again if its catalog has lost them. All of
them are stored by calendar month, the span of a landing file, so that changes
rewrite only the months they touch. Every layer is derived from the one below,
so a run that stopped half-way is mended by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import bars as B
from quotelake.operators import summary as S
from quotelake.operators.sets import split_by_keys
from quotelake.plans import catalog, layers
from quotelake.plans import medallion as M
from quotelake.session import ensure_checkpoint_dir
from quotelake.sources.landing import read_landing_folder

MONTHS = ["Year", "Month"]
TABLES = [catalog.BRONZE_TABLE, catalog.ASSET_TABLE, catalog.TREND_TABLE, catalog.GOLD_TABLE]
LAYOUT = dict.fromkeys(TABLES, MONTHS)

#: Up to so many ticker-days to correct are sent to every executor, so that the tables they are sought in stay in place.
BROADCAST_DAYS = 2_000_000


def open_lake(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """The lake's tables by name. Database and tables are created if the catalog lacks them; rows stay as they are."""
    catalog.create_layer_tables(spark, root, database, partition_by=LAYOUT)
    return {table: catalog.read_table(spark, database, table) for table in TABLES}


def refresh_lake(spark: SparkSession, landing: str, manifest: DataFrame, root: str, database: str,
                 require_inputs: bool = False) -> dict[str, DataFrame]:
    """Fill the lake at ``root`` from the CSV files below the folder ``landing``; returns its tables by name.

    ``manifest`` (``file_name, ticker``) names the files to load, relative to
    ``landing``, and whose quotes they hold. Listed files that don't exist are
    passed over, unless ``require_inputs`` asks that every ticker has data.
    Bronze, both silver tables and gold hold afterwards what these files give
    and nothing else.
    """
    M.full_refresh(read_landing_folder(spark, landing, manifest), manifest, root, database,
                   require_inputs=require_inputs, partition_by=LAYOUT)
    return open_lake(spark, root, database)


def load_quotes(quotes: DataFrame, root: str, database: str) -> dict[str, DataFrame]:
    """Fill the lake at ``root`` from quote rows with their load times (``LoadedAt``); returns its tables by name."""
    spark = quotes.sparkSession
    open_lake(spark, root, database)
    bronze = f"{database}.{catalog.BRONZE_TABLE}"
    catalog.overwrite_by_name(quotes, bronze, allow_new_columns=True)
    M.write_gold(M.write_silver(spark.table(bronze), database, settle_ties=True), database)
    return open_lake(spark, root, database)


def silver_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Both silver tables side by side, one row per (Date, Ticker): the bar, and the day's volume and mean prices."""
    trend = tables[catalog.TREND_TABLE].select(F.col("Date").alias("_date"), F.col("Ticker").alias("_ticker"),
                                               "TotalMarketVolume", "MarketOpening", "MarketClosing")
    same = F.col("Date").eqNullSafe(F.col("_date")) & F.col("Ticker").eqNullSafe(F.col("_ticker"))
    return tables[catalog.ASSET_TABLE].join(trend, same, "full").select(
        F.coalesce("Date", "_date").alias("Date"), F.coalesce("Ticker", "_ticker").alias("Ticker"),
        "OpeningPrice", "ClosingPrice", "HighPrice", "LowPrice", "AverageVolume",
        "TotalMarketVolume", "MarketOpening", "MarketClosing")


def _replace(rows: DataFrame, touched: DataFrame, root: str, database: str, table: str, by_month: bool = False) -> DataFrame:
    """Replace the months of ``table`` that ``touched`` names by ``rows``, also where none are left.

    ``rows`` may come from these months: they are checkpointed first. With
    ``by_month`` they are only filtered from the table, so each task has rows of
    few months and they are stored without a shuffle. Returns the checkpointed rows.
    """
    spark, path = rows.sparkSession, f"{root.rstrip('/')}/{table}"
    rows = rows.checkpoint(eager=True)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layers.write_table(rows if by_month else rows.hint("rebalance", tasks, *MONTHS), path, MONTHS, replace_partitions_only=True)
    for emptied in split_by_keys(touched.select(*MONTHS).distinct(), rows, MONTHS)[1].collect():
        folder = "/".join(f"{p}={'__HIVE_DEFAULT_PARTITION__' if emptied[p] is None else emptied[p]}" for p in MONTHS)
        layers.write_table(rows.limit(0).drop(*MONTHS), f"{path}/{folder}")
    spark.catalog.refreshTable(f"{database}.{table}")
    return rows


def recall_files(spark: SparkSession, root: str, database: str, recalled: Column) -> None:
    """Delete the quotes of recalled landing files and correct silver and gold, as if they had never been loaded.

    ``recalled`` is a condition on bronze's ``SourceFile``; rows where it is
    NULL stay. Only months with recalled rows are rewritten. In silver the bars
    of the ticker-days that lost rows are computed again, in gold the summaries
    of their ticker-months; other rows of these months are carried over.
    Recalling the same files again changes nothing. After a stop half-way,
    silver and gold may still hold recalled quotes: ``rebuild_from_bronze``
    mends that.
    """
    ensure_checkpoint_dir(spark)
    tables = open_lake(spark, root, database)
    bronze, gone = tables[catalog.BRONZE_TABLE], F.coalesce(recalled, F.lit(False))
    keys = bronze.where(gone).select(*MONTHS, "Date", "Ticker").distinct().checkpoint(eager=True)
    found = keys.count()
    if not found:
        return
    touched = layers.on_months(keys)
    if found <= BROADCAST_DAYS:
        keys = F.broadcast(keys)

    def corrected(table: str, names: list[str], fresh: DataFrame) -> DataFrame:
        others = split_by_keys(tables[table].where(touched), keys, names)[1]
        return _replace(others.unionByName(fresh, allowMissingColumns=True), keys, root, database, table)

    kept = _replace(bronze.where(touched & ~gone), keys, root, database, catalog.BRONZE_TABLE, by_month=True)
    days = B.daily_aggregates(split_by_keys(kept, keys, ["Date", "Ticker"])[0], settle_ties="LoadedAt" in kept.columns)
    of_month = {"Year": F.year("Date"), "Month": F.month("Date")}
    silver = {table: corrected(table, ["Date", "Ticker"], fresh.withColumns(of_month))
              for table, fresh in M.silver_tables(days).items()}
    summary = S.monthly_summary(split_by_keys(silver[catalog.ASSET_TABLE], keys, [*MONTHS, "Ticker"])[0])
    corrected(catalog.GOLD_TABLE, [*MONTHS, "Ticker"], summary)


def rebuild_from_bronze(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """Compute silver and gold again from the stored bronze rows; returns the lake's tables by name."""
    bronze = open_lake(spark, root, database)[catalog.BRONZE_TABLE]
    M.write_gold(M.write_silver(bronze, database, settle_ties="LoadedAt" in bronze.columns), database)
    return open_lake(spark, root, database)
