"""Medallion refreshes: landing files to bronze, daily silver and monthly gold.

Full refresh stores every layer in catalog tables; the incremental path merges
new landing files into a day-partitioned quote history and rewrites only the
silver days and gold months they touch.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import bars as B
from quotelake.operators import quality as Q
from quotelake.operators import summary as S
from quotelake.operators.sets import split_by_keys
from quotelake.plans import catalog, layers
from quotelake.session import ensure_checkpoint_dir
from quotelake.sources import landing

# Stored quote history; LineNo is set for rows merged from landing files and
# identifies the landing line a row came from.
HISTORY_COLUMNS = ["Date", "Ticker", "Open", "High", "Low", "Close", "AdjClose", "Volume", "Seq",
                   "SourceFile", "LoadedAt", "LineNo"]


def as_history(quotes: DataFrame) -> DataFrame:
    """Quote rows in the stored history layout (``LineNo`` NULL when unknown)."""
    if "LineNo" not in quotes.columns:
        quotes = quotes.withColumn("LineNo", F.lit(None).cast("int"))
    return quotes.select(*HISTORY_COLUMNS)


def load_bronze(lines: DataFrame, manifest: DataFrame, database: str) -> DataFrame:
    """Load all listed landing files in one scan and overwrite the bronze table by name."""
    table = f"{database}.{catalog.BRONZE_TABLE}"
    catalog.overwrite_by_name(landing.parse_landing(lines, manifest), table)
    return lines.sparkSession.table(table).select(*schemas.names(schemas.BRONZE))


def silver_tables(daily: DataFrame) -> dict[str, DataFrame]:
    """The rows of both silver tables, by table name, from one daily aggregation."""
    stamped = B.stamp_validity(daily)
    return {catalog.ASSET_TABLE: stamped.select(*B.BAR_COLUMNS, *B.VALIDITY_COLUMNS),
            catalog.TREND_TABLE: stamped.select(*B.TREND_COLUMNS, *B.VALIDITY_COLUMNS)}


def write_silver(bronze: DataFrame, database: str, settle_ties: bool = False) -> DataFrame:
    """Build both silver tables from one daily aggregation and store them; returns the asset table.

    Prices are cast to the tables' decimal type first, whatever type bronze has.
    The aggregation is persisted for the two writes so the quotes are
    shuffled once, not once per table.
    """
    spark = bronze.sparkSession
    daily = B.daily_aggregates(B.normalize_prices(bronze), settle_ties).persist()
    try:
        for table, rows in silver_tables(daily).items():
            catalog.overwrite_by_name(rows, f"{database}.{table}", allow_new_columns=True)
    finally:
        daily.unpersist()
    return spark.table(f"{database}.{catalog.ASSET_TABLE}").select(*schemas.names(schemas.ASSET_SILVER))


def write_gold(asset: DataFrame, database: str) -> DataFrame:
    """Summarize the asset silver table by month and store the gold table (it may gain columns)."""
    table = f"{database}.{catalog.GOLD_TABLE}"
    catalog.overwrite_by_name(S.monthly_summary(asset), table, allow_new_columns=True)
    return asset.sparkSession.table(table).select(*S.GOLD_COLUMNS)


def full_refresh(lines: DataFrame, manifest: DataFrame, root: str, database: str,
                 validate: bool = False, require_inputs: bool = False,
                 partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Landing files -> bronze -> both silver tables -> gold, each layer stored; returns gold.

    All listed files are read in one load, so no load overwrites another's
    rows. Every layer is a full overwrite from the one below, so a rerun (or a
    rerun after a stop at any layer) leaves the same four tables. With
    ``validate`` only clean lines reach bronze; with ``require_inputs`` the
    refresh stops before writing anything when a listed ticker has no data.
    ``partition_by`` lays out tables that don't exist yet.
    """
    spark = lines.sparkSession
    if require_inputs:
        Q.require_inputs(manifest, lines)
    catalog.create_layer_tables(spark, root, database, partition_by=partition_by)
    if validate:
        checked = Q.validate_lines(lines, manifest).where(F.col("Reason").isNull())
        catalog.overwrite_by_name(checked.select(*schemas.names(schemas.BRONZE)),
                                  f"{database}.{catalog.BRONZE_TABLE}")
        bronze = spark.table(f"{database}.{catalog.BRONZE_TABLE}")
    else:
        bronze = load_bronze(lines, manifest, database)
    asset = write_silver(bronze, database)
    return write_gold(asset, database)


def new_history_rows(lines: DataFrame, manifest: DataFrame, loaded_at: str) -> DataFrame:
    """Rows parsed from newly landed files, in history layout, stamped with their load time."""
    return as_history(landing.parse_landing(lines, manifest)
                      .withColumn("LoadedAt", F.lit(loaded_at).cast("timestamp_ntz")))


def merge_rows(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert by ticker-day: new rows replace every stored row of the (Date, Ticker) they cover.

    A new row with a NULL date replaces the one that an earlier merge stored
    from the same landing line (file and line number), so merging the same
    files twice stores each line once. Other stored rows are kept, and so are
    all new ones. Tickers match exactly.
    """
    keys = new_rows.where(F.col("Date").isNotNull()).select("Date", "Ticker").distinct()
    lines = new_rows.where(F.col("Date").isNull()).select(
        F.col("SourceFile").alias("_file"), F.col("LineNo").alias("_line")).distinct()
    again = F.col("Date").isNull() & (F.col("SourceFile") == F.col("_file")) & (F.col("LineNo") == F.col("_line"))
    kept = as_history(history).join(keys, ["Date", "Ticker"], "left_anti").join(lines, again, "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(as_history(new_rows))


def upsert_history(history_path: str, new_rows: DataFrame) -> DataFrame:
    """Merge new rows into the day-partitioned history at ``history_path``, rewriting only touched days.

    Returns the new rows' distinct (Date, Ticker) keys. The replacement rows
    for the touched days are checkpointed before the write because they are
    read from the partitions being replaced.
    """
    spark = new_rows.sparkSession
    ensure_checkpoint_dir(spark)
    new_rows = new_rows.checkpoint(eager=True)
    stored = layers.read_layer(spark, history_path, HISTORY_COLUMNS).where(layers.on_days(new_rows))
    replacement = merge_rows(stored, new_rows).checkpoint(eager=True)
    layers.write_by_day(replacement, history_path, replace_days_only=True)
    return new_rows.select("Date", "Ticker").distinct()


def refresh_silver_days(history_path: str, silver_path: str, keys: DataFrame) -> None:
    """Recompute the asset bars of the given ``Date, Ticker`` from the history; other bars of these days stay as stored."""
    spark, columns = keys.sparkSession, schemas.names(schemas.ASSET_SILVER)
    on_days = layers.on_days(keys)
    rows = split_by_keys(layers.read_layer(spark, history_path, HISTORY_COLUMNS).where(on_days), keys, ["Date", "Ticker"])[0]
    others = split_by_keys(layers.read_layer(spark, silver_path, columns).where(on_days), keys, ["Date", "Ticker"])[1]
    bars = others.unionByName(B.asset_silver(rows)).checkpoint(eager=True)
    layers.write_by_day(bars, silver_path, replace_days_only=True)


def refresh_gold_months(silver_path: str, gold_path: str, keys: DataFrame) -> None:
    """Recompute the gold summary of the given ``Year, Month, Ticker`` from stored silver; others stay as stored."""
    spark, names = keys.sparkSession, ["Year", "Month", "Ticker"]
    bars = (layers.read_layer(spark, silver_path, schemas.names(schemas.ASSET_SILVER))
            .withColumns({"Year": F.year("Date"), "Month": F.month("Date")}).where(layers.on_months(keys)))
    others = split_by_keys(read_gold(spark, gold_path).where(layers.on_months(keys)), keys, names)[1]
    fresh = S.monthly_summary(split_by_keys(bars, keys, names)[0])
    gold = others.select(*S.GOLD_COLUMNS).unionByName(fresh).checkpoint(eager=True)
    layers.write_table(gold.withColumns({"_Year": F.col("Year"), "_Month": F.col("Month")}).hint("rebalance", "_Year", "_Month"),
                       gold_path, ["_Year", "_Month"], replace_partitions_only=True)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return layers.read_layer(spark, gold_path, S.GOLD_COLUMNS)


def build_stored_layers(history: DataFrame, root: str) -> dict[str, str]:
    """Store a quote history by day, its asset silver by day and its gold by month under ``root``."""
    spark = history.sparkSession
    paths = {"history": f"{root}/history", "silver": f"{root}/silver", "gold": f"{root}/gold"}
    layers.write_by_day(as_history(history), paths["history"])
    stored = layers.read_layer(spark, paths["history"], HISTORY_COLUMNS)
    layers.write_by_day(B.asset_silver(stored), paths["silver"])
    silver = layers.read_layer(spark, paths["silver"], schemas.names(schemas.ASSET_SILVER))
    gold = S.monthly_summary(silver)
    layers.write_table(gold.withColumns({"_Year": F.col("Year"), "_Month": F.col("Month")}).hint("rebalance", "_Year", "_Month"),
                       paths["gold"], ["_Year", "_Month"])
    return paths


def incremental_refresh(paths: dict[str, str], new_rows: DataFrame) -> DataFrame:
    """Merge new rows into the stored history, then refresh only the touched ticker-days and ticker-months."""
    spark = new_rows.sparkSession
    keys = upsert_history(paths["history"], new_rows)
    refresh_silver_days(paths["history"], paths["silver"], keys)
    months = keys.select(F.year("Date").alias("Year"), F.month("Date").alias("Month"), "Ticker").distinct()
    refresh_gold_months(paths["silver"], paths["gold"], months)
    return read_gold(spark, paths["gold"])


def backfill_silver(history: DataFrame, silver_path: str, first: str, last: str) -> None:
    """Recompute the asset bars of days ``first..last`` from all history rows and replace only those days."""
    in_range = history.where(F.col("Date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    layers.write_by_day(B.asset_silver(in_range), silver_path, replace_days_only=True)


def compact_by_day(spark: SparkSession, table: str, folder: str, files_per_day: int = 1) -> None:
    """Rewrite a day-partitioned catalog table into ``files_per_day`` files per day, rows unchanged.

    All days are first written anew below ``folder``. Then one day after the
    other is switched to its new files in the catalog, so that a reader sees
    either a day's old files or its new ones. The table keeps its own location.
    Its old files stay where they are, for readers that already use them and
    for the storage's lifecycle rules.
    """
    path = f"{folder.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
    layers.write_by_day(spark.table(table), path, files_per_day=files_per_day)
    # The new files name the days: there are fewer of them to open than old ones.
    days = layers.read_layer(spark, path, ["Date"]).distinct().collect()

    def switch(row: Row) -> None:
        day = "NULL" if row["Date"] is None else f"'{row['Date']}'"
        name = "__HIVE_DEFAULT_PARTITION__" if row["Date"] is None else row["Date"]
        spark.sql(f"ALTER TABLE {table} PARTITION (`Date` = {day}) SET LOCATION '{path}/Date={name}'")

    with ThreadPoolExecutor(8) as catalog_calls:
        list(catalog_calls.map(switch, days))
    spark.catalog.refreshTable(table)
