"""Jobs that store the medallion layers: load, transform, summarize, merge, backfill, compact."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import bars as B
from quotelake.plans import catalog, layers
from quotelake.plans import medallion as M
from quotelake.session import new_work_dir
from quotelake.sources.tables import read_manifest, read_quote_lines, read_quotes

# Backfill scenario: silver built from rows loaded before the cutoff, then the
# first half of 2024 recomputed from all rows.
BACKFILL_CUTOFF = "2024-06-30 00:00:00"
BACKFILL_FIRST, BACKFILL_LAST = "2024-01-01", "2024-06-30"
RANGE_FIRST, RANGE_LAST = "2024-01-01", "2024-03-31"
# Files that hold each day before compaction. Their number doesn't grow with the history, as it would with a file
# for every task that finds rows of a day.
LOADED_FILES = 2
# Load time stamped on rows merged from newly landed files.
MERGE_LOADED_AT = "2025-02-01 00:00:00"


# Reference SQL: the landing lines of listed files parsed by position (DuckDB).
_PRICE = "CASE WHEN regexp_full_match(f[{i}], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[{i}] AS DECIMAL(38,10)) END"
BRONZE_SQL = f"""
WITH m AS (SELECT file_name, ticker, row_number() OVER (ORDER BY file_name, ticker) AS r
           FROM (SELECT DISTINCT file_name, ticker FROM feed_manifest)),
l AS (
  SELECT q.file_name, q.line_no, m.ticker, m.r, string_split(q.line, ',') AS f
  FROM quote_lines q JOIN m USING (file_name)
  WHERE q.line_no <> 1 AND q.line <> '')
SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS "Date",
       ticker AS "Ticker",
       {_PRICE.format(i=2)} AS "Open", {_PRICE.format(i=3)} AS "High", {_PRICE.format(i=4)} AS "Low",
       {_PRICE.format(i=5)} AS "Close", {_PRICE.format(i=6)} AS "AdjClose",
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS "Volume",
       (r << 31) + line_no AS "Seq", file_name AS "SourceFile", CAST(line_no AS INTEGER) AS "LineNo"
FROM l
"""

BRONZE_UPSERT_SQL = f"""
WITH n AS ({BRONZE_SQL}),
k AS (SELECT DISTINCT "Date", "Ticker" FROM n WHERE "Date" IS NOT NULL)
SELECT "Date", "Ticker", "Open", "High", "Low", "Close", "AdjClose", "Volume", "SourceFile" FROM n
UNION ALL
SELECT quote_date, ticker, open_price, high_price, low_price, close_price, adj_close, volume, source_file
FROM quotes q WHERE NOT EXISTS (SELECT 1 FROM k WHERE k."Date" = q.quote_date AND k."Ticker" = q.ticker)
"""

MEDALLION_REFRESH_SQL = f"""
WITH b AS ({BRONZE_SQL}),
a AS (SELECT "Date" AS d, "Ticker" AS t, first("Close" ORDER BY "SourceFile" DESC, "LineNo" DESC) AS c
      FROM b GROUP BY 1, 2)
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker",
       CAST(SUM(c) / COUNT(c) AS DECIMAL(38,10)) AS "AverageROI",
       CAST(stddev_samp(CAST(c AS DOUBLE)) AS DECIMAL(38,10)) AS "Volatility"
FROM a GROUP BY 1, 2, 3
"""

MEDALLION_INCREMENTAL_REFRESH_SQL = f"""
WITH n AS ({BRONZE_SQL}),
k AS (SELECT DISTINCT "Date", "Ticker" FROM n WHERE "Date" IS NOT NULL),
merged AS (
  SELECT "Date" AS d, "Ticker" AS t, "Close" AS c, 1 AS side, "Seq" AS s, TIMESTAMP '2025-02-01' AS la FROM n
  UNION ALL
  SELECT quote_date, ticker, close_price, 0, seq, loaded_at FROM quotes q
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k."Date" = q.quote_date AND k."Ticker" = q.ticker)),
a AS (SELECT d, t, first(c ORDER BY s DESC, la DESC) AS c FROM merged GROUP BY 1, 2)
SELECT CAST(year(d) AS INT) AS "Year", CAST(month(d) AS INT) AS "Month", t AS "Ticker",
       CAST(SUM(c) / COUNT(c) AS DECIMAL(38,10)) AS "AverageROI",
       CAST(stddev_samp(CAST(c AS DOUBLE)) AS DECIMAL(38,10)) AS "Volatility"
FROM a GROUP BY 1, 2, 3
"""

_QUOTE_ROWS = ('quote_date AS "Date", ticker AS "Ticker", open_price AS "Open", high_price AS "High", '
               'low_price AS "Low", close_price AS "Close", adj_close AS "AdjClose", volume AS "Volume", '
               'seq AS "Seq", source_file AS "SourceFile", loaded_at AS "LoadedAt"')

BRONZE_PARTITIONED_WRITE_SQL = f"""
SELECT {_QUOTE_ROWS} FROM quotes WHERE quote_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

BRONZE_COMPACTION_SQL = f"""
SELECT {_QUOTE_ROWS} FROM quotes
"""

_SILVER_SQL = """
SELECT quote_date AS "Date", ticker AS "Ticker",
       first(open_price ORDER BY seq, loaded_at DESC) AS "OpeningPrice",
       first(close_price ORDER BY seq DESC, loaded_at DESC) AS "ClosingPrice",
       MAX(high_price) AS "HighPrice", MIN(low_price) AS "LowPrice",
       CAST((SUM(CAST(volume AS HUGEINT)) - SUM(CAST(volume AS HUGEINT)) % COUNT(volume)) // COUNT(volume) AS BIGINT) AS "AverageVolume",
       TRUE AS "IsActive", 1 AS "Version", quote_date AS "ValidFrom", DATE '2099-01-01' AS "ValidTo"
FROM quotes WHERE {where} GROUP BY quote_date, ticker
"""

SILVER_TRANSFORM_SQL = _SILVER_SQL.format(where="TRUE")

SILVER_BACKFILL_RANGE_SQL = (
    _SILVER_SQL.format(where="quote_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'")
    + " UNION ALL "
    + _SILVER_SQL.format(where="loaded_at < TIMESTAMP '2024-06-30 00:00:00' AND "
                               "(quote_date IS NULL OR quote_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')"))


def _database() -> str:
    return f"quotelake_{uuid.uuid4().hex[:10]}"


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed landing file into the bronze table in one scan, replacing its rows."""
    root, db = new_work_dir(spark, "bronze_load"), _database()
    catalog.create_layer_tables(spark, root, db, layers=("bronze",))
    return M.load_bronze(read_quote_lines(spark, data_dir), read_manifest(spark, data_dir), db)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store both daily silver tables from the quote history; returns the asset table."""
    root, db = new_work_dir(spark, "silver_transform"), _database()
    catalog.create_layer_tables(spark, root, db, layers=("silver",))
    return M.write_silver(read_quotes(spark, data_dir), db)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the monthly gold summary from the daily asset bars."""
    root, db = new_work_dir(spark, "gold_build"), _database()
    catalog.create_layer_tables(spark, root, db, layers=("gold",))
    asset = B.asset_silver(read_quotes(spark, data_dir))
    return M.write_gold(asset, db)


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from landing files through bronze, silver and gold; returns gold."""
    root, db = new_work_dir(spark, "medallion_refresh"), _database()
    return M.full_refresh(read_quote_lines(spark, data_dir), read_manifest(spark, data_dir), root, db)


def _merged_inputs(spark: SparkSession, data_dir: str):
    history = read_quotes(spark, data_dir)
    new_rows = M.new_history_rows(read_quote_lines(spark, data_dir), read_manifest(spark, data_dir),
                                  MERGE_LOADED_AT)
    return history, new_rows


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed files into the stored quote history by ticker-day."""
    root = new_work_dir(spark, "bronze_upsert")
    history, new_rows = _merged_inputs(spark, data_dir)
    path = f"{root}/history"
    layers.write_by_day(M.as_history(history), path)
    M.upsert_history(path, new_rows)
    return layers.read_layer(spark, path, ["Date", "Ticker", "Open", "High", "Low", "Close",
                                           "AdjClose", "Volume", "SourceFile"])


def medallion_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new files, then refresh only the touched silver days and gold months; returns gold."""
    root = new_work_dir(spark, "medallion_incremental_refresh")
    history, new_rows = _merged_inputs(spark, data_dir)
    paths = M.build_stored_layers(history, root)
    return M.incremental_refresh(paths, new_rows)


def silver_backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver from rows loaded before a cutoff, then recompute one range of days from all rows."""
    root = new_work_dir(spark, "silver_backfill_range")
    quotes = read_quotes(spark, data_dir)
    path = f"{root}/silver"
    early = quotes.where(F.col("LoadedAt") < F.lit(BACKFILL_CUTOFF).cast("timestamp_ntz"))
    layers.write_by_day(B.asset_silver(early), path)
    M.backfill_silver(quotes, path, BACKFILL_FIRST, BACKFILL_LAST)
    return layers.read_layer(spark, path, schemas.names(schemas.ASSET_SILVER))


def _table_by_day(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new, empty catalog table for the quote history, laid out by trading day, and the folder it is in."""
    root, db = new_work_dir(spark, name), _database()
    table = f"{db}.QuoteHistoryByDay"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE TABLE {table} ({schemas.ddl_columns(schemas.QUOTE_HISTORY)}) "
              f"USING parquet PARTITIONED BY (`Date`) LOCATION '{root}/QuoteHistoryByDay'")
    return table, root


def bronze_partitioned_write(spark: SparkSession, data_dir: str, first: str = RANGE_FIRST, last: str = RANGE_LAST) -> DataFrame:
    """Store the quote history by trading day; read the days first to last back, by default one quarter."""
    table, _ = _table_by_day(spark, "bronze_partitioned_write")
    catalog.overwrite_by_name(read_quotes(spark, data_dir), table)
    return (spark.table(table).where(F.col("Date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .select(*schemas.names(schemas.QUOTE_HISTORY)))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history by day in several files a day, then compact each day into one file."""
    table, root = _table_by_day(spark, "bronze_compaction")
    layers.write_by_day(read_quotes(spark, data_dir), f"{root}/QuoteHistoryByDay", files_per_day=LOADED_FILES)
    spark.catalog.recoverPartitions(table)
    M.compact_by_day(spark, table, root)
    return spark.table(table).select(*schemas.names(schemas.QUOTE_HISTORY))


# Reference SQL: rows stored in the four tables, with the silver layer dropped.
LAYER_TABLES_DROP_SQL = """
SELECT 'StockQuotesBronze' AS "TableName", 'bronze' AS "Layer", TRUE AS "Registered", COUNT(*) AS "StoredRows" FROM quotes
UNION ALL
SELECT unnest(['AssetPerformanceSilver', 'MarketTrendAnalysisSilver']), 'silver', FALSE, n
FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT quote_date, ticker FROM quotes))
UNION ALL
SELECT 'AssetPerformanceSummaryGold', 'gold', TRUE, COUNT(*)
FROM (SELECT DISTINCT year(quote_date), month(quote_date), ticker FROM quotes)
"""


def layer_tables_drop(spark: SparkSession, data_dir: str, layer: str = "silver") -> DataFrame:
    """Store all layers from the quote history, drop one layer's tables, and report what is left.

    One row per table: whether the catalog still lists it, and the rows that its files hold.
    """
    root, db = new_work_dir(spark, "layer_tables_drop"), _database()
    catalog.create_layer_tables(spark, root, db)
    quotes = read_quotes(spark, data_dir)
    catalog.overwrite_by_name(quotes.drop("LoadedAt"), f"{db}.{catalog.BRONZE_TABLE}")
    M.write_gold(M.write_silver(quotes, db), db)
    catalog.drop_layer_tables(spark, db, (layer,))
    return catalog.stored_tables(spark, root, db)
