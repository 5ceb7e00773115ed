"""Readers of the stored tables a deployment keeps under one folder.

Each reader selects and renames columns into this library's names, so that
Catalyst prunes the Parquet scan to the columns a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.paths import name_below


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


# Stored quote history column -> library column.
QUOTE_COLUMNS = {
    "quote_date": "Date", "ticker": "Ticker", "open_price": "Open", "high_price": "High",
    "low_price": "Low", "close_price": "Close", "adj_close": "AdjClose", "volume": "Volume",
    "seq": "Seq", "source_file": "SourceFile", "loaded_at": "LoadedAt",
}

BAR_HISTORY_COLUMNS = {
    "bar_date": "Date", "ticker": "Ticker", "opening_price": "OpeningPrice",
    "closing_price": "ClosingPrice", "high_price": "HighPrice", "low_price": "LowPrice",
    "average_volume": "AverageVolume", "is_active": "IsActive", "version": "Version",
    "valid_from": "ValidFrom", "valid_to": "ValidTo",
}

CORRECTION_COLUMNS = {
    "batch_id": "BatchId", "bar_date": "Date", "ticker": "Ticker",
    "opening_price": "OpeningPrice", "closing_price": "ClosingPrice",
    "high_price": "HighPrice", "low_price": "LowPrice", "average_volume": "AverageVolume",
    "effective_date": "EffectiveDate", "submitted_at": "SubmittedAt",
}

SNAPSHOT_COLUMNS = {
    "run_id": "RunId", "summary_year": "Year", "summary_month": "Month", "ticker": "Ticker",
    "average_roi": "AverageROI", "volatility": "Volatility", "currency": "Currency",
    "file_name": "FileName",
}


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items() if src in df.columns])


def read_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded quote history (one row per delivered quote line)."""
    return rename(read_table(spark, base_dir, "quotes"), QUOTE_COLUMNS)


def read_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing files as text lines: ``file_name, line_no, line``."""
    return read_table(spark, base_dir, "quote_lines").select("file_name", "line_no", "line")


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which landing file holds which ticker: ``file_name, ticker, listed_at``."""
    return read_table(spark, base_dir, "feed_manifest").select("file_name", "ticker", "listed_at")


def read_bar_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned daily bars (type-2 history)."""
    return rename(read_table(spark, base_dir, "bar_history"), BAR_HISTORY_COLUMNS)


def read_bar_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restatement batches for the versioned bars."""
    return rename(read_table(spark, base_dir, "bar_corrections"), CORRECTION_COLUMNS)


def read_summary_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published monthly summaries, one snapshot per run."""
    return rename(read_table(spark, base_dir, "summary_snapshots"), SNAPSHOT_COLUMNS)


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.parquet`` file under ``root``, at any depth, as one frame.

    Files with fewer columns are NULL-filled (schemas are merged by name);
    files of other types are skipped. Folder names are not read as
    partition values.
    """
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .option("mergeSchema", "true")
            .parquet(root))


#: Columns of published summary files; early runs have no currency.
SUMMARY_FILE = "Year int, Month int, Ticker string, AverageROI decimal(38,10), Volatility decimal(38,10), Currency string"


def read_summary_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every published summary file below ``folder`` as one table, with its name there as ``SourceFile``.

    Files whose names end in ``.parquet`` are read at any depth, each row as
    often as it is stored; other files are ignored. Columns match by name, and
    those that a file lacks are NULL. The columns are declared, so no file is
    opened to plan the read. A file that can't be read is an error, whatever
    the session says about corrupt or missing files.
    """
    strict = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
    return (spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.parquet", **strict)
            .schema(SUMMARY_FILE).parquet(folder)
            .select("*", name_below(spark, folder, F.col("_metadata.file_path")).alias("SourceFile")))
