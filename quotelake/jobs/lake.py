"""Jobs on a lasting lake and on published result files; everything they work on is named by their arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans import catalog, drift, lake, refreshes
from quotelake.sources import landing as L
from quotelake.sources import tables


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest stored as Parquet, or as CSV with the header ``file_name,ticker``."""
    if path.rstrip("/").endswith(".csv"):
        return spark.read.csv(path, header=True).select("file_name", "ticker")
    return spark.read.parquet(path).select("file_name", "ticker")


def refresh_lake(spark: SparkSession, landing: str, manifest: str, root: str, database: str) -> DataFrame:
    """Fill the lake at root from the CSV files below landing that the manifest lists; returns gold."""
    return lake.refresh_lake(spark, landing, _manifest(spark, manifest), root, database)[catalog.GOLD_TABLE]


def recall_files(spark: SparkSession, root: str, database: str, files: str) -> DataFrame:
    """Withdraw the landing files whose names match the pattern files from the lake at root; returns gold."""
    lake.recall_files(spark, root, database, F.col("SourceFile").rlike(files))
    return lake.open_lake(spark, root, database)[catalog.GOLD_TABLE]


def read_summary_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every published summary file below folder as one table, with the file of each row."""
    return tables.read_summary_archive(spark, folder)


def audit_lake(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Every stored silver and gold row of the lake at root that no longer agrees with its bronze quotes."""
    return drift.drift(spark, root, database)


def store_refresh(spark: SparkSession, landing: str, manifest: str, root: str, refresh: str) -> DataFrame:
    """Store what the listed CSV files below landing give as a new refresh, and make it the current one; returns gold."""
    listed = _manifest(spark, manifest)
    refreshes.refresh_from(L.parse_landing(L.read_landing_folder(spark, landing, listed), listed), root, refresh)
    return refreshes.read_refresh(spark, root)[catalog.GOLD_TABLE]


def restore_refresh(spark: SparkSession, root: str, refresh: str) -> DataFrame:
    """Return all tables at root to the state that refresh left; returns their rows counted by month and ticker."""
    refreshes.restore(spark, root, refresh)
    return refreshes.contents(refreshes.read_refresh(spark, root))
