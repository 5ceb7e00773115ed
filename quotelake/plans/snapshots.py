"""A store of published monthly summaries, one partition per run label.

Each run is written to ``RunId=<label>`` with dynamic partition overwrite, so
publishing a label replaces only that run and every earlier run stays readable
and unchanged. Reads choose a run first and then filter on the partition
column, so only that run's files are listed and read.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.calendar import run_label
from quotelake.plans.layers import write_table


def current_run_label(spark: SparkSession) -> str:
    """Label of a run started now: ``yyyy-MM-dd-HH-mm-ss``."""
    return spark.range(1).select(run_label(F.current_timestamp()).alias("l")).first()["l"]


def write_snapshot(df: DataFrame, store: str, run_id: str | None = None) -> str:
    """Publish ``df`` as run ``run_id`` (default: a label of the current time); other runs are untouched.

    Returns the label written.
    """
    run_id = run_id or current_run_label(df.sparkSession)
    write_table(df.withColumn("RunId", F.lit(run_id)), store, ["RunId"], replace_partitions_only=True)
    return run_id


EMPTY_STORE = "Year int, Month int, Ticker string, AverageROI decimal(38,10), Volatility decimal(38,10), RunId string"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All runs; columns that only some runs have are NULL in the others."""
    if not list_runs(spark, store):
        return spark.createDataFrame([], EMPTY_STORE)
    return spark.read.option("mergeSchema", "true").parquet(store)


def list_runs(spark: SparkSession, store: str) -> list[str]:
    """Run labels present in the store, from the partition folders (no data files are read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("RunId="):
            runs.append(unquote(name[len("RunId="):]))
    return sorted(runs)


def read_run(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """The rows of one run; the equality on the partition column prunes every other run."""
    return read_store(spark, store).where(F.col("RunId") == F.lit(run_id))


def current_run(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the newest run in the store; only that run's folder is listed and read.

    The newest label comes from the partition folder names, so no data file
    is opened to find it. Stale copies of a row (same values, another file)
    count once. An empty store gives an empty frame.
    """
    runs = list_runs(spark, store)
    if not runs:
        return spark.createDataFrame([], EMPTY_STORE)
    rows = spark.read.parquet(f"{store}/RunId={runs[-1]}")
    return rows.drop("FileName").dropDuplicates().withColumn("RunId", F.lit(runs[-1]))


def register_store(spark: SparkSession, store: str, table: str, columns_ddl: str) -> None:
    """Register the store as an external catalog table partitioned by ``RunId``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, `RunId` STRING) USING parquet "
              f"PARTITIONED BY (`RunId`) LOCATION '{store}'")
    spark.catalog.recoverPartitions(table)


def retain_newest(spark: SparkSession, table: str, keep: int) -> list[str]:
    """Keep the ``keep`` newest runs of a registered store; older runs are dropped from the table.

    Partitions are unregistered with ``ALTER TABLE ... DROP PARTITION``; the
    table is external, so reads through it no longer see the old runs while
    their files are left for the storage's own lifecycle rules. Returns the
    kept labels. Running it again changes nothing.
    """
    runs = sorted(r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    kept = runs[-keep:] if keep > 0 else []
    for run in runs:
        if run not in kept:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`RunId` = '{run}')")
    spark.catalog.refreshTable(table)
    return kept
