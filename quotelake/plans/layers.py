"""Path-based layer writes: overwrite, day-partitioned layout, partial replacement, compaction.

Each writer is one Spark write job. Day-partitioned tables keep NULL dates in
a partition of their own (``Date=__HIVE_DEFAULT_PARTITION__``). Replacing some
days uses dynamic partition overwrite, so every other day is left untouched.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import PRICE_FIELDS, typed
from quotelake.session import path_exists

#: Quotes take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions_only: bool = False, max_records_per_file: int | None = None) -> str:
    """Write ``df`` as the Parquet table at ``path``, replacing its rows.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others stay as they are.
    """
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def read_layer(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The given columns of a stored layer, in that order.

    Types come from the declared schemas, so no file is opened to plan the
    read and a layer without rows (and thus without files) gives no rows.
    """
    return spark.read.schema(typed(columns)).parquet(path).select(*columns)


def read_started(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """As ``read_layer``, for a layer that a stream fills: no rows before its first batch."""
    if path_exists(spark, path):
        return read_layer(spark, path, columns)
    return spark.createDataFrame([], typed(columns))


def by_day(df: DataFrame, files_per_day: int = 1, tasks: int | None = None) -> DataFrame:
    """Cluster rows by trading day, so that a day is written as few files.

    By default the rows are rebalanced: quiet days stay in one file, while
    adaptive execution splits a day that exceeds the advisory partition size
    over several tasks and files. ``files_per_day`` above 1 asks for that many.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if files_per_day <= 1:
        return df.hint("rebalance", n, "Date")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
    return df.repartition(n, "Date", salt)


def write_by_day(df: DataFrame, path: str, files_per_day: int = 1,
                 replace_days_only: bool = False) -> str:
    """Store rows partitioned by trading day, a few files per day."""
    return write_table(by_day(df, files_per_day), path, ["Date"], replace_partitions_only=replace_days_only)


def read_days(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Rows with ``first <= Date <= last``; the filter prunes partitions, not rows."""
    df = spark.read.parquet(path)
    return df.where(F.col("Date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def on_days(days: DataFrame, column: str = "Date") -> Column:
    """A filter on ``column`` for the distinct days in ``days`` (a ``Date`` column), NULL included.

    Days are bounded by the calendar (a few thousand for decades), so the
    list is collected and written into the filter as literals; Spark then
    prunes the partitions of day-partitioned tables when it plans the read.
    """
    values = [r[0] for r in days.select("Date").distinct().collect()]
    dated = [d for d in values if d is not None]
    cond = F.col(column).isin(dated) if dated else F.lit(False)
    if len(dated) < len(values):
        cond = cond | F.col(column).isNull()
    return cond


def on_months(months: DataFrame, year: str = "Year", month: str = "Month") -> Column:
    """A filter on calendar months listed in ``months`` (``Year``, ``Month``), NULL months included."""
    cond = F.lit(False)
    for r in months.select("Year", "Month").distinct().collect():
        y = F.col(year).isNull() if r["Year"] is None else F.col(year) == F.lit(r["Year"])
        m = F.col(month).isNull() if r["Month"] is None else F.col(month) == F.lit(r["Month"])
        cond = cond | (y & m)
    return cond


def write_validated(validated: DataFrame, root: str) -> tuple[str, str]:
    """Write clean lines to a bronze table and rejected lines, with their reason, to quarantine.

    The labelled lines are checkpointed once so that both writes see the
    same labels without recomputing the validation.
    """
    labelled = validated.checkpoint(eager=True)
    clean = labelled.where(F.col("Reason").isNull()).select(
        "Date", "Ticker", *PRICE_FIELDS, "Volume", "Seq", "SourceFile", "LineNo")
    rejected = labelled.where(F.col("Reason").isNotNull()).select(
        "SourceFile", "LineNo", "Ticker", "Line", "Reason")
    clean_path, quarantine_path = f"{root}/bronze", f"{root}/quarantine"
    write_table(clean, clean_path)
    write_table(rejected, quarantine_path)
    return clean_path, quarantine_path


class InputsMissing(UserWarning):
    """Expected input has not arrived. ``warnings.simplefilter("error", InputsMissing)`` makes it stop a program."""


def write_missing_inputs(missing: DataFrame, path: str) -> DataFrame:
    """Store a report of tickers without input, and warn with ``InputsMissing`` if it has rows; returns it.

    The rows are counted while they are written, so that the report is computed once.
    """
    found = Observation("missing inputs")
    write_table(missing.observe(found, F.count(F.lit(1)).alias("tickers")), path)
    if found.get["tickers"]:
        warnings.warn(f"{found.get['tickers']} tickers have no input; {path} lists them", InputsMissing, stacklevel=2)
    return missing.sparkSession.read.schema(missing.schema).parquet(path)


def write_json_records(df: DataFrame, path: str) -> str:
    """Write one JSON object per row; NULL values are written as ``null``, never dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path
