"""Published monthly summaries: the current run, time travel, diffs and dashboard views.

Snapshot rows: ``RunId, Year, Month, Ticker, AverageROI, Volatility, Currency,
FileName``. A run may hold a row twice when a stale file of the same run was
left behind; such copies differ only in ``FileName`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.calendar import month_label, run_label_time, year_month_text

SUMMARY_COLUMNS = ["Year", "Month", "Ticker", "AverageROI", "Volatility", "Currency"]


def latest_run_id(snapshots: DataFrame) -> str | None:
    """The greatest run label (labels sort in time order); reads only the label column."""
    row = snapshots.agg(F.max("RunId").alias("r")).first()
    return row["r"] if row else None


def run_as_of(snapshots: DataFrame, as_of: str) -> str | None:
    """The run whose label's time is the latest at or before ``as_of``."""
    t = run_label_time(F.col("RunId"))
    row = (snapshots.select("RunId").where(t <= F.lit(as_of).cast("timestamp_ntz"))
           .agg(F.max_by("RunId", t).alias("r")).first())
    return row["r"] if row else None


def run_rows(snapshots: DataFrame, run_id: str | None) -> DataFrame:
    """The rows of one run, stale copies counted once; no rows when ``run_id`` is None."""
    if run_id is None:
        return snapshots.where(F.lit(False)).select(*SUMMARY_COLUMNS)
    return (snapshots.where(F.col("RunId") == F.lit(run_id))
            .select(*SUMMARY_COLUMNS).dropDuplicates())


def current_summary(snapshots: DataFrame) -> DataFrame:
    """The summary of the newest run."""
    return run_rows(snapshots, latest_run_id(snapshots))


def api_records(summary: DataFrame) -> DataFrame:
    """One JSON object per summary row; NULL values are written as ``null``, never omitted."""
    record = F.to_json(F.struct(*SUMMARY_COLUMNS), {"ignoreNullFields": "false"})
    return summary.select("Year", "Month", "Ticker", record.alias("Record"))


def facets(summary: DataFrame) -> DataFrame:
    """Distinct tickers, years and months as three independent lists ``(Facet, Value)``."""
    stacked = summary.select(
        F.explode(F.array(
            F.struct(F.lit("ticker").alias("Facet"), F.col("Ticker").alias("Value")),
            F.struct(F.lit("year").alias("Facet"), F.col("Year").cast("string").alias("Value")),
            F.struct(F.lit("month").alias("Facet"), F.col("Month").cast("string").alias("Value")))).alias("f"))
    return stacked.select("f.*").where(F.col("Value").isNotNull()).distinct()


def chart_points(summary: DataFrame) -> DataFrame:
    """Labelled points ``month/year`` with the average closing price and volatility."""
    return summary.select("Ticker", "Year", "Month", month_label(F.col("Month"), F.col("Year")).alias("Label"),
                          "AverageROI", "Volatility")


def slice_summary(snapshots: DataFrame, ticker: str, year: int, month: int) -> DataFrame:
    """Rows of the newest run for one ticker, year and month (exact, case-sensitive)."""
    run = latest_run_id(snapshots)
    chosen = snapshots.where((F.col("Ticker") == F.lit(ticker)) & (F.col("Year") == F.lit(year))
                             & (F.col("Month") == F.lit(month)))
    return chart_points(run_rows(chosen, run))


def chart_series(summary: DataFrame) -> DataFrame:
    """Chart points in a stable order: Ticker, Year, Month ascending, NULLs last."""
    return chart_points(summary).orderBy(F.col("Ticker").asc_nulls_last(), F.col("Year").asc_nulls_last(),
                                         F.col("Month").asc_nulls_last())


def snapshot_as_of(snapshots: DataFrame, as_of: str) -> DataFrame:
    """Time travel: the newest run started at or before ``as_of``, with its label on every row."""
    run = run_as_of(snapshots, as_of)
    return run_rows(snapshots, run).select(F.lit(run).cast("string").alias("RunId"), *SUMMARY_COLUMNS)


def snapshot_diff(snapshots: DataFrame, old_run: str, new_run: str) -> DataFrame:
    """Rows added, removed or changed (average or volatility, NULL equals NULL) between two runs."""
    key = ["Year", "Month", "Ticker"]
    old = run_rows(snapshots, old_run).select(*key, F.col("AverageROI").alias("OldAverageROI"),
                                              F.col("Volatility").alias("OldVolatility"), F.lit(True).alias("_o"))
    new = run_rows(snapshots, new_run).select(*[F.col(k).alias(f"_n_{k}") for k in key],
                                              F.col("AverageROI").alias("NewAverageROI"),
                                              F.col("Volatility").alias("NewVolatility"), F.lit(True).alias("_n"))
    cond = [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in key]
    joined = old.join(new, cond, "full_outer").select(
        *[F.coalesce(F.col(k), F.col(f"_n_{k}")).alias(k) for k in key], "_o", "_n",
        "OldAverageROI", "NewAverageROI", "OldVolatility", "NewVolatility")
    changed = ~(F.col("OldAverageROI").eqNullSafe(F.col("NewAverageROI"))
                & F.col("OldVolatility").eqNullSafe(F.col("NewVolatility")))
    change = (F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
              .when(changed, "changed"))
    return (joined.withColumn("Change", change).where(F.col("Change").isNotNull())
            .select(*key, "Change", "OldAverageROI", "NewAverageROI", "OldVolatility", "NewVolatility"))


def run_list(snapshots: DataFrame) -> DataFrame:
    """Per run: distinct keys, tickers, first and last month, stale copies and files."""
    per_key = (snapshots.groupBy("RunId", "Year", "Month", "Ticker")
               .agg(F.count(F.lit(1)).alias("_stored")))
    month_key = F.when(F.col("Year").isNotNull() & F.col("Month").isNotNull(),
                       F.col("Year") * 100 + F.col("Month"))
    runs = (per_key.groupBy("RunId")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.countDistinct("Ticker").alias("Tickers"),
                 F.min(month_key).alias("_first"), F.max(month_key).alias("_last"),
                 (F.sum("_stored") - F.count(F.lit(1))).alias("StaleRows")))
    files = snapshots.groupBy("RunId").agg(F.countDistinct("FileName").alias("Files"))
    fmt = lambda c: F.when(F.col(c).isNotNull(), year_month_text(F.floor(F.col(c) / 100).cast("int"), (F.col(c) % 100).cast("int")))
    return (runs.join(files, "RunId")
            .select("RunId", "Rows", "Tickers", fmt("_first").alias("FirstMonth"),
                    fmt("_last").alias("LastMonth"), "StaleRows", "Files"))
