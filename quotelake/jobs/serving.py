"""Serving jobs over the published monthly summaries: records, dashboard views, time travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.analytics import GOLD_SQL, gold_summary
from quotelake.operators import serving as V
from quotelake.plans import snapshots as P
from quotelake.plans.layers import write_table
from quotelake.session import new_work_dir
from quotelake.sources.tables import read_summary_snapshots

SNAPSHOT_AS_OF = "2024-09-15 00:00:00"
RETAINED_RUNS = 3

SNAPSHOT_RUN_LIST_SQL = """
WITH k AS (SELECT run_id, summary_year, summary_month, ticker, COUNT(*) AS n
           FROM summary_snapshots GROUP BY ALL)
SELECT k.run_id AS "RunId", COUNT(*) AS "Rows", COUNT(DISTINCT ticker) AS "Tickers",
       strftime(make_date(CAST(MIN(summary_year * 100 + summary_month) // 100 AS INT),
                          CAST(MIN(summary_year * 100 + summary_month) % 100 AS INT), 1), '%Y-%m') AS "FirstMonth",
       strftime(make_date(CAST(MAX(summary_year * 100 + summary_month) // 100 AS INT),
                          CAST(MAX(summary_year * 100 + summary_month) % 100 AS INT), 1), '%Y-%m') AS "LastMonth",
       SUM(n) - COUNT(*) AS "StaleRows",
       (SELECT COUNT(DISTINCT file_name) FROM summary_snapshots s WHERE s.run_id = k.run_id) AS "Files"
FROM k GROUP BY k.run_id
"""

DASHBOARD_FACETS_SQL = """
WITH c AS (SELECT DISTINCT summary_year, summary_month, ticker FROM summary_snapshots
           WHERE run_id = (SELECT MAX(run_id) FROM summary_snapshots))
SELECT DISTINCT 'ticker' AS "Facet", ticker AS "Value" FROM c WHERE ticker IS NOT NULL
UNION SELECT DISTINCT 'year', CAST(summary_year AS VARCHAR) FROM c WHERE summary_year IS NOT NULL
UNION SELECT DISTINCT 'month', CAST(summary_month AS VARCHAR) FROM c WHERE summary_month IS NOT NULL
"""

SUMMARY_CHART_SERIES_SQL = """
SELECT DISTINCT ticker AS "Ticker", summary_year AS "Year", summary_month AS "Month",
       CAST(summary_month AS VARCHAR) || '/' || CAST(summary_year AS VARCHAR) AS "Label",
       average_roi AS "AverageROI", volatility AS "Volatility"
FROM summary_snapshots WHERE run_id = (SELECT MAX(run_id) FROM summary_snapshots)
"""


GOLD_SNAPSHOT_AS_OF_SQL = """
WITH r AS (SELECT MAX(run_id) AS run_id FROM summary_snapshots
           WHERE strptime(run_id, '%Y-%m-%d-%H-%M-%S') <= TIMESTAMP '2024-09-15 00:00:00')
SELECT DISTINCT s.run_id AS "RunId", summary_year AS "Year", summary_month AS "Month", ticker AS "Ticker",
       average_roi AS "AverageROI", volatility AS "Volatility", currency AS "Currency"
FROM summary_snapshots s JOIN r ON s.run_id = r.run_id
"""


SNAPSHOT_DIFF_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM summary_snapshots ORDER BY run_id DESC LIMIT 2),
o AS (SELECT DISTINCT summary_year, summary_month, ticker, average_roi, volatility FROM summary_snapshots
      WHERE run_id = (SELECT MIN(run_id) FROM runs)),
n AS (SELECT DISTINCT summary_year, summary_month, ticker, average_roi, volatility FROM summary_snapshots
      WHERE run_id = (SELECT MAX(run_id) FROM runs))
SELECT COALESCE(o.summary_year, n.summary_year) AS "Year", COALESCE(o.summary_month, n.summary_month) AS "Month",
       COALESCE(o.ticker, n.ticker) AS "Ticker",
       CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.ticker IS NULL THEN 'removed' ELSE 'changed' END AS "Change",
       o.average_roi AS "OldAverageROI", n.average_roi AS "NewAverageROI",
       o.volatility AS "OldVolatility", n.volatility AS "NewVolatility"
FROM o FULL JOIN n ON o.summary_year IS NOT DISTINCT FROM n.summary_year
  AND o.summary_month IS NOT DISTINCT FROM n.summary_month AND o.ticker = n.ticker
WHERE o.ticker IS NULL OR n.ticker IS NULL OR o.average_roi IS DISTINCT FROM n.average_roi
   OR o.volatility IS DISTINCT FROM n.volatility
"""


# The published rows; their RunId is the label of the run's start time, so it is not compared.
GOLD_SNAPSHOT_WRITE_SQL = f"""
SELECT * FROM ({GOLD_SQL})
"""


SUMMARY_API_RECORDS_SQL = """
SELECT summary_year AS "Year", summary_month AS "Month", ticker AS "Ticker",
       CAST(to_json({'Year': summary_year, 'Month': summary_month, 'Ticker': ticker, 'AverageROI': average_roi,
                     'Volatility': volatility, 'Currency': currency}) AS VARCHAR) AS "Record"
FROM (SELECT DISTINCT summary_year, summary_month, ticker, average_roi, volatility, currency FROM summary_snapshots
      WHERE run_id = (SELECT MAX(run_id) FROM summary_snapshots))
"""

DASHBOARD_SLICE_SQL = """
WITH cur AS (SELECT DISTINCT summary_year, summary_month, ticker, average_roi, volatility FROM summary_snapshots
             WHERE run_id = (SELECT MAX(run_id) FROM summary_snapshots)),
k AS (SELECT ticker, summary_year, summary_month FROM cur
      WHERE ticker IS NOT NULL AND summary_year IS NOT NULL AND summary_month IS NOT NULL
      ORDER BY ticker, summary_year, summary_month LIMIT 1)
SELECT c.ticker AS "Ticker", c.summary_year AS "Year", c.summary_month AS "Month",
       CAST(c.summary_month AS VARCHAR) || '/' || CAST(c.summary_year AS VARCHAR) AS "Label",
       c.average_roi AS "AverageROI", c.volatility AS "Volatility"
FROM cur c JOIN k ON c.ticker = k.ticker AND c.summary_year = k.summary_year AND c.summary_month = k.summary_month
"""

SNAPSHOT_RETENTION_SQL = """
SELECT run_id AS "RunId", COUNT(*) AS "Rows" FROM summary_snapshots
WHERE run_id IN (SELECT DISTINCT run_id FROM summary_snapshots ORDER BY run_id DESC LIMIT 3)
GROUP BY run_id
"""


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_summary_snapshots(spark, data_dir)


def summary_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published summary as JSON records."""
    return V.api_records(V.current_summary(_snapshots(spark, data_dir)))


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers, years and months of the newest summary."""
    return V.facets(V.current_summary(_snapshots(spark, data_dir)))


def dashboard_slice(spark: SparkSession, data_dir: str, ticker: str | None = None, year: int | None = None,
                    month: int | None = None) -> DataFrame:
    """The newest summary's rows for one ticker, year and month; without all three, for the run's first key."""
    snaps = _snapshots(spark, data_dir)
    if None not in (ticker, year, month):
        return V.slice_summary(snaps, ticker, year, month)
    first = (V.current_summary(snaps).where(F.col("Ticker").isNotNull() & F.col("Year").isNotNull()
                                            & F.col("Month").isNotNull())
             .agg(F.min(F.struct("Ticker", "Year", "Month")).alias("k")).first()["k"])
    if first is None:
        return V.slice_summary(snaps, "", 0, 0)
    return V.slice_summary(snaps, first["Ticker"], first["Year"], first["Month"])


def summary_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled chart points of the newest summary in Ticker, Year, Month order."""
    return V.chart_series(V.current_summary(_snapshots(spark, data_dir)))


def gold_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The newest run started at or before a time, by default 2024-09-15 00:00:00."""
    return V.snapshot_as_of(_snapshots(spark, data_dir), as_of)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, removed or changed between the two newest runs."""
    snaps = _snapshots(spark, data_dir)
    newest = [r["RunId"] for r in snaps.select("RunId").distinct().orderBy(F.col("RunId").desc()).limit(2).collect()]
    new_run = newest[0] if newest else None
    old_run = newest[1] if len(newest) > 1 else new_run
    return V.snapshot_diff(snaps, old_run, new_run)


def snapshot_run_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published run: keys, tickers, months covered, stale copies and files."""
    return V.run_list(_snapshots(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str, keep: int = RETAINED_RUNS) -> DataFrame:
    """Copy the published runs into a new run-partitioned store and keep only the newest, by default three.

    The files of older runs go too, since this job has just written them itself.
    """
    root = new_work_dir(spark, "snapshot_retention")
    store = f"{root}/summaries"
    snaps = _snapshots(spark, data_dir)
    write_table(snaps, store, ["RunId"])
    table = f"`quotelake_snapshots_{root.rsplit('-', 1)[-1]}`"
    P.register_store(spark, store, table, "`Year` INT, `Month` INT, `Ticker` STRING, "
                     "`AverageROI` DECIMAL(38,10), `Volatility` DECIMAL(38,10), `Currency` STRING, "
                     "`FileName` STRING")
    kept = P.retain_newest(spark, table, keep)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for run in P.list_runs(spark, store):
        if run not in kept:
            files.delete(path(f"{store}/RunId={run}"), True)
    return P.read_store(spark, store).groupBy("RunId").agg(F.count(F.lit(1)).alias("Rows"))


def gold_snapshot_write(spark: SparkSession, data_dir: str, store: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish the gold summary of the quote history as a new run of store, labelled run_id or with its start time."""
    store = store or new_work_dir(spark, "gold_snapshot_write") + "/summaries"
    label = P.write_snapshot(gold_summary(spark, data_dir), store, run_id)
    return P.read_run(spark, store, label).select(
        "RunId", "Year", "Month", "Ticker", "AverageROI", "Volatility")
