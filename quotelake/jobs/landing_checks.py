"""Checks of landing files and the manifest before and after a load, and history cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import quality as Q
from quotelake.jobs.medallion import BRONZE_SQL
from quotelake.plans import layers
from quotelake.session import new_work_dir
from quotelake.sources.tables import read_manifest, read_quote_lines, read_quotes

MANIFEST_TICKER_CONFLICTS_SQL = """
WITH v AS (
  SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS "NormalTicker", ticker AS "Variant",
         COUNT(*) AS "Files"
  FROM feed_manifest GROUP BY 1, 2)
SELECT * FROM v WHERE "NormalTicker" IN (SELECT "NormalTicker" FROM v GROUP BY 1 HAVING COUNT(*) >= 2)
"""

UNLISTED_FILES_SQL = """
SELECT file_name AS "FileName",
       COUNT(*) FILTER (WHERE line_no <> 1 AND line <> '') AS "DataLines",
       MAX(CASE WHEN line_no = 1 THEN line END) AS "FirstLine"
FROM quote_lines WHERE file_name NOT IN (SELECT file_name FROM feed_manifest)
GROUP BY file_name
"""

INPUT_PRESENCE_CHECK_SQL = """
WITH f AS (
  SELECT file_name, COUNT(*) FILTER (WHERE line_no <> 1 AND line <> '') AS n FROM quote_lines GROUP BY 1)
SELECT m.ticker AS "Ticker", COUNT(*) AS "ListedFiles", COUNT(*) FILTER (WHERE f.file_name IS NULL) AS "MissingFiles"
FROM feed_manifest m LEFT JOIN f USING (file_name)
GROUP BY m.ticker HAVING COALESCE(SUM(f.n), 0) = 0
"""

# Reference SQL for the cleaned history (on exact ties of the latest load any row may win).
QUOTE_DEDUP_SQL = """
SELECT quote_date AS "Date", ticker AS "Ticker", open_price AS "Open", high_price AS "High",
       low_price AS "Low", close_price AS "Close", adj_close AS "AdjClose", volume AS "Volume",
       seq AS "Seq", source_file AS "SourceFile", loaded_at AS "LoadedAt"
FROM quotes QUALIFY row_number() OVER (PARTITION BY ticker, seq ORDER BY loaded_at DESC) = 1
"""

RESTATED_QUOTES_SQL = """
WITH d AS (SELECT DISTINCT * FROM quotes),
g AS (SELECT ticker, seq, COUNT(*) AS n, arg_min(close_price, loaded_at) AS fc, arg_max(close_price, loaded_at) AS lc,
             MIN(loaded_at) AS fl, MAX(loaded_at) AS ll, arg_max(quote_date, loaded_at) AS qd,
             arg_max(source_file, loaded_at) AS lf
      FROM d GROUP BY ticker, seq HAVING COUNT(*) >= 2)
SELECT ticker AS "Ticker", seq AS "Seq", qd AS "Date", n AS "Deliveries", fc AS "FirstClose", lc AS "LatestClose",
       fl AS "FirstLoadedAt", ll AS "LatestLoadedAt", lf AS "LatestFile" FROM g
"""

FILE_INGEST_REPORT_SQL = """
WITH f AS (
  SELECT file_name, COUNT(*) FILTER (WHERE line_no <> 1 AND line <> '') AS n,
         MIN(CASE WHEN line_no <> 1 AND line <> '' AND regexp_full_match(split_part(line, ',', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(split_part(line, ',', 1) AS DATE) END) AS fd,
         MAX(CASE WHEN line_no <> 1 AND line <> '' AND regexp_full_match(split_part(line, ',', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(split_part(line, ',', 1) AS DATE) END) AS ld
  FROM quote_lines GROUP BY file_name)
SELECT COALESCE(f.file_name, m.file_name) AS "FileName", m.file_name IS NOT NULL AS "Listed",
       f.file_name IS NOT NULL AS "Arrived", m.ticker AS "Ticker", COALESCE(f.n, 0) AS "DataLines",
       f.fd AS "FirstDate", f.ld AS "LastDate", f.file_name IS NOT NULL AND COALESCE(f.n, 0) = 0 AS "HeaderOnly"
FROM f FULL JOIN feed_manifest m ON f.file_name = m.file_name
"""


QUOTE_FILE_PREVIEW_SQL = f"""
SELECT "SourceFile", "LineNo", "Ticker", "Date", "Open", "High", "Low", "Close", "AdjClose", "Volume"
FROM ({BRONZE_SQL}) QUALIFY row_number() OVER (PARTITION BY "SourceFile" ORDER BY "LineNo") <= 5
"""


_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
VALIDATE_QUOTES_SQL = f"""
WITH l AS (
  SELECT q.file_name, q.line_no, m.ticker, string_split(q.line, ',') AS f
  FROM quote_lines q JOIN (SELECT DISTINCT file_name, ticker FROM feed_manifest) m USING (file_name)
  WHERE q.line_no <> 1 AND q.line <> ''),
p AS (
  SELECT *, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN regexp_full_match(f[2], {_DEC}) THEN TRY_CAST(f[2] AS DECIMAL(38,10)) END AS o,
         CASE WHEN regexp_full_match(f[3], {_DEC}) THEN TRY_CAST(f[3] AS DECIMAL(38,10)) END AS h,
         CASE WHEN regexp_full_match(f[4], {_DEC}) THEN TRY_CAST(f[4] AS DECIMAL(38,10)) END AS lo,
         CASE WHEN regexp_full_match(f[5], {_DEC}) THEN TRY_CAST(f[5] AS DECIMAL(38,10)) END AS c,
         CASE WHEN regexp_full_match(f[6], {_DEC}) THEN TRY_CAST(f[6] AS DECIMAL(38,10)) END AS a,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS v
  FROM l),
r AS (
  SELECT *, CASE
    WHEN n <> 7 OR (f[1] <> '' AND d IS NULL) OR (f[2] <> '' AND o IS NULL) OR (f[3] <> '' AND h IS NULL)
         OR (f[4] <> '' AND lo IS NULL) OR (f[5] <> '' AND c IS NULL) OR (f[6] <> '' AND a IS NULL)
         OR (f[7] <> '' AND v IS NULL) THEN 'malformed'
    WHEN f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' OR f[6] = '' OR f[7] = '' THEN 'missing_value'
    WHEN o <= 0 OR h <= 0 OR lo <= 0 OR c <= 0 OR a <= 0 THEN 'non_positive_price'
    WHEN v < 0 THEN 'negative_volume'
    WHEN lo > h OR o NOT BETWEEN lo AND h OR c NOT BETWEEN lo AND h THEN 'ohlc_order' END AS rule
  FROM p)
SELECT file_name AS "SourceFile", CAST(line_no AS INTEGER) AS "LineNo", ticker AS "Ticker",
       COALESCE(rule, CASE WHEN row_number() OVER (PARTITION BY rule IS NULL, ticker, d, o, h, lo, c, a, v
                                                   ORDER BY file_name, line_no) > 1 THEN 'duplicate' END) AS "Reason"
FROM r
"""

REJECTION_SUMMARY_SQL = f"""
SELECT "SourceFile", "Ticker", COALESCE("Reason", 'clean') AS "Reason", COUNT(*) AS "Lines"
FROM ({VALIDATE_QUOTES_SQL}) GROUP BY 1, 2, 3
"""


def _inputs(spark: SparkSession, data_dir: str):
    return read_quote_lines(spark, data_dir), read_manifest(spark, data_dir)


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every data line of listed files clean or with its first broken rule.

    Clean lines go to a bronze table and rejects to a quarantine table, both
    under a fresh work folder; the returned rows are read back from the two
    tables, so clean plus rejected equals the input.
    """
    lines, manifest = _inputs(spark, data_dir)
    validated = Q.validate_lines(lines, manifest)
    root = new_work_dir(spark, "validate_quotes")
    clean_path, quarantine_path = layers.write_validated(validated, root)
    stored = (spark.read.parquet(clean_path).select("SourceFile", "LineNo", "Ticker", F.lit(None).cast("string").alias("Reason"))
              .unionByName(spark.read.parquet(quarantine_path).select("SourceFile", "LineNo", "Ticker", "Reason")))
    return stored


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation outcomes counted per landing file and reason."""
    lines, manifest = _inputs(spark, data_dir)
    return Q.rejection_summary(Q.validate_lines(lines, manifest))


def input_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest tickers for which no data line arrived; a warning signals that there are any."""
    lines, manifest = _inputs(spark, data_dir)
    return layers.write_missing_inputs(Q.input_presence_check(manifest, lines), new_work_dir(spark, "missing_inputs"))


def unlisted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that no manifest entry lists."""
    lines, manifest = _inputs(spark, data_dir)
    return Q.unlisted_files(lines, manifest)


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: listed, arrived, data lines and covered dates."""
    lines, manifest = _inputs(spark, data_dir)
    return Q.file_ingest_report(lines, manifest)


def quote_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five typed data rows of each listed file."""
    lines, manifest = _inputs(spark, data_dir)
    return Q.quote_file_preview(lines, manifest)


def manifest_ticker_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest tickers spelled in several forms."""
    return Q.manifest_ticker_conflicts(read_manifest(spark, data_dir))


def restated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes delivered more than once with different values."""
    return Q.restated_quotes(read_quotes(spark, data_dir))


def quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote history without repeated loads, written as a cleaned table and read back."""
    cleaned = Q.quote_dedup(read_quotes(spark, data_dir))
    path = new_work_dir(spark, "quote_dedup") + "/quotes_clean"
    layers.write_table(cleaned, path)
    return spark.read.parquet(path)
