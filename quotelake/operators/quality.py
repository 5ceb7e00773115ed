"""Data-quality checks over landing lines, the manifest and the loaded history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import text as T
from quotelake.operators.returns import top_k
from quotelake.schemas import LANDING_FIELDS, PRICE_FIELDS
from quotelake.sources import landing

REASONS = ["malformed", "missing_value", "non_positive_price", "negative_volume", "ohlc_order",
           "duplicate"]


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _first_failing_rule() -> Column:
    """The first of the row-local rules a split line breaks, else NULL."""
    raw = {name: F.col(f"_f_{name}") for name in LANDING_FIELDS}
    unparsable = [(raw["Date"] != "") & ~T.parses_as_date(raw["Date"])]
    unparsable += [(raw[p] != "") & ~T.parses_as_decimal(raw[p]) for p in PRICE_FIELDS]
    unparsable.append((raw["Volume"] != "") & ~T.parses_as_whole(raw["Volume"]))
    malformed = (F.col("_nfields") != len(LANDING_FIELDS)) | _any(unparsable)
    missing = _any([raw[n] == "" for n in LANDING_FIELDS])
    non_positive = _any([F.col(p) <= 0 for p in PRICE_FIELDS])
    ohlc = ((F.col("Low") > F.col("High"))
            | ~F.col("Open").between(F.col("Low"), F.col("High"))
            | ~F.col("Close").between(F.col("Low"), F.col("High")))
    return (F.when(malformed, "malformed").when(missing, "missing_value")
            .when(non_positive, "non_positive_price").when(F.col("Volume") < 0, "negative_volume")
            .when(ohlc, "ohlc_order"))


_VALUE_KEY = ["Ticker", "Date", *PRICE_FIELDS, "Volume"]


def validate_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Label each data line of a listed file with the first rule it breaks, or NULL when clean.

    Rules in order: ``malformed`` (not exactly 7 fields, or a non-empty field
    that does not parse), ``missing_value`` (an empty field),
    ``non_positive_price``, ``negative_volume``, ``ohlc_order`` (low above high,
    or open/close outside low..high), and ``duplicate``: an earlier clean line
    (by file and line number) has the same ticker and seven values. Duplicates
    are found with an aggregation and a join, never by sorting one group in
    one task. Returns typed values, the raw ``Line`` and ``Reason``.
    """
    listed = landing.with_listing(lines, manifest)
    typed = (listed.select("*", *landing.split_line())
             .select("*", *landing.typed_fields())
             .withColumn("_rule", _first_failing_rule()))
    firsts = (typed.where(F.col("_rule").isNull())
              .groupBy(*_VALUE_KEY).agg(F.min("Seq").alias("_first_seq"))
              .select(*[F.col(c).alias(f"_k_{c}") for c in _VALUE_KEY], "_first_seq"))
    same_values = [F.col(c) == F.col(f"_k_{c}") for c in _VALUE_KEY]
    out = typed.join(firsts, [F.col("_rule").isNull(), *same_values], "left")
    later_copy = F.col("_first_seq").isNotNull() & (F.col("Seq") != F.col("_first_seq"))
    reason = F.coalesce(F.col("_rule"), F.when(later_copy, F.lit("duplicate")))
    return out.select(F.col("file_name").alias("SourceFile"), F.col("line_no").cast("int").alias("LineNo"),
                      "Ticker", "Date", *PRICE_FIELDS, "Volume", "Seq",
                      F.col("line").alias("Line"), reason.alias("Reason"))


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Lines per (file, outcome); ``clean`` stands for lines without a reason."""
    return (validated.groupBy("SourceFile", "Ticker", F.coalesce("Reason", F.lit("clean")).alias("Reason"))
            .agg(F.count(F.lit(1)).alias("Lines")))


def quote_dedup(quotes: DataFrame) -> DataFrame:
    """One row per (Ticker, Seq): the latest delivery; exact copies count once.

    Taking the greatest ``(LoadedAt, values...)`` struct keeps one whole row,
    and the partial aggregation collapses repeated loads before the shuffle.
    """
    rest = [c for c in quotes.columns if c not in ("Ticker", "Seq", "LoadedAt")]
    latest = F.max(F.struct("LoadedAt", *rest)).alias("_r")
    return (quotes.groupBy("Ticker", "Seq").agg(latest)
            .select("Ticker", "Seq", "_r.*")
            .select("Date", "Ticker", "Open", "High", "Low", "Close", "AdjClose", "Volume", "Seq",
                    "SourceFile", "LoadedAt"))


def restated_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes delivered as two or more distinct rows: first and latest delivery of each."""
    rest = [c for c in quotes.columns if c not in ("Ticker", "Seq", "LoadedAt")]
    distinct_rows = quotes.dropDuplicates()
    return (distinct_rows.groupBy("Ticker", "Seq")
            .agg(F.count(F.lit(1)).alias("Deliveries"),
                 F.min(F.struct("LoadedAt", *rest)).alias("_first"),
                 F.max(F.struct("LoadedAt", *rest)).alias("_latest"))
            .where(F.col("Deliveries") >= 2)
            .select("Ticker", "Seq", F.col("_latest.Date").alias("Date"), "Deliveries",
                    F.col("_first.Close").alias("FirstClose"),
                    F.col("_latest.Close").alias("LatestClose"),
                    F.col("_first.LoadedAt").alias("FirstLoadedAt"),
                    F.col("_latest.LoadedAt").alias("LatestLoadedAt"),
                    F.col("_latest.SourceFile").alias("LatestFile")))


def normal_ticker(c: Column) -> Column:
    """Ticker without surrounding white space, letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def manifest_ticker_conflicts(manifest: DataFrame) -> DataFrame:
    """Tickers whose normal form is written in two or more stored forms."""
    variants = (manifest.groupBy(normal_ticker(F.col("ticker")).alias("NormalTicker"),
                                 F.col("ticker").alias("Variant"))
                .agg(F.count(F.lit(1)).alias("Files")))
    split = (variants.groupBy("NormalTicker").agg(F.count(F.lit(1)).alias("_forms"))
             .where(F.col("_forms") >= 2).select("NormalTicker"))
    return variants.join(split, "NormalTicker", "left_semi").select("NormalTicker", "Variant", "Files")


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per landing file: data-line count, header text, and the range of valid first-field dates."""
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    first_field = T.field(T.split_fields(F.col("line")), 0)
    data_date = F.when(is_data, T.parse_date(first_field))
    return (lines.groupBy("file_name")
            .agg(F.count(F.when(is_data, F.lit(1))).alias("DataLines"),
                 F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("FirstLine"),
                 F.min(data_date).alias("FirstDate"),
                 F.max(data_date).alias("LastDate")))


def input_presence_check(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest tickers none of whose listed files has a data line (missing, empty or header only)."""
    stats = file_line_stats(lines).select("file_name", "DataLines", F.lit(True).alias("_arrived"))
    return (manifest.join(stats, "file_name", "left")
            .groupBy(F.col("ticker").alias("Ticker"))
            .agg(F.count(F.lit(1)).alias("ListedFiles"),
                 F.count(F.when(F.col("_arrived").isNull(), F.lit(1))).alias("MissingFiles"),
                 F.sum(F.coalesce(F.col("DataLines"), F.lit(0))).alias("_data"))
            .where(F.col("_data") == 0)
            .select("Ticker", "ListedFiles", "MissingFiles"))


class MissingInputs(RuntimeError):
    """Raised when manifest tickers have no data line in any of their files; ``missing`` lists them all."""

    def __init__(self, total: int, missing: DataFrame):
        super().__init__(f"{total} tickers without input; the exception's ``missing`` lists them")
        self.missing = missing


def require_inputs(manifest: DataFrame, lines: DataFrame) -> None:
    """Fail when any manifest ticker has no data line; the message gives their number."""
    missing = input_presence_check(manifest, lines)
    total = missing.count()
    if total:
        raise MissingInputs(total, missing)


def unlisted_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landing files that arrived but are in no manifest entry."""
    return (file_line_stats(lines)
            .join(manifest.select("file_name"), "file_name", "left_anti")
            .select(F.col("file_name").alias("FileName"), "DataLines", "FirstLine"))


def file_ingest_report(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file seen in the landing lines or the manifest: listed, arrived, data lines, date range."""
    stats = file_line_stats(lines).withColumn("_arrived", F.lit(True))
    listed = manifest.groupBy("file_name").agg(F.first("ticker").alias("Ticker"))
    both = stats.join(listed.withColumn("_listed", F.lit(True)), "file_name", "full_outer")
    arrived = F.coalesce(F.col("_arrived"), F.lit(False))
    data = F.coalesce(F.col("DataLines"), F.lit(0)).cast("bigint")
    return both.select(F.col("file_name").alias("FileName"),
                       F.coalesce(F.col("_listed"), F.lit(False)).alias("Listed"),
                       arrived.alias("Arrived"), "Ticker", data.alias("DataLines"),
                       "FirstDate", "LastDate", (arrived & (data == 0)).alias("HeaderOnly"))


def quote_file_preview(lines: DataFrame, manifest: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of each listed file, typed as the bronze load types them."""
    parsed = landing.parse_landing(lines, manifest)
    first = top_k(parsed, ["SourceFile"], [F.col("LineNo").asc()], n, "_rank")
    return first.select("SourceFile", "LineNo", "Ticker", "Date", "Open", "High", "Low", "Close",
                        "AdjClose", "Volume")
