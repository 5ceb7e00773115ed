"""Landing quote files: headed CSV text, one instrument per file.

A landing file is handled as text lines ``(file_name, line_no, line)``. The
manifest ``(file_name, ticker)`` says which instrument a file holds; the ticker
is not inside the file. Parsing is positional and never raises: fields that do
not parse become NULL, as a schema-typed CSV read does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import text as T
from quotelake.operators.ranking import ranked
from quotelake.schemas import BRONZE, LANDING_FIELDS, PRICE_FIELDS, names
from quotelake.session import path_exists
from quotelake.sources.paths import name_below

# Seq = file's rank among listed files * 2^31 + line number: unique, and
# increasing with (SourceFile, LineNo) because line numbers are ints.
_LINE_BITS = 31


def read_landing_text(spark: SparkSession, paths: str | list[str], root: str = "", nested: bool = False) -> DataFrame:
    """Read landing files as ``(file_name, line_no, line)`` with exact 1-based line numbers.

    With ``nested``, every file at any depth below the ``paths`` is read.

    Files are split across tasks as usual. A line's number is its position in
    its split plus the line count of the file's earlier splits; those counts
    form a table with one row per split. ``root`` is removed from the front of
    each file's path to give its ``file_name``; it may be written with or
    without its scheme.
    """
    raw = (spark.read.option("recursiveFileLookup", nested).text(paths)
           .select(F.col("value").alias("line"),
                   name_below(spark, root, F.col("_metadata.file_path")).alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_rid")))
    splits = (raw.groupBy("_path", "_block")
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits, ["_path", "_block"])
    return numbered.select(
        F.col("_path").alias("file_name"),
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")


def read_landing_folder(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The text of all files below ``folder``, at any depth; ``file_name`` is relative to it.

    Spark's readers never show files whose name, or a folder's on the way,
    starts with ``_`` or ``.``. If ``manifest`` lists such a file and it exists,
    that is an error rather than a load without it.
    """
    unseen = [r["file_name"] for r in manifest.select("file_name").where(r"file_name rlike '(^|/)[_.]'").distinct().collect()]
    present = [name for name in unseen if path_exists(spark, f"{folder.rstrip('/')}/{name}")]
    if present:
        raise ValueError(f"{len(present)} listed files have hidden names and can't be read: {present[:5]}")
    return read_landing_text(spark, folder, root=folder, nested=True)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not the header (line 1) and not empty."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def listed_files(manifest: DataFrame) -> DataFrame:
    """Manifest entries with a stable rank of each file name: ``file_name, Ticker, FileRank``.

    The result (one row per listed file) is checkpointed, so every load that
    joins it reads the same ranks without ranking again. Repeated manifest
    entries count once; a file listed under two tickers is loaded for each.
    """
    files = manifest.select("file_name", F.col("ticker").alias("Ticker")).dropDuplicates()
    order = [F.col("file_name").asc(), F.col("Ticker").asc()]
    return ranked(files, [], order, "FileRank").checkpoint(eager=True)


def split_line(line_col: str = "line") -> list:
    fields = T.split_fields(F.col(line_col))
    return [T.field(fields, i).alias(f"_f_{name}") for i, name in enumerate(LANDING_FIELDS)] + [
        F.size(fields).alias("_nfields")]


def typed_fields() -> list:
    """Typed bronze values from the ``_f_*`` text fields."""
    out = [T.parse_date(F.col("_f_Date")).alias("Date")]
    out += [T.parse_price(F.col(f"_f_{p}")).alias(p) for p in PRICE_FIELDS]
    out.append(T.parse_volume(F.col("_f_Volume")).alias("Volume"))
    return out


def with_listing(lines: DataFrame, manifest: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Data lines of listed files, with ``Ticker`` (verbatim) and ``Seq``.

    ``files`` may pass the result of ``listed_files(manifest)`` computed once,
    so that repeated loads (stream batches) reuse the same file ranks.
    """
    files = files if files is not None else listed_files(manifest)
    return (data_lines(lines)
            .join(files, "file_name", "inner")
            .withColumn("Seq", F.shiftleft(F.col("FileRank"), _LINE_BITS) + F.col("line_no"))
            .drop("FileRank"))


def parse_landing(lines: DataFrame, manifest: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Bronze rows of the listed landing files, typed by position.

    Line 1 is a header and empty lines are skipped; every other line gives one
    row, repeated lines included. Missing fields are NULL and extra fields are
    ignored; ``Ticker`` is the manifest's, case and spaces kept.
    """
    listed = with_listing(lines, manifest, files)
    return (listed
            .select("*", *split_line())
            .select(*typed_fields(), "Ticker", "Seq",
                    F.col("file_name").alias("SourceFile"),
                    F.col("line_no").cast("int").alias("LineNo"))
            .select(*names(BRONZE)))


def read_landing_files(spark: SparkSession, paths: str | list[str], manifest: DataFrame,
                       root: str = "") -> DataFrame:
    """Bronze rows straight from landing CSV files on any Hadoop filesystem, all files in one scan.

    ``manifest`` maps each ``file_name`` (path relative to ``root``) to its
    ticker; files it does not list are skipped.
    """
    return parse_landing(read_landing_text(spark, paths, root), manifest)
