"""Names of the files that rows come from."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _plain(path: Column) -> Column:
    """A file's path as its name is spelled: escapes resolved, one slash after ``file:``."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` with the scheme of its filesystem, as file listings give it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def name_below(spark: SparkSession, root: str, path: Column) -> Column:
    """A file's ``path``, as its rows' metadata give it, relative to ``root``; with or without a scheme there."""
    plain = _plain(path)
    if not root:
        return plain
    prefix = _qualified(spark, root) + "/"
    return F.when(F.startswith(plain, F.lit(prefix)), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)
