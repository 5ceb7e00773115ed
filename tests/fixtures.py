"""Small hand-built inputs with known answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

QUOTE_SCHEMA = ("Date date, Ticker string, Open decimal(38,10), High decimal(38,10), Low decimal(38,10), "
                "Close decimal(38,10), AdjClose decimal(38,10), Volume bigint, Seq bigint, "
                "SourceFile string, LoadedAt timestamp_ntz")


def _q(ticker, day, seq, o, h, lo, c, v, loaded=None):
    day = dt.date.fromisoformat(day)
    loaded = loaded or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6))
    return (day, ticker, D(o), D(h), D(lo), D(c), D(c), v, seq, f"{ticker}.csv", loaded)


SMALL = [
    _q("AAA", "2024-01-02", 1, 10, 12, 9, 11, 100),
    _q("AAA", "2024-01-02", 2, 11, 13, 10, 12, 103),
    _q("AAA", "2024-01-03", 3, 12, 15, 11, 15, 200),
    _q("AAA", "2024-01-04", 4, 15, 16, 12, 12, 300),
    _q("AAA", "2024-02-01", 5, 12, 18, 12, 18, 400),
    _q("BBB", "2024-01-02", 6, 20, 21, 19, 20, 50),
    _q("BBB", "2024-01-03", 7, 20, 22, 19, 20, 70),
]


def quotes_small(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SMALL, QUOTE_SCHEMA)


# A landing file with one well-formed line per rule it should break.
DIRTY_LINES = [
    "Date,Open,High,Low,Close,AdjClose,Volume",
    "2024-01-02,10.00000000005,12,9,11,11,100",
    "2024-01-03,null,null,null,null,null,null",
    "nope,10,12,9,11,11,100",
    "2024-01-04,10,12,9,11,11,1.5",
    "2024-01-05,10,12",
    "2024-01-08,10,12,9,11,11,100,extra",
    "2024-01-09,,12,9,11,11,100",
    "2024-01-10,0,12,0,11,11,100",
    "2024-01-11,10,12,9,11,11,-5",
    "2024-01-12,10,9,12,11,11,100",
    "2024-01-16,10,12,9,11,11,100",
    "2024-01-16,10,12,9,11,11,100",
    "",
]


def landing_dirty(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    lines = spark.createDataFrame([("in/DRT.csv", i + 1, t) for i, t in enumerate(DIRTY_LINES)],
                                  "file_name string, line_no int, line string")
    manifest = spark.createDataFrame([("in/DRT.csv", "DRT", dt.datetime(2024, 1, 1))],
                                     "file_name string, ticker string, listed_at timestamp_ntz")
    return lines, manifest
