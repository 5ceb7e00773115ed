"""Table schemas of the bronze, silver and gold layers, declared once.

DDL for the catalog is generated from these ``StructType`` values.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

PRICE = DecimalType(38, 10)

# Fixed text layout of a landing quote file, by position.
LANDING_FIELDS = ["Date", "Open", "High", "Low", "Close", "AdjClose", "Volume"]
PRICE_FIELDS = ["Open", "High", "Low", "Close", "AdjClose"]

# Validity stamp of silver rows: open versions end on this date.
OPEN_VALID_TO = "2099-01-01"


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


BRONZE = _fields(
    ("Date", DateType()), ("Ticker", StringType()),
    ("Open", PRICE), ("High", PRICE), ("Low", PRICE), ("Close", PRICE),
    ("AdjClose", PRICE), ("Volume", LongType()), ("Seq", LongType()),
    ("SourceFile", StringType()), ("LineNo", IntegerType()))

# The loaded quote history as stored by past loads (one row per delivery).
QUOTE_HISTORY = _fields(
    ("Date", DateType()), ("Ticker", StringType()),
    ("Open", PRICE), ("High", PRICE), ("Low", PRICE), ("Close", PRICE),
    ("AdjClose", PRICE), ("Volume", LongType()), ("Seq", LongType()),
    ("SourceFile", StringType()), ("LoadedAt", TimestampNTZType()))

VALIDITY = [("IsActive", BooleanType()), ("Version", IntegerType()),
            ("ValidFrom", DateType()), ("ValidTo", DateType())]

ASSET_SILVER = _fields(
    ("Date", DateType()), ("Ticker", StringType()),
    ("OpeningPrice", PRICE), ("ClosingPrice", PRICE),
    ("HighPrice", PRICE), ("LowPrice", PRICE),
    ("AverageVolume", LongType()), *VALIDITY)

TREND_SILVER = _fields(
    ("Date", DateType()), ("Ticker", StringType()),
    ("TotalMarketVolume", LongType()),
    ("MarketOpening", PRICE), ("MarketClosing", PRICE),
    ("MarketHigh", PRICE), ("MarketLow", PRICE), *VALIDITY)

GOLD = _fields(
    ("Year", IntegerType()), ("Month", IntegerType()), ("Ticker", StringType()),
    ("AverageROI", PRICE), ("Volatility", PRICE))

QUARANTINE = _fields(
    ("SourceFile", StringType()), ("LineNo", IntegerType()), ("Ticker", StringType()),
    ("Line", StringType()), ("Reason", StringType()))


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def typed(columns: list[str]) -> StructType:
    """The schema of layer columns by name; a name has the same type in every layer."""
    known = {f.name: f for s in (BRONZE, QUOTE_HISTORY, ASSET_SILVER, TREND_SILVER, GOLD) for f in s.fields}
    return StructType([known[c] for c in columns])


def ddl_columns(schema: StructType) -> str:
    """Column list for CREATE TABLE, e.g. ```Date` DATE, `Ticker` STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
