"""Catalog tables of the medallion layers and safe writes into them.

Tables are external Parquet tables under one storage root. Overwrites go
through ``INSERT OVERWRITE ... BY NAME`` so the table keeps its location and
partitioning; ``saveAsTable`` in overwrite mode would re-create it elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quotelake import schemas
from quotelake.operators.sets import union_by_name
from quotelake.plans.layers import COMPRESSION
from quotelake.session import path_exists

BRONZE_TABLE = "StockQuotesBronze"
ASSET_TABLE = "AssetPerformanceSilver"
TREND_TABLE = "MarketTrendAnalysisSilver"
GOLD_TABLE = "AssetPerformanceSummaryGold"

LAYER_TABLES = {
    "bronze": [(BRONZE_TABLE, schemas.BRONZE)],
    "silver": [(ASSET_TABLE, schemas.ASSET_SILVER), (TREND_TABLE, schemas.TREND_SILVER)],
    "gold": [(GOLD_TABLE, schemas.GOLD)],
}


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _with_stored_columns(spark: SparkSession, path: str, declared: StructType) -> StructType:
    """``declared`` and any further columns of the Parquet files at ``path``; it may not exist or hold no files."""
    if not path_exists(spark, path):
        return declared
    try:
        stored = spark.read.parquet(path).schema
    except AnalysisException as problem:
        if problem.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared
    known = {f.name.lower() for f in declared}
    return StructType([*declared, *(f for f in stored if f.name.lower() not in known)])


def create_layer_tables(spark: SparkSession, root: str, database: str,
                        layers: tuple[str, ...] = ("bronze", "silver", "gold"),
                        partition_by: dict[str, list[str]] | None = None) -> list[str]:
    """Create the database if missing and register each layer's external table at ``root/<table>``.

    Existing registrations are kept, so data written earlier stays readable. A
    table that an earlier session stored is registered with the columns it has
    gained since it was declared. ``partition_by`` lays tables out by their own
    columns, or by the ``Year`` and ``Month`` of their ``Date``. Returns the
    qualified table names.
    """
    partition_by = partition_by or {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    created = []
    for layer in layers:
        for table, schema in LAYER_TABLES[layer]:
            name = f"{database}.{table}"
            parts = partition_by.get(table, [])
            if not spark.catalog.tableExists(name):
                schema = _with_stored_columns(spark, f"{root.rstrip('/')}/{table}", schema)
            known = {f.name for f in schema}
            schema = StructType([*schema, *(StructField(c, IntegerType()) for c in parts if c not in known)])
            part_sql = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({schemas.ddl_columns(schema)}) "
                      f"USING parquet OPTIONS (compression '{COMPRESSION}'){part_sql} LOCATION '{root.rstrip('/')}/{table}'")
            if parts and path_exists(spark, f"{root.rstrip('/')}/{table}"):
                spark.catalog.recoverPartitions(name)
            created.append(name)
    return created


def drop_layer_tables(spark: SparkSession, database: str,
                      layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> None:
    """Unregister a layer's tables, then the database if nothing else is left in it.

    External tables keep their files; dropping never deletes data.
    """
    for layer in layers:
        for table, _ in LAYER_TABLES[layer]:
            spark.sql(f"DROP TABLE IF EXISTS {_q(database + '.' + table)}")
    if spark.catalog.databaseExists(database) and not spark.catalog.listTables(database):
        spark.sql(f"DROP DATABASE IF EXISTS {_q(database)}")


def stored_tables(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Every layer table: whether ``database`` lists it, and the rows its files under ``root`` hold."""
    def report(layer: str, table: str, schema: StructType) -> DataFrame:
        listed = spark.catalog.tableExists(f"{database}.{table}")
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}").agg(
            F.lit(table).alias("TableName"), F.lit(layer).alias("Layer"), F.lit(listed).alias("Registered"),
            F.count(F.lit(1)).alias("StoredRows"))

    return union_by_name([report(layer, table, schema)
                          for layer, tables in LAYER_TABLES.items() for table, schema in tables])


def catalog_listing(spark: SparkSession, database: str) -> DataFrame:
    """The database's tables and their types, as a DataFrame."""
    rows = [(t.name, t.tableType) for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "TableName string, TableType string")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A layer table by name, columns in their declared order (partition columns included)."""
    df = spark.table(f"{database}.{table}")
    declared = [f.name for layer in LAYER_TABLES.values() for t, s in layer if t == table for f in s.fields]
    ordered = [c for c in declared if c in df.columns] + [c for c in df.columns if c not in declared]
    return df.select(*ordered)


def _table_schema(spark: SparkSession, name: str) -> StructType:
    return spark.table(name).schema


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def overwrite_by_name(df: DataFrame, name: str, allow_new_columns: bool = False) -> None:
    """Replace all rows of catalog table ``name``; columns match by name.

    Columns the table lacks are an error unless ``allow_new_columns``, in
    which case they are added to the table first. Columns the frame lacks
    are written as NULL, but ``Year`` and ``Month`` of a table laid out by them
    come from its ``Date``. The table keeps its location and partitioning; rows
    of one partition are brought together, so that it gets few files.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, name)
    if "Month" in parts and "Month" not in df.columns:
        df = df.withColumns({"Year": F.year("Date"), "Month": F.month("Date")})
    existing = {f.name.lower(): f for f in _table_schema(spark, name).fields}
    extra = [f for f in df.schema.fields if f.name.lower() not in existing]
    if extra and not allow_new_columns:
        raise ValueError(f"columns not in table {name}: {[f.name for f in extra]}")
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in extra)
        spark.sql(f"ALTER TABLE {_q(name)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    if parts:
        df = df.hint("rebalance", int(spark.conf.get("spark.sql.shuffle.partitions")), *parts)
    view = f"quotelake_src_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE {_q(name)} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)
