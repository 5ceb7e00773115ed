"""Jobs that store layers, run on tables without rows: they return their columns and no rows."""

import pytest

from quotelake.jobs import medallion
from tests.compare import TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        stored = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        stored.limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_dropped_layer_of_an_empty_lake(spark, empty_dir):
    rows = medallion.layer_tables_drop(spark, empty_dir).collect()
    assert {(r["TableName"], r["Registered"], r["StoredRows"]) for r in rows} == {
        ("StockQuotesBronze", True, 0), ("AssetPerformanceSilver", False, 0),
        ("MarketTrendAnalysisSilver", False, 0), ("AssetPerformanceSummaryGold", True, 0)}
