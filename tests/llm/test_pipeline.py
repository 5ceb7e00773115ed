"""Each pipeline stage on made-up documents with nulls, repeated rows and clashing column names."""

import tempfile

import pytest

import corpus_pipeline as pipeline

ROWS = [(1, "the old mill by the river grinds no more corn since the flood took its wheel", "a"),
        (1, "the old mill by the river grinds no more corn since the flood took its wheel", "a"),
        (2, "a quiet street with seven lamps and one bakery that opens before dawn", "b"),
        (3, None, "a"), (None, "unnamed notes about a garden behind the railway station", None), (4, "", "b")]
SCHEMA = "doc_id long, text string, source string, _key long, _shard long, _shards string, _copy int, _doc long, _whole int"


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", "a question that no document repeats")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:4])
def test_stage_returns_documents(spark, tables, name, stage):
    docs = spark.createDataFrame([(*r, 1, 2, "x", 3, 4, 5) for r in ROWS], SCHEMA)
    left = stage(spark, docs, tables)
    assert left.schema.names == docs.schema.names
    rows = left.collect()
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    assert {2, None} <= {r.doc_id for r in rows}
    assert stage(spark, docs.limit(0), tables).count() == 0
