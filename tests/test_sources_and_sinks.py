"""Landing CSV files on disk, Parquet trees, fragment unions and JSON record export."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import bars as B
from quotelake.operators import quality as Q
from quotelake.operators.sets import union_by_name
from quotelake.plans import layers
from quotelake.sources import landing
from quotelake.sources.tables import read_parquet_tree
from tests.fixtures import quotes_small


def test_landing_files_round_trip_keeps_every_ticker(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"AAA.csv": ["Date,Open,High,Low,Close,AdjClose,Volume", "2024-01-02,10,12,9,11,11,100",
                         "2024-01-03,12,15,11,15,15,200"],
             "BBB.csv": ["﻿Date,Open,High,Low,Close,Adj Close,Volume", "2024-01-02,20,21,19,20,20,50"],
             "DDD.csv": ["Date,Open,High,Low,Close,AdjClose,Volume"]}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(text))
    manifest = spark.createDataFrame([(n, n[:3]) for n in (*files, "CCC.csv")], "file_name string, ticker string")
    bronze = landing.read_landing_files(spark, folder, manifest, root="file:" + folder)
    assert sorted((r.Ticker, str(r.Date)) for r in bronze.collect()) == [
        ("AAA", "2024-01-02"), ("AAA", "2024-01-03"), ("BBB", "2024-01-02")]
    lines = landing.read_landing_text(spark, folder, root="file:" + folder)
    assert sorted(r.Ticker for r in Q.input_presence_check(manifest, lines).collect()) == ["CCC", "DDD"]
    with pytest.raises(Q.MissingInputs):
        Q.require_inputs(manifest, lines)


def test_parquet_tree_merges_fragments_and_skips_other_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = spark.createDataFrame([(2024, 1, "AAA", None, None)], schemas.GOLD)
    full.write.parquet(f"{root}/a/b")
    full.drop("Volatility").write.parquet(f"{root}/c")
    with open(f"{root}/c/notes.txt", "w") as fh:
        fh.write("not data")
    tree = read_parquet_tree(spark, root)
    assert tree.count() == 2 and "Volatility" in tree.columns
    assert tree.where(F.col("Volatility").isNull()).count() == 2


def test_union_by_name_aligns_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    c = spark.createDataFrame([(1,)], "n int")
    got = sorted(((r.n, r.s) for r in union_by_name([a, b, c, a]).collect()), key=repr)
    assert got == sorted([(1, None), (1, "x"), (1, "x"), (2, "y")], key=repr)


def test_json_records_keep_nulls(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/json"
    layers.write_json_records(spark.createDataFrame([(2024, 2, "AAA", None)], "Year int, Month int, Ticker string, Volatility double"), path)
    text = spark.read.text(path).first()[0]
    assert json.loads(text) == {"Year": 2024, "Month": 2, "Ticker": "AAA", "Volatility": None}


def test_normalize_prices_is_a_no_op_on_bronze(spark):
    q = quotes_small(spark)
    assert sorted(map(tuple, B.normalize_prices(q).collect())) == sorted(map(tuple, q.collect()))


def test_file_names_with_spaces_load_from_a_plain_root(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("A B+C.csv", "100%.csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("Date,Open,High,Low,Close,AdjClose,Volume\n2024-01-02,10,12,9,11,11,100")
    manifest = spark.createDataFrame([("A B+C.csv", "ABC"), ("100%.csv", "PCT")], "file_name string, ticker string")
    bronze = landing.read_landing_files(spark, folder, manifest, root=folder)
    assert sorted(r.Ticker for r in bronze.collect()) == ["ABC", "PCT"]
