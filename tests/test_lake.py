"""A lasting lake filled from CSV files, recalled files, and the archive of summary files. All rows are made up."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from quotelake.cli import available_jobs, job_arguments
from quotelake.jobs import lake as jobs
from quotelake.plans import catalog, lake
from quotelake.plans.drift import drift
from quotelake.sources.tables import read_summary_archive
from tests.fixtures import SMALL, _q, quotes_small

HEADER = "Date,Open,High,Low,Close,AdjClose,Volume"
FILES = {
    "2024/a b+c%20.csv": ("AAA", [HEADER, "2024-01-02,10,12,9,11,11,100", "2024-01-03,11,12,9,null,11,300", "nope,1,1,1,1,1,1"]),
    "2024/deep/[x]{1}.csv": ("bbb ", [HEADER, "2024-01-02,5,6,4,5.5,5,7", "", "2024-02-02,5,6,4,5,5,8"]),
    "empty.csv": ("CCC", [HEADER]),
    "unlisted.csv": (None, [HEADER, "2024-01-02,1,1,1,1,1,1"]),
}


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("".join(f"{line}\n" for line in lines))


def rows(tables):
    return {name: sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr) for name, df in tables.items()}


def files_below(root, table):
    return {os.path.join(at, f) for at, _, names in os.walk(f"{root}/{table}") for f in names if f.endswith(".parquet")}


@pytest.fixture()
def name():
    return f"lake_{uuid.uuid4().hex[:8]}"


def manifest(spark, names):
    return spark.createDataFrame([(n, FILES.get(n, ("ZZZ",))[0]) for n in names], "file_name string, ticker string")


def test_runs_maintain_one_lake(spark, name):
    landing, root = folder(), folder()
    for file, (_, lines) in FILES.items():
        write(landing, file, lines)
    listed = [*(f for f, (ticker, _) in FILES.items() if ticker), "never/arrived.csv"]
    lake.refresh_lake(spark, landing, manifest(spark, listed[:1]), root, name)
    spark.sql(f"ALTER TABLE {name}.{catalog.GOLD_TABLE} ADD COLUMNS (Note STRING)")
    lake.refresh_lake(spark, landing, manifest(spark, listed[:1]), root, name)
    catalog.drop_layer_tables(spark, name)  # as in a later session, whose catalog starts empty
    again = lake.open_lake(spark, root, name)
    assert again[catalog.BRONZE_TABLE].count() == 3 and "Note" in again[catalog.GOLD_TABLE].columns

    found = lake.refresh_lake(spark, landing, manifest(spark, listed), root, name)
    once = lake.refresh_lake(spark, landing, manifest(spark, listed), folder(), name + "_once")
    found[catalog.GOLD_TABLE] = found[catalog.GOLD_TABLE].drop("Note")
    assert rows(found) == rows(once)
    assert {(r.SourceFile, r.Ticker): r.n for r in found[catalog.BRONZE_TABLE].groupBy("SourceFile", "Ticker")
            .agg(F.count("*").alias("n")).collect()} == {(f, FILES[f][0]): n for f, n in zip(listed, (3, 2))}
    day = {(r.Date, r.Ticker): r for r in lake.silver_days(found).collect()}[dt.date(2024, 1, 3), "AAA"]
    assert (day.OpeningPrice, day.ClosingPrice, day.TotalMarketVolume, day.MarketClosing) == (11, None, 300, None)


def test_jobs_take_the_lake_by_their_arguments(spark, name):
    landing, root = folder(), folder()
    write(landing, "x.csv", FILES["empty.csv"][1] + ["2024-05-02,1,1,1,1,1,1"])
    write(landing, "manifest.csv", ["file_name,ticker", "x.csv,XXX"])
    given = job_arguments(available_jobs()["refresh_lake"], [landing, f"{landing}/manifest.csv", f"database={name}", root])
    assert [r.Ticker for r in jobs.refresh_lake(spark, **given).collect()] == ["XXX"]
    assert jobs.recall_files(spark, root, name, "^x").count() == 0
    for wrong in ([], [root] * 9, ["root=a", "root=b", "c", "d"]):
        with pytest.raises(ValueError):
            job_arguments(available_jobs()["refresh_lake"], wrong)
    assert job_arguments(available_jobs()["dashboard_slice"], ["/data", "year=2024"]) == {"data_dir": "/data", "year": 2024}


def test_hidden_listed_file_is_an_error(spark, name):
    landing = folder()
    write(landing, "in/_late.csv", [HEADER])
    lake.refresh_lake(spark, landing, manifest(spark, ["in/_gone.csv"]), folder(), name)
    with pytest.raises(ValueError, match="hidden"):
        lake.refresh_lake(spark, landing, manifest(spark, ["in/_late.csv"]), folder(), name)


def test_recall_equals_a_load_without_the_files(spark, name):
    late = dt.datetime(2024, 3, 1)
    bad = [(*_q("AAA", "2024-01-02", 2, 99, 99, 1, 98, 5, late)[:9], "bad.csv", late),
           (*_q("BBB", "2024-01-03", 9, 7, 7, 7, 7, 1)[:9], "bad.csv", late),
           (*_q("CCC", "2023-05-05", 1, 7, 7, 7, 7, 1)[:9], "bad.csv", late),
           (None, *_q("AAA", "2024-01-02", 3, 1, 1, 1, 1, 1)[1:9], "bad.csv", late)]
    undated = [(None, *SMALL[0][1:]), (*SMALL[1][:9], None, late)]
    root, schema = folder(), quotes_small(spark).schema
    lake.load_quotes(spark.createDataFrame(SMALL + undated + bad, schema), root, name)
    expected = rows(lake.load_quotes(spark.createDataFrame(SMALL + undated, schema), folder(), name + "_without"))
    untouched = {t: {f for f in files_below(root, t) if "Year=2024/Month=2" in f} for t in lake.TABLES}
    for _ in range(2):
        lake.recall_files(spark, root, name, F.col("SourceFile") == "bad.csv")
        assert rows(lake.open_lake(spark, root, name)) == expected
        assert all(files and files <= files_below(root, t) for t, files in untouched.items())
    assert rows(lake.rebuild_from_bronze(spark, root, name)) == expected


def test_recall_leaves_stored_rows_in_place_to_find_a_few_days(spark, name, monkeypatch):
    plans, replace = {}, lake._replace

    def noted(new, touched, root, database, table, **how):
        plans[table] = new._jdf.queryExecution().executedPlan().toString()
        return replace(new, touched, root, database, table, **how)

    monkeypatch.setattr(lake, "_replace", noted)
    root, late = folder(), dt.datetime(2024, 3, 1)
    bad = (*_q("AAA", "2024-01-02", 2, 99, 99, 1, 98, 5, late)[:9], "bad.csv", late)
    lake.load_quotes(spark.createDataFrame([*SMALL, bad], quotes_small(spark).schema), root, name)
    lake.recall_files(spark, root, name, F.col("SourceFile") == "bad.csv")
    assert set(plans) == set(lake.TABLES)
    assert not [table for table, plan in plans.items() if "SortMergeJoin" in plan]


def test_drift_names_each_damaged_row(spark, name):
    root = folder()
    tables = lake.load_quotes(spark.createDataFrame([*SMALL, (None, *SMALL[0][1:])], quotes_small(spark).schema), root, name)
    assert drift(spark, root, name).count() == 0
    stored = [f for table in lake.open_lake(spark, root, name).values() for f in table.inputFiles()]
    assert stored and all(f.endswith(".zstd.parquet") for f in stored)
    before = rows(tables)
    asset, gold = (tables[t].checkpoint() for t in (catalog.ASSET_TABLE, catalog.GOLD_TABLE))
    lost, wrong = asset.where("Date is not null").orderBy("Date", "Ticker").limit(2).collect()
    one = F.struct("Date", "Ticker")
    key = {r: F.struct(F.lit(r.Date).alias("Date"), F.lit(r.Ticker).alias("Ticker")) for r in (lost, wrong)}
    damaged = asset.where(F.col("Date").isNull() | (one != key[lost])).withColumn(
        "HighPrice", F.when(F.col("Date").isNotNull() & (one == key[wrong]), None).otherwise(F.col("HighPrice")))
    catalog.overwrite_by_name(damaged, f"{name}.{catalog.ASSET_TABLE}")
    stale = gold.limit(1).withColumn("Ticker", F.lit("gone"))
    catalog.overwrite_by_name(gold.union(stale), f"{name}.{catalog.GOLD_TABLE}")
    old = stale.first()
    assert {tuple(r) for r in drift(spark, root, name).collect()} == {
        (catalog.ASSET_TABLE, lost.Date, None, None, lost.Ticker, "missing"),
        (catalog.ASSET_TABLE, wrong.Date, None, None, wrong.Ticker, "changed"),
        (catalog.GOLD_TABLE, None, old.Year, old.Month, "gone", "extra")}
    lake.rebuild_from_bronze(spark, root, name)
    assert rows(lake.open_lake(spark, root, name)) == before


def test_summary_archive(spark):
    root = folder()
    old = spark.createDataFrame([("AAA", 1, 2024)], "Ticker string, Month int, Year int").withColumn("AverageROI", F.lit(1).cast("decimal(38,10)"))
    new = old.withColumn("Currency", F.lit("EUR"))
    for place, df in (("a=1/x y", old), ("b/c/d", new), ("b/c/d", new)):
        df.coalesce(1).write.mode("append").parquet(f"{root}/{place}")
    write(root, "b/notes.txt", ["no table"])
    write(root, "b/OLD.PARQUET", ["no table"])
    found = read_summary_archive(spark, root)
    got = [(r.Ticker, r.Year, r.Volatility, r.Currency, os.path.dirname(r.SourceFile)) for r in found.collect()]
    assert sorted(got, key=repr) == [("AAA", 2024, None, "EUR", "b/c/d"), ("AAA", 2024, None, "EUR", "b/c/d"),
                                     ("AAA", 2024, None, None, "a=1/x y")]
    assert all(os.path.exists(f"{root}/{r.SourceFile}") for r in found.collect())
    assert read_summary_archive(spark, folder()).count() == 0
    write(root, "b/broken.parquet", ["no table"])
    with pytest.raises(Exception, match="broken.parquet"):
        read_summary_archive(spark, root).count()
