"""Layer writes, refreshes, snapshot stores and streams, on the smallest stored tables."""

import glob
import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.jobs.medallion import bronze_compaction
from quotelake.operators import bars as B
from quotelake.operators import summary as S
from quotelake.plans import catalog, layers
from quotelake.plans import medallion as M
from quotelake.plans import snapshots as P
from quotelake.session import checkpoint_root
from quotelake.sources import landing
from quotelake.sources.tables import QUOTE_COLUMNS, read_manifest, read_quote_lines, read_quotes
from quotelake.streaming import bars as bar_streams
from quotelake.streaming import ingest
from tests.fixtures import quotes_small


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_refresh_keeps_all_tickers_and_reruns_identically(spark, small):
    lines, manifest = read_quote_lines(spark, small), read_manifest(spark, small)
    root, db = _fresh(), f"t_{uuid.uuid4().hex[:8]}"
    first = _rows(M.full_refresh(lines, manifest, root, db))
    bronze_tickers = {r[0] for r in spark.table(f"{db}.{catalog.BRONZE_TABLE}").select("Ticker").distinct().collect()}
    listed = landing.parse_landing(lines, manifest).select("Ticker").distinct().collect()
    assert bronze_tickers == {r[0] for r in listed}
    again = _rows(M.full_refresh(lines, manifest, root, db))
    assert first == again
    expected = _rows(S.monthly_summary(B.asset_silver(landing.parse_landing(lines, manifest))))
    assert first == expected


def test_overwrite_rejects_unknown_columns_and_evolves_when_allowed(spark):
    root, db = _fresh(), f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_layer_tables(spark, root, db, layers=("gold",))
    gold = spark.createDataFrame([(2024, 1, "AAA", None, None)], schemas.GOLD)
    name = f"{db}.{catalog.GOLD_TABLE}"
    catalog.overwrite_by_name(gold, name)
    with pytest.raises(ValueError):
        catalog.overwrite_by_name(gold.withColumn("Currency", F.lit("USD")), name)
    catalog.overwrite_by_name(gold.withColumn("Currency", F.lit("USD")), name, allow_new_columns=True)
    assert spark.table(name).columns[-1] == "Currency"
    location = [r for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r.col_name == "Location"][0].data_type
    assert location.endswith(f"{root}/{catalog.GOLD_TABLE}")
    listing = {(r.TableName.lower(), r.TableType) for r in catalog.catalog_listing(spark, db).collect()}
    assert listing == {(catalog.GOLD_TABLE.lower(), "EXTERNAL")}
    assert catalog.read_table(spark, db, catalog.GOLD_TABLE).columns == [*S.GOLD_COLUMNS, "Currency"]
    catalog.drop_layer_tables(spark, db, ("gold",))
    assert not spark.catalog.databaseExists(db)
    assert os.path.isdir(f"{root}/{catalog.GOLD_TABLE}")


def test_upsert_replaces_ticker_days_and_incremental_equals_full(spark, small):
    history = read_quotes(spark, small).where("Date is null or Date >= '2024-11-15'")
    new_rows = M.new_history_rows(read_quote_lines(spark, small), read_manifest(spark, small), "2025-02-01 00:00:00")
    root = _fresh()
    paths = M.build_stored_layers(history, root)
    refreshed = _rows(M.incremental_refresh(paths, new_rows))
    merged = M.merge_rows(history, new_rows)
    assert _rows(layers.read_layer(spark, paths["history"], M.HISTORY_COLUMNS)) == _rows(merged)
    assert refreshed == _rows(S.monthly_summary(B.asset_silver(merged)))
    M.upsert_history(paths["history"], new_rows)
    assert _rows(layers.read_layer(spark, paths["history"], M.HISTORY_COLUMNS)) == _rows(merged)


def test_corrected_line_leaves_other_days_alone(spark):
    """A line's new date replaces that day's rows; what the line gave before stays on its own day."""
    columns = schemas.names(schemas.QUOTE_HISTORY)
    first = quotes_small(spark).select(*columns, F.lit(2).alias("LineNo"))
    moved = first.where("Seq = 1").withColumn("Date", F.lit("2024-03-01").cast("date"))
    assert M.merge_rows(first, moved).count() == first.count() + 1


def test_merging_the_same_lines_twice_stores_them_once(spark):
    import datetime as dt
    from decimal import Decimal as D
    # Made-up history and landing rows; one new line has a date that did not parse.
    history = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "AAA", D(1), D(1), D(1), D(1), D(1), 5, 1, "old.csv", dt.datetime(2024, 1, 3)),
         (None, "AAA", D(2), D(2), D(2), D(2), D(2), 5, 2, "old.csv", dt.datetime(2024, 1, 3))],
        schemas.QUOTE_HISTORY)
    new = M.as_history(spark.createDataFrame(
        [(dt.date(2024, 1, 2), "AAA", D(3), D(3), D(3), D(3), D(3), 7, 9, "new.csv", dt.datetime(2025, 2, 1), 2),
         (None, "AAA", D(4), D(4), D(4), D(4), D(4), 7, 10, "new.csv", dt.datetime(2025, 2, 1), 3)],
        "Date date, Ticker string, Open decimal(38,10), High decimal(38,10), Low decimal(38,10), "
        "Close decimal(38,10), AdjClose decimal(38,10), Volume bigint, Seq bigint, SourceFile string, "
        "LoadedAt timestamp_ntz, LineNo int"))
    once = M.merge_rows(history, new)
    twice = M.merge_rows(once, new)
    assert _rows(once) == _rows(twice)
    assert sorted((r.SourceFile, r.Open) for r in once.collect()) == [
        ("new.csv", D(3)), ("new.csv", D(4)), ("old.csv", D(2))]


def test_day_layout_prunes(spark, small):
    root, quotes = _fresh(), read_quotes(spark, small).where("Date between '2023-12-01' and '2024-04-30'")
    layers.write_table(quotes, f"{root}/h", ["Date"])
    ranged = layers.read_days(spark, f"{root}/h", "2024-01-01", "2024-03-31")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date" in plan
    assert ranged.count() == quotes.where(F.col("Date").between("2024-01-01", "2024-03-31")).count()


def test_compaction_switches_days_to_one_file_each(spark):
    root, table = _fresh(), f"h_{uuid.uuid4().hex[:8]}"
    quotes = quotes_small(spark)
    quotes = quotes.union(quotes.withColumn("Date", F.lit(None).cast("date"))).union(quotes)
    spark.sql(f"CREATE TABLE {table} ({schemas.ddl_columns(schemas.QUOTE_HISTORY)}) USING parquet "
              f"PARTITIONED BY (`Date`) LOCATION '{root}/h'")
    layers.write_table(quotes.repartition(5), f"{root}/h", ["Date"])
    spark.catalog.recoverPartitions(table)
    before = {*glob.glob(f"{root}/h/*/*.parquet")}
    M.compact_by_day(spark, table, root)
    files = [r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()]
    assert len(files) == len({os.path.dirname(f) for f in files}) == 5 < len(before)
    assert _rows(spark.table(table).select(*quotes.columns)) == _rows(quotes)
    assert before == {*glob.glob(f"{root}/h/*/*.parquet")}


def test_days_are_stored_in_few_files_before_compaction_however_the_history_is_split(spark, small):
    data, days = _fresh(), "quote_date between '2024-01-02' and '2024-01-05'"
    quotes = spark.read.parquet(f"{small}/quotes.parquet").where(days).crossJoin(spark.range(40))
    quotes.withColumn("seq", F.col("seq") + F.col("id")).drop("id").repartition(6).write.parquet(f"{data}/quotes.parquet")
    stored = f"{checkpoint_root(spark).removeprefix('file:')}/quotelake/bronze_compaction-*/QuoteHistoryByDay/*/*.parquet"
    others = {*glob.glob(stored)}
    assert _rows(bronze_compaction(spark, data)) == _rows(read_quotes(spark, data))
    per_day = Counter(os.path.dirname(f) for f in {*glob.glob(stored)} - others)
    assert per_day and {*per_day.values()} == {2}


def test_snapshot_store_replaces_only_its_run_and_retains_newest(spark):
    store = _fresh() + "/s"
    df = spark.createDataFrame([(2024, 1, "AAA", None, None)], schemas.GOLD)
    for run in ("2024-01-01-00-00-00", "2024-02-01-00-00-00", "2024-03-01-00-00-00"):
        P.write_snapshot(df, store, run)
    P.write_snapshot(df.union(df), store, "2024-02-01-00-00-00")
    now = P.write_snapshot(df, _fresh() + "/other")
    assert len(now) == 19 and now[4] == "-"
    assert P.read_run(spark, store, "2024-01-01-00-00-00").count() == 1
    assert P.read_run(spark, store, "2024-02-01-00-00-00").count() == 2
    assert P.list_runs(spark, store) == ["2024-01-01-00-00-00", "2024-02-01-00-00-00", "2024-03-01-00-00-00"]
    plan = P.read_run(spark, store, "2024-01-01-00-00-00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(RunId" in plan
    newest = P.current_run(spark, store)
    assert newest.count() == 1 and newest.first().RunId == "2024-03-01-00-00-00"
    assert all("RunId=2024-03-01-00-00-00" in f for f in newest.inputFiles())
    assert P.current_run(spark, _fresh() + "/empty").count() == 0
    table = f"snap_{uuid.uuid4().hex[:8]}"
    P.register_store(spark, store, table, "`Year` INT, `Month` INT, `Ticker` STRING, "
                     "`AverageROI` DECIMAL(38,10), `Volatility` DECIMAL(38,10)")
    assert P.retain_newest(spark, table, 2) == ["2024-02-01-00-00-00", "2024-03-01-00-00-00"]
    assert P.retain_newest(spark, table, 2) == ["2024-02-01-00-00-00", "2024-03-01-00-00-00"]
    assert {r.RunId for r in spark.table(table).collect()} == {"2024-02-01-00-00-00", "2024-03-01-00-00-00"}


def test_ingest_stream_resumes_without_loss_or_repeat(spark, small):
    root = _fresh()
    lines, manifest = read_quote_lines(spark, small), read_manifest(spark, small)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    half = len(names) // 2
    for i, part in enumerate((names[:half], names[half:])):
        lines.where(F.col("file_name").isin(part)).coalesce(1).write.parquet(f"{root}/stage{i}")
        for f in glob.glob(f"{root}/stage{i}/*.parquet"):
            os.makedirs(f"{root}/landing", exist_ok=True)
            os.link(f, f"{root}/landing/wave{i}.parquet")
        ingest.start_bronze_ingest(spark, f"{root}/landing", manifest, f"{root}/bronze", f"{root}/cp").awaitTermination()
    got = _rows(ingest.read_bronze(spark, f"{root}/bronze"))
    assert got == _rows(landing.parse_landing(lines, manifest))


def test_bar_stream_equals_batch_bars_over_on_time_rows(spark, small):
    root = _fresh()
    raw = spark.read.parquet(f"{small}/quotes.parquet")
    os.makedirs(f"{root}/landing")
    cut = "2020-01-01 00:00:00"
    for i, cond in enumerate((F.col("loaded_at") < cut, F.col("loaded_at") >= cut)):
        raw.where(cond).coalesce(1).write.parquet(f"{root}/stage{i}")
        for f in glob.glob(f"{root}/stage{i}/*.parquet"):
            os.link(f, f"{root}/landing/wave{i}.parquet")
        for q in bar_streams.start_bar_streams(spark, f"{root}/landing", f"{root}/store", with_summary=True):
            q.awaitTermination()
    quotes = read_quotes(spark, small)
    on_time = quotes.where(bar_streams.on_time())
    assert _rows(bar_streams.read_bars(spark, f"{root}/store")) == _rows(B.daily_bars(on_time))
    assert _rows(bar_streams.read_summary(spark, f"{root}/store")) == _rows(S.monthly_summary(B.daily_bars(on_time)))
    late = spark.read.parquet(f"{root}/store/late")
    assert late.count() + on_time.count() == quotes.count()


def test_partitioned_table_keeps_layout_and_prunes(spark, small):
    from quotelake.jobs import medallion as jobs

    rows = jobs.bronze_partitioned_write(spark, small)
    files = rows.inputFiles()
    assert files and all("Date=2024-01" in f or "Date=2024-02" in f or "Date=2024-03" in f for f in files)
    db = [d.name for d in spark.catalog.listDatabases() if any(
        t.name.lower() == "quotehistorybyday" for t in spark.catalog.listTables(d.name))][-1]
    name = f"{db}.QuoteHistoryByDay"
    location = [r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r.col_name == "Location"][0]
    catalog.overwrite_by_name(layers.by_day(read_quotes(spark, small)), name)
    after = [r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r.col_name == "Location"][0]
    assert after == location
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["Date"]
    assert spark.table(name).count() == read_quotes(spark, small).count()


def test_dropping_one_layer_keeps_the_database_and_other_layers(spark):
    root, db = _fresh(), f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_layer_tables(spark, root, db)
    catalog.drop_layer_tables(spark, db, ("bronze",))
    assert spark.catalog.databaseExists(db)
    left = {t.name.lower() for t in spark.catalog.listTables(db)}
    assert left == {catalog.ASSET_TABLE.lower(), catalog.TREND_TABLE.lower(), catalog.GOLD_TABLE.lower()}
    catalog.create_layer_tables(spark, root, db)
    assert len(spark.catalog.listTables(db)) == 4
    catalog.drop_layer_tables(spark, db)
    assert not spark.catalog.databaseExists(db)


def test_bar_stream_sets_late_and_undated_rows_aside(spark):
    import datetime as dt
    from decimal import Decimal as D

    root = _fresh()
    # Made-up quotes: one on time, one loaded five days after its day, one without a day.
    rows = [(dt.date(2024, 1, 2), "AAA", D(1), D(2), D(1), D(2), D(2), 10, 1, "a.csv", dt.datetime(2024, 1, 3, 6)),
            (dt.date(2024, 1, 2), "AAA", D(9), D(9), D(9), D(9), D(9), 90, 2, "a.csv", dt.datetime(2024, 1, 7, 6)),
            (None, "AAA", D(5), D(5), D(5), D(5), D(5), 50, 3, "a.csv", dt.datetime(2024, 1, 3, 6))]
    quotes = spark.createDataFrame(rows, schemas.QUOTE_HISTORY)
    raw = quotes.select([F.col(d).alias(s) for s, d in QUOTE_COLUMNS.items()])
    raw.coalesce(1).write.parquet(f"{root}/landing")
    for q in bar_streams.start_bar_streams(spark, f"{root}/landing", f"{root}/store", with_summary=True):
        q.awaitTermination()
    bars = bar_streams.read_bars(spark, f"{root}/store").collect()
    assert [(b.ClosingPrice, b.AverageVolume) for b in bars] == [(D(2), 10)]
    late = sorted(r.Seq for r in spark.read.parquet(f"{root}/store/late").collect())
    assert late == [2, 3]
    gold = bar_streams.read_summary(spark, f"{root}/store").collect()
    assert [(g.Year, g.Month, g.AverageROI) for g in gold] == [(2024, 1, D(2))]


def _stream_of_two_months(spark, root):
    """Made-up quotes of 40 tickers on 20 days of two months, run through the bar streams."""
    days = F.date_add(F.lit("2024-01-20").cast("date"), (F.col("id") % 20).cast("int"))
    price = F.lit(5).cast("decimal(38,10)")
    rows = spark.range(800).select(
        days.alias("quote_date"), F.concat(F.lit("T"), F.floor(F.col("id") / 20)).alias("ticker"),
        *[price.alias(c) for c in ("open_price", "high_price", "low_price", "close_price", "adj_close")],
        F.lit(1).cast("bigint").alias("volume"), F.col("id").alias("seq"), F.lit("a.csv").alias("source_file"),
        days.cast("timestamp_ntz").alias("loaded_at"))
    rows.write.parquet(f"{root}/landing")
    for q in bar_streams.start_bar_streams(spark, f"{root}/landing", f"{root}/store", files_per_trigger=100, with_summary=True):
        q.awaitTermination()


def test_streamed_bars_are_stored_as_few_files(spark):
    root = _fresh()
    _stream_of_two_months(spark, root)
    assert bar_streams.read_bars(spark, f"{root}/store").count() == 800
    # Each of the 8 tasks writes one range of months and tickers.
    assert len(glob.glob(f"{root}/store/bars/**/*.parquet", recursive=True)) <= 9


def test_streamed_summaries_are_stored_as_few_files(spark):
    root = _fresh()
    _stream_of_two_months(spark, root)
    assert bar_streams.read_summary(spark, f"{root}/store").count() == 80
    assert len(glob.glob(f"{root}/store/gold/**/*.parquet", recursive=True)) <= 9


def test_a_busy_day_is_split_over_files(spark):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.date_add(F.lit("2024-01-01").cast("date"), F.when(F.col("id") % 100 == 0, F.col("id") / 100 % 5 + 1)
                   .otherwise(0).cast("int")).alias("Date"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    path = _fresh()
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        layers.write_by_day(rows, path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = {d: len(glob.glob(f"{path}/Date=2024-01-0{d}/*.parquet")) for d in range(1, 7)}
    # A quiet day is only split if it shares the busy day's shuffle partition.
    assert files[1] > 3 and sum(files[d] == 1 for d in range(2, 7)) >= 3
