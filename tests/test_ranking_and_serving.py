"""Distributed ranking against brute force, and the serving views over published summaries."""

import datetime as dt
import json
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from quotelake.operators import returns as R
from quotelake.operators import serving as V
from quotelake.operators.ranking import ranked

SNAP = ("RunId string, Year int, Month int, Ticker string, AverageROI decimal(38,10), "
        "Volatility decimal(38,10), Currency string, FileName string")


def test_ranked_matches_sorting_per_group(spark):
    rnd = random.Random(7)
    rows = [(g, f"T{i:04d}", rnd.choice([None, rnd.random()])) for g in ("x", "y", None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t string, v double")
    got = {(r.g, r.t): r.n for r in ranked(df, ["g"], [F.col("v").desc_nulls_last(), F.col("t").asc()], "n").collect()}
    expected = {}
    for g in ("x", "y", None):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        expected.update({(g, r[1]): i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_top_k_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(m, f"T{i:03d}", float(rnd.randint(-5, 5))) for m in (1, 2) for i in range(200)]
    df = spark.createDataFrame(rows, "m int, t string, r double")
    got = sorted((r.m, r.k, r.t) for r in R.top_k(df, ["m"], [F.col("r").desc(), F.col("t").asc()], 10, "k",
                                                   salts=8).collect())
    expected = []
    for m in (1, 2):
        best = sorted((r for r in rows if r[0] == m), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(m, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == sorted(expected)


def test_top_and_bottom_k_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(m, f"T{i:03d}", float(rnd.randint(-4, 4))) for m in (1, 2, 3) for i in range(150)]
    df = spark.createDataFrame(rows, "m int, t string, r double")
    got = sorted((r.m, r.Direction, r.Rank, r.t) for r in R.top_and_bottom_k(df, ["m"], "r", "t", 7, salts=5).collect())
    expected = []
    for m in (1, 2, 3):
        members = [r for r in rows if r[0] == m]
        high = sorted(members, key=lambda r: (-r[2], r[1]))[:7]
        low = sorted(members, key=lambda r: (r[2], r[1]))[:7]
        expected += [(m, "top", i + 1, r[1]) for i, r in enumerate(high)]
        expected += [(m, "bottom", i + 1, r[1]) for i, r in enumerate(low)]
    assert got == sorted(expected)


def _snapshots(spark):
    rows = [  # two made-up runs; the later one holds a stale copy and a changed value
        ("2024-02-01-00-00-00", 2024, 1, "AAA", D(13), None, None, "f1"),
        ("2024-03-01-00-00-00", 2024, 1, "AAA", D(13), D("1.5"), "USD", "f2"),
        ("2024-03-01-00-00-00", 2024, 1, "AAA", D(13), D("1.5"), "USD", "f3"),
        ("2024-03-01-00-00-00", 2024, 2, "AAA", D(18), None, "USD", "f2"),
        ("2024-03-01-00-00-00", 2024, 1, "BBB", D(20), D(0), "USD", "f2"),
    ]
    return spark.createDataFrame(rows, SNAP)


def test_current_summary_records_keep_nulls(spark):
    recs = {(r.Ticker, r.Month): json.loads(r.Record) for r in V.api_records(V.current_summary(_snapshots(spark))).collect()}
    assert len(recs) == 3
    assert recs[("AAA", 2)] == {"Year": 2024, "Month": 2, "Ticker": "AAA", "AverageROI": 18.0,
                                "Volatility": None, "Currency": "USD"}


def test_facets_slice_and_series(spark):
    snaps = _snapshots(spark)
    facets = sorted(tuple(r) for r in V.facets(V.current_summary(snaps)).collect())
    assert facets == [("month", "1"), ("month", "2"), ("ticker", "AAA"), ("ticker", "BBB"), ("year", "2024")]
    sl = V.slice_summary(snaps, "AAA", 2024, 1).collect()
    assert [(r.Label, r.Volatility) for r in sl] == [("1/2024", D("1.5"))]
    assert V.slice_summary(snaps, "BBB", 2024, 2).count() == 0
    series = [(r.Ticker, r.Month) for r in V.chart_series(V.current_summary(snaps)).collect()]
    assert series == [("AAA", 1), ("AAA", 2), ("BBB", 1)]


def test_time_travel_and_diff(spark):
    snaps = _snapshots(spark)
    assert V.snapshot_as_of(snaps, "2024-01-15 00:00:00").count() == 0
    assert {r.RunId for r in V.snapshot_as_of(snaps, "2024-02-15 00:00:00").collect()} == {"2024-02-01-00-00-00"}
    assert V.snapshot_as_of(snaps, "2024-03-15 00:00:00").count() == 3
    diff = sorted((r.Ticker, r.Month, r.Change) for r in
                  V.snapshot_diff(snaps, "2024-02-01-00-00-00", "2024-03-01-00-00-00").collect())
    assert diff == [("AAA", 1, "changed"), ("AAA", 2, "added"), ("BBB", 1, "added")]
    runs = {r.RunId: r for r in V.run_list(snaps).collect()}
    assert (runs["2024-03-01-00-00-00"].Rows, runs["2024-03-01-00-00-00"].StaleRows,
            runs["2024-03-01-00-00-00"].Files, runs["2024-03-01-00-00-00"].LastMonth) == (3, 1, 2, "2024-02")


def test_equal_weight_index_compounds(spark):
    bars = spark.createDataFrame([
        (dt.date(2024, 1, 2), "A", D(1), D(10)), (dt.date(2024, 1, 3), "A", D(1), D(11)),
        (dt.date(2024, 1, 3), "B", D(1), D(5)), (dt.date(2024, 1, 4), "B", D(1), D(6)),
    ], "Date date, Ticker string, OpeningPrice decimal(38,10), ClosingPrice decimal(38,10)")
    idx = [(r.Tickers, r.IndexLevel) for r in R.equal_weight_index(bars).orderBy("Date").collect()]
    assert idx[0] == (0, 100.0)
    assert idx[1][0] == 1 and abs(idx[1][1] - 110.0) < 1e-9
    assert abs(idx[2][1] - 132.0) < 1e-9


def test_chart_series_order_is_part_of_the_result(spark, data_root):
    from quotelake.jobs import serving as jobs

    for folder in ("sf0.01", "odd"):
        rows = [(r.Ticker, r.Year, r.Month) for r in jobs.summary_chart_series(spark, f"{data_root}/{folder}").collect()]
        key = lambda t: tuple((v is None, v.encode() if isinstance(v, str) else v) for v in t)
        assert rows == sorted(rows, key=key)
