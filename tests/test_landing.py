"""Landing-file parsing, strict validation, and the text reader's line numbering."""

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from quotelake.operators import quality as Q
from quotelake.sources import landing
from tests.fixtures import DIRTY_LINES, landing_dirty


def test_parse_keeps_every_data_line_typed_by_position(spark):
    lines, manifest = landing_dirty(spark)
    rows = {r.LineNo: r for r in landing.parse_landing(lines, manifest).collect()}
    assert sorted(rows) == list(range(2, 14))
    assert rows[2].Open == D("10.0000000001")
    assert rows[3].Open is None and rows[3].Date is not None
    assert rows[4].Date is None
    assert rows[5].Volume is None
    assert rows[6].Low is None and rows[6].High == D(12)
    assert rows[7].Volume == 100
    assert rows[10].Volume == -5
    seqs = [rows[k].Seq for k in sorted(rows)]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


def test_validation_reasons_in_rule_order(spark):
    lines, manifest = landing_dirty(spark)
    got = {r.LineNo: r.Reason for r in Q.validate_lines(lines, manifest).collect()}
    assert got == {2: None, 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed",
                   7: "malformed", 8: "missing_value", 9: "non_positive_price", 10: "negative_volume",
                   11: "ohlc_order", 12: None, 13: "duplicate"}


def test_rejection_summary_adds_up_to_data_lines(spark):
    lines, manifest = landing_dirty(spark)
    total = Q.rejection_summary(Q.validate_lines(lines, manifest)).agg(F.sum("Lines")).first()[0]
    assert total == len([t for t in DIRTY_LINES[1:] if t])


def test_unlisted_and_missing_files(spark):
    import datetime as dt
    lines = spark.createDataFrame([("a.csv", 1, "Date"), ("a.csv", 2, "2024-01-02,1,1,1,1,1,1"),
                                   ("b.csv", 1, "Date"), ("x.csv", 1, "hdr"), ("x.csv", 2, "")],
                                  "file_name string, line_no int, line string")
    manifest = spark.createDataFrame(
        [("a.csv", "AAA", dt.datetime(2024, 1, 1)), ("b.csv", "BBB", dt.datetime(2024, 1, 1)),
         ("c.csv", "CCC", dt.datetime(2024, 1, 1))], "file_name string, ticker string, listed_at timestamp_ntz")
    missing = {r.Ticker: (r.ListedFiles, r.MissingFiles) for r in Q.input_presence_check(manifest, lines).collect()}
    assert missing == {"BBB": (1, 0), "CCC": (1, 1)}
    unlisted = Q.unlisted_files(lines, manifest).collect()
    assert [(r.FileName, r.DataLines, r.FirstLine) for r in unlisted] == [("x.csv", 0, "hdr")]
    report = {r.FileName: r for r in Q.file_ingest_report(lines, manifest).collect()}
    assert report["a.csv"].DataLines == 1 and str(report["a.csv"].FirstDate) == "2024-01-02"
    assert report["b.csv"].HeaderOnly and not report["c.csv"].Arrived and not report["x.csv"].Listed


def test_text_reader_numbers_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = []
    for name, n in [("AAA.csv", 3000), ("BBB.csv", 7)]:
        text = ["Date,Open,High,Low,Close,AdjClose,Volume"] + [f"2024-01-02,{i}.5,1,1,1,1,{i}" for i in range(n)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(text))
        expected += [(name, i + 1, t) for i, t in enumerate(text)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_landing_text(spark, folder, root="file:" + folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(expected)
