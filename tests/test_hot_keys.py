"""A key holding a third of all rows: exact results, combined map-side before any shuffle."""

import datetime as dt
import re
from decimal import Decimal as D

from quotelake.operators import bars as B
from quotelake.operators import quality as Q
from tests.fixtures import QUOTE_SCHEMA


def test_hot_ticker_day_is_exact_and_combined_before_the_shuffle(spark):
    # Made-up quotes: 3,000 rows on one ticker-day, 6,000 spread over 60 other tickers.
    hot = [(dt.date(2024, 1, 2), "HOT", D(i % 97 + 1), D(200), D(1), D(i % 89 + 1), D(1), i, i, "h.csv",
            dt.datetime(2024, 1, 3)) for i in range(3000)]
    cold = [(dt.date(2024, 1, 2 + i % 5), f"T{i % 60:02d}", D(10), D(11), D(9), D(10), D(10), 5, 10_000 + i,
             "c.csv", dt.datetime(2024, 1, 8)) for i in range(6000)]
    df = spark.createDataFrame(hot + cold, QUOTE_SCHEMA).repartition(16)
    bars = B.daily_bars(df)
    bar = bars.where("Ticker = 'HOT'").first()
    assert (bar.OpeningPrice, bar.ClosingPrice) == (D(1), D(2999 % 89 + 1))
    assert bar.AverageVolume == sum(range(3000)) // 3000
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[Date#\d+, Ticker#\d+\], functions=\[partial_", plan)
    assert plan.index("Exchange hashpartitioning") < plan.rindex("partial_")


def test_group_of_identical_lines_marks_all_but_the_first(spark):
    # Made-up landing file: a third of its lines are the same line.
    same = "2024-01-02,10,12,9,11,11,100"
    text = ["Date,Open,High,Low,Close,AdjClose,Volume"] + [same] * 1000 + [
        f"2024-01-{3 + i % 20:02d},10,12,9,11,11,{i}" for i in range(2000)]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)],
                                  "file_name string, line_no int, line string").repartition(8)
    manifest = spark.createDataFrame([("f.csv", "AAA")], "file_name string, ticker string")
    got = {r.LineNo: r.Reason for r in Q.validate_lines(lines, manifest).collect()}
    assert got[2] is None and all(got[n] == "duplicate" for n in range(3, 1002))
    assert all(got[n] is None for n in range(1002, 3002))
