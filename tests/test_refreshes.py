"""A lake that can return to an earlier refresh, on made-up quotes."""

import os
import tempfile

import pytest

from quotelake.jobs import lake as jobs
from quotelake.plans import catalog, refreshes
from tests.fixtures import SMALL, quotes_small


def test_a_bad_load_is_undone_and_can_be_restored(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quotes = quotes_small(spark)

    def seen():
        tables = refreshes.read_refresh(spark, root)
        return {t: sorted(map(str, df.collect())) for t, df in tables.items()}

    refreshes.refresh_from(quotes, root, "good")
    good = seen()
    assert len(good[catalog.BRONZE_TABLE]) == len(SMALL) and all(good.values())
    refreshes.refresh_from(quotes.limit(0), root, "bad")
    bad = seen()
    assert not any(bad.values())
    for _ in range(2):
        refreshes.restore(spark, root, "good")
        assert seen() == good and refreshes.published(spark, root) == ["good", "bad", "good"]
    refreshes.restore(spark, root, "bad")
    assert seen() == bad
    with pytest.raises(ValueError, match="already"):
        refreshes.refresh_from(quotes, root, "good")
    with pytest.raises(ValueError, match="no complete refresh"):
        refreshes.restore(spark, root, "never")


def test_refreshes_from_files(spark):
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name, lines in {"a.csv": ["Date,Open,High,Low,Close,AdjClose,Volume", "2024-05-02,1,1,1,1,1,1", "2024-05-03,1,1,1,3,3,1"],
                        "manifest.csv": ["file_name,ticker", "a.csv,AAA"]}.items():
        with open(os.path.join(landing, name), "w") as file:
            file.write("\n".join(lines))
    assert [r.AverageROI for r in jobs.store_refresh(spark, landing, f"{landing}/manifest.csv", root, "may").collect()] == [2]
    row, = jobs.restore_refresh(spark, root, "may").collect()
    assert (row.Year, row.Month, row.Ticker, row.QuoteRows, row.AssetBars, row.TrendBars) == (2024, 5, "AAA", 2, 2, 2)


def test_refreshes_take_less_room_than_the_default_format(spark):
    # Made-up quotes of 50 tickers on 40 days.
    rows = spark.range(2000).selectExpr(
        "date_add(date'2024-01-01', cast(id % 40 as int)) as Date", "concat('T', id % 50) as Ticker",
        *[f"cast((id * {n}) % 997 as decimal(38,10)) as {c}" for n, c in enumerate(("Open", "High", "Low", "Close", "AdjClose"), 3)],
        "id as Volume", "id as Seq", "concat('a', id % 50, '.csv') as SourceFile", "timestamp_ntz'2024-03-01 00:00:00' as LoadedAt")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refreshes.refresh_from(rows, root, "only")
    for table in refreshes.read_refresh(spark, root).values():
        files = table.inputFiles()
        assert files and all(name.endswith(".zstd.parquet") for name in files)
