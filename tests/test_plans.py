"""Physical-plan properties: pruned scans, pushed filters and hash aggregation."""

from quotelake.jobs import analytics, daily, serving
from quotelake.operators import serving as V
from quotelake.sources.tables import read_summary_snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(analytics.gold_summary(spark, sf001))
    assert ("ReadSchema: struct<quote_date:date,ticker:string,close_price:decimal(38,10),seq:bigint,"
            "loaded_at:timestamp_ntz>") in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_daily_trend_stays_on_hash_aggregation(spark, sf001):
    plan = _plan(daily.daily_trend(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_dashboard_slice_pushes_its_filter_to_the_scan(spark, sf001):
    snaps = read_summary_snapshots(spark, sf001)
    plan = _plan(V.slice_summary(snaps, "AAA", 2024, 1))
    assert "PushedFilters: [" in plan and "EqualTo(ticker,AAA)" in plan and "EqualTo(run_id," in plan


def test_current_summary_reads_one_run(spark, sf001):
    plan = _plan(serving.summary_api_records(spark, sf001))
    assert "EqualTo(run_id," in plan
