"""Results do not depend on the caller's time zone or ANSI setting."""

import pytest

from quotelake.jobs import analytics, daily, landing_checks, serving

JOBS = [daily.late_arrivals, daily.daily_trend, analytics.gold_summary, analytics.monthly_roi,
        landing_checks.validate_quotes, landing_checks.quote_dedup, serving.gold_snapshot_as_of]


@pytest.mark.parametrize("setting,values", [("spark.sql.session.timeZone", ["UTC", "America/New_York"]),
                                            ("spark.sql.ansi.enabled", ["true", "false"])])
def test_jobs_ignore_session_settings(spark, data_root, setting, values):
    before = spark.conf.get(setting)
    results = []
    try:
        for value in values:
            spark.conf.set(setting, value)
            results.append([sorted(map(repr, job(spark, f"{data_root}/sf0.001").collect())) for job in JOBS])
    finally:
        spark.conf.set(setting, before)
    assert results[0] == results[1]
