"""The command line runs a job and stores its result."""

import tempfile

from quotelake import cli
from tests.fixtures import landing_dirty


def test_runs_a_job_into_a_folder(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    assert cli.main(["market_daily", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_missing_input_sets_the_exit_status(spark, capsys):
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, manifest = landing_dirty(spark)
    lines.write.parquet(f"{data}/quote_lines.parquet")
    manifest.write.parquet(f"{data}/feed_manifest.parquet")
    assert cli.main(["input_presence_check", data]) == 0
    manifest.selectExpr("'in/late.csv' file_name", "'LATE' ticker", "listed_at").write.mode("append").parquet(
        f"{data}/feed_manifest.parquet")
    assert cli.main(["input_presence_check", f"data_dir={data}"]) == 1
    assert "1 tickers have no input" in capsys.readouterr().err
