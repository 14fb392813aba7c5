"""The command line runs a job and writes its result."""

from kontor.__main__ import main
from tests.compare import data_dir


def test_cli_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "monthly")
    main(["monthly_revenue_by_channel", data_dir("sf0.001"), "--out", out])
    df = spark.read.parquet(out)
    assert df.count() > 0 and "revenue" in df.columns
