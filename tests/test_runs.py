"""Runs that write: their results equal reference SQL over the raw tables, and repeated loads
change nothing. Runs over all batches get the rows of a few batches."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from kontor.operators.versions import customer_versions
from kontor.plans import reference_sql as R
from kontor.plans import run_jobs as J
from kontor.sinks.parquet import write_parquet
from tests.compare import data_dir, duck_rows, same_rows


@pytest.fixture(params=["odd", "sf0.01"])
def few_batches(request, tmp_path):
    """A folder of the raw tables with the orders of four batches: three in a row and a later one."""
    source = data_dir(request.param)
    for name in os.listdir(source):
        if name.startswith("shop_orders"):
            duckdb.sql(f"""COPY (SELECT * FROM '{source}/shop_orders.parquet' WHERE batch_date IN (SELECT batch_date FROM (
                SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n FROM '{source}/shop_orders.parquet'
                GROUP BY batch_date) WHERE n IN (20, 21, 22, 45))) TO '{tmp_path}/shop_orders.parquet'""")
        else:
            os.symlink(f"{source}/{name}", tmp_path / name)
    return str(tmp_path)


def test_idempotent_append_equals_batch_facts(spark, few_batches):
    same_rows(J.fact_orders_idempotent_append(spark, few_batches),
              duck_rows(R.FACT_ORDERS_IDEMPOTENT_APPEND_SQL, few_batches), ignore=("etl_loaded_at",))


def test_incremental_refresh_equals_full_recompute(spark, few_batches):
    same_rows(J.revenue_incremental_refresh(spark, few_batches), duck_rows(R.REVENUE_INCREMENTAL_REFRESH_SQL, few_batches))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_transform_and_publish_counts(spark, scale):
    d = data_dir(scale)
    same_rows(J.lake_transform_run(spark, d), duck_rows(R.LAKE_TRANSFORM_RUN_SQL, d))
    same_rows(J.publish_to_warehouse(spark, d), duck_rows(R.PUBLISH_TO_WAREHOUSE_SQL, d))


@pytest.mark.parametrize("rows", [[], [("a", 1)]])
def test_partitioned_write_leaves_a_readable_table(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "v string, p int")
    assert write_parquet(df, str(tmp_path / "t"), ["p"]) == len(rows)
    assert spark.read.parquet(str(tmp_path / "t")).select("v", "p").count() == len(rows)


def test_late_versions_split_the_period_they_fall_into(spark, tmp_path):
    from kontor.plans.merges import customer_history_table, merge_customer_history

    def account(i, day, segment):
        return (i, "n", "e", segment, None, True, day)

    schema = "id string, name string, email string, segment string, created_at timestamp_ntz, active boolean, day string"
    rows = [account("C1", "2024-01-01", "basic"), account("C1", "2024-03-01", "premium"), account("C1", "2024-02-01", "standard"),
            account("C2", "2024-02-01", "basic"), account("C3", None, "basic")]
    source = spark.createDataFrame(rows, schema).withColumn("updated_at", F.col("day").cast("timestamp_ntz")).drop("day")
    history = customer_history_table(spark, str(tmp_path / "history"), parts=3)
    for part in ("segment = 'basic' or segment = 'premium'", "segment = 'standard'", "true"):
        merge_customer_history(history, source.where(part))
    got = {(r.id, r.segment, str(r.valid_from)[:10], str(r.valid_to)[:10], r.is_current) for r in history.read().collect()}
    assert got == {("C1", "basic", "2024-01-01", "2024-02-01", False), ("C1", "standard", "2024-02-01", "2024-03-01", False),
                   ("C1", "premium", "2024-03-01", "None", True), ("C2", "basic", "2024-02-01", "None", True)}
    assert history.read().count() == customer_versions(source).count()
