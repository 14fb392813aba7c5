"""A longer table is dealt out to more tasks, not to fuller ones."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from kontor.operators import spread
from kontor.plans import inputs
from kontor.plans.merges import current_orders, merge_orders, order_table
from kontor.plans.purchases import purchase_training_set
from kontor.schemas import RAW_ORDERS, SOURCE_CUSTOMERS

DAY = dt.date(2024, 3, 1)


@pytest.fixture
def orders(spark, monkeypatch):
    """Made-up orders, one for each of many tasks."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1)
    n = 3 * spark.sparkContext.defaultParallelism + 1
    return n, spark.createDataFrame([(f"O{i}", f"C{i}", "P1", 10.0, 1, dt.datetime(2024, 2, 28), "completed", "Web", DAY)
                                     for i in range(n)], RAW_ORDERS)


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (\w+)\(.*?(\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())


def test_order_states_of_the_training_set_take_more_tasks_for_more_orders(orders):
    n, rows = orders
    training_set = purchase_training_set(rows)
    assert exchanges(training_set) == [("hashpartitioning", str(n))] * 3
    assert training_set.where("month = '2024-04-01'").count() == n


def test_customers_of_the_training_set_take_more_tasks_for_more_orders(orders):
    n, rows = orders
    assert purchase_training_set(rows).rdd.getNumPartitions() == n


def test_a_merge_takes_more_tasks_for_more_orders(spark, orders, tmp_path):
    n, rows = orders
    table = order_table(spark, str(tmp_path / "orders"))
    assert exchanges(table.placed(rows)) == [("rangepartitioning", str(n))]
    assert merge_orders(table, rows) == merge_orders(table, rows) == n
    assert current_orders(table).count() == n


def test_revenue_totals_take_more_tasks_for_more_orders(spark, orders, tmp_path):
    n, rows = orders
    rows.unionByName(rows).write.parquet(str(tmp_path / "shop_orders.parquet"))
    accounts = [(f"C{i}", "A", "a@x", "basic", None, True, None) for i in range(n)]
    spark.createDataFrame(accounts, SOURCE_CUSTOMERS).write.parquet(str(tmp_path / "reader_accounts.parquet"))
    totals = inputs.totals_by_segment(spark, str(tmp_path), ["order_year", "order_month", "order_day"])
    assert exchanges(totals) == [("hashpartitioning", str(2 * n))] * 3
    by_segment = totals.groupBy("customer_segment").agg(F.sum("order_rows"), F.sum("revenue"))
    assert [tuple(r) for r in by_segment.collect()] == [("basic", n, 10.0 * n)]
