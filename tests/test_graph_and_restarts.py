import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontor import schemas
from kontor.functions.columns import coerce_timestamp
from kontor.operators.graph import connected_components, link_components
from kontor.plans import lake
from kontor.plans.erasure import MONTHS


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(chain.unionByName(spark.createDataFrame([(5000, 5001)], "a long, b long")), "a", "b").collect()
    assert {r["node"]: r["component"] for r in rows} == {**dict.fromkeys(range(1001), 0), 5000: 5000, 5001: 5000}


def test_keys_link_nodes_and_null_links_nothing(spark):
    pairs = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", None), ("e", None)], "n string, k string")
    assert dict(link_components(pairs, "n", "k").collect()) == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}


def test_invalid_times_are_null(spark):
    # Times made up for the test.
    texts = ["2024-01-15 10:30:59", "2024-01-15 10:30:60", "2024-01-15 24:00:00", "2024-01-15\n", "2024-02-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_timestamp("t").alias("v")).collect()
    assert [r["v"] is not None for r in rows] == [True, False, False, False, False]


def test_a_busy_customer_is_added_up_before_the_join(spark):
    schema = "order_id string, customer_id string, amount double, quantity int, order_date timestamp_ntz, channel string"
    day = dt.datetime(2024, 3, 5)
    orders = spark.createDataFrame([("O1", "C1", 1.5, 2, day, "Web"), ("O2", "C1", 2.5, None, day, "web "),
                                    ("O3", "C2", 4.0, 1, day, "web"), ("O4", "C2", float("inf"), 1, day, "app")], schema)
    customers = spark.createDataFrame([("C1", "basic", "a"), ("C1", "premium", "a")], "id string, segment string, name string")
    totals = lake.totals_by_segment(orders, customers, ["channel"])
    assert sorted(map(tuple, totals.select("customer_id", "channel", "customer_segment", "revenue", "order_rows", "units").collect()),
                  key=str) == [("C1", "web", "basic", 4.0, 2, 2), ("C1", "web", "premium", 4.0, 2, 2),
                               ("C2", "app", None, float("inf"), 1, 1), ("C2", "web", None, 4.0, 1, 1)]


def test_accounts_with_one_id_and_segment_give_one_row_of_totals(spark):
    schema = "order_id string, customer_id string, amount double, quantity int, order_date timestamp_ntz, channel string"
    orders = spark.createDataFrame([("O1", "C1", 1.5, 2, dt.datetime(2024, 3, 5), "web"), ("O2", "C2", 4.0, None, dt.datetime(2024, 3, 5), "web")], schema)
    customers = spark.createDataFrame([("C1", "basic", "a"), ("C1", "basic", "b"), ("C2", "basic", "c")], "id string, segment string, name string")
    totals = lake.totals_by_segment(orders, customers, [k for k in schemas.REVENUE_KEYS if k != "customer_segment"])
    assert totals.count() == 2
    row = lake.daily_revenue_from_totals(totals).first()
    assert (row["total_revenue"], row["order_count"], row["unique_customers"], row["total_units_sold"]) == (7.0, 3, 2, 4)
