"""Merges are idempotent and independent of how change sets are grouped."""

import datetime as dt
import re

from pyspark.sql import functions as F

from kontor.operators.versions import current_customers, first_seen_orders, latest_orders, merge_latest
from kontor.plans import inputs
from kontor.plans import reference_sql as R
from kontor.plans.merges import current_orders, customer_newest_first, merge_orders, order_table, published_customers
from kontor.schemas import RAW_ORDERS
from tests.compare import data_dir, duck_rows, same_rows

T0 = dt.datetime(2024, 1, 1)
ACCOUNTS = "id string, name string, email string, segment string, created_at timestamp_ntz, active boolean, updated_at timestamp_ntz"
# Made-up accounts for the test: a segment change, a deactivation, a tie on updated_at, a copy.
ROWS = [("C1", "A", "a@x", "basic", T0, True, T0), ("C1", "A", "a@x", "premium", T0, True, T0 + dt.timedelta(days=3)),
        ("C2", "B", "b@x", "basic", T0, True, T0), ("C2", "B", "b@x", "basic", T0, False, T0 + dt.timedelta(days=2)),
        ("C3", "C", "c@x", "standard", T0, True, T0), ("C3", "C", "b@x", "standard", T0, True, T0),
        ("C3", "C", "c@x", "standard", T0, True, T0)]


def test_customer_merge_replay_and_grouping(spark):
    rows = spark.createDataFrame(ROWS, ACCOUNTS)
    empty = spark.createDataFrame([], ACCOUNTS)
    by_day = empty
    for day in sorted({r[6].date() for r in ROWS}):
        changes = rows.where(F.to_date("updated_at") == F.lit(day))
        by_day = merge_latest(by_day, changes, ["id"], customer_newest_first())
        by_day = merge_latest(by_day, changes, ["id"], customer_newest_first())
    at_once = merge_latest(empty, rows, ["id"], customer_newest_first())
    def key(df):
        return sorted(map(tuple, published_customers(df).collect()))

    assert key(by_day) == key(at_once)
    assert key(at_once) == sorted(map(tuple, current_customers(rows).drop("active").collect()))
    assert {r.id: r.email for r in published_customers(at_once).collect()} == {"C1": "a@x", "C3": "b@x"}


def test_order_merge_replay(spark, tmp_path):
    d = dt.date(2024, 1, 1)
    rows = [("O1", "C1", "P1", 10.0, 1, T0, "pending", "Web", d),
            ("O1", "C1", "P1", 10.0, 1, T0, "pending", "Web", d),
            ("O1", "C1", "P1", 10.0, 1, T0, "cancelled", "Web", d + dt.timedelta(days=1)),
            ("O2", None, None, float("nan"), None, None, None, None, d)]
    df = spark.createDataFrame(rows, RAW_ORDERS)
    orders = order_table(spark, str(tmp_path / "orders"))
    for day in (d, d + dt.timedelta(days=1)):
        batch = df.where(F.col("batch_date") == F.lit(day))
        merge_orders(orders, batch)
        merge_orders(orders, batch)
    got = {r.order_id: (r.status, r.versions) for r in current_orders(orders).collect()}
    assert got == {"O1": ("cancelled", 2), "O2": (None, 1)}
    assert got == {r.order_id: (r.status, r.versions) for r in latest_orders(df).collect()}


def test_first_seen_in_one_step_matches_reference_sql(spark):
    for scale in ("odd", "sf0.01"):
        d = data_dir(scale)
        raw = inputs.raw_orders(spark, d).select(*RAW_ORDERS.fieldNames())
        same_rows(first_seen_orders(raw), duck_rows(R.STREAM_ORDER_FIRST_SEEN_SQL, d))


def test_order_merge_moves_rows_between_tasks_once(spark, tmp_path):
    rows = spark.createDataFrame([("O1", "C1", "P1", 10.0, 1, T0, "pending", "Web", dt.date(2024, 1, 1))], RAW_ORDERS)
    orders, merges = order_table(spark, str(tmp_path / "orders")), []
    merge = orders.merge
    orders.merge = lambda changes, merged: merges.append(merged(orders.read(), changes)) or merge(changes, merged)
    assert merge_orders(orders, rows) == 1
    plan = merges[0]._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange ", plan)) == 1
