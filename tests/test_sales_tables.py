"""Lasting keys, moved legacy orders and purchase chances."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kontor import schemas
from kontor.operators.versions import status_changes
from kontor.plans import inputs, jobs, star
from tests.compare import data_dir

DAY = dt.date(2024, 3, 1)


def orders(spark, *rows):
    """Made-up orders: id, customer, product, amount, status and day of the batch."""
    return spark.createDataFrame([(o, c, p, a, 1, dt.datetime(2024, 3, 1), s, "Web", DAY + dt.timedelta(days=n))
                                  for o, c, p, a, s, n in rows], schemas.RAW_ORDERS)


def test_keys_last_and_do_not_depend_on_how_batches_are_grouped(spark, tmp_path):
    raw = inputs.raw_orders(spark, data_dir("odd"))
    middle = raw.agg(F.percentile_approx(F.unix_date("batch_date"), 0.5)).first()[0]
    early = raw.where(F.unix_date("batch_date") <= middle)

    def keys(rows, path):
        return dict(star.add_keys(spark, rows, "customer_id", str(tmp_path / path)).collect())

    first = keys(early, "steps")
    both = keys(raw, "steps")
    assert 0 < len(first) < len(both) and first.items() <= both.items()
    assert both == keys(raw, "steps") == keys(raw, "at_once")
    assert sorted(both.values()) == list(range(1, len(both) + 1))


def test_status_changes_compare_normalised_statuses(spark):
    rows = orders(spark, ("O1", "C", "P", 1.0, "completed ", 0), ("O1", "C", "P", 1.0, "COMPLETED", 1),
                  ("O1", "C", "P", 2.0, None, 3), ("O1", "C", "P", 3.0, "refunded", 4), (None, "C", "P", 3.0, "new", 4))
    got = [(r.batch_date.day, r.old_status, r.new_status, r.amount, r.days_since)
           for r in status_changes(rows).orderBy("batch_date").collect()]
    assert got == [(4, "completed", None, 2.0, 2), (5, None, "refunded", 3.0, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purchase_chances_are_as_good_as_shares_by_recent_orders(spark, scale):
    d = data_dir(scale)
    known = jobs.purchase_training_set(spark, d).select("month", "customer_id", "orders_90d", "ordered").collect()
    december = {r.customer_id: r for r in known if r.month.month == 12}
    groups = defaultdict(list)
    for r in known:
        if r.month.month < 12:
            groups[min(r.orders_90d, 5)].append(r.ordered)
    rest = [o for g in groups.values() for o in g]
    rule = {n: sum(g) / len(g) for n, g in groups.items()}
    chances = {r.customer_id: r.probability for r in jobs.purchase_propensity(spark, d).collect()}
    assert chances.keys() == december.keys() and all(0 <= p <= 1 for p in chances.values())

    def error(chance):
        return sum((chance(r) - r.ordered) ** 2 for r in december.values()) / len(december)

    ours, simple = error(lambda r: chances[r.customer_id]), error(lambda r: rule.get(min(r.orders_90d, 5), sum(rest) / len(rest)))
    print(scale, "error", ours, "simple rule", simple)
    assert ours <= simple + 0.005
