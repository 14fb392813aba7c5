"""Laws that hold on the sample tables: gates and cleaning are idempotent, the quality report's
counts add up, revenue adds up to the facts, and a join on unique keys keeps every order."""

import math

import pytest
from pyspark.sql import functions as F

from kontor import schemas
from kontor.operators.cleaning import clean_table, quality_gate
from kontor.plans import inputs, jobs, lake
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_gate_and_clean_are_idempotent(spark, scale):
    d = data_dir(scale)
    gated = inputs.gated_orders(spark, d)
    assert quality_gate(gated, schemas.REQUIRED["orders"]).exceptAll(gated).count() == 0
    assert gated.count() == quality_gate(gated, schemas.REQUIRED["orders"]).count()
    cleaned = clean_table(inputs.accounts(spark, d))
    assert clean_table(cleaned).count() == cleaned.count()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quality_report_adds_up(spark, scale):
    rep = {}
    for r in jobs.quality_report_all(spark, data_dir(scale)).collect():
        rep.setdefault(r.table_name, {})[r.check_name] = r.row_count
    for checks in rep.values():
        nulls = sum(v for k, v in checks.items() if k.startswith("null_"))
        assert checks["rows_in"] == checks["duplicates"] + nulls + checks["rows_out"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_revenue_adds_up_to_the_facts(spark, scale):
    d = data_dir(scale)
    facts = inputs.facts_core(spark, d)
    rev = lake.daily_revenue_by_segment(facts, audit=False)
    f = facts.agg(F.sum("amount"), F.count(F.lit(1))).first()
    r = rev.agg(F.sum("total_revenue"), F.sum("order_count")).first()
    assert math.isclose(f[0], r[0], rel_tol=1e-9) and f[1] == r[1]
    assert jobs.revenue_reconciliation(spark, d).where(~F.col("matches")).count() == 0


def test_join_on_unique_keys_keeps_every_order(spark):
    d = data_dir("sf0.01")
    gated = inputs.gated_orders(spark, d)
    unique = inputs.gated_customers(spark, d).dropDuplicates(["id"])
    facts = lake.order_facts_core(gated, unique)
    assert facts.count() == gated.where((F.col("amount") > 0) & ~F.isnan("amount")).count()
