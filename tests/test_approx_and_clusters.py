"""Approximate reports stay within their stated error of exact counts; identity clusters equal
the components found by a union-find over the same rows."""

import math

import duckdb
import pytest

from kontor.plans import jobs
from kontor.plans import reference_sql as R
from tests.compare import data_dir, duck_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_daily_customers_within_five_percent(spark, scale):
    d = data_dir(scale)
    cols, rows = duck_rows(f"""WITH {R.FACTS_CTE}
        SELECT CAST(order_date AS DATE), count(*), count(DISTINCT customer_id) FROM facts GROUP BY 1""", d)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r["order_day_date"]: (r["order_rows"], r["customers_approx"])
           for r in jobs.approx_daily_customers(spark, d).collect()}
    assert set(got) == set(exact)
    for day, (n, distinct) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_quantiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    _, rows = duck_rows(f"WITH {R.FACTS_CTE} SELECT channel, list(amount ORDER BY amount) FROM facts GROUP BY 1", d)
    groups = {r[0]: r[1] for r in rows}
    got = {r["channel"]: r for r in jobs.approx_amount_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for ch, values in groups.items():
        n = len(values)
        assert got[ch]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[ch][col] <= values[hi - 1]
            assert got[ch][col] in values


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_hitters(spark, scale):
    d = data_dir(scale)
    _, rows = duck_rows(f"WITH {R.FACTS_CTE} SELECT product_id, count(*) FROM facts GROUP BY 1", d)
    n = sum(r[1] for r in rows)
    counts = {r[0]: r[1] for r in rows if r[0] is not None}
    got = {r["product_id"]: r["rows_approx"] for r in jobs.approx_top_products(spark, d).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, approx in got.items():
        assert abs(approx - counts[p]) <= 0.001 * n


def _components(d):
    rows = duckdb.sql(f"SELECT id, email FROM '{d}/reader_accounts.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, _ in rows:
        parent.setdefault(i, i)
    by_key = {}
    for i, e in rows:
        k = e.strip(" ").lower() if e is not None else None
        if k and "@" in k:
            if k in by_key:
                a, b = find(i), find(by_key[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = i
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_identity_clusters_match_union_find(spark, scale):
    d = data_dir(scale)
    want = _components(d)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.customer_identity_clusters(spark, d).collect()}
    assert got == want
