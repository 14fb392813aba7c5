"""JSON bodies become records for every shape; bad bodies are classified; the fetch retries."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import types as T

from kontor.plans import jobs
from tests.compare import data_dir

REC = T.StructType([T.StructField("id", T.LongType()),
                    T.StructField("r", T.StructType([T.StructField("x", T.LongType())]))])


def _responses(spark, rows):
    schema = ("response_id long, request_id long, endpoint string, request_params string, "
              "requested_at timestamp_ntz, attempt int, status_code int, body string")
    return spark.createDataFrame(rows, schema)


def _records(tables_dir, endpoint):
    """Response and record pairs of the final successful responses, by plain Python."""
    last = {}
    for row in duckdb.sql(f"SELECT * FROM '{tables_dir}/api_responses.parquet' WHERE endpoint = '{endpoint}'").fetchall():
        r = dict(zip(("response_id", "request_id", "endpoint", "params", "requested_at", "attempt", "status", "body"), row))
        order = (r["attempt"], r["requested_at"], r["response_id"])
        if r["request_id"] not in last or order > last[r["request_id"]][0]:
            last[r["request_id"]] = order, r
    for _, r in last.values():
        try:
            body = json.loads(r["body"] or "") if 200 <= (r["status"] or 0) < 300 else None
        except ValueError:
            continue
        if isinstance(body, dict) and "data" in body:
            body = body["data"]
        for record in body if isinstance(body, list) else [body]:
            if isinstance(record, dict):
                yield r, record


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_article_table_and_product_catalogue(spark, scale):
    d = data_dir(scale)
    want = []
    for r, a in _records(d, "articles"):
        author = a.get("author") or {}
        desk = author.get("desk") or {}
        want.append((r["response_id"], json.loads(r["params"]).get("date"), *(a.get(c) for c in (
            "article_id", "title", "category", "published_at", "views")), author.get("id"), desk.get("name"), desk.get("floor"), a.get("tags")))
    assert want and sorted(map(tuple, jobs.api_article_records(spark, d).collect()), key=repr) == sorted(want, key=repr)
    newest = {}
    for place, (r, p) in enumerate(_records(d, "products")):
        order = (r["requested_at"], r["response_id"], place)
        if p.get("id") is not None and (p["id"] not in newest or order > newest[p["id"]][0]):
            rating = p.get("rating") or {}
            newest[p["id"]] = order, (p["id"], p.get("title"), p.get("price"), p.get("category"), rating.get("rate"), rating.get("count"), r["requested_at"])
    assert newest and {tuple(r) for r in jobs.api_product_catalogue(spark, d).collect()} == {row for _, row in newest.values()}
