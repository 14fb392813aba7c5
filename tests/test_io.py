"""Readers and writers: CSV exports, the warehouse over an in-process Derby database and over
Parquet, snapshot tables, and daily batches with declared schemas."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from kontor.operators.versions import merge_latest
from kontor.sinks.keyed import KeyedTable
from kontor.sources.files import read_order_batch

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_keyed_table_rewrites_only_touched_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "k string, v int").schema, ["k"], parts=4)

    def add(rows):
        return table.merge(spark.createDataFrame(rows, "k string, v int"),
                           lambda stored, changes: merge_latest(stored, changes, ["k"], [F.col("v").desc()]))

    def files():
        return {p.relative_to(tmp_path) for p in (tmp_path / "t").glob("key_part=*/*.parquet")}

    assert table.read().count() == 0 and add([]) == 0
    assert add([(f"k{i}", 1) for i in range(40)] + [(None, 1)]) == 41
    before = files()
    add([("k7", 2), ("k7", 0)])
    assert len({p.parent for p in before - files()}) == 1 and {p.parent for p in files()} == {p.parent for p in before}
    assert {r.k: r.v for r in table.read().collect()} == {**{f"k{i}": 1 for i in range(40)}, None: 1, "k7": 2}


def test_order_batch_conforms_to_the_declared_schema(spark, tmp_path):
    path = str(tmp_path / "orders.parquet")
    spark.createDataFrame([("O1", 5, "2024-01-15", dt.date(2024, 1, 15)), ("O2", 7, "x", dt.date(2024, 1, 16))],
                          "order_id string, quantity bigint, order_date string, batch_date date").write.parquet(path)
    out = read_order_batch(spark, path, "2024-01-15")
    assert dict(out.dtypes)["quantity"] == "int" and dict(out.dtypes)["order_date"] == "timestamp_ntz"
    assert [(r.order_id, r.quantity, r.customer_id) for r in out.collect()] == [("O1", 5, None)]
    assert read_order_batch(spark, path, "2023-01-01").count() == 0
