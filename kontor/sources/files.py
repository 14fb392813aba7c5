"""Parquet readers for the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor import schemas


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto a declared schema: matching columns are converted to the declared type
    (values that cannot convert become NULL), absent columns are NULL, other columns are dropped."""
    have = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f"`{f.name}`")
            if have[f.name] != f.dataType.simpleString():
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_parquet_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet and conform it to a declared schema (see :func:`conform`)."""
    return conform(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named raw tables under ``root`` as stored."""
    return spark.read.parquet(table_path(root, name))


def read_order_batch(spark: SparkSession, path: str, run_date: str,
                     batch_column: str = "batch_date") -> DataFrame:
    """One run date's raw order batch with the declared order columns.

    The date predicate is pushed into the Parquet scan (row groups outside the date are skipped);
    on a store laid out as ``batch_date=.../`` folders it prunes whole partitions. A date with no
    batch gives no rows.
    """
    raw = spark.read.parquet(path)
    if batch_column in raw.columns:
        raw = raw.where(F.col(batch_column) == F.lit(run_date).cast("date"))
    return conform(raw, schemas.ORDERS)
