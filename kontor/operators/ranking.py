"""Global ranking without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets the distinct values are cut into; each bucket is ranked by one task.
RANK_BUCKETS = 64


def dense_rank_global(df: DataFrame, value: str, output: str = "rank",
                      descending: bool = True, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Dense rank of every row by ``value`` over the whole table (NULLs last).

    A window with no partition would move the whole table to one task. Instead the distinct
    values are cut into about equal-sized buckets at approximate quantiles (one small array of
    boundaries); each value's rank is the number of distinct values in the
    buckets before its own, from a table of one row per bucket, plus its dense rank inside its
    bucket, which one task computes per bucket. Ranks are exact: the quantiles only decide how
    the work is split.
    """
    sign = -1.0 if descending else 1.0
    distinct = df.select(F.col(value).alias("__v")).distinct()
    key = F.col("__v").cast("double") * F.lit(sign)
    probs = [i / buckets for i in range(1, buckets)]
    # The boundaries are one row of ``buckets - 1`` numbers, whatever the table's size.
    found = distinct.agg(F.percentile_approx(key, probs, 1000).alias("b")).first()["b"] or []
    bounds = F.array(*[F.lit(float(b)) for b in found]) if found else F.array().cast("array<double>")
    keyed = distinct.withColumn("__k", key).withColumn(
        "__bucket",
        F.when(F.col("__v").isNull(), F.lit(buckets)).otherwise(
            F.size(F.filter(bounds, lambda b: b < F.col("__k")))))
    order = F.col("__k").asc()
    local = keyed.withColumn("__local", F.dense_rank().over(Window.partitionBy("__bucket").orderBy(order)))
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn("__offset", F.coalesce(
        F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per bucket: a bounded table, broadcast to every task.
    ranks = local.join(F.broadcast(offsets.select("__bucket", "__offset")), "__bucket") \
        .select("__v", (F.col("__offset") + F.col("__local")).cast("int").alias(output))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["__v"]), "left")
    return joined.select(*[df[c] for c in df.columns], ranks[output])
