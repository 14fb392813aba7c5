"""A star schema of orders: customers and products with lasting integer keys, and facts that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.operators.cleaning import positive_amounts
from kontor.session import remove_own_folder, run_folder
from kontor.sinks.parquet import path_exists, write_parquet


def add_keys(spark: SparkSession, raw_orders: DataFrame, column: str, path: str) -> DataFrame:
    """Give each new value of ``column`` the next integer key in the table ``id, key`` at ``path``, and
    return that table. New values are numbered by their first batch, then by value; stored keys stay.

    Values are sorted over all tasks. The sorted parts are written before they are counted, so a lost
    executor cannot change which part a value is in."""
    new = raw_orders.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(F.min("batch_date").alias("batch"))
    last = 0
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        last = stored.agg(F.max("key")).first()[0] or 0
        new = new.join(stored, "id", "left_anti")
    sorted_path = run_folder(spark, "sorted-ids")
    new.repartitionByRange("batch", "id").withColumn("part", F.spark_partition_id()).write.parquet(sorted_path)
    ids = spark.read.schema("id string, batch date, part int").parquet(sorted_path)
    # One row per part, that is, per task of the sort.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ids.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("batch", "id"))
    keyed = ids.withColumn("place", place).join(F.broadcast(starts), "part") \
        .select("id", (F.col("before") + F.col("place") + last).cast("bigint").alias("key"))
    write_parquet(keyed, path, mode="append")
    remove_own_folder(spark, sorted_path)
    return spark.read.schema("id string, key bigint").parquet(path)


def load_star_schema(spark: SparkSession, raw_orders: DataFrame, gated_orders: DataFrame, root: str) -> DataFrame:
    """Add new customers and products to ``{root}/customers`` and ``{root}/products``, write the facts to
    ``{root}/facts`` in place of earlier ones, and return them. Facts without a product or a date have 0
    as its key."""
    customers = add_keys(spark, raw_orders, "customer_id", f"{root}/customers")
    products = add_keys(spark, raw_orders, "product_id", f"{root}/products")
    date_key = F.coalesce(F.date_format("order_date", "yyyyMMdd").cast("int"), F.lit(0))
    facts = positive_amounts(gated_orders) \
        .join(customers.select(F.col("id").alias("customer_id"), F.col("key").alias("customer_key")), "customer_id") \
        .join(products.select(F.col("id").alias("product_id"), F.col("key").alias("product_key")), "product_id", "left") \
        .select("order_id", "customer_key", F.coalesce("product_key", F.lit(0)).cast("bigint").alias("product_key"),
                date_key.alias("date_key"), "order_date", "amount", "quantity", "status", "channel")
    write_parquet(facts, f"{root}/facts")
    return spark.read.schema(facts.schema).parquet(f"{root}/facts")
