"""A stream of customer changes merged into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.plans.merges import customer_table, merge_customers, published_customers
from kontor.streaming.runner import drain


def start_customer_changes(spark: SparkSession, source: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Merge each micro-batch of account rows into a dimension keyed by id: the newest row per
    id wins (ties as in the batch upsert); inactive winners stay stored as tombstones and are
    left out of the published dimension. Returns the published dimension."""
    customers = customer_table(spark, f"{state_root}/customers")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_customers(customers, batch)

    drain(source.writeStream.foreachBatch(merge), checkpoint)
    return published_customers(customers.read())
