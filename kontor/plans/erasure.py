"""Erasing readers from the stored customer dimension and fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor import schemas
from kontor.functions.columns import normalize_text
from kontor.session import remove_own_folder, run_folder
from kontor.sinks.parquet import write_parquet

MONTHS = ["order_year", "order_month"]


def erase_customers(spark: SparkSession, requests: DataFrame, facts_path: str, dim_path: str) -> None:
    """Remove the customers whose ids are in the one column of ``requests`` from the dimension at
    ``dim_path``, and clear id and name in their rows of the fact table at ``facts_path``, which is
    partitioned by order year and month. Every other value stays, and with it all revenue.

    Ids match whatever their case and surrounding spaces. Only months that hold a fact of an erased
    customer are rewritten; Spark replaces their files, so no earlier copy is left. Working copies are
    removed as well. An erasure that stopped half-way is completed by running it again."""
    work = run_folder(spark, "erasure")
    try:
        # Written first, so that Spark can split the rows of a customer with very many orders in joins.
        requests.select(normalize_text(requests.columns[0]).alias("erased_id")).where("erased_id is not null") \
            .distinct().write.parquet(f"{work}/ids")
        ids = spark.read.parquet(f"{work}/ids")

        kept = spark.read.parquet(dim_path)
        kept = kept.join(ids, normalize_text("id") == F.col("erased_id"), "left_anti")
        # An unpartitioned table cannot be replaced while it is read.
        kept.write.parquet(f"{work}/kept")
        spark.read.schema(kept.schema).parquet(f"{work}/kept").write.mode("overwrite").parquet(dim_path)

        facts = spark.read.schema(schemas.FACT_TABLE).parquet(facts_path)
        named = normalize_text("customer_id") == F.col("erased_id")
        # The months are bounded by the calendar.
        months = facts.join(ids, named, "left_semi").select(*MONTHS).distinct().collect()
        if months:
            rows = facts.where(_in_months(months)).join(ids, named, "left")
            cleared = {c: F.when(F.col("erased_id").isNull(), F.col(c)) for c in ("customer_id", "customer_name")}
            write_parquet(rows.withColumns(cleared).drop("erased_id"), facts_path, MONTHS, dynamic=True)
    finally:
        remove_own_folder(spark, work)


def _in_months(months: list) -> Column:
    found = F.lit(False)
    for year, month in months:
        found = found | (F.col("order_year").eqNullSafe(year) & F.col("order_month").eqNullSafe(month))
    return found
