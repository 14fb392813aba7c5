"""Runs over a folder of raw Parquet tables, writing under fresh folders of the shared working
area (``spark.checkpoint.dir``). Each takes ``(spark, tables_dir)`` and returns its report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kontor import schemas
from kontor.plans import inputs, lake, runs
from kontor.session import run_folder
from kontor.sinks.warehouse import ParquetWarehouse, mode_for
from kontor.sources.files import read_order_batch, table_path


def _transform_inputs(spark: SparkSession, tables_dir: str, run_date: str):
    orders = read_order_batch(spark, table_path(tables_dir, inputs.ORDERS_TABLE), run_date)
    customers = lake.active_customer_rows(inputs.accounts(spark, tables_dir))
    return orders, customers, inputs.articles(spark, tables_dir)


def lake_transform_run(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE,
                       loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The lake transform for one run date: four tables written as Parquet, with row counts."""
    processed = run_folder(spark, "processed")
    return runs.lake_transform(spark, *_transform_inputs(spark, tables_dir, run_date), processed,
                               run_date, loaded_at)


def publish_to_warehouse(spark: SparkSession, tables_dir: str,
                         run_date: str = lake.DEFAULT_RUN_DATE) -> DataFrame:
    """Transform one run date, then copy its four processed tables into an empty warehouse."""
    root = run_folder(spark, "publish")
    runs.lake_transform(spark, *_transform_inputs(spark, tables_dir, run_date), f"{root}/processed", run_date)
    return runs.publish(spark, f"{root}/processed", ParquetWarehouse(spark, f"{root}/warehouse"), run_date)


def _raw(spark: SparkSession, tables_dir: str):
    return (inputs.raw_orders(spark, tables_dir), inputs.accounts(spark, tables_dir),
            inputs.read_table_api(spark, tables_dir))


def stage_extracts(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE) -> DataFrame:
    """Stage one run date's order batch, changed customers and API articles; rows written."""
    staging = f"{run_folder(spark, 'staging')}/staging"
    counts = runs.stage(staging, run_date, runs.extracts(*_raw(spark, tables_dir), run_date))
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint")


def daily_lake_run(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE) -> DataFrame:
    """Stage, transform and publish one run date; rows published per warehouse table."""
    root = run_folder(spark, "daily")
    counts = runs.daily_run(spark, root, run_date, *_raw(spark, tables_dir), ParquetWarehouse(spark, f"{root}/warehouse"))
    return spark.createDataFrame([(name, mode_for(name), n) for name, n in counts.items()],
                                 "table_name string, load_mode string, rows_published bigint")


def lake_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily flow for every batch date, ascending, one run per date."""
    root = run_folder(spark, "backfill")
    return runs.backfill(spark, root, *_raw(spark, tables_dir), ParquetWarehouse(spark, f"{root}/warehouse"))


def append_batches(spark: SparkSession, raw_orders: DataFrame, customers: DataFrame, table: str,
                   revenue: str | None = None, times: int = 1) -> None:
    """Load the facts of every batch, ascending by date, into the table at ``table``; keys already
    loaded are skipped. With ``revenue``, the order days that a load touches are recomputed in the
    revenue table there. ``times`` repeats each load, as a restarted job does."""
    for date in runs.batch_dates(raw_orders):
        facts = lake.facts_by_batch(raw_orders.where(runs.in_batches([date])), customers)
        for _ in range(times):
            runs.append_new_keys(spark, facts, table, date)
        if revenue:
            runs.refresh_revenue_days(spark, table, revenue, date)


def fact_orders_idempotent_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every batch's facts into a persistent table, each load run twice (a job and its
    restart); keys already loaded are skipped, so the second run adds nothing."""
    table = f"{run_folder(spark, 'fact_append')}/fact_orders"
    append_batches(spark, inputs.raw_orders(spark, tables_dir), inputs.gated_customers(spark, tables_dir), table, times=2)
    return runs.read_facts(spark, table).select(*schemas.FACT_TABLE.fieldNames())


def revenue_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load batches into the facts and, after each load, recompute only the revenue days the
    load touched from all facts loaded so far; returns the revenue table after the last load."""
    root = run_folder(spark, "revenue_refresh")
    append_batches(spark, inputs.raw_orders(spark, tables_dir), inputs.gated_customers(spark, tables_dir),
                   f"{root}/fact_orders", revenue=f"{root}/agg_daily_revenue")
    return spark.read.parquet(f"{root}/agg_daily_revenue").select(*schemas.REVENUE_KEYS, *schemas.REVENUE_MEASURES)
