"""Loading the raw tables from a folder of Parquet tables and building shared intermediate tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kontor import schemas
from kontor.operators.spread import spread_by, task_count
from kontor.plans import lake
from kontor.sources.files import conform, read_table

ORDERS_TABLE = "shop_orders"
ACCOUNTS_TABLE = "reader_accounts"
ARTICLES_TABLE = "articles"
ARCHIVE_TABLE = "archive_articles"
API_TABLE = "api_responses"
CSV_LINES_TABLE = "csv_order_lines"


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDERS_TABLE)


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNTS_TABLE)


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, ARTICLES_TABLE), schemas.ARTICLES)


def archived_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_TABLE)


def gated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw order rows as the declared columns, through the quality gate."""
    return lake.gate_orders(spread_by(conform(raw_orders(spark, tables_dir), schemas.ORDERS), "order_id"))


def gated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts as the five customer columns, through the quality gate."""
    return lake.gate_customers(lake.active_customer_rows(accounts(spark, tables_dir)))


def gated_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.gate_articles(articles(spark, tables_dir))


def facts(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE,
          loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The lake fact table over every raw order row."""
    return lake.fact_orders(gated_orders(spark, tables_dir), gated_customers(spark, tables_dir),
                            run_date, loaded_at)


def facts_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake fact rows over every raw order row, without audit columns."""
    return lake.order_facts_core(gated_orders(spark, tables_dir), gated_customers(spark, tables_dir))


def totals_by_segment(spark: SparkSession, tables_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Order totals per customer and ``keys`` over every raw order row, with the segment."""
    return lake.totals_by_segment(gated_orders(spark, tables_dir), gated_customers(spark, tables_dir), keys,
                                  task_count(raw_orders(spark, tables_dir)))


def read_table_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_TABLE)
