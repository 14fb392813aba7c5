"""Keyed tables kept current by merging change sets: orders by order_id, customers by id.

Change sets are merged in ascending date order into stored tables, of which each merge rewrites the
partitions it touches. A merge step may take several consecutive dates at once (a catch-up after downtime); since every merge
keeps the newest row per key by the same order, merging date by date, in larger steps or all at
once gives the same table, and replaying a step changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor import schemas
from kontor.operators.versions import CUSTOMER_TIE_ORDER, customer_versions, merge_latest, order_versions
from kontor.sinks.keyed import PART, KeyedTable


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def change_dates(df: DataFrame, date_col: Column | str) -> list:
    """Distinct dates of a change column, ascending, NULL first. The list is bounded by the
    calendar, not by the data, so it is safe to bring to the driver to order the merge steps."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    rows = df.select(c.alias("d")).distinct().orderBy(F.col("d").asc_nulls_first()).collect()
    return [r["d"] for r in rows]


def steps(dates: Sequence, per_step: int) -> Iterator[list]:
    for i in range(0, len(dates), max(1, per_step)):
        yield list(dates[i:i + per_step])


def _in_dates(c, dates: list):
    non_null = [d for d in dates if d is not None]
    cond = c.isin(non_null) if non_null else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | c.isNull()
    return cond


ORDER_VERSIONS = T.StructType([*schemas.RAW_ORDERS.fields, T.StructField("versions", T.LongType()),
                               T.StructField("is_latest", T.BooleanType())])


def order_table(spark: SparkSession, path: str, parts: int = 16) -> KeyedTable:
    """The stored orders: every distinct row of each order id, the latest one marked."""
    return KeyedTable(spark, path, ORDER_VERSIONS, ["order_id"], parts)


def merge_orders(orders: KeyedTable, order_rows: DataFrame) -> int:
    """Upsert raw order rows by order id. Rows merged before change nothing. Returns rows written."""
    columns = schemas.RAW_ORDERS.fieldNames()

    def merged(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return order_versions(orders.placed(stored.select(*columns).unionByName(changes)), [PART])

    return orders.merge(order_rows.where(F.col("order_id").isNotNull()).select(*columns), merged)


def current_orders(orders: KeyedTable) -> DataFrame:
    """One row per stored order id: its latest, with the number of distinct rows it has had."""
    return orders.read().where("is_latest").drop("is_latest")


def merge_order_batches(spark: SparkSession, raw_orders: DataFrame, path: str, dates_per_step: int = 1) -> DataFrame:
    """Merge every raw batch, ascending by batch date, into the order table at ``path``; return the
    current orders."""
    orders = order_table(spark, path)
    for dates in steps(change_dates(raw_orders, "batch_date"), dates_per_step):
        merge_orders(orders, raw_orders.where(_in_dates(F.col("batch_date"), dates)))
    return current_orders(orders)


def customer_newest_first() -> list:
    """Order of account rows from newest: latest ``updated_at``, then the tie columns."""
    return [F.col("updated_at").desc_nulls_last(), *_asc(CUSTOMER_TIE_ORDER)]


def customer_table(spark: SparkSession, path: str, parts: int = 16) -> KeyedTable:
    """The stored customers: the newest account row of each id. An inactive one stays, so that merging
    older rows again cannot bring the id back."""
    return KeyedTable(spark, path, schemas.SOURCE_CUSTOMERS, ["id"], parts)


def merge_customers(customers: KeyedTable, account_rows: DataFrame) -> int:
    """Upsert account rows by id. Rows merged before change nothing. Returns rows written."""
    return customers.merge(account_rows.select(*schemas.SOURCE_CUSTOMERS.fieldNames()),
                           lambda stored, changes: merge_latest(stored, changes, ["id"], customer_newest_first()))


def merge_customer_changes(spark: SparkSession, accounts: DataFrame, path: str, dates_per_step: int = 1) -> DataFrame:
    """Merge account rows, grouped by calendar date of ``updated_at``, ascending, into the customer
    table at ``path``; return the active customers."""
    customers = customer_table(spark, path)
    day = F.to_date("updated_at")
    for dates in steps(change_dates(accounts, day), dates_per_step):
        merge_customers(customers, accounts.where(_in_dates(day, dates)))
    return published_customers(customers.read())


def published_customers(state: DataFrame) -> DataFrame:
    return state.where(F.col("active")).select(
        "id", "name", "email", "segment", "created_at", "updated_at")


CUSTOMER_HISTORY = T.StructType([
    *schemas.CUSTOMERS.fields, T.StructField("active", T.BooleanType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType())])


def customer_history_table(spark: SparkSession, path: str, parts: int = 16) -> KeyedTable:
    """The stored history of all customers, as :func:`kontor.operators.versions.customer_versions` gives it."""
    return KeyedTable(spark, path, CUSTOMER_HISTORY, ["id"], parts)


def merge_customer_history(history: KeyedTable, account_rows: DataFrame) -> int:
    """Add the versions in ``account_rows`` to the stored history. Rows merged before change nothing, and
    a version that arrives late splits the period it falls into. Returns rows written."""
    rows = account_rows.where(F.col("updated_at").isNotNull()).select(*schemas.SOURCE_CUSTOMERS.fieldNames())

    def merged(stored: DataFrame, changes: DataFrame) -> DataFrame:
        known = stored.withColumn("updated_at", F.col("valid_from")).select(*schemas.SOURCE_CUSTOMERS.fieldNames())
        return customer_versions(known.unionByName(changes))

    return history.merge(rows, merged)
