"""Latest version per key and upsert merges of change sets into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.columns import normalize_text


def latest_per_key(df: DataFrame, key: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``newest_first`` order.

    Keys are order or customer ids, whose groups hold a handful of versions, so the window's
    per-key sort is small; the plan is one shuffle on the key.
    """
    w = Window.partitionBy(*key).orderBy(*newest_first)
    return df.withColumn("__pick", F.row_number().over(w)).where(F.col("__pick") == 1).drop("__pick")


ORDER_TIE_ORDER = ["status", "channel", "customer_id", "product_id", "amount", "quantity", "order_date"]


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def latest_orders(order_rows: DataFrame) -> DataFrame:
    """Current state of every order id: the row of its latest batch (ties by the stated column
    order, ascending, NULLs first), with ``versions``, the number of distinct rows of the id."""
    rows = order_rows.where(F.col("order_id").isNotNull()).dropDuplicates()
    versions = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_per_key(rows, ["order_id"], [F.col("batch_date").desc_nulls_last(), *_asc(ORDER_TIE_ORDER)])
    return latest.join(versions, "order_id")


def order_versions(order_rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Every distinct row of each order, with ``versions``, how many the order has, and ``is_latest``,
    which marks the row that :func:`latest_orders` gives. ``within`` names columns that the order id
    determines and by which the rows are dealt out already."""
    rows = order_rows.where(F.col("order_id").isNotNull()).dropDuplicates()
    own = Window.partitionBy(*within, "order_id")
    newest_first = own.orderBy(F.col("batch_date").desc_nulls_last(), *_asc(ORDER_TIE_ORDER))
    return rows.withColumns({"versions": F.count(F.lit(1)).over(own),
                             "is_latest": F.row_number().over(newest_first) == 1})


def order_states(order_rows: DataFrame) -> DataFrame:
    """The state of each order after every batch that holds it, and ``until``, the date of the order's
    next such batch. The state is the row that :func:`latest_orders` gives over the batches so far."""
    states = order_rows.where(F.col("order_id").isNotNull()).groupBy("order_id", "batch_date").agg(
        F.min(F.struct(*ORDER_TIE_ORDER)).alias("v"))
    until = F.lead("batch_date").over(Window.partitionBy("order_id").orderBy("batch_date"))
    return states.select("order_id", "batch_date", "v.*", until.alias("until"))


def status_changes(order_rows: DataFrame) -> DataFrame:
    """Each change of an order's status from one batch that holds it to the next. Statuses are compared
    trimmed and lower-cased, NULL as a value like any other."""
    own = Window.partitionBy("order_id").orderBy("batch_date")
    states = order_states(order_rows).withColumn("new_status", normalize_text("status"))
    steps = states.select("order_id", "batch_date", F.lag("new_status").over(own).alias("old_status"), "new_status",
                          "amount", F.date_diff("batch_date", F.lag("batch_date").over(own)).alias("days_since"),
                          F.row_number().over(own).alias("n"))
    return steps.where((F.col("n") > 1) & ~F.col("old_status").eqNullSafe(F.col("new_status"))).drop("n")


def first_seen_orders(order_rows: DataFrame) -> DataFrame:
    """Every order id once, with the row of its earliest batch (ties as in :func:`latest_orders`).
    The batch counterpart of the first-arrival stream."""
    rows = order_rows.where(F.col("order_id").isNotNull()).dropDuplicates()
    return latest_per_key(rows, ["order_id"], [F.col("batch_date").asc_nulls_last(), *_asc(ORDER_TIE_ORDER)])


CUSTOMER_TIE_ORDER = ["email", "segment", "name", "created_at", "active"]


def current_customers(account_rows: DataFrame, keep_inactive: bool = False) -> DataFrame:
    """Each id's row with the greatest ``updated_at`` (ties by e-mail, segment, name, created_at,
    active, ascending, NULLs first); ids whose winning row is not active are removed unless
    ``keep_inactive``."""
    # Exact copies collapse map-side first, so an id's window holds only its distinct versions.
    latest = latest_per_key(account_rows.dropDuplicates(), ["id"],
                            [F.col("updated_at").desc_nulls_last(), *_asc(CUSTOMER_TIE_ORDER)])
    return latest if keep_inactive else latest.where(F.col("active"))


def merge_latest(current: DataFrame, changes: DataFrame, key: Sequence[str],
                 newest_first: Sequence[Column]) -> DataFrame:
    """Upsert ``changes`` into ``current``: the newest of a key's stored and changed rows wins.

    Replaying a change set that was already merged changes nothing, since the stored row is
    compared with it again by the same order.
    """
    return latest_per_key(current.unionByName(changes), key, newest_first)


def customer_versions(account_rows: DataFrame) -> DataFrame:
    """Every known version of each customer with the period in which it was valid: ``valid_from`` (its
    ``updated_at``), ``valid_to`` (that of the next version) and ``is_current``.

    Rows without ``updated_at`` are left out. Of different rows with one id and ``updated_at``, the
    first by e-mail, segment, name, created_at and active (ascending, NULLs first) is the version."""
    tie = F.struct(*CUSTOMER_TIE_ORDER)
    versions = account_rows.where(F.col("updated_at").isNotNull()).groupBy("id", "updated_at").agg(F.min(tie).alias("v"))
    later = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    return versions.select("id", "v.name", "v.email", "v.segment", "v.created_at", "v.active",
                           F.col("updated_at").alias("valid_from"), later.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())
