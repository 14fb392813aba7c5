"""Lookup joins of orders to customer attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_selected_columns(orders: DataFrame, customers: DataFrame, key: str = "customer_id",
                            lookup_key: str = "id",
                            columns: dict[str, str] | None = None) -> DataFrame:
    """Left join bringing only the chosen customer columns (``{source: alias}``).

    NULL keys never match. Repeated customer ids multiply the order row, one per customer row.
    Spark picks the strategy: a broadcast hash join while the customer side is under
    ``spark.sql.autoBroadcastJoinThreshold`` (checked from plan statistics), otherwise a
    sort-merge join; AQE re-plans from the real shuffle sizes and splits skewed order partitions.
    The key comes first in the output, as a ``USING`` join does.
    """
    columns = columns or {"segment": "customer_segment", "name": "customer_name"}
    slim = customers.select(F.col(lookup_key).alias(key),
                            *[F.col(s).alias(a) for s, a in columns.items()])
    return orders.join(slim, on=key, how="left")


def enrich_all_columns(orders: DataFrame, customers: DataFrame, key: str = "customer_id",
                       lookup_key: str = "id", suffix: str = "_customer") -> DataFrame:
    """Left join bringing every customer column except the lookup key, NULL keys matching.

    Customer columns whose names clash with order columns get ``suffix``. When either key column
    is absent, the orders are returned unchanged.
    """
    if key not in orders.columns or lookup_key not in customers.columns:
        return orders
    renamed = {}
    for c in customers.columns:
        if c == lookup_key:
            continue
        renamed[c] = f"{c}{suffix}" if c in orders.columns else c
    right_key = "__lookup_key"
    right = customers.select(F.col(lookup_key).alias(right_key),
                             *[F.col(c).alias(a) for c, a in renamed.items()])
    joined = orders.join(right, orders[key].eqNullSafe(right[right_key]), "left")
    return joined.select(*[orders[c] for c in orders.columns], *[right[a] for a in renamed.values()])
