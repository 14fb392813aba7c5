"""The lake flow's tables: gated inputs, order facts, customer dimension, revenue and articles."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schemas
from kontor.functions.columns import (
    audit_columns, band_left_closed, calendar_parts, customer_tier, days_since, email_domain,
    exact_sum, normalize_text,
)
from kontor.operators.cleaning import positive_amounts, quality_gate
from kontor.operators.enrich import enrich_selected_columns
from kontor.operators.windows import daily_dense_rank, rolling_sum_rows

DEFAULT_RUN_DATE = "2024-01-15"


def order_columns(raw_orders: DataFrame) -> DataFrame:
    """The eight declared order columns of raw order rows."""
    return raw_orders.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ORDERS.fields])


def active_customer_rows(accounts: DataFrame) -> DataFrame:
    """Accounts with ``active`` true (false and NULL excluded), as the five customer columns."""
    return accounts.where(F.col("active")).select(*schemas.CUSTOMERS.fieldNames())


def gate_orders(orders: DataFrame) -> DataFrame:
    return quality_gate(orders, schemas.REQUIRED["orders"])


def gate_customers(customers: DataFrame) -> DataFrame:
    return quality_gate(customers, schemas.REQUIRED["customers"])


def gate_articles(articles: DataFrame) -> DataFrame:
    return quality_gate(articles, schemas.REQUIRED["articles"])


def sold_orders(gated_orders: DataFrame) -> DataFrame:
    """Orders with a positive amount, with normalised channel, band and calendar parts."""
    return positive_amounts(gated_orders).withColumns({
        "channel": normalize_text("channel"),
        "amount_category": band_left_closed("amount"),
        **calendar_parts("order_date"),
    })


def order_facts_core(gated_orders: DataFrame, gated_customers: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows without audit columns: positive amounts, normalised channel, band, calendar
    parts and the customer's segment and name (left join on exact id text). ``keep`` names
    extra order columns to carry through, such as the batch date."""
    facts = enrich_selected_columns(sold_orders(gated_orders), gated_customers)
    return facts.select(*schemas.FACT_COLUMNS, *keep)


def facts_by_batch(raw_orders: DataFrame, gated_customers: DataFrame,
                   loaded_at: _dt.datetime | None = None, batch_column: str = "batch_date") -> DataFrame:
    """Fact rows of several raw batches at once, each batch gated on its own and stamped with its
    date as ``etl_run_date``: the same rows as building the facts of each batch separately."""
    cols = [*schemas.ORDERS.fieldNames(), batch_column]
    per_batch = quality_gate(raw_orders.select(*cols), schemas.REQUIRED["orders"])
    core = order_facts_core(per_batch, gated_customers, keep=(batch_column,))
    batch = F.col(batch_column)
    if dict(raw_orders.dtypes)[batch_column] != "string":
        batch = F.date_format(batch, "yyyy-MM-dd")
    stamped = core.withColumn("etl_run_date", batch).drop(batch_column)
    return audit_columns(stamped, None, loaded_at)


def fact_orders(gated_orders: DataFrame, gated_customers: DataFrame,
                run_date: str = DEFAULT_RUN_DATE,
                loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The lake fact table with audit columns."""
    return audit_columns(order_facts_core(gated_orders, gated_customers), run_date, loaded_at)


def dim_customers(gated_customers: DataFrame, run_date: str = DEFAULT_RUN_DATE,
                  loaded_at: _dt.datetime | None = None, as_of: str | None = None) -> DataFrame:
    """Customer dimension: e-mail domain, days since registration (to ``as_of``, by default the
    run date, so reruns give the same tiers) and tenure tier. Current values only."""
    as_of = as_of or run_date
    dim = gated_customers.withColumn("email_domain", email_domain("email")) \
        .withColumn("days_since_registration", days_since("created_at", as_of)) \
        .withColumn("customer_tier", customer_tier("days_since_registration"))
    return audit_columns(dim, run_date, loaded_at)


def daily_revenue_by_segment(facts: DataFrame, run_date: str | None = DEFAULT_RUN_DATE,
                             loaded_at: _dt.datetime | None = None,
                             audit: bool = True) -> DataFrame:
    """Revenue, orders, distinct customers and units per day, week, channel, segment and band.

    NULL keys form their own groups. The distinct count makes Spark expand each row once per
    distinct aggregate and shuffle twice; every other measure is combined map-side first.
    """
    agg = facts.groupBy(*schemas.REVENUE_KEYS).agg(
        F.sum("amount").alias("total_revenue"),
        F.count("order_id").alias("order_count"),
        F.avg("amount").alias("avg_order_value"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    )
    return audit_columns(agg, run_date, loaded_at) if audit else agg


def totals_by_segment(gated_orders: DataFrame, gated_customers: DataFrame,
                      keys: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Order totals per customer and ``keys``, with the customer's segment: ``revenue``,
    ``order_rows``, ``order_count`` and ``units``.

    Adding up before the join leaves few rows of a customer with very many orders, who would
    otherwise meet one task. Accounts that share a customer id multiply the totals, as they repeat
    fact rows, so sums over the result equal sums over the facts. There is one row per customer,
    ``keys`` and segment.

    ``tasks`` deals the work out to that many tasks. Without ``keys`` all orders of one customer would
    meet in one of them, so these are still added up before they move."""
    sold = sold_orders(gated_orders)
    if tasks and keys:
        sold = sold.repartition(tasks, "customer_id", *keys)
    totals = sold.groupBy("customer_id", *keys).agg(
        exact_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_rows"),
        F.count("order_id").alias("order_count"), F.sum("quantity").alias("units"))
    if tasks:
        totals = totals.repartition(tasks, "customer_id")
    accounts = gated_customers.groupBy("id", "segment").agg(F.count(F.lit(1)).alias("accounts"))
    joined = enrich_selected_columns(totals, accounts, columns={"segment": "customer_segment", "accounts": "accounts"})
    times = F.coalesce("accounts", F.lit(1))
    return joined.withColumns({c: F.col(c) * times for c in ["revenue", "order_rows", "order_count", "units"]}).drop("accounts")


def daily_revenue_from_totals(totals: DataFrame, run_date: str = DEFAULT_RUN_DATE,
                              loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The table of :func:`daily_revenue_by_segment`, from :func:`totals_by_segment` by its other keys.
    These have one row per customer in each group, so counting rows counts customers."""
    agg = totals.groupBy(*schemas.REVENUE_KEYS).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("order_count").alias("order_count"),
        (F.sum("revenue") / F.sum("order_rows")).alias("avg_order_value"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
    )
    return audit_columns(agg, run_date, loaded_at)


def article_performance(gated_articles: DataFrame, run_date: str = DEFAULT_RUN_DATE,
                        loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Every gated article row with a seven-row rolling view sum per category and a dense rank
    by views within category and publication day."""
    out = rolling_sum_rows(gated_articles, "views", "category",
                           ["published_at", "article_id", "views", "title", "author_id"],
                           preceding=6, output="views_7d_rolling")
    out = daily_dense_rank(out, "views", ["category"], "published_at", output="rank_in_category")
    out = out.select(*schemas.ARTICLES.fieldNames(), "views_7d_rolling", "rank_in_category")
    return audit_columns(out, run_date, loaded_at)
