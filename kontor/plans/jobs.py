"""Jobs over a folder of raw Parquet tables: each takes ``(spark, tables_dir)`` and returns the
result DataFrame. Parameters keep the defaults of the daily run unless given."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kontor import schemas
from kontor.operators.quality import quality_report
from kontor.plans import inputs, lake, reports, runs
from kontor.session import run_folder
from kontor.sources.files import conform, read_order_batch, table_path


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def orders_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders without whole-row duplicates and rows missing a required column."""
    return inputs.gated_orders(spark, tables_dir)


def quality_report_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the gate removes from orders, active customers and articles."""
    orders = conform(inputs.raw_orders(spark, tables_dir), schemas.ORDERS)
    customers = lake.active_customer_rows(inputs.accounts(spark, tables_dir))
    articles = inputs.articles(spark, tables_dir)
    return (quality_report(orders, "orders", schemas.REQUIRED["orders"])
            .unionByName(quality_report(customers, "customers", schemas.REQUIRED["customers"]))
            .unionByName(quality_report(articles, "articles", schemas.REQUIRED["articles"])))


def lake_fact_orders(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE,
                     loaded_at: _dt.datetime | None = None) -> DataFrame:
    return inputs.facts(spark, tables_dir, run_date, loaded_at or _now())


def lake_dim_customers(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE,
                       loaded_at: _dt.datetime | None = None) -> DataFrame:
    dim = lake.dim_customers(inputs.gated_customers(spark, tables_dir), run_date, loaded_at or _now())
    return runs.stored_table(spark, dim, runs.DIM, run_folder(spark, runs.DIM))


def daily_revenue_by_segment(spark: SparkSession, tables_dir: str,
                             run_date: str = lake.DEFAULT_RUN_DATE,
                             loaded_at: _dt.datetime | None = None) -> DataFrame:
    keys = [k for k in schemas.REVENUE_KEYS if k != "customer_segment"]
    revenue = lake.daily_revenue_from_totals(inputs.totals_by_segment(spark, tables_dir, keys), run_date,
                                             loaded_at or _now())
    return runs.stored_table(spark, revenue, runs.REVENUE, run_folder(spark, runs.REVENUE))


def article_performance(spark: SparkSession, tables_dir: str, run_date: str = lake.DEFAULT_RUN_DATE,
                        loaded_at: _dt.datetime | None = None) -> DataFrame:
    table = lake.article_performance(inputs.gated_articles(spark, tables_dir), run_date, loaded_at or _now())
    return runs.stored_table(spark, table, runs.ARTICLES, run_folder(spark, runs.ARTICLES))


def read_order_batch_job(spark: SparkSession, tables_dir: str,
                         run_date: str = lake.DEFAULT_RUN_DATE) -> DataFrame:
    return read_order_batch(spark, table_path(tables_dir, inputs.ORDERS_TABLE), run_date)


def monthly_revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_channel(
        inputs.totals_by_segment(spark, tables_dir, ["order_year", "order_month", "channel"]))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_order_summary(inputs.facts_core(spark, tables_dir))


def top_customers_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_segment(inputs.totals_by_segment(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(inputs.facts_core(spark, tables_dir))


def band_channel_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.band_channel_matrix(inputs.facts_core(spark, tables_dir))


def product_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_revenue_ranking(inputs.facts_core(spark, tables_dir))


def author_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_performance(inputs.articles(spark, tables_dir))


def customer_tier_distribution(spark: SparkSession, tables_dir: str,
                               run_date: str = lake.DEFAULT_RUN_DATE) -> DataFrame:
    dim = lake.dim_customers(inputs.gated_customers(spark, tables_dir), run_date)
    return reports.customer_tier_distribution(dim)


def channel_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_value_profile(inputs.raw_orders(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = inputs.facts_core(spark, tables_dir)
    revenue = lake.daily_revenue_by_segment(facts, audit=False)
    return reports.revenue_reconciliation(facts, revenue)


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_orders(inputs.gated_orders(spark, tables_dir),
                                 inputs.accounts(spark, tables_dir))


def customer_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_key_check(inputs.accounts(spark, tables_dir))


def batch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.batch_health(inputs.raw_orders(spark, tables_dir))


def article_views_rolling_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.operators.windows import rolling_sum_days
    return rolling_sum_days(inputs.gated_articles(spark, tables_dir), "views", "category",
                            "published_at", days=7, output="views_7d")


def top_articles_per_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_articles_per_category_day(inputs.gated_articles(spark, tables_dir))


# Consecutive batch dates merged per step when a job replays the whole history at once.
REPLAY_DATES_PER_STEP = 100


def order_latest_version(spark: SparkSession, tables_dir: str,
                         dates_per_step: int = REPLAY_DATES_PER_STEP) -> DataFrame:
    """Merge all raw order batches, ascending, into a persistent current-orders table."""
    from kontor.plans.merges import merge_order_batches
    cur = merge_order_batches(spark, inputs.raw_orders(spark, tables_dir),
                              run_folder(spark, "order_latest_version"), dates_per_step)
    return cur.select("order_id", "customer_id", "product_id", "amount", "quantity", "order_date",
                      "status", "channel", "batch_date", "versions")


def customer_dim_upsert(spark: SparkSession, tables_dir: str,
                        dates_per_step: int = REPLAY_DATES_PER_STEP) -> DataFrame:
    """Merge account change sets by date into a persistent dimension keyed by id."""
    from kontor.plans.merges import merge_customer_changes
    return merge_customer_changes(spark, inputs.accounts(spark, tables_dir),
                                  run_folder(spark, "customer_dim_upsert"), dates_per_step)


def cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.operators.versions import latest_orders
    return reports.cancellation_rates(latest_orders(inputs.raw_orders(spark, tables_dir)))


def email_domain_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.operators.versions import current_customers
    return reports.email_domain_distribution(current_customers(inputs.accounts(spark, tables_dir)))


def inactive_customers(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    from kontor.operators.versions import current_customers
    return reports.inactive_customers(current_customers(inputs.accounts(spark, tables_dir)),
                                      inputs.facts_core(spark, tables_dir), as_of)


def basic_customer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic-flow customer dimension over the active accounts, loaded into a warehouse."""
    from kontor.plans import basic
    from kontor.plans.basic_runs import load_basic_table
    from kontor.sinks.warehouse import ParquetWarehouse
    warehouse = ParquetWarehouse(spark, run_folder(spark, "basic_warehouse"))
    return load_basic_table(basic.customer_dim(inputs.accounts(spark, tables_dir)), warehouse, "dim_customers")


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_customers(inputs.facts_core(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(inputs.facts_core(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_hitter_products(inputs.facts_core(spark, tables_dir))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_outliers(inputs.facts_core(spark, tables_dir))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.identity_clusters(inputs.accounts(spark, tables_dir))


def api_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.sources.api import request_outcomes
    return request_outcomes(inputs.read_table_api(spark, tables_dir))


def api_bad_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad final bodies, written to a quarantine table and read back from it."""
    from kontor.sources.api import bad_bodies
    path = run_folder(spark, "api_quarantine")
    bad_bodies(inputs.read_table_api(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def revenue_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily revenue per channel for the four weeks after the last fact day."""
    from kontor.plans import models
    return models.seasonal_forecast(models.daily_channel_revenue(inputs.facts_core(spark, tables_dir)),
                                    horizon_days)


def customer_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered into value segments by recency, frequency and monetary value, which are
    stored first."""
    from kontor.plans import models
    path = run_folder(spark, "customer_value_features")
    models.rfm_features(inputs.facts_core(spark, tables_dir)).write.parquet(path)
    return models.value_segments(spark.read.parquet(path))


def article_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted category for every archived article, with or without one of its own."""
    from kontor.plans import models
    return models.predicted_categories(inputs.archived_articles(spark, tables_dir))


def revenue_forecast_backtest(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Forecast error per channel on held-out data: the forecast made ``horizon_days`` before the
    last fact day, against the revenue that followed, next to a flat-mean baseline."""
    from pyspark.sql import functions as F

    from kontor.plans import models
    daily = models.daily_channel_revenue(inputs.facts_core(spark, tables_dir))
    last = daily.agg(F.max("day")).first()[0]
    cutoff = (last - _dt.timedelta(days=horizon_days)).isoformat()
    return models.forecast_error(daily, cutoff, horizon_days).withColumn("cutoff", F.lit(cutoff).cast("date"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known version of each customer with its period of validity, kept in a stored table."""
    from kontor.plans.merges import customer_history_table, merge_customer_history
    history = customer_history_table(spark, run_folder(spark, "customer_history"))
    merge_customer_history(history, inputs.accounts(spark, tables_dir))
    return history.read()


def revenue_by_segment_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.operators.versions import customer_versions
    return reports.revenue_by_segment_at_order(inputs.gated_orders(spark, tables_dir),
                                               customer_versions(inputs.accounts(spark, tables_dir)))


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_restatement(inputs.raw_orders(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.products_bought_together(lake.sold_orders(inputs.gated_orders(spark, tables_dir)))


def revenue_preview(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """Any few rows of the daily revenue table, for a quick look after a run."""
    return reports.preview(daily_revenue_by_segment(spark, tables_dir), rows).drop(*schemas.AUDIT_COLUMNS)


def api_article_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.sources.api import article_table
    return article_table(inputs.read_table_api(spark, tables_dir))


def api_product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.sources.api import product_catalogue
    return product_catalogue(inputs.read_table_api(spark, tables_dir))


def active_customers_28_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_customers_by_day(lake.sold_orders(inputs.gated_orders(spark, tables_dir)), days=28)


def headline_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.headline_trends(inputs.articles(spark, tables_dir))


def purchase_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.plans import purchases
    return purchases.purchase_training_set(inputs.raw_orders(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's chance to order in the last month of the training set, which is stored first."""
    from kontor.plans import purchases
    path = run_folder(spark, "purchase_training_set")
    purchase_training_set(spark, tables_dir).write.parquet(path)
    return purchases.purchase_propensity(spark.read.parquet(path))


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kontor.plans.star import load_star_schema
    return load_star_schema(spark, inputs.raw_orders(spark, tables_dir), inputs.gated_orders(spark, tables_dir),
                            run_folder(spark, "star_schema"))
