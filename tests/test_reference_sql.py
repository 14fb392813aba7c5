"""The lake tables and reports match their reference SQL, run by DuckDB, on the sample tables."""

import pytest

from kontor.plans import jobs
from kontor.plans import reference_sql as R
from tests.compare import data_dir, duck_rows, same_rows

AUDIT = ("etl_run_date", "etl_loaded_at")

CASES = {
    "orders_quality_gate": (jobs.orders_quality_gate, R.ORDERS_QUALITY_GATE_SQL),
    "lake_fact_orders": (jobs.lake_fact_orders, R.LAKE_FACT_ORDERS_SQL),
    "lake_dim_customers": (jobs.lake_dim_customers, R.LAKE_DIM_CUSTOMERS_SQL),
    "daily_revenue_by_segment": (jobs.daily_revenue_by_segment, R.DAILY_REVENUE_BY_SEGMENT_SQL),
    "article_performance": (jobs.article_performance, R.ARTICLE_PERFORMANCE_SQL),
    "article_views_rolling_days": (jobs.article_views_rolling_days, R.ARTICLE_VIEWS_ROLLING_DAYS_SQL),
    "monthly_revenue_by_channel": (jobs.monthly_revenue_by_channel, R.MONTHLY_REVENUE_BY_CHANNEL_SQL),
    "customer_order_summary": (jobs.customer_order_summary, R.CUSTOMER_ORDER_SUMMARY_SQL),
    "top_customers_by_segment": (jobs.top_customers_by_segment, R.TOP_CUSTOMERS_BY_SEGMENT_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, R.CUSTOMER_COHORT_RETENTION_SQL),
    "band_channel_matrix": (jobs.band_channel_matrix, R.BAND_CHANNEL_MATRIX_SQL),
    "product_revenue_ranking": (jobs.product_revenue_ranking, R.PRODUCT_REVENUE_RANKING_SQL),
    "author_performance": (jobs.author_performance, R.AUTHOR_PERFORMANCE_SQL),
    "customer_tier_distribution": (jobs.customer_tier_distribution, R.CUSTOMER_TIER_DISTRIBUTION_SQL),
    "channel_value_profile": (jobs.channel_value_profile, R.CHANNEL_VALUE_PROFILE_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, R.REVENUE_RECONCILIATION_SQL),
    "orphan_orders": (jobs.orphan_orders, R.ORPHAN_ORDERS_SQL),
    "customer_key_check": (jobs.customer_key_check, R.CUSTOMER_KEY_CHECK_SQL),
    "batch_health": (jobs.batch_health, R.BATCH_HEALTH_SQL),
    "top_articles_per_category_day": (jobs.top_articles_per_category_day, R.TOP_ARTICLES_PER_CATEGORY_DAY_SQL),
    "quality_report": (jobs.quality_report_all, R.QUALITY_REPORT_SQL),
    "order_latest_version": (jobs.order_latest_version, R.ORDER_LATEST_VERSION_SQL),
    "customer_dim_upsert": (jobs.customer_dim_upsert, R.CUSTOMER_DIM_UPSERT_SQL),
    "cancellation_rates": (jobs.cancellation_rates, R.CANCELLATION_RATES_SQL),
    "email_domain_distribution": (jobs.email_domain_distribution, R.EMAIL_DOMAIN_DISTRIBUTION_SQL),
    "inactive_customers": (jobs.inactive_customers, R.INACTIVE_CUSTOMERS_SQL),
    "basic_customer_dim": (jobs.basic_customer_dim, R.BASIC_CUSTOMER_DIM_SQL),
    "amount_outliers": (jobs.amount_outliers, R.AMOUNT_OUTLIERS_SQL),
    "customer_history": (jobs.customer_history, R.CUSTOMER_HISTORY_SQL),
    "revenue_by_segment_at_order": (jobs.revenue_by_segment_at_order, R.REVENUE_BY_SEGMENT_AT_ORDER_SQL),
    "revenue_restatement": (jobs.revenue_restatement, R.REVENUE_RESTATEMENT_SQL),
    "products_bought_together": (jobs.products_bought_together, R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "active_customers_28_days": (jobs.active_customers_28_days, R.ACTIVE_CUSTOMERS_28_DAYS_SQL),
    "headline_trends": (jobs.headline_trends, R.HEADLINE_TRENDS_SQL),
    "purchase_training_set": (jobs.purchase_training_set, R.PURCHASE_TRAINING_SET_SQL),
    "star_schema_load": (jobs.star_schema_load, R.STAR_SCHEMA_SQL),
    "api_request_outcomes": (jobs.api_request_outcomes, R.API_REQUEST_OUTCOMES_SQL),
    "api_bad_bodies": (jobs.api_bad_bodies, R.API_BAD_BODIES_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    d = data_dir(scale)
    same_rows(job(spark, d), duck_rows(sql, d), rel=1e-9, ignore=AUDIT)
