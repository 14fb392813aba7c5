"""Declared input schemas, required columns and the label sets of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("author_id", T.StringType()),
])

# The operational customer table also carries the activity flag and the change time.
SOURCE_CUSTOMERS = T.StructType(CUSTOMERS.fields + [
    T.StructField("active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# An order row as it arrives, with the date of its batch.
RAW_ORDERS = T.StructType([*ORDERS.fields, T.StructField("batch_date", T.DateType())])

# Columns the quality gate requires per input, in the order rows are charged to them.
REQUIRED = {
    "orders": ["order_id", "customer_id", "amount"],
    "customers": ["id", "email"],
    "articles": ["article_id"],
}

# Text columns of the legacy CSV order exports, in file order.
CSV_ORDER_COLUMNS = ["order_id", "customer_id", "amount", "quantity", "order_date", "channel"]

# Amount bands of the lake flow: upper edges (exclusive) and labels; the last label is open-ended.
LAKE_AMOUNT_EDGES = [50.0, 200.0, 1000.0]
AMOUNT_LABELS = ["klein", "mittel", "groß", "enterprise"]

# Tenure tiers of the customer dimension: upper edges in days (exclusive) and labels.
TIER_EDGES = [90, 365]
TIER_LABELS = ["neu", "aktiv", "bestandskunde"]

# Tokens that the basic flow's CSV reader treats as missing values.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "None"]

FACT_COLUMNS = [
    "customer_id", "order_id", "product_id", "amount", "quantity", "order_date", "status",
    "channel", "amount_category", "order_year", "order_month", "order_day", "order_week",
    "customer_segment", "customer_name",
]
AUDIT_COLUMNS = ["etl_run_date", "etl_loaded_at"]

REVENUE_KEYS = [
    "order_year", "order_month", "order_day", "order_week",
    "channel", "customer_segment", "amount_category",
]
REVENUE_MEASURES = [
    "total_revenue", "order_count", "avg_order_value", "unique_customers", "total_units_sold",
]

# The lake fact table as written, audit columns included. Reading with this schema keeps the
# declared types of partition columns (etl_run_date stays text, years and months integers).
FACT_TABLE = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("amount_category", T.StringType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("order_day", T.IntegerType()),
    T.StructField("order_week", T.IntegerType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("etl_run_date", T.StringType()),
    T.StructField("etl_loaded_at", T.TimestampType()),
])
