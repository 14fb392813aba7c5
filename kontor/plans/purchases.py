"""What is known of each customer before a month begins, whether the customer then ordered, and a model
that predicts it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.columns import normalize_text
from kontor.operators.cleaning import positive_amounts
from kontor.operators.spread import task_count
from kontor.operators.versions import order_states

FIRST_MONTH, LAST_MONTH = _dt.date(2024, 2, 1), _dt.date(2024, 12, 1)


def purchase_training_set(raw_orders: DataFrame, first: _dt.date = FIRST_MONTH, last: _dt.date = LAST_MONTH) -> DataFrame:
    """One row per month from ``first`` to ``last`` and customer with an order known before it began.

    A state of an order is known to the months that begin after its batch and not after the order's
    next one, so a row delivered later changes nothing but ``ordered``. No past state of the orders is
    built anew.

    States are first added up per customer and order day, so a customer with very many orders does not meet
    one task with all of them. Of the batches only the month is kept, which decides alone for what months a
    state is known. Every step takes as many tasks as the orders need."""
    tasks = task_count(raw_orders)
    states = positive_amounts(order_states(raw_orders.repartition(tasks, "order_id"))) \
        .where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
            "customer_id", F.to_date("order_date").alias("day"), F.trunc("batch_date", "month").alias("since"),
            F.trunc("until", "month").alias("until"),
            F.coalesce(normalize_text("status").isin("cancelled", "refunded"), F.lit(False)).alias("cancelled"), "amount")
    days = states.repartition(tasks, "customer_id", "day").groupBy("customer_id", "day", "since", "until", "cancelled").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    month, day = F.col("month"), F.col("day")
    known = (F.col("since") < month) & (F.col("until").isNull() | (F.col("until") >= month)) & (day < month)
    recent = known & (day >= F.date_sub("month", 90))
    bought = F.col("until").isNull() & (F.trunc("day", "month") == month)

    def total(column: str, rows: Column, none: int | float = 0) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(none))

    return days.repartition(tasks, "customer_id").withColumn("month", F.explode(months)).where(known | bought) \
        .groupBy("month", "customer_id").agg(
            total("orders", known).alias("orders_before"),
            F.date_diff("month", F.max(F.when(known, day))).alias("days_since_last"),
            total("orders", recent).alias("orders_90d"),
            total("revenue", recent, 0.0).alias("revenue_90d"),
            total("orders", known & F.col("cancelled")).alias("cancelled_before"),
            F.coalesce(F.bool_or(bought), F.lit(False)).alias("ordered")).where("orders_before > 0")


def purchase_propensity(training_set: DataFrame, month: _dt.date = LAST_MONTH) -> DataFrame:
    """How likely each customer is to order in ``month``, by a logistic regression on the months before."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    counts = {f"recent_{n}": (F.least("orders_90d", F.lit(5)) == n).cast("double") for n in range(1, 6)}
    features = counts | {
        "orders": F.log1p("orders_before"), "days": F.log1p("days_since_last"), "revenue": F.log1p("revenue_90d"),
        "cancelled": F.col("cancelled_before") / F.col("orders_before")}
    rows = training_set.withColumns({**features, "label": F.col("ordered").cast("double")})
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"),
                             GeneralizedLinearRegression(family="binomial", regParam=1e-6, predictionCol="probability")]).fit(rows.where(F.col("month") < F.lit(month)))
    return model.transform(rows.where(F.col("month") == F.lit(month))).select(
        "customer_id", "probability", "ordered")
