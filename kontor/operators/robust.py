"""Exact medians per group and the median-absolute-deviation outlier rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scale factor that makes the median absolute deviation estimate a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def _value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows collapsed to (group, value, copies), without those that have no value."""
    return df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))


def _with_median(counts: DataFrame, group: str, value: str, output: str) -> DataFrame:
    """Add the exact median of each group, and its row count ``n``, to rows of (group, value, copies)."""
    own = Window.partitionBy(group)
    ranked = counts.withColumns({
        "__cum": F.sum("__c").over(own.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
        "n": F.sum("__c").over(own)})
    lo = F.min(F.when(F.col("__cum") >= F.floor((F.col("n") + 1) / 2), F.col(value))).over(own)
    hi = F.min(F.when(F.col("__cum") >= F.floor(F.col("n") / 2) + 1, F.col(value))).over(own)
    return ranked.withColumn(output, (lo + hi) / 2).drop("__cum")


def group_median(df: DataFrame, group: str, value: str, output: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for an even count),
    with the group's row count ``n``.

    Rows are first collapsed to (group, value, copies), so a group holding a third of all rows is
    bounded by its number of distinct values, not its rows, before the per-group running count
    finds the middle ranks.
    """
    return _with_median(_value_counts(df, group, value), group, value, output) \
        .groupBy(group).agg(F.first("n").alias("n"), F.first(output).alias(output))


def mad_outliers(df: DataFrame, group: str, value: str, min_rows: int = 5,
                 threshold: float = 5.0) -> DataFrame:
    """Rows whose ``value`` lies more than ``threshold`` robust standard deviations from their
    group's median, for groups with at least ``min_rows`` rows and a non-zero MAD. Adds
    ``median_amount``, ``mad`` and ``score``.

    Both medians come from the counts of different values, so the rows themselves are joined once."""
    med = _with_median(_value_counts(df, group, value), group, value, "median_amount").where(F.col("n") >= min_rows)
    deviations = med.groupBy(group, "median_amount", F.abs(F.col(value) - F.col("median_amount")).alias("__dev")) \
        .agg(F.sum("__c").alias("__c"))
    limits = _with_median(deviations, group, "__dev", "mad").where(F.col("mad") > 0) \
        .groupBy(group).agg(F.first("median_amount").alias("median_amount"), F.first("mad").alias("mad"))
    dev = F.abs(F.col(value) - F.col("median_amount"))
    return df.join(limits, group).where(dev > F.lit(threshold * MAD_TO_SIGMA) * F.col("mad")) \
        .withColumn("score", dev / (F.lit(MAD_TO_SIGMA) * F.col("mad")))
