"""Dealing rows out to tasks, so that one task's share stays the same however long a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame) -> int:
    """Tasks that ``rows`` need with about ``ROWS_PER_TASK`` each, and no fewer than can run at once.

    The rows are counted now. That reads only the footers of stored Parquet files, so give stored or
    cached rows, not ones that must be computed first."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Stored rows dealt out by ``keys``, rows with equal keys to one task. Grouping them by these and
    further columns then moves no row again, and no file is sorted or hashed whole while it is read."""
    return rows.repartition(task_count(rows), *keys)
