"""Window operators: rolling sums by rows and by days, daily dense rank, top-k per group.

A rolling frame partitioned only by a category would place a whole category, which can hold a
third of all rows, in one task. The operators here partition by (category, calendar day) instead
and stitch the day boundaries with small side computations, so no task holds more than one
category-day plus a bounded boundary set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def rolling_sum_rows(df: DataFrame, value: str, partition: str, order: Sequence[str],
                     preceding: int = 6, output: str = "rolling_sum",
                     chunk_by: str | None = None) -> DataFrame:
    """Sum of non-NULL ``value`` over each row and the ``preceding`` rows before it within
    ``partition``, ordered by ``order`` ascending with NULLs first (NULL if all are NULL).

    ``order`` should make rows unique within a partition, otherwise ties have no defined order.
    Rows are chunked by the calendar day of ``chunk_by`` (default: the first ordering column,
    which must then be a timestamp or date). A row with at least ``preceding`` rows before it in
    its chunk is summed inside the chunk's window. The first ``preceding`` rows of each chunk
    need rows of earlier chunks: they are summed over a boundary set holding only the first and
    last ``preceding`` rows of every chunk, numbered by their global position in the partition.
    """
    chunk_by = chunk_by or order[0]
    day = "__day"
    base = df.withColumn(day, F.to_date(F.col(chunk_by)))
    in_chunk = Window.partitionBy(partition, day).orderBy(*_asc(order))
    base = base.withColumns({
        "__rn_in_chunk": F.row_number().over(in_chunk),
        "__chunk_rows": F.count(F.lit(1)).over(Window.partitionBy(partition, day)),
        output: F.sum(value).over(in_chunk.rowsBetween(-preceding, 0)),
    })
    inner = base.where(F.col("__rn_in_chunk") > preceding)

    # Rows before each chunk in its partition: a running total over the per-chunk counts, read
    # from the first row of each chunk, so the input is not scanned again.
    counts = base.where(F.col("__rn_in_chunk") == 1) \
        .select(partition, day, F.col("__chunk_rows").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(
            Window.partitionBy(partition).orderBy(F.col(day).asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    edge = base.where((F.col("__rn_in_chunk") <= preceding)
                      | (F.col("__rn_in_chunk") > F.col("__chunk_rows") - preceding))
    # NULL categories and NULL days are groups of their own, so the keys are compared null-safely.
    offsets = offsets.withColumnsRenamed({partition: "__o_part", day: "__o_day"})
    edge = edge.join(offsets, edge[partition].eqNullSafe(offsets["__o_part"])
                     & edge[day].eqNullSafe(offsets["__o_day"]), "left") \
        .withColumn("__rn", F.col("__offset") + F.col("__rn_in_chunk"))
    edge = edge.withColumn(output, F.sum(value).over(
        Window.partitionBy(partition).orderBy("__rn").rangeBetween(-preceding, 0)))
    edge = edge.where(F.col("__rn_in_chunk") <= preceding)
    cols = [*df.columns, output]
    return inner.select(*cols).unionByName(edge.select(*cols))


def rolling_sum_days(df: DataFrame, value: str, partition: str, ts: str, days: int = 7,
                     output: str = "rolling_sum") -> DataFrame:
    """Sum of non-NULL ``value`` over all rows of the same ``partition`` whose calendar date lies
    from ``days - 1`` days before to the row's own date. Rows with a NULL date get the sum over
    the partition's NULL-date rows; NULL if every counted value is NULL.

    Values are first totalled per (partition, day), so the range window runs over at most one
    row per day per partition, and the result is joined back on (partition, day).
    """
    day = "__day"
    with_day = df.withColumn(day, F.to_date(F.col(ts)))
    daily = with_day.groupBy(partition, day).agg(F.sum(value).alias("__day_sum"))
    w = Window.partitionBy(partition).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    daily = daily.withColumn(output, F.sum("__day_sum").over(w)) \
        .select(F.col(partition).alias("__d_part"), F.col(day).alias("__d_day"), output)
    joined = with_day.join(daily, F.col(partition).eqNullSafe(F.col("__d_part"))
                           & F.col(day).eqNullSafe(F.col("__d_day")), "left")
    return joined.select(*df.columns, output)


def daily_dense_rank(df: DataFrame, value: str, partition: Sequence[str], ts: str,
                     output: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank by ``value`` within ``partition`` and calendar date of ``ts``; NULL values last."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*partition, F.to_date(F.col(ts))).orderBy(order)
    return df.withColumn(output, F.dense_rank().over(w))


def top_k_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], k: int,
                    output: str = "rank_no", ties: bool = False) -> DataFrame:
    """Rows ranked 1..k within each group: ``row_number`` (no ties) or ``dense_rank`` (ties kept).

    Spark plans the filter on the rank as a window group limit, which keeps only the top rows
    of each group before the shuffle, so large groups never travel whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = F.dense_rank() if ties else F.row_number()
    return df.withColumn(output, rank.over(w)).where(F.col(output) <= k)
