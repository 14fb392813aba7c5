"""Quality report: what the gate removes, as a table rather than log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quality_report(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """Rows in, duplicates, NULLs per required column (each row charged to its first failing
    column, in order) and rows out, as ``table_name, check_name, row_count`` rows.

    One pass: a grouping on all columns collapses duplicates (with map-side partial aggregation)
    and keeps the copy count, then one global aggregate sums everything. ``rows_in`` equals
    ``duplicates`` plus every ``null_`` count plus ``rows_out``.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    aggs = [F.sum("__copies").alias("rows_in"), F.count(F.lit(1)).alias("distinct_rows")]
    earlier_ok = None
    for c in required:
        is_null = F.col(f"`{c}`").isNull()
        charged = is_null if earlier_ok is None else (earlier_ok & is_null)
        aggs.append(F.count_if(charged).alias(f"null_{c}"))
        ok = F.col(f"`{c}`").isNotNull()
        earlier_ok = ok if earlier_ok is None else (earlier_ok & ok)
    all_ok = earlier_ok if earlier_ok is not None else F.lit(True)
    aggs.append(F.count_if(all_ok).alias("rows_out"))
    totals = distinct.agg(*aggs)
    checks = [("rows_in", F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint")),
              ("duplicates", (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("distinct_rows")).cast("bigint"))]
    checks += [(f"null_{c}", F.col(f"null_{c}").cast("bigint")) for c in required]
    checks.append(("rows_out", F.col("rows_out").cast("bigint")))
    arr = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("check_name"), v.alias("row_count"))
                    for i, (n, v) in enumerate(checks)])
    return (totals.select(F.inline(arr))
            .select(F.lit(table_name).alias("table_name"), "check_name", "row_count"))
