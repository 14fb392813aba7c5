"""Parquet writers for the lake's zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def spread_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Uses Spark's ``REBALANCE`` hint: rows are hashed on the partition columns, and adaptive
    execution then merges small groups into one task and splits a hot value (a busy day or
    month) over several tasks of the advisory size. Each output partition gets few files, no
    task holds a whole hot partition, and a retried task reads the same shuffle blocks, so it
    rewrites exactly its own rows.
    """
    if not partition_cols:
        return df
    return df.hint("rebalance", *partition_cols)


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count that is ready once it has been written. It must be the last step
    before the write: Spark drops steps below one that it finds to have no rows."""
    rows = Observation()
    return df.observe(rows, F.count(F.lit(1)).alias("rows")), rows


def write_parquet(df: DataFrame, path: str, partition_cols: Sequence[str] | None = None,
                  mode: str = "overwrite", dynamic: bool = False, spread: bool = True) -> int:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps the others, which
    makes a rerun of one date replace that date's output and nothing else. ``spread=False`` is for
    rows that already lie together by ``partition_cols``.
    """
    partition_cols = list(partition_cols or [])
    data, rows = counted(spread_for_write(df, partition_cols) if spread else df)
    w = data.write.mode(mode)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    written = rows.get["rows"]
    if partition_cols and mode == "overwrite" and not dynamic and written == 0:
        # A partitioned write of no rows leaves no file to carry the schema; an empty table is
        # written as one schema-only file so that readers still find its columns. (An empty
        # replacement of single partitions has nothing to replace.)
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)
    return written


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_values(df: DataFrame, path: str, column: str, values: Sequence[str],
                   partition_cols: Sequence[str] = ()) -> int:
    """Write ``df`` to the table at ``path`` in place of all rows it holds for ``values`` of
    ``column``, its first partition column; return rows written. ``partition_cols`` are the further
    ones. A value that ``df`` has no rows for ends without rows; other values keep theirs."""
    again = [v for v in values if len(values) == 1 or path_exists(df.sparkSession, f"{path}/{column}={v}")]
    rows = 0
    for value in again:
        # The value's own folder is replaced as a whole, whatever parts it had before.
        own = df.where(F.col(column) == value) if len(values) > 1 else df
        rows += write_parquet(own.drop(column), f"{path}/{column}={value}", partition_cols)
    if len(again) < len(values):
        new = df.where(~F.col(column).isin(again)) if again else df
        rows += write_parquet(new, path, [column, *partition_cols], dynamic=True)
    return rows
