"""Tables kept current by merging change sets into them by key.

A table is plain Parquet, partitioned by a hash of the key. A merge reads only the partitions that the
changes fall into, and Spark's dynamic partition overwrite puts their new rows in place of the old.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators.spread import task_count
from kontor.sinks.parquet import path_exists, write_parquet

PART = "key_part"


class KeyedTable:
    """Rows of ``schema`` in ``parts`` partitions by ``key``. Choose ``parts`` so that one holds a few
    files at most; it must stay the same for the life of the table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], parts: int = 16):
        self.spark, self.path, self.schema, self.parts = spark, path.rstrip("/"), schema, parts
        self._key = list(key)
        self._part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(PART, T.IntegerType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._stored().drop(PART)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Rows with their partition in ``PART``, dealt out to tasks by it and the key. Grouping them by
        ``PART`` and the key moves no row again, and neither does writing them."""
        return rows.withColumn(PART, self._part).repartitionByRange(task_count(rows), PART, *self._key)

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Replace the rows of the partitions that ``changes`` fall into by ``merged(stored rows,
        changes)``, which must keep at least one row of each key; return rows written. Rows that come
        back with ``PART``, from :meth:`placed`, are written where they are.

        The new rows are complete before the old ones go. Should the job stop while Spark exchanges
        them, merge the same changes and those before them again.
        """
        changes = changes.persist()  # read twice: for the partitions it falls into, and to merge it
        try:
            touched = [r[0] for r in changes.select(self._part).distinct().collect()]
            if not touched:
                return 0
            stored = self._stored().where(F.col(PART).isin(touched)).drop(PART)
            rows = merged(stored, changes)
            placed = PART in rows.columns
            rows = rows.select(*self.schema.fieldNames(), F.col(PART) if placed else self._part.alias(PART))
            return write_parquet(rows, self.path, [PART], dynamic=True, spread=not placed)
        finally:
            changes.unpersist()
