"""A stream of article deliveries kept as the latest view count per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators.versions import merge_latest
from kontor.sinks.keyed import KeyedTable
from kontor.streaming.runner import drain

VIEWS = T.StructType([T.StructField("article_id", T.StringType()),
                      T.StructField("views", T.IntegerType()),
                      T.StructField("deliveries", T.LongType())])


def start_article_views(spark: SparkSession, source: DataFrame, state_root: str, checkpoint: str) -> DataFrame:
    """Per article id, the greatest non-NULL views seen and the number of deliveries.

    A streaming aggregation keeps both in the state store; in update mode each micro-batch emits
    the articles it changed, which are merged into a keyed table (the row with more deliveries
    is the newer one, so a replayed micro-batch changes nothing)."""
    agg = source.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.max("views").alias("views"), F.count(F.lit(1)).alias("deliveries"))
    table = KeyedTable(spark, f"{state_root}/article_views", VIEWS, ["article_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*VIEWS.fieldNames()), lambda stored, changes: merge_latest(
            stored, changes, ["article_id"], [F.col("deliveries").desc()]))

    drain(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return table.read()
