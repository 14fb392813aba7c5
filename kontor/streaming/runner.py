"""Starting a streaming query and running it until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, in arrival order."""
    return spark.readStream.schema(schema).parquet(path)


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run the query over everything that has arrived, in as many micro-batches as the source
    limits allow, then stop. Progress is kept in ``checkpoint``, so the next drain resumes."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
