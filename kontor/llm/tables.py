"""Reading a corpus table and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontor.session import run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared working folder and read it back.

    Cuts the lineage, so a lost executor repeats none of the work behind ``df``, and fixes values
    such as generated row numbers.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "1").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> T.StructType:
    """The columns of ``df`` followed by ``more``, given as ``name type, ...``."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])
