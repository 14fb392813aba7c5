"""From raw documents to packed training sequences, in four stages.

Documents of poor quality go, one document of each group of near copies stays, personal data is
replaced by its kind, and what remains is tokenised and packed. Every stage but the last returns the
columns of the documents it gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import packing, private_data, quality, simhash, tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labelled ones among them.

    All documents stay if it found no rule, as without labels: it then gives every document the same
    score and cannot tell good ones from poor ones."""
    model = quality.fit_quality(docs, tables.read(spark, sf_dir, "labels"))
    if not model.rules:
        return docs
    return quality.score_documents(docs, model).where(F.col("score") >= quality.ACCEPTED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near fingerprints link."""
    return simhash.without_near_duplicates(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    marked = private_data.with_private_data(docs, private_data.fit_candidates(docs))
    clean = marked.withColumn("text", private_data.redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of the documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each stage's result is written and read
    again by the next."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
