"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ascending array of the k smallest distinct hashes of a text's shingles. Sketches of
parts merge into the sketch of the whole, and two sketches estimate how far the shingle sets
overlap and how large they are. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128


def with_sketch(df: DataFrame, text: str, into: str, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the sketch of the whole ``text``, an array of at most ``size`` hashes.

    Words end at white space. A text with fewer words than a shingle is one shingle; without words,
    or if NULL, its sketch is empty. A text with fewer distinct shingles than ``size`` keeps all.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    # The words stay a column of their own, since the shingles refer to them again and again.
    with_words = df.withColumn("__words", words)
    each = F.transform("__words", lambda _, i: F.xxhash64(F.slice("__words", i + 1, shingle_words)))
    hashes = F.slice(each, 1, F.greatest(F.size("__words") - shingle_words + 1, F.lit(1)))
    return with_words.withColumn(into, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)).drop("__words")


def merge_sketches(df: DataFrame, keys: list[str], sketch: str, size: int = SIZE) -> DataFrame:
    """Sketch of each key's union of shingles from the sketches of its parts.

    Equal hashes collapse within each task and only the smallest of a key travel on, so a key may
    hold any share of the rows. Keys whose sketches are all empty get an empty one.
    """
    hashes = df.select(*keys, F.explode_outer(sketch).alias("__hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy(F.col("__hash").asc_nulls_last())
    kept = hashes.withColumn("__rank", F.row_number().over(smallest)).where(F.col("__rank") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("__hash")).alias(sketch))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(sketch, size).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, from 0 to 1.

    Among the smallest hashes of the union, counts those in both. Two empty sketches are alike.
    """
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has, from 0 to 1. An empty
    text is contained in any."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    common = resemblance(a, b, size) * distinct_shingles(union, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """The sketch's hashes in order, 16 hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint documents and their edited texts, and compare them.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next_text`` (another document's text).
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, edited_contains``: resemblance to the edited and the other text, and the share of
    the document that its edited text contains.
    """
    out = versions
    for text, into in (("text", "a"), ("edited", "b"), ("next_text", "c")):
        out = with_sketch(out, text, into)
    return out.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        as_text(F.col("a")).alias("fingerprint"), as_text(F.col("b")).alias("edited_fingerprint"),
        resemblance(F.col("a"), F.col("b")).alias("near_edited"),
        resemblance(F.col("a"), F.col("c")).alias("near_next"),
        containment(F.col("a"), F.col("b")).alias("edited_contains"))
