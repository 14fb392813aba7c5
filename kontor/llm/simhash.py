"""Near-duplicate documents by SimHash fingerprints, found with a ring of segments.

A fingerprint's 64 bits form a ring of five segments. If two fingerprints differ in at most four
bits, then from some segment on, every chain of l consecutive segments differs in at most
floor(4 l / 5) bits: none in the first segment, at most one in the first two, and so on. The first
two segments serve as a join key, with each bit of the second one flipped in turn; the longer
chains then prune candidates before all 64 bits are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.operators.graph import connected_components
from kontor.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles hashed before their bits are added up.
_STEP = 500_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a whole text; 0 if it has no words.

    Only A-Z are lower-cased, and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle. A bit is set if it is set in over half of the shingle hashes.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *np.cumsum([len(w) + 1 for w in words]).tolist()]
    ends = starts[shingle_words:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _STEP):
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts[at:], ends[at:at + _STEP])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprint_column(spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of ``text`` as a BIGINT with the same 64 bits. NULL counts as an empty text."""
    ship_package(spark)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t or "", shingle_words) for t in (x.as_py() for x in texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return simhash(text)


def _ring(segments: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, from the lowest bit."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def near_fingerprints(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints with at most ``max_bits`` differing bits.

    ``prints`` holds distinct BIGINT fingerprints. No pair is lost and none is limited in its
    partners.
    """
    ring = _ring(max_bits + 1)
    n = len(ring)
    segment = [F.shiftrightunsigned(column, at).bitwiseAND(F.lit((1 << width) - 1)) for at, width in ring]
    widest = max(width for _, width in ring)
    keys = F.array(*(segment[i] * (1 << widest) + segment[(i + 1) % n] for i in range(n)))
    indexed = prints.select(F.col(column).alias("b"), F.posexplode(keys).alias("first", "key"))
    flips = F.array(F.lit(0), *(F.lit(1 << j) for j in range(widest)))
    probes = indexed.select(F.col("b").alias("a"), "first", "key", F.explode(flips).alias("flip")).select(
        "a", "first", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))

    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for length in range(2, n + 1):
        chains = []
        for i in range(n):
            bits = sum(((1 << ring[(i + j) % n][1]) - 1) << ring[(i + j) % n][0] for j in range(length))
            chains.append(F.lit(bits - (1 << 64) if bits >> 63 else bits))
        chain = F.get(F.array(*chains), F.col("first"))
        within &= F.bit_count(differing.bitwiseAND(chain)) <= length * max_bits // n
    # Spark estimates both sides by their size before the explode, so it would broadcast too much.
    return probes.join(indexed.hint("merge"), ["first", "key"]).where(within).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """Component of each document among those linked by near fingerprints.

    Returns one row per document: the key, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that links lead to. Copies meet in one fingerprint first, so
    a large group of copies costs no more than one document. Texts without words share fingerprint
    zero. A document with a NULL key joins a component but never names one that has other keys.
    """
    spark = docs.sparkSession
    marked = tables.saved(docs.select(
        F.col(key).alias("key"), fingerprint_column(spark, F.col(text), shingle_words).alias("print")), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("key").alias("lowest"))
    links = near_fingerprints(prints.select("print"), "print", max_bits)
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "print")
    placed = prints.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = placed.join(lowest, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by four-word shingles and at most four bits."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate component left: the first as stored.

    Rows are told apart by a number of their own, so repeated or missing keys do no harm. All
    columns stay as they are.
    """
    numbered = tables.saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered, text=text, key="__row")
    first = groups.where(F.col("__row") == F.col("component_id")).select("__row")
    return numbered.join(first, "__row", "left_semi").drop("__row")
