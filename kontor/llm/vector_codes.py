"""Compressing vectors into short codes: each part of a vector becomes the number of its nearest
codebook entry.

Finding the nearest entry follows the pivot method for nearest neighbours. The distances of every part
to a few fixed pivots are computed once and stored. In each round the codebooks change, but by the
triangle inequality the distances of entries to the same pivots still bound the distance between a
part and an entry from below. Entries are tried in the order of that bound, by exact integer
distances, until no bound is below the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.session import ship_package

#: Pivots of each part position.
PIVOTS = 4
#: Components become integers in steps of 1/256, at most this far from zero.
STEPS, LARGEST = 256, 1 << 24


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between integer points along the last axis."""
    return ((a - b) ** 2).sum(-1)


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries, each the farthest from those chosen before."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(squared(entries[:, None], entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest entry, the lower one of equally near ones, and its squared
    distance. ``to_pivots`` holds the squared distances of the points to the pivots."""
    bounds = np.zeros((len(points), len(entries)))
    for known, pivot in zip(np.sqrt(to_pivots).T, pivots):
        np.maximum(bounds, np.abs(known[:, None] - np.sqrt(squared(entries, pivot))), out=bounds)
    number = np.zeros(len(points), np.int64)
    best = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    for _ in entries:
        tried = bounds.argmin(1)
        # Roots are rounded, so a bound may lie slightly above the true distance.
        open_ = bounds[np.arange(len(active)), tried] <= np.sqrt(best[active]) * (1 + 1e-9) + 1e-6
        active, bounds, tried = active[open_], bounds[open_], tried[open_]
        if not len(active):
            break
        bounds[np.arange(len(active)), tried] = np.inf
        found = squared(points[active], entries[tried])
        better = (found < best[active]) | ((found == best[active]) & (tried < number[active]))
        number[active[better]], best[active[better]] = tried[better], found[better]
    return number, best


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as an array of rows, parts and components; parts are filled up with zeros."""
    values = column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % parts))).reshape(len(values), parts, -1)


def compressed_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                       parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of all vectors, with codebooks learnt from all of them.

    Components are rounded down to steps of 1/256 and counted in steps. Each of the ``parts`` equal
    parts of a vector has a codebook, which starts as that part of the ``entries`` (at most 256)
    vectors with the smallest keys. A round moves each entry to the mean of its parts, rounded down;
    unused entries stay. Returns ``key``, ``code`` (two hexadecimal digits for each part), ``error``
    (squared distance between the vector and its entries), ``label_error`` (errors of the rows with
    an equal label added up, rows without one together) and ``codebooks_sha256``.

    Vectors that are NULL, empty or hold NULL or non-finite components have no row, nor have those
    of another length than most. Components beyond 65,536 count as that. Repeated keys give repeated
    rows; NULL keys come last when the first codebooks are chosen. ``label_error`` is NULL where the
    sum exceeds a 64-bit integer. Other columns are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    result = "code string, error long, label_error long, codebooks_sha256 string"
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    step = lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    rows = vectors.where(finite & (F.size(vector) > 0)).select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.transform(vector, lambda x: step(x).cast("int")).alias("v"))
    rows = tables.saved(rows, "stepped-vectors")
    most = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return vectors.limit(0).select(F.col(key), *(F.lit(None).cast(t).alias(n) for n, t in (c.split() for c in result.split(", "))))
    rows = rows.where(F.size("v") == most["size"])
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    books = _points(pa.array([r["v"] for r in first]), parts).swapaxes(0, 1)
    pivots = [spread_pivots(book, PIVOTS) for book in books]

    def to_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch["v"], parts)
            found = np.concatenate([squared(points[:, p, None], pivots[p]) for p in range(parts)], 1)
            offsets = np.arange(len(found) + 1) * found.shape[1]
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel())))

    rows = tables.saved(rows.mapInArrow(to_pivots, tables.schema_with(rows, "to_pivots array<long>")), "vectors-to-pivots")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _points(batch["v"], parts)
        known = batch["to_pivots"].flatten().to_numpy().reshape(len(points), parts, -1)
        found = [nearest_entries(points[:, p], known[:, p], books[p], pivots[p]) for p in range(parts)]
        return points, np.stack([n for n, _ in found], 1), np.stack([d for _, d in found], 1)

    def sums(books: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                points, numbers, _ = assigned(batch, books)
                for p in range(parts):
                    np.add.at(total[p], numbers[:, p], points[:, p])
                    count[p] += np.bincount(numbers[:, p], minlength=books.shape[1])
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count.ravel()[used]), pa.array(list(total.reshape(-1, total.shape[2])[used]), pa.list_(pa.int64()))],
                ["entry", "count", "total"])
        return add

    for _ in range(rounds):
        width = books.shape[2]
        found = rows.select("v", "to_pivots").mapInArrow(sums(books), "entry long, count long, total array<long>") \
            .groupBy("entry").agg(F.sum("count"), *(F.sum(F.get("total", F.lit(i))) for i in range(width)))
        books = books.copy()
        # One row per codebook entry, whatever the number of vectors.
        for entry, count, *total in found.collect():
            books[divmod(entry, books.shape[1])] = [t // count for t in total]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, numbers, distances = assigned(batch, books)
            codes = [n.tobytes().hex() for n in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(codes, pa.string()), pa.array(distances.sum(1))],
                                             ["id", "label", "code", "error"])

    coded = rows.mapInArrow(encode, tables.schema_with(rows.select("id", "label"), "code string, error long"))
    coded = tables.saved(coded, "vector-codes")
    # Written first, so that Spark can split the rows of a very common label in the join.
    errors = tables.saved(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compressed_vectors(tables.read(spark, tables_dir, "embeddings"))
