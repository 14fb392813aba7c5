"""Approximate nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Vectors are dealt to lists around centroids fitted on a bounded sample. A query visits its nearest
lists. There, vectors are compared in a randomly rotated space, a block of dimensions at a time:
after each block, a hypothesis test on the partial distance abandons vectors that are most likely
farther than the k-th best so far. Survivors are scored exactly on the original vectors.

The largest inner product becomes the smallest distance by one more dimension, which brings all
vectors to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.session import ship_package

#: Vectors that the centroids are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Each list that a query visits gives it up to k candidates, so a few large lists do.
LISTS = 24
#: Share of the lists that a query visits.
PROBED = 0.7
#: Rows of a list that are searched by one task at a time, and queries searched with them.
LIST_ROWS, QUERY_ROWS = 8192, 2048
BLOCK_DIMENSIONS = 16
#: Strictness of the test: larger values abandon fewer vectors.
TEST_WIDTH = 2.1


@dataclass
class Lists:
    """Centroids, the rotation, and what the extra dimension needs."""
    centroids: np.ndarray
    rotation: np.ndarray
    top: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates in the rotated space, all of the same length."""
        rest = np.sqrt(np.maximum(self.top - (vectors.astype(np.float64) ** 2).sum(1), 0))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Queries in the rotated space."""
        return (np.column_stack([vectors, np.zeros(len(vectors))]) @ self.rotation).astype(np.float32)

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        """Squared distances to the centroids, short of the vectors' own lengths."""
        return (self.centroids ** 2).sum(1) - 2 * rotated @ self.centroids.T


def fit_lists(sample: np.ndarray, top: float, lists: int, seed: int = 11, turns: int = 10) -> Lists:
    """K-means over the sample's lifted and rotated vectors."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    found = Lists(np.zeros((0, size), np.float32), rotation, top)
    points = found.lifted(sample)
    # Equal centroids would deal equal vectors to different lists.
    different = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    found.centroids = points[rng.choice(different, min(lists, len(different)), replace=False)]
    for _ in range(turns):
        nearest = found.distances(points).argmin(1)
        sums = np.zeros((len(found.centroids), size))
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(sums))
        found.centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found.centroids).astype(np.float32)
    return found


def scan(queries: np.ndarray, candidates: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each rotated query, the candidates that the tests leave, the k nearest most likely among
    them."""
    size = candidates.shape[1]
    # Small distances are differences of large numbers, so rounding grows with the vectors' lengths.
    longest = (candidates ** 2).sum(1).max(initial=0)
    rounding = size * np.finfo(np.float32).eps * (longest + (queries ** 2).sum(1))
    edges = [*range(0, size, BLOCK_DIMENSIONS), size]
    first = slice(0, edges[1])
    near = ((candidates[:, first] ** 2).sum(1) + (queries[:, first] ** 2).sum(1)[:, None]
            - 2 * queries[:, first] @ candidates[:, first].T)
    for query, partial, slack in zip(queries, near, rounding):
        left = np.arange(len(candidates))
        if len(left) > k:
            best, limit = left, np.inf
            for a, b in zip(edges[1:], edges[2:] + [size]):
                if len(left) > k:
                    # The most promising vectors so far give the distance to beat.
                    likely = left[np.argpartition(partial, k - 1)[:k]]
                    farthest = ((candidates[likely] - query) ** 2).sum(1).max()
                    if farthest < limit:
                        best, limit = likely, farthest
                allowed = limit * (1 + TEST_WIDTH / a ** 0.5) ** 2 * a / size if a < size else limit * (1 + 1e-5)
                keep = partial <= allowed + slack
                left, partial = left[keep], partial[keep]
                if a < size:
                    partial = partial + ((candidates[left, a:b] - query[a:b]) ** 2).sum(1)
            left = np.union1d(left, best)
        yield left


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not NULL, empty or zero and has finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       probed: float = PROBED) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query among all other rows.

    ``is_query`` is a condition on the rows of ``vectors``. Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller key. Rows that :func:`usable` drops, and those with another
    number of dimensions than most, take no part. Every usable row is indexed. With few candidates
    a query gets all of them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = tables.saved(usable(vectors, vector).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v"),
        F.monotonically_increasing_id().alias("row"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    sizes = rows.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("top"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_row long, query_id long, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == most["size"])
    # Only hashes meet in one task to find the last one chosen.
    order = F.xxhash64("row")
    last = rows.select(order.alias("order")).orderBy("order").limit(SAMPLE_ROWS).agg(F.max("order")).first()[0]
    sample = rows.where(order <= last).orderBy(order).select("v").toPandas()["v"]
    lists = fit_lists(np.stack(sample.to_list()), most["top"], min(LISTS, int(most["n"] ** 0.5) + 1))
    shared = spark.sparkContext.broadcast(lists)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
            own = shared.value.distances(shared.value.lifted(values)).argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["row"], batch["asks"], pa.array(own), pa.array([v.tobytes() for v in values], pa.binary())],
                ["id", "row", "asks", "list", "v"])

    indexed = tables.saved(rows.select("id", "row", "asks", "v").mapInArrow(
        assign, "id long, row long, asks boolean, list long, v binary"), "vector-lists")
    # One row per list comes to the driver, and there are at most LISTS.
    filled = np.zeros(len(lists.centroids), np.int64)
    for r in indexed.groupBy("list").count().collect():
        filled[r["list"]] = r["count"]
    chunks = np.maximum(-(-filled // LIST_ROWS), 1)
    visits = max(1, round(probed * len(filled)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["v"].to_pylist())
            order = shared.value.distances(shared.value.asked(values)).argsort(1)
            enough = (filled[order].cumsum(1) <= k).sum(1) + 1
            take = np.minimum(np.maximum(visits, enough), order.shape[1])
            at = np.repeat(np.arange(len(order)), take)
            target = np.concatenate([o[:n] for o, n in zip(order, take)]) if len(order) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at)), batch["row"].take(pa.array(at)), pa.array(target),
                 pa.array(chunks[target]), batch["v"].take(pa.array(at))], ["id", "row", "list", "chunks", "v"])

    asked = indexed.where("asks").select("id", "row", "v").mapInArrow(
        route, "id long, row long, list long, chunks long, v binary")
    # Large lists are cut into chunks, and the queries that visit a list into parts.
    parts = -(-indexed.where("asks").count() // QUERY_ROWS) or 1
    size = F.get(F.array(*(F.lit(int(c)) for c in chunks)), F.col("list").cast("int"))
    left = indexed.select("id", "row", "list", "v", F.pmod(F.xxhash64("row"), size).alias("chunk"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = asked.select("id", "row", "list", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"),
                         F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        asked, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(candidates) and len(queries):
            # Equal vectors are compared once, so they stay or go together. Of each, the smallest
            # k + 1 keys are enough: one may be the query's own.
            candidates = candidates.sort_values("id", kind="stable")
            candidates = candidates[candidates.groupby("v", sort=False).cumcount() <= k]
            copy_of, distinct = pd.factorize(candidates["v"])
            x, q = _matrix(distinct), _matrix(queries["v"])
            # Candidates by vector: those of vector i follow each other from first[i].
            by_vector = np.argsort(copy_of, kind="stable")
            copies = np.bincount(copy_of, minlength=len(x))
            first = np.cumsum(copies) - copies
            ids, own = candidates["id"].to_numpy()[by_vector], candidates["row"].to_numpy()[by_vector]
            rows = queries["row"].to_numpy()
            exact = x.astype(np.float64)
            rotated = shared.value.lifted(x)
            for at in range(0, len(q), 256):
                some = q[at:at + 256]
                for i, left in enumerate(scan(shared.value.asked(some), rotated, k + 1), at):
                    # Summed row by row: a matrix product may round equal vectors differently.
                    score = (exact[left] * q[i].astype(np.float64)).sum(1)
                    size = copies[left]
                    place = np.repeat(first[left] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    score = np.repeat(score, size)
                    other = own[place] != rows[i]
                    place, score = place[other], score[other]
                    best = np.lexsort((ids[place], -score))[:k]
                    asked.append(np.full(len(best), i))
                    found.append(ids[place[best]])
                    scores.append(score[best])
        asked = np.concatenate(asked)
        return pd.DataFrame({"query_row": queries["row"].to_numpy()[asked], "query_id": queries["id"].to_numpy()[asked],
                             "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    keys = ["list", "chunk", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, result)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = tables.read(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
