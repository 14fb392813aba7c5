"""Near-duplicate vectors: sign hashing proposes pairs, exact cosines decide, and links form groups.

Each of several hash tables notes on which side of some random hyperplanes a vector lies. Vectors at
a small angle agree on all hyperplanes of a table with known probability, so the number of tables
follows from the recall wanted. Only vectors that meet in a bucket are compared, and equal vectors are
compared once. Tasks add up links and join vectors into groups as they compare, so no list of all
pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.operators.graph import connected_components
from kontor.session import ship_package

#: Buckets with more vectors are cut into chunks, and each pair of chunks is compared on its own.
BUCKET_ROWS = 2048
#: Groups from this size on are compared by one matrix product each.
PRODUCT_ROWS = 32
SEED = 7


def table_count(bits: int, least: float, recall: float) -> int:
    """Tables of ``bits`` hyperplanes in which a pair of cosine ``least`` meets at least once with
    probability ``recall``."""
    meets = (1 - math.acos(min(1.0, max(-1.0, least))) / math.pi) ** bits
    return 1 if meets >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meets))


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Rows of equal-length vectors scaled to length one. Dividing by the largest component first
    keeps the squares of very large and very small components in range."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values ** 2).sum(1, keepdims=True))


def sides(units: np.ndarray, hash_tables: int, bits: int) -> np.ndarray:
    """For each vector and table, the sides of the table's hyperplanes as bits of one integer."""
    size = units.shape[1]
    planes = np.random.default_rng([SEED, size]).standard_normal((size, hash_tables * bits))
    above = (units @ planes > 0).reshape(len(units), hash_tables, bits)
    return above @ (1 << np.arange(bits, dtype=np.int64))


def near_pairs(units: np.ndarray, group: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same group whose cosine is ``least`` or more, in portions. Rows of a
    group follow each other."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    for start, size in zip(starts[sizes >= PRODUCT_ROWS], sizes[sizes >= PRODUCT_ROWS]):
        for at in range(start, start + size, 256):
            i, j = np.nonzero(units[at:min(at + 256, start + size)] @ units[at:start + size].T >= least)
            yield at + i[i < j], at + j[i < j]
    first = np.flatnonzero(np.repeat(sizes < PRODUCT_ROWS, sizes))
    for apart in range(1, PRODUCT_ROWS):
        first = first[first + apart < len(group)]
        first = first[group[first] == group[first + apart]]
        near = np.einsum("ij,ij->i", units[first], units[first + apart]) >= least
        yield first[near], first[near] + apart


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest row that the links ``a``-``b`` lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_of_groups(rows: pa.Table, group: np.ndarray, least: float) -> pa.RecordBatch:
    """Links within groups of rows: per linked row, the weight of its links found here and the
    smallest row of its part of the group."""
    sides_of = rows["sides"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    number, own = rows["table"].to_numpy(), rows["own"].to_numpy()
    across = rows["low"].to_numpy() != rows["high"].to_numpy()
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    units = unit_vectors(rows["v"].combine_chunks())
    earlier = np.arange(sides_of.shape[1])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for x, y in near_pairs(units, group, least):
        # Rows of one chunk meet in that chunk's own cell alone, and a pair counts in the first
        # table where it meets.
        met = ((sides_of[x] == sides_of[y]) & (earlier < number[x][:, None])).any(1) | (across[x] & (own[x] == own[y]))
        a.append(x[~met])
        b.append(y[~met])
    a, b = np.concatenate(a), np.concatenate(b)
    weight = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    linked = np.flatnonzero(weight)
    root = local_roots(len(rows), a, b)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(weight[linked].astype(np.int64))],
        ["node", "root", "links"])


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more, and group linked ones.

    Returns one row per input row: ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key reachable) and ``kept`` (whether the row's key is that one). No
    pair below ``least`` is linked; a pair at exactly ``least`` is found with probability ``recall``,
    closer ones more surely, equal vectors always.

    A NULL label or vector, a zero vector and one with NULL or non-finite components link with
    nothing. Vectors of different lengths never link. Rows that share a key count as different
    vectors and are kept or dropped together; a row with a NULL key is linked like any other, and is
    kept if no linked row has a key. Other columns are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable_vector = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    # Texts of different numbers differ, so equal digests mean equal vectors.
    rows = tables.saved(rows.withColumn("v", F.when(usable_vector & F.col("label").isNotNull(), F.col("v"))).select(
        "id", "label", "v", F.sha2(F.col("v").cast("string"), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    classes = tables.saved(rows.where("v is not null").groupBy("label", "digest").agg(
        F.min("row").alias("node"), F.min("id").alias("lowest"), F.count(F.lit(1)).alias("copies"),
        F.first("v").alias("v")), "distinct-vectors")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    # With as many buckets as vectors of a label, few unrelated ones meet.
    bits = min(60, max(8, math.ceil(math.log2(most))))
    hash_tables = table_count(bits, least, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["v"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                found = sides(unit_vectors(some["v"]), hash_tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(found.tolist(), pa.list_(pa.int64()))], [*some.schema.names, "sides"])

    slim = classes.select("label", "node", "copies", "v", F.size("v").alias("size"))
    slim = tables.saved(slim.mapInArrow(hashed, tables.schema_with(slim, "sides array<long>")),
                        "hashed-vectors")
    placed = slim.select("*", F.posexplode("sides").alias("table", "bucket"))
    bucket = ["label", "size", "table", "bucket"]
    large = tables.saved(placed.groupBy(*bucket).count().where(F.col("count") > BUCKET_ROWS), "large-buckets")
    chunks = F.coalesce(F.ceil(F.col("count") / BUCKET_ROWS), F.lit(1))
    cells = placed.join(large, bucket, "left").withColumns(
        {"own": F.pmod(F.xxhash64("node"), chunks), "other": F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))})
    cells = cells.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    cell = [*bucket, "low", "high"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []

        def starts(rows: pa.Table) -> np.ndarray:
            changed = np.zeros(max(len(rows) - 1, 0), bool)
            for name in cell:
                column = rows[name].combine_chunks()
                changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            return np.r_[0, np.flatnonzero(changed) + 1]

        def complete(rows: pa.Table, at: np.ndarray) -> Iterator[pa.RecordBatch]:
            group = np.repeat(np.arange(len(at)), np.diff(np.r_[at, len(rows)]))
            sizes = rows["size"].to_numpy()
            for size in np.unique(sizes):
                yield _links_of_groups(rows.filter(pa.array(sizes == size)), group[sizes == size], least)

        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch])
            at = starts(rows)
            # The last group may go on in the next batch.
            if at[-1]:
                yield from complete(rows[:at[-1]], at[:-1])
            rest = rows[at[-1]:].to_batches()
        if rest:
            rows = pa.Table.from_batches(rest)
            yield from complete(rows, np.zeros(1, np.int64))

    found = tables.saved(
        cells.select(*cell, "own", "node", "copies", "v", "sides").repartition(*cell).sortWithinPartitions(*cell)
        .mapInArrow(compared, "node long, root long, links long"), "vector-links")
    groups = connected_components(found, "node", "root")
    linked = classes.select("label", "digest", "node", "lowest", "copies") \
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left") \
        .where("copies > 1 or links is not null") \
        .select("label", "digest", "lowest", F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = tables.saved(linked, "linked-vectors")
    # Written first, so that Spark can split the rows of a very large group in both joins.
    lowest = tables.saved(linked.groupBy("component").agg(F.min("lowest").alias("component_id")), "vector-groups")
    linked = tables.saved(linked.join(lowest, "component").select("label", "digest", "n_links", "component_id"),
                          "grouped-vectors")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "label", "digest").join(linked, ["label", "digest"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label."""
    return near_duplicate_vectors(tables.read(spark, tables_dir, "embeddings"))
