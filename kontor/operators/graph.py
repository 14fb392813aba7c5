"""Connected components of ids linked through pairs or shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import work_root


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the graph whose edges are the (a, b) rows, labelled by their smallest node.

    Alternates two steps until no edge changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones. Long chains halve with each turn, so the number
    of turns grows with the logarithm of the longest chain. Each turn is checkpointed to the shared
    checkpoint folder. Edges with a NULL end link nothing. Returns ``node, component`` for every
    node of an edge between different nodes.
    """
    work_root(edges.sparkSession)
    links = _links(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = links.select(F.col("u").alias("n"), F.col("v").alias("m")).unionByName(
            links.select(F.col("v").alias("n"), F.col("u").alias("m")))
        low = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        links = _links(both.where("m > n").join(low, "n").select(F.col("m").alias("u"), F.col("low").alias("v")))
        low = links.groupBy("u").agg(F.min("v").alias("low"))
        near = links.join(low, "u")
        links = _links(near.select("v", F.col("low").alias("u")).unionByName(
            low.select(F.col("u").alias("v"), F.col("low").alias("u")))).checkpoint()
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def link_components(pairs: DataFrame, node: str, key: str) -> DataFrame:
    """Connected components of nodes that share a key, labelled by their smallest node.

    ``pairs`` holds (node, key) rows; a NULL key links nothing. Each key links its nodes to the
    smallest of them, so there are no more edges than rows. Returns ``node, component`` for every
    node.
    """
    keyed = pairs.where(F.col(key).isNotNull()).select(node, key).distinct()
    lowest = keyed.groupBy(key).agg(F.min(node).alias("__low"))
    found = connected_components(keyed.join(lowest, key), node, "__low").withColumnRenamed("node", node)
    return pairs.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component", node).alias("component"))
