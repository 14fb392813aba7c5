"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Rows are leaves, grouped (for example by source) and ordered by key. No step sorts them. Each group
keeps its keys as a bitmap of 64-bit words, merged map-side, of which only words with a bit exist. A
directory holds the number of keys before each word, built in levels so that no task sees more than
one stretch of it. A row's place among its group's leaves is then a count of bits. Places give rows
their slots in runs of 16, and each level of the tree hashes the slots of its runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm import tables

#: Nodes hashed together are 2 to this power.
RUN_BITS = 4
#: Directory entries counted by one task are 2 to this power.
STRETCH_BITS = 15
#: A word below those of all 64-bit keys, for rows without a key.
NO_KEY_WORD = -(1 << 57) - 1


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields in a row: ``-`` for NULL, else byte count, ``:`` and value as text."""
    def part(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way up, level by level."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: step["siblings"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    def up(node: Column, step: Column) -> Column:
        before, siblings = step["slot"], step["siblings"]
        return F.sha2(F.concat(F.array_join(F.slice(siblings, 1, before), ""), node,
                               F.array_join(F.slice(siblings, before + 1, 1 << RUN_BITS), "")), 256)
    return F.aggregate(path, leaf, up)


def _directory(entries: DataFrame, low: int, high: int) -> DataFrame:
    """Keys of the group before each entry, from the ``keys`` of the entries numbered ``low`` to
    ``high``."""
    stretch = F.shiftright("entry", STRETCH_BITS)
    many = high - low >= 1 << STRETCH_BITS
    order = Window.partitionBy("group", *([stretch] if many else [])).orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("keys").over(order), F.lit(0))
    if not many:
        return entries.select("group", "entry", before.alias("before"))
    above = _directory(entries.groupBy("group", stretch.alias("entry")).agg(F.sum("keys").alias("keys")),
                       low >> STRETCH_BITS, high >> STRETCH_BITS)
    return entries.select("group", "entry", before.alias("own"), stretch.alias("stretch")) \
        .join(above.select("group", F.col("entry").alias("stretch"), "before"), ["group", "stretch"]) \
        .select("group", "entry", (F.col("own") + F.col("before")).alias("before"))


def placed_by_key(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``: how many different keys their ``group`` has below their ``key``."""
    word = F.coalesce(F.shiftright("key", 6), F.lit(NO_KEY_WORD))
    bit = F.coalesce(F.col("key").bitwiseAND(63), F.lit(0)).cast("int")
    own = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    bitmaps = tables.saved(rows.groupBy("group", word.alias("entry")).agg(F.bit_or(own).alias("bits")), "key-bitmaps")
    low, high = bitmaps.agg(F.min("entry"), F.max("entry")).first()
    directory = _directory(bitmaps.select("group", "entry", F.bit_count("bits").cast("long").alias("keys")), low or 0, high or 0)
    ranked = rows.withColumn("entry", word).join(bitmaps.join(directory, ["group", "entry"]), ["group", "entry"])
    return ranked.withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))) \
        .drop("entry", "bits", "before")


def _placed_in_order(groups: DataFrame) -> DataFrame:
    """``groups`` with ``place``: their position in ascending order of ``group``, NULL first."""
    numbered = tables.saved(groups.repartitionByRange("group").sortWithinPartitions("group")
                            .withColumn("number", F.monotonically_increasing_id()), "numbered-groups")
    # One row per writing task comes to the driver to add up the groups before each.
    part, before, offsets = F.shiftright("number", 33), 0, []
    for number, count in sorted(numbered.groupBy(part).count().collect()):
        offsets.append((number, before))
        before += count
    offsets = groups.sparkSession.createDataFrame(offsets, "part long, before long")
    return numbered.withColumn("part", part).join(F.broadcast(offsets), "part") \
        .withColumn("place", F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1)).drop("part", "before", "number")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes`` (``group, place, digest``), until each group has one node. Each
    node has the ``slots`` it was hashed from; a lone node moves up as it is."""
    levels = []
    count = (nodes.agg(F.max("place")).first()[0] or 0) + 1
    slot = F.col("place").bitwiseAND((1 << RUN_BITS) - 1)
    while count > 1 or not levels:
        # Rows that repeat a key meet here; the least digest is the leaf.
        slots = F.array_compact(F.array(*(F.min(F.when(slot == i, F.col("digest"))) for i in range(1 << RUN_BITS))))
        runs = nodes.groupBy("group", F.shiftright("place", RUN_BITS).alias("place")).agg(slots.alias("slots"))
        alone = (F.col("place") == 0) & (F.size("slots") == 1)
        nodes = tables.saved(runs.select("group", "place", "slots", alone.alias("alone"), F.when(
            alone, F.get("slots", F.lit(0))).otherwise(F.sha2(F.array_join("slots", ""), 256)).alias("digest")), "tree-level")
        levels.append(nodes)
        count = -(-count >> RUN_BITS)
    return levels


def _with_path(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the ``path`` to the root, from that of the level above."""
    up = above.select("group", F.col("place").alias("run"), F.col("slots").alias("beside"), F.col("alone").alias("last"),
                      F.col("path").alias("onwards"), *(c for c in ("subroot", "root") if c in above.columns))
    slot = F.col("place").bitwiseAND((1 << RUN_BITS) - 1).cast("int")
    siblings = F.concat(F.slice("beside", F.lit(1), slot), F.slice("beside", slot + 2, F.lit(1 << RUN_BITS)))
    step = F.struct(slot.alias("slot"), siblings.alias("siblings"))
    return nodes.withColumn("run", F.shiftright("place", RUN_BITS)).join(up, ["group", "run"]) \
        .withColumn("path", F.when(F.col("last"), F.col("onwards")).otherwise(F.concat(F.array(step), "onwards"))) \
        .drop("run", "beside", "last", "onwards")


def manifest(rows: DataFrame, leaf: Column, key: str, group: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """The Merkle tree over ``rows``: for each row its ``key``, ``leaf``, ``subroot`` (of its group),
    ``root`` and ``path``, the siblings on the way up as :func:`folded_root` takes them.

    The leaves of a ``group`` stand in ascending order of the integer ``key``. While several nodes
    remain, each 16 in a row are hashed to one, the last run with fewer. The roots of the groups, in
    ascending order of ``group``, are joined in the same way. ``keep`` names further columns to carry
    along.

    NULL is a group of its own and comes first, as does a NULL key. Rows that repeat a key within a
    group share one leaf, the least of theirs, so copies all lead to the root and the other rows do
    not. No rows give no manifest.
    """
    keep = keep or {}
    # As a struct, a NULL group equals itself in joins.
    leaves = tables.saved(rows.select(F.struct(F.col(group).alias("name")).alias("group"), F.col(key).cast("long").alias("key"),
                                      leaf.alias("digest"), F.struct(F.col(key).alias("key"), *(c.alias(n) for n, c in keep.items())).alias("kept")), "leaves")
    leaves = tables.saved(placed_by_key(leaves), "placed-leaves")
    levels = _levels(leaves)
    groups = _placed_in_order(levels[-1].select("group", F.col("digest").alias("subroot")))
    top = groups.select(F.struct(F.lit(0).alias("all")).alias("group"), "place", F.col("subroot").alias("digest"),
                        F.col("group").alias("of"))
    top_levels = _levels(top.select("group", "place", "digest"))
    nodes = top_levels[-1].select("*", F.array().cast("array<struct<slot:int,siblings:array<string>>>").alias("path"),
                                  F.col("digest").alias("root"))
    for below in [*top_levels[-2::-1], top]:
        nodes = _with_path(below, nodes)
    nodes = levels[-1].join(nodes.select(F.col("of").alias("group"), F.col("digest").alias("subroot"), "root", "path"), "group")
    for below in [*levels[-2::-1], leaves]:
        nodes = _with_path(below, nodes)
    return nodes.select(F.col("kept.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path",
                        *(F.col("kept")[n].alias(n) for n in keep))
