"""URL filters with dates: each capture is judged by the list entries active when it was fetched.

Lists change over time. Their dated entries become validity intervals, and captures join the
intervals of their host, its parent domains and their path's folders as of the time of fetching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``list, rule, valid_from, valid_to`` in which each rule is on its list.

    ``entries`` has ``list, rule, listed`` (true when added, false when removed) and ``changed_at``.
    ``valid_to`` is exclusive, and NULL while the rule stays listed. Of entries for the same moment
    a removal counts. Repeated entries change nothing; entries with a NULL count for nothing.
    """
    moments = entries.dropna(subset=["list", "rule", "listed", "changed_at"]).groupBy(
        "list", F.lower("rule").alias("rule"), F.col("changed_at").alias("valid_from")).agg(F.min("listed").alias("listed"))
    later = Window.partitionBy("list", "rule").orderBy("valid_from")
    return moments.withColumn("valid_to", F.lead("valid_from").over(later)).where("listed").drop("listed")


def host(url: Column) -> Column:
    """Lower-case host without user and port; NULL if the address has none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", F.rtrim(found, F.lit(".")))


def rules_for(url: Column) -> Column:
    """All rules that would match an address: its host, each parent domain, and the host with each
    folder of the path. Empty for an address without a host."""
    name = host(url)
    labels = F.split(name, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda f: f != "")
    prefixes = F.transform(folders, lambda _, i: F.concat(name, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.when(name.isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, prefixes)))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``matches`` to every capture.

    ``matches`` lists the active entries that apply, as ``list:rule`` in order. A capture without a
    time or host matches nothing. Repeated captures stay; other columns pass through.
    """
    numbered = captures.select(F.struct(*captures.columns).alias("capture"), F.monotonically_increasing_id().alias("row"))
    rows = numbered.select("capture", "row", F.col(f"capture.{fetched_at}").alias("at"),
                           F.explode_outer(rules_for(F.col(f"capture.{url}"))).alias("rule"))
    # A host may have any share of the captures: the join's partitions can be split, as the
    # matches are only gathered per capture after another exchange.
    active = (F.col("c.rule") == F.col("v.rule")) & (F.col("at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    joined = rows.alias("c").join(validity(entries).alias("v"), active, "left")
    match = F.concat_ws(":", "v.list", "v.rule")
    found = joined.groupBy("row").agg(
        F.first("capture").alias("capture"), F.sort_array(F.collect_set(F.when(F.col("v.list").isNotNull(), match))).alias("matches"))
    return found.select("capture.*", (F.size("matches") > 0).alias("blocked"), "matches")
