"""Joining events to the state that held when they happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_state_at(events: DataFrame, states: DataFrame, key: str, at: str, state_key: str, since: str,
                  columns: Sequence[str]) -> DataFrame:
    """Every event once, with ``columns`` of the state its key had at time ``at``: the state of that
    key with the latest ``since`` at or before it. Events before the first state, and events without
    a time, take the first. Events of a key without states, or without a key, get NULL.

    Events and states are merged into one stream in time order, in which each event takes the last
    state before it. The stream is cut by key and day, so a key with very many events is spread over
    as many tasks as it has days; each such piece starts with the state carried over from the days
    before. No key should have two states with one ``since``.
    """
    state = F.struct(*(F.col(c).alias(c) for c in columns))
    no_state = F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType)
    happened = events.select(F.col(key).alias("key"), F.to_date(at).alias("day"), F.col(at).alias("time"),
                             F.lit(2).alias("kind"), no_state.alias("state"), F.struct("*").alias("event"))
    no_event = F.lit(None).cast(happened.schema["event"].dataType).alias("event")
    held = states.select(F.col(state_key).alias("key"), F.to_date(since).alias("day"), F.col(since).alias("time"),
                         F.lit(1).alias("kind"), state.alias("state"))
    # One row per key and day with events, before everything else of that day.
    starts = happened.select("key", "day").distinct().select(
        "key", "day", F.col("day").cast("timestamp_ntz").alias("time"), F.lit(0).alias("kind"), no_state.alias("state"))
    so_far = Window.partitionBy("key").orderBy(F.col("time").asc_nulls_first(), "kind")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = F.coalesce(F.last("state", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)),
                         F.first("state", ignorenulls=True).over(whole))
    starts = starts.unionByName(held).withColumn("state", carried).where("kind = 0").withColumn(
        "time", F.lit(None).cast("timestamp_ntz"))
    stream = happened.unionByName(held.unionByName(starts).withColumn("event", no_event))
    of_day = Window.partitionBy("key", "day").orderBy(F.col("time").asc_nulls_first(), "kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return stream.withColumn("state", F.last("state", ignorenulls=True).over(of_day)).where("kind = 2") \
        .select("event.*", *(F.col("state")[c].alias(c) for c in columns))
