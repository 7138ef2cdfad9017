"""Sessionization: group consecutive events that are at most an inactivity gap apart.

All events in a time slot as long as the gap belong to the same session. Events are therefore
pre-aggregated per slot, so the window that merges slots processes at most one row per key and slot,
even for hot keys.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, make_dt_interval, when

from mentionlake.functions.times import time_bucket


def aggregate_time_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Compute `first_time`, `last_time` and `aggregates` per key and `slot`. Supports streaming."""
    return events.groupBy(*keys, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *aggregates
    )


def label_sessions(slots: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add `session_start` to the output of `aggregate_time_slots`.

    Events exactly `gap` apart belong to the same session.
    """
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    idle_time = col("first_time") - lag("last_time").over(slot_window)
    start_marker = when(
        idle_time <= make_dt_interval(secs=lit(int(gap.total_seconds()))), None
    )
    marked_slots = slots.withColumn(
        "session_start", start_marker.otherwise(col("first_time"))
    )
    return marked_slots.withColumn(
        "session_start", F.max("session_start").over(slot_window)
    )
