"""Gap-based sessionization that avoids sorting all of a key's events in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.times import time_bucket
from alertloom.operators.lookups import lookup


def merge_intervals(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add `session`, the start time of the session containing each interval (first_at, last_at).

    Intervals share a session if they overlap or are at most `gap` microseconds apart. They must be
    pre-aggregated to about one interval per `gap` of time, so that the number per key is bounded
    by the time range rather than the event count.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.unix_micros("first_at") - F.unix_micros(prev_max_end) <= gap
    return intervals.withColumn(
        "session", F.when(within_gap, None).otherwise(F.col("first_at"))
    ).withColumn("session", F.max("session").over(window))


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Add `session`, the session start time. A gap of over `gap` microseconds starts a new one.

    Events in one bucket of width `gap` always share a session, so only buckets need sorting. The
    keys must not be null.
    """
    bucketed = events.withColumn("_bucket", time_bucket(time_col, gap))
    intervals = bucketed.groupBy(*keys, "_bucket").agg(
        *exprs(f"min({time_col}) AS first_at", f"max({time_col}) AS last_at")
    )
    sessions = merge_intervals(intervals, keys, gap).select(*keys, "_bucket", "session")
    return lookup(bucketed, sessions, [*keys, "_bucket"]).drop("_bucket")
