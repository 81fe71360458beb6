"""Find the snapshot that expires an alert once its source stops reporting it.

Snapshots are numbered per source, and each delivery is annotated with the count of preceding
snapshots. The snapshots that omit an alert then form an index range between two of its
observations, which avoids joining alerts to every snapshot they are missing from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertloom.functions.times import MINUTE
from alertloom.operators.lookups import lookup
from alertloom.operators.ranges import RangeMaxIndex
from alertloom.operators.timeline import Timeline, running_sum
from alertloom.sources.workspace import stage

# A missing alert is not expired if it started at most this long before the snapshot was received.
GRACE_PERIOD = 5 * MINUTE

# End of an episode's grace period, in epoch microseconds.
GRACE_END_EXPR = f"unix_micros(starts_at) + {GRACE_PERIOD}"


def count_snapshots(
    deliveries: DataFrame, at_most: int | None = None, stored: bool = False
) -> DataFrame:
    """Add running snapshot counts per source: `snapshots_before` and `snapshots_through`.

    See `Timeline.of` for `at_most` and `stored`.
    """
    return stage(
        Timeline.of(deliveries, ["external_url"], ["seq"], at_most, stored)
        .scan(snapshots_through=running_sum("int(kind = 'snapshot')"))
        .derive(snapshots_before="snapshots_through - int(kind = 'snapshot')")
        .rows
    )


class SweepIndex:
    """An index of each source's snapshot arrival times, which need not be monotonic in `seq`.

    `snapshot_counts` is the result of `count_snapshots`. `max_snapshots` is the largest snapshot
    count of any source, and is computed if not provided.
    """

    def __init__(
        self, snapshot_counts: DataFrame, max_snapshots: int | None = None
    ) -> None:
        self._snapshots = snapshot_counts.where("kind = 'snapshot'").selectExpr(
            "external_url",
            "snapshots_before AS rank",
            "struct(seq, received_at, token) AS sweep",
        )
        if max_snapshots is None:
            max_snapshots = self._snapshots.selectExpr(
                "coalesce(max(rank) + 1, 0)"
            ).first()[0]
        self._arrivals = RangeMaxIndex(
            self._snapshots,
            "external_url",
            "unix_micros(sweep.received_at)",
            max_snapshots,
        )

    def latest_arrival(self, df: DataFrame, stop: str, name: str) -> DataFrame:
        """Add the latest arrival time among the snapshots after each row and before rank `stop`."""
        return self._arrivals.highest(df, "snapshots_through", stop, name)

    def first_after_grace(self, episodes: DataFrame) -> DataFrame:
        """Inner-join each episode to the first later snapshot past its grace period, as `sweep`."""
        matched = self._arrivals.first_above(
            episodes, "snapshots_through", GRACE_END_EXPR, "rank"
        )
        return lookup(matched, self._snapshots, ["external_url", "rank"]).drop("rank")
