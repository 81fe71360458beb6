"""Grant leases over ordered rows: a row holds the lease until a later clock exceeds its expiry.

This models rate limiting (an accepted event blocks others for a while) and age-based alert
expiry. The current holder depends on the previous holder, a recurrence that no window function
can express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.operators.graphs import find_reachable_nodes
from alertloom.operators.ranges import RangeMaxIndex
from alertloom.operators.timeline import (
    LONG_MAX,
    WindowAggregate,
    Timeline,
    preceding_max,
    latest,
    running_sum,
)
from alertloom.sources.workspace import stage

# The indices in `_rows` at which the lease holder changes. Appending to an array copies it, so
# the indices are buffered in small chunks first.
_HANDOVERS = """aggregate(
    sequence(0, size(_rows) - 1),
    struct(bigint(NULL) AS expires, cast(array() AS array<int>) AS recent,
        cast(array() AS array<array<int>>) AS older),
    (held, at) -> CASE
        WHEN _rows[at].row.clock <= held.expires THEN held
        WHEN size(held.recent) < 256 THEN struct(_rows[at].row.claim.expires AS expires,
            held.recent || array(at) AS recent, held.older AS older)
        ELSE struct(_rows[at].row.claim.expires AS expires,
            array(at) AS recent, held.older || array(held.recent) AS older)
    END,
    held -> flatten(held.older) || held.recent)"""

# Pairs each row with the claim from the latest handover at or before it.
_ROWS_WITH_HOLDER = """flatten(transform(_handovers, (at, number) -> transform(
    sequence(at, coalesce(get(_handovers, number + 1), size(_rows)) - 1),
    place -> struct(_rows[place].row AS _row, _rows[at].row.claim AS holder))))"""


def grant_leases(timeline: Timeline) -> DataFrame:
    """Return the timeline's rows with `holder`, the claim that holds the lease after each row.

    Every row must have a bigint `clock` and a struct `claim` with a bigint field `expires`, all
    non-null. A key's first row acquires the lease; a later row acquires it if its clock is
    greater than the holder's expiry. Clocks need not be monotonic.
    """
    regular_keys, skewed_keys = timeline.split()
    granted = _grant_sequentially(_flag_guaranteed_grants(regular_keys))
    if skewed_keys:
        ranked = _flag_guaranteed_grants(skewed_keys, _rank=running_sum("1"))
        granted = granted.unionByName(_grant_by_pointer_jumping(ranked))
    return granted.drop("_sure")


def _flag_guaranteed_grants(
    timeline: Timeline, **extra_aggs: WindowAggregate
) -> Timeline:
    """Add `_sure` to flag guaranteed grants: rows whose clock exceeds every earlier expiry."""
    scanned = timeline.scan(_sure=preceding_max("claim.expires"), **extra_aggs)
    return scanned.derive(_sure="coalesce(clock > _sure, true)")


def _grant_sequentially(timeline: Timeline) -> DataFrame:
    """Grant leases for single-slice keys by folding from each guaranteed grant until the next."""
    sortable_row = F.struct(
        F.struct(*timeline.order), F.struct(*timeline.rows.columns).alias("row")
    )
    return (
        timeline.scan(_stretch=running_sum("int(_sure)"))
        .rows.groupBy(*timeline.keys, "_stretch")
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("_rows"))
        .selectExpr(
            "_rows", f"IF(size(_rows) = 1, array(0), {_HANDOVERS}) AS _handovers"
        )
        .selectExpr(f"inline({_ROWS_WITH_HOLDER})")
        .select("_row.*", "holder")
    )


def _grant_by_pointer_jumping(timeline: Timeline) -> DataFrame:
    """Grant leases for keys of any size. The rows must have a 1-based `_rank`.

    Each row independently finds its successor, the row that would acquire the lease from it. The
    actual holders are the rows reachable along these edges from the guaranteed grants. An edge
    to a guaranteed grant is redundant, so only rows directly before a non-guaranteed row search.
    """
    node_expr = f"struct(struct({', '.join(timeline.keys)}) AS key, _rank - 1 AS rank)"
    timeline = timeline.derive(_node=node_expr).transform(stage)
    ranked = timeline.rows
    nodes = ranked.selectExpr(
        "_node.*", "claim.expires", f"IF(_sure, {LONG_MAX}, clock) AS clock"
    )
    clock_index = RangeMaxIndex(
        nodes, "key", "clock", longest=ranked.agg(F.max("_rank")).first()[0] or 0
    )
    search_ranks = ranked.where("NOT _sure").selectExpr(
        "_node.key", "_node.rank - 1 AS rank"
    )
    queries = nodes.join(search_ranks, ["key", "rank"], "semi")
    edges = clock_index.first_above(
        queries, "rank + 1", "expires", "successor"
    ).selectExpr("struct(key, rank) AS node", "struct(key, successor AS rank) AS next")
    reachable = find_reachable_nodes(
        ranked.where("_sure").selectExpr("_node AS node"), edges
    )
    holders = reachable.selectExpr("node AS _node", "true AS _holds")
    return (
        timeline.transform(lambda df: stage(df.join(holders, "_node", "left")))
        .scan(holder=latest("IF(_holds, claim, NULL)"))
        .rows.drop("_rank", "_node", "_holds")
    )
