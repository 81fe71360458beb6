"""Change log of each delivery's writes, per episode and aggregated per incident."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.times import seconds_between
from alertloom.lifecycle.episodes import ALERT_PARTITION_KEY, History
from alertloom.lifecycle.state import EPISODE_ID, INCIDENT_STRUCT
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import LONG_MIN, Timeline, following


def build_episode_writes(history: History, itemised: bool = False) -> DataFrame:
    """Return one row for each time a delivery opened an episode, updated it or marked it stale.

    Each row has the `incident`, the episode ID, `seq`, `received_at`, and the old and new status
    and datacenter. Sweep rows also have the sender's token in `swept_by`.

    Stored episodes that share a key are updated together. Unless `itemised` is set, they are
    aggregated into rows with a null episode ID and their count in `episodes`.
    """
    write_dfs = [_new_episode_writes(history.steps), _sweep_writes(history.episodes)]
    if "stored" in history.episodes.columns:
        write_dfs.append(_stored_episode_writes(history, itemised))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), write_dfs
    )


def _new_episode_writes(steps: DataFrame) -> DataFrame:
    return steps.where(
        f"episode.seq > {LONG_MIN} AND (differs OR seq = episode.seq)"
    ).selectExpr(
        "incident",
        "episode.seq AS opened_seq",
        "episode.pos AS opened_pos",
        "seq",
        "received_at",
        "IF(seq = episode.seq, NULL, old_status) AS old_status",
        "status AS new_status",
        "IF(seq = episode.seq, NULL, old_datacenter) AS old_datacenter",
        "details.datacenter AS new_datacenter",
        "1L AS episodes",
    )


def _sweep_writes(episodes: DataFrame) -> DataFrame:
    return episodes.where("sweep IS NOT NULL").selectExpr(
        "incident",
        *EPISODE_ID,
        "sweep.seq",
        "sweep.received_at",
        "swept_status AS old_status",
        "status AS new_status",
        "datacenter AS old_datacenter",
        "datacenter AS new_datacenter",
        "1L AS episodes",
        "sweep.token AS swept_by",
    )


def _stored_episode_writes(history: History, itemised: bool) -> DataFrame:
    """Return the writes to stored episodes.

    A key's first step is compared with each stored episode individually. Later steps affect
    them all in the same way.
    """
    observed = history.episodes.where(
        f"stored IS NOT NULL AND last_seq > {LONG_MIN}"
    ).selectExpr(
        *ALERT_PARTITION_KEY,
        *EPISODE_ID,
        "last_seq",
        "stored",
        "stored.details.datacenter",
        "1L AS episodes",
    )
    later_targets = observed
    if not itemised:
        later_targets = observed.groupBy(
            *ALERT_PARTITION_KEY, "last_seq", "datacenter"
        ).agg(F.expr("count(*) AS episodes"))
    targets = observed.selectExpr("*", "true AS follows_stored").unionByName(
        later_targets.selectExpr("*", "false AS follows_stored"),
        allowMissingColumns=True,
    )
    matches_stored = """follows_stored AND status = stored.status
        AND description <=> stored.description
        AND (status != 'firing' OR (details = stored.details AND stored.ends_at IS NULL))"""
    return (
        history.steps.where(
            f"episode.seq = {LONG_MIN} AND seq > {LONG_MIN} AND differs"
        )
        .transform(lookup, targets, [*ALERT_PARTITION_KEY, "follows_stored"])
        .where(f"seq <= last_seq AND NOT ({matches_stored})")
        .selectExpr(
            "incident",
            *EPISODE_ID,
            "seq",
            "received_at",
            "IF(follows_stored, stored.status, old_status) AS old_status",
            "status AS new_status",
            "IF(fired_before, old_datacenter, datacenter) AS old_datacenter",
            "IF(details IS NULL, datacenter, details.datacenter) AS new_datacenter",
            "episodes",
        )
    )


def status_transitions(history: History) -> DataFrame:
    """Return one row per episode opening or status change, with the delivery that caused it."""
    is_candidate = "follows_stored OR seq = episode.seq OR status != old_status"
    writes = build_episode_writes(
        History(history.steps.where(is_candidate), history.episodes), itemised=True
    )
    return writes.where("NOT old_status <=> new_status").selectExpr(
        "seq", *EPISODE_ID, "received_at AS changed_at", "old_status", "new_status"
    )


def comebacks(history: History, incidents: DataFrame) -> DataFrame:
    """Return swept episodes whose alert later opened another episode with the same start time."""
    occurrence_key = [*ALERT_PARTITION_KEY, "starts_at"]
    sweep_events = history.episodes.where("sweep IS NOT NULL").selectExpr(
        *occurrence_key, *EPISODE_ID, "sweep", "sweep.seq", "true AS is_sweep"
    )
    open_events = history.steps.where(
        f"seq = episode.seq AND seq > {LONG_MIN}"
    ).selectExpr(
        *ALERT_PARTITION_KEY,
        "episode.starts_at",
        "seq",
        "struct(seq, received_at) AS opening",
        "false AS is_sweep",
    )
    events = sweep_events.unionByName(open_events, allowMissingColumns=True)
    return (
        Timeline.of(events, occurrence_key, ["seq", "is_sweep", "alert_id"])
        .scan(back=following("opening"))
        .rows.where("is_sweep AND back IS NOT NULL")
        .transform(lookup, incidents.selectExpr(INCIDENT_STRUCT, "token"), "incident")
        .select(
            *EPISODE_ID,
            "incident.*",
            "external_url",
            "identifier",
            *exprs("seq AS stale_seq", "back.seq AS return_seq"),
            seconds_between("sweep.received_at", "back.received_at").alias(
                "hidden_seconds"
            ),
            F.expr("NOT token <=> sweep.token AS foreign_sweep"),
        )
    )


def aggregate_incident_changes(
    writes: DataFrame, route_intervals: DataFrame
) -> DataFrame:
    """Aggregate the output of `build_episode_writes` per delivery and incident.

    Returns `episodes_changed`, `firing_delta` and `needs_revision`. The webhook that opens an
    incident does not trigger a revision. A snapshot sweeps the incidents of every receiver, but
    only revises those routed from its own token, according to `route_intervals`.
    """
    firing_delta = "int(new_status = 'firing') - int(old_status <=> 'firing')"
    writes = writes.withColumnRenamed("swept_by", "token")
    sweep_writes = lookup(
        writes.where("token IS NOT NULL"),
        route_intervals,
        ["token", "incident"],
        "left",
    )
    needs_revision = "IF(token IS NULL, NOT seq <=> incident.incident_seq, (seq < until_seq) IS TRUE)"
    return (
        sweep_writes.unionByName(
            writes.where("token IS NULL"), allowMissingColumns=True
        )
        .groupBy("incident", "seq", "received_at")
        .agg(
            *exprs(
                "sum(episodes) AS episodes_changed",
                f"sum(episodes * ({firing_delta})) AS firing_delta",
                f"bool_or({needs_revision}) AS needs_revision",
            )
        )
    )
