"""Standalone lifecycle steps that treat the stored routes and incidents as read-only.

Use these for backfills and what-if runs that apply a single type of change. To open and close
incidents while processing the feed, use `replay.Replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE, ALERT_KEY, IS_OPEN
from alertloom.functions.text import union_tags, with_firing_tag
from alertloom.lifecycle.episodes import DETAILS, track_episodes
from alertloom.lifecycle.state import to_state_alerts
from alertloom.lifecycle.sweeps import SweepIndex
from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage

_STORED_INCIDENT_STRUCT = (
    "struct(incident_id, bigint(NULL) AS incident_seq) AS incident"
)

_ROUTE_STATE_EXPR = """CASE
    WHEN closed IS NULL THEN 'missing'
    WHEN deleted_at IS NOT NULL THEN 'deleted'
    WHEN closed THEN 'closed'
    ELSE 'open'
END"""


def with_route_state(routes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `route_state` and the incident's `created_at` (null if deleted) to each route."""
    incident_states = incidents.select(
        "incident_id", "closed", "deleted_at", "created_at"
    )
    return routes.join(incident_states, "incident_id", "left").selectExpr(
        *routes.columns,
        f"{_ROUTE_STATE_EXPR} AS route_state",
        "IF(deleted_at IS NULL, created_at, NULL) AS created_at",
    )


def join_routes(
    observations: DataFrame, routes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join observations to routes on `token` and `route_name`."""
    routes_by_name = routes.withColumnRenamed("alertname", "route_name")
    return lookup(observations, routes_by_name, ["token", "route_name"], how)


def filter_open_incidents(df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Keep the rows whose incident is open. The history of all other incidents is immutable."""
    return lookup(df, incidents.where(IS_OPEN), "incident_id", "semi")


def merge_firing(alerts: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert firing alerts into the active episodes and add an `outcome` column.

    An alert is firing in a delivery if its first observation there is. The latest such observation
    supplies the values, including nulls, and the earliest supplies `starts_at` for inserts.
    """
    value_columns = ["status", "ends_at", "description", *DETAILS]
    values_expr = f"struct({', '.join(value_columns)})"
    updates = stage(
        observations.groupBy("seq", *ALERT_KEY)
        .agg(
            *exprs(
                f"min_by({values_expr}, pos) AS sent",
                "min_by(starts_at, pos) AS starts_at",
            )
        )
        .where("sent.status = 'firing'")
        .groupBy(*ALERT_KEY)
        .agg(
            *exprs("max_by(sent, seq) AS sent", "min_by(starts_at, seq) AS first_start")
        )
    )
    outcome_expr = f"""CASE
        WHEN alert_id IS NULL THEN 'inserted'
        WHEN sent != {values_expr} THEN 'updated'
        ELSE 'unchanged'
    END"""
    # Spark cannot split a skewed key in a full outer join, so union a left join and an anti join.
    active = alerts.where(IS_ACTIVE)
    unmatched = updates.join(active.select(*ALERT_KEY).distinct(), ALERT_KEY, "anti")
    matched = lookup(active, updates, ALERT_KEY, "left")
    merged = matched.unionByName(unmatched, allowMissingColumns=True).withColumns(
        {
            "outcome": F.expr(outcome_expr),
            "starts_at": F.coalesce("starts_at", "first_start"),
            **{
                name: F.expr(f"IF(sent IS NULL, {name}, sent.{name})")
                for name in value_columns
            },
        }
    )
    ended = alerts.where(f"NOT {IS_ACTIVE}").withColumn("outcome", F.lit("unchanged"))
    return ended.unionByName(merged.drop("sent", "first_start"))


def merge_endings(alerts: DataFrame, observations: DataFrame) -> DataFrame:
    """Apply silences and resolutions to active episodes. `changed_seq` is the last write."""
    # Firing observations are no-ops here, but still take part in per-delivery deduplication.
    updates = observations.withColumn("status", F.expr("nullif(status, 'firing')"))
    active = to_state_alerts(alerts.where(IS_ACTIVE)).selectExpr(
        "*", _STORED_INCIDENT_STRUCT
    )
    episodes = track_episodes(
        updates.selectExpr("*", _STORED_INCIDENT_STRUCT), active
    ).episodes
    merged = episodes.selectExpr(
        "*",
        "incident.incident_id",
        "IF(status = 'resolved', last_seq, silenced_seq) AS changed_seq",
    )
    return alerts.where(f"NOT {IS_ACTIVE}").unionByName(
        merged.select(*alerts.columns, "changed_seq"), allowMissingColumns=True
    )


def find_stale(
    alerts: DataFrame, incidents: DataFrame, observations: DataFrame, sweeps: SweepIndex
) -> DataFrame:
    """Find the first snapshot (`stale_seq`) to omit each active episode after its grace period.

    `observations` are the snapshots' routed alerts, used only to detect missing alerts.
    `foreign_sweep` is true if the snapshot was sent to a receiver other than the incident's.
    """
    # Treat active alerts as suppressed, which keeps an episode active without opening or ending one.
    heartbeats = observations.withColumn(
        "status", F.expr(f"IF({IS_ACTIVE}, 'suppressed', NULL)")
    )
    active = to_state_alerts(alerts.where(IS_ACTIVE)).selectExpr(
        "*", _STORED_INCIDENT_STRUCT
    )
    episodes = track_episodes(
        heartbeats.selectExpr("*", _STORED_INCIDENT_STRUCT), active, sweeps
    ).episodes
    episode_sweeps = episodes.select(
        "alert_id", "incident.incident_id", "stored.status", "sweep"
    )
    return (
        lookup(
            episode_sweeps,
            incidents.select("incident_id", "token", "closed"),
            "incident_id",
            "left",
        )
        .withColumn("sweep", F.expr("IF(NOT closed, sweep, NULL)"))
        .selectExpr(
            "alert_id",
            "incident_id",
            "IF(sweep IS NULL, status, 'stale') AS status",
            "sweep.seq AS stale_seq",
            "sweep IS NOT NULL AND NOT sweep.token <=> token AS foreign_sweep",
        )
    )


def merge_tags(
    incidents: DataFrame, episode_summary: DataFrame, webhooks: DataFrame
) -> DataFrame:
    """Compute each incident's target `tags`, and those `added` to or `removed` from the stored set.

    Tags accumulate from the routed `webhooks` and from the datacenters in `episode_summary`.
    Only the firing tag is ever removed.
    """
    webhook_tags = (
        webhooks.selectExpr("incident_id", "explode(tags) AS tag")
        .groupBy("incident_id")
        .agg(F.expr("collect_set(tag) AS sent"))
    )
    merged_tags = with_firing_tag(
        union_tags("stored", "sent", "datacenters"), F.expr("firing_count > 0")
    )
    return (
        incidents.select("incident_id", union_tags("tags").alias("stored"))
        .join(webhook_tags, "incident_id", "left")
        .join(episode_summary, "incident_id", "left")
        .withColumn("tags", merged_tags)
        .selectExpr(
            "incident_id",
            "tags",
            "array_except(tags, stored) AS added",
            "array_except(stored, tags) AS removed",
        )
    )
