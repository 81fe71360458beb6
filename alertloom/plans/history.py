"""Read-only jobs that replay the feed to reconstruct incident and alert history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE, ROUTE_KEY
from alertloom.functions.text import union_tags
from alertloom.lifecycle.changes import comebacks, status_transitions
from alertloom.lifecycle.episodes import track_episodes
from alertloom.lifecycle.feed import Feed
from alertloom.lifecycle.incidents import assign
from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.revisions import classify
from alertloom.lifecycle.routing import HEADER_COLUMNS, Routing
from alertloom.lifecycle.state import ALERT_COLUMNS, Site, stored_state
from alertloom.lifecycle.summaries import summarise_episodes
from alertloom.operators.lookups import lookup
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.deliveries import (
    WEBHOOKS_AND_CONTROLS,
    ParseDepth,
    filter_by_kind,
    dedupe_deliveries,
    read_accepted,
)
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage


def list_firing_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open, firing incidents with their firing alert counts and datacenters.

    Uses only webhooks and close events. Deliveries before a route's last close cannot affect the
    result, so they are filtered out before the replay. This leaves one incident per route.
    """
    tables = Tables(spark, data_dir)
    raw = filter_by_kind(tables.deliveries, WEBHOOKS_AND_CONTROLS)
    feed = Feed.of(raw, Site.of(tables).receivers, ParseDepth.KEYS)
    closes = feed.accepted.where("action = 'close'")
    last_closes = closes.groupBy(*ROUTE_KEY).agg(F.expr("max(seq) AS last_close"))
    current_webhooks = (
        lookup(feed.accepted, last_closes, ROUTE_KEY, "left")
        .where("kind = 'webhook' AND (seq < last_close) IS NOT TRUE")
        .select(*HEADER_COLUMNS, "category_id")
    )
    routing = Routing.of(current_webhooks, at_most=feed.busiest)
    episodes = track_episodes(
        routing.observations(feed.accepted), at_most=feed.busiest
    ).episodes
    summary = summarise_episodes(episodes, "incident")
    return routing.openings.join(
        summary.where("firing_count > 0"), "incident"
    ).selectExpr(
        "seq AS incident_seq",
        *ROUTE_KEY,
        "category_id",
        "received_at AS created_at",
        "firing_count",
        "datacenters",
    )


def replay_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each route's webhooks into incidents at close events, linking each to the previous."""
    routing = Routing(
        stage(_route_envelopes(Tables(spark, data_dir), "external_url").rows)
    )
    webhook_stats = (
        routing.rows.where("kind = 'webhook' AND incident IS NOT NULL")
        .groupBy("incident")
        .agg(
            *exprs(
                "count(*) AS webhook_count",
                "count(DISTINCT external_url) AS source_count",
            )
        )
    )
    return (
        routing.openings.join(webhook_stats, "incident")
        .join(routing.closings, "incident", "left")
        .selectExpr(
            "seq AS incident_seq",
            *ROUTE_KEY,
            "received_at AS created_at",
            "prior.incident.incident_seq AS prev_seq",
            "closed_seq",
            "closed_at",
            "webhook_count",
            "source_count",
        )
    )


def resolve_assignees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the user or group assigned to each incident in the feed, or why it is unassigned."""
    tables = Tables(spark, data_dir)
    openings = _route_envelopes(
        tables, "topic_assignee", "topic_group_assignee"
    ).openings
    return assign(openings, Site.of(tables, settings)).selectExpr(
        "seq AS incident_seq",
        "requested",
        "outcome",
        "assignee_user_id",
        "assignee_group_id",
    )


def drop_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with the incident that was open at its position in the feed.

    Observations are dropped if their route's incident is closed, deleted or not yet opened.
    """
    replay = _replay_on_stored_state(Tables(spark, data_dir), texts=False)
    return replay.routing.observations(replay.feed.accepted).select(
        "seq", "pos", "incident.*", "external_url", "identifier", "status", "starts_at"
    )


def merge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes that the feed inserts or changes, to upsert into a copy of the table.

    `outcome` is inserted or updated. Unlike the full table, this does not grow with the history.
    """
    replay = _replay_on_stored_state(Tables(spark, data_dir))
    episodes = replay.history.alerts
    # Episodes opened by the feed cannot match a stored row, so they skip the comparison.
    updated = episodes.where("opened_seq IS NULL").subtract(
        replay.before.alerts.where(IS_ACTIVE)
    )
    upserts = episodes.where("opened_seq IS NOT NULL").union(updated)
    return upserts.withColumn(
        "outcome", F.expr("IF(alert_id IS NULL, 'inserted', 'updated')")
    )


def replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay only webhooks and close events from an empty state and return the episodes."""
    return _replay_without_snapshots(Tables(spark, data_dir)).history.alerts


def replay_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed from an empty state and return the episodes.

    `stale_seq` identifies the snapshot that marked an episode stale. A stale episode has no end
    time; `stale_at`, the time it was found missing, is the closest approximation.
    """
    tables = Tables(spark, data_dir)
    episodes = Replay.of(tables.deliveries, Site.of(tables)).history.episodes
    return episodes.select("*", "incident.*").selectExpr(
        *ALERT_COLUMNS, "sweep.seq AS stale_seq", "sweep.received_at AS stale_at"
    )


def refresh_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored incidents whose thread needs an edit after the feed, with the new text.

    Only a delivery that changes an episode refreshes the title, body and tags. A repeat
    notification with new annotations does not.
    """
    replay = _replay_on_stored_state(Tables(spark, data_dir), settings)

    def select_metadata(incidents: DataFrame) -> DataFrame:
        return incidents.select(
            "incident_id", "title", "body", union_tags("tags").alias("tags")
        )

    refreshed = select_metadata(
        replace(replay, only="incident_id IS NOT NULL").incidents
    )
    return refreshed.join(
        select_metadata(replay.before.incidents), refreshed.columns, "anti"
    )


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of all episode status changes and the deliveries that caused them."""
    return status_transitions(
        _replay_on_stored_state(Tables(spark, data_dir), texts=False).history
    )


def find_false_stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that reappeared after a snapshot marked them stale, and how long they were hidden.

    They indicate a source that serves several receivers (`foreign_sweep`) or drops alerts.
    """
    replay = _replay_on_stored_state(Tables(spark, data_dir))
    return comebacks(replay.history, replay.unclosed)


def find_changed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that each delivery changed, so that only those are refreshed."""
    return _replay_on_stored_state(Tables(spark, data_dir)).revisions.select(
        "seq", "incident.*", "episodes_changed", "firing_count", "needs_revision"
    )


def classify_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each state-changing webhook by whether it edits the thread or only reloads it."""
    replay = _replay_without_snapshots(Tables(spark, data_dir))
    return classify(replay.revisions, replay.gained_tags, replay.unclosed).select(
        "seq",
        "incident.incident_seq",
        "firing_count",
        "title",
        "title_changed",
        "body_changed",
        "tags_changed",
        "kind",
    )


def throttle_bumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which title changes bump a firing incident, at most once every five minutes."""
    return _replay_without_snapshots(Tables(spark, data_dir)).bumps.select(
        "seq", "incident.incident_seq", "received_at", "bumped", "bumped_at"
    )


def _route_envelopes(tables: Tables, *extra_cols: str) -> Routing:
    """Route webhooks and close events from an empty state, without their alert payloads."""
    deliveries = read_accepted(tables, WEBHOOKS_AND_CONTROLS)
    return Routing.of(
        dedupe_deliveries(deliveries.select(*HEADER_COLUMNS, *extra_cols))
    )


def _replay_on_stored_state(
    tables: Tables, settings: Settings = DEFAULTS, texts: bool = True
) -> Replay:
    site = Site.of(tables, settings)
    return Replay.of(
        tables.deliveries, site, lambda: stored_state(tables, settings), texts
    )


def _replay_without_snapshots(tables: Tables) -> Replay:
    return Replay.of(
        filter_by_kind(tables.deliveries, WEBHOOKS_AND_CONTROLS), Site.of(tables)
    )
