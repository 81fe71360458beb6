"""Jobs that run a single lifecycle step against the stored routes. Close events are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.status import IS_OPEN, ROUTE_KEY
from alertloom.lifecycle import merges
from alertloom.lifecycle.incidents import build_new_incidents
from alertloom.lifecycle.state import INCIDENT_STRUCT, Site, stored_state
from alertloom.lifecycle.summaries import summarise_episodes
from alertloom.lifecycle.sweeps import SweepIndex, count_snapshots
from alertloom.operators.lookups import lookup
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.deliveries import (
    WEBHOOKS_AND_SNAPSHOTS,
    SNAPSHOTS,
    WEBHOOKS,
    ParseDepth,
    flatten,
    dedupe_deliveries,
    read_accepted,
)
from alertloom.sources.receivers import decode_routes
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput, stage

_WEBHOOK_DECISION = """CASE
    WHEN route_state = 'open' THEN 'update'
    WHEN status = 'resolved' THEN 'ignore'
    ELSE 'create'
END"""
_SNAPSHOT_OUTCOME = """CASE
    WHEN route_state IS NULL THEN 'unmapped'
    WHEN route_state = 'open' THEN 'routed'
    ELSE 'frozen'
END"""


def route_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each webhook independently as updating an incident, creating one or being ignored."""
    tables = Tables(spark, data_dir)
    return (
        dedupe_deliveries(read_accepted(tables, WEBHOOKS))
        .transform(lookup, _read_route_states(tables), ROUTE_KEY, "left")
        .selectExpr(
            "seq",
            *ROUTE_KEY,
            "incident_id AS routed_incident_id",
            f"{_WEBHOOK_DECISION} AS decision",
        )
    )


def route_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each snapshot alert as routed, unmapped (no route) or frozen (incident not open)."""
    tables = Tables(spark, data_dir)
    observations = flatten(dedupe_deliveries(read_accepted(tables, SNAPSHOTS)))
    return merges.join_routes(
        observations, _read_route_states(tables), "left"
    ).selectExpr(
        "seq",
        "pos",
        "alertname",
        "identifier",
        "status",
        "incident_id",
        f"{_SNAPSHOT_OUTCOME} AS outcome",
    )


def open_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create an incident from the first unresolved webhook of each route with no open incident.

    Writes `incidents`, including the new rows, and the updated `routes`. Returns the new incidents.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir, "open_incidents")
    state = stored_state(tables, settings)
    webhooks = read_accepted(tables, WEBHOOKS).where("NOT status <=> 'resolved'")
    prior_incidents = state.routes.selectExpr(
        *ROUTE_KEY, f"struct({INCIDENT_STRUCT}, created_at) AS prior"
    )
    opening_webhooks = (
        webhooks.groupBy(*ROUTE_KEY)
        .agg(
            F.min_by(F.struct(*webhooks.drop(*ROUTE_KEY).columns), "seq").alias("first")
        )
        .select(*ROUTE_KEY, "first.*")
        .join(_read_open_routes(tables), ROUTE_KEY, "anti")
        .join(prior_incidents, ROUTE_KEY, "left")
    )
    incidents = state.incidents.union(
        build_new_incidents(opening_webhooks, Site.of(tables, settings))
    )
    new_incidents = output.save("incidents", incidents).where(
        "incident_seq IS NOT NULL"
    )
    route_updates = new_incidents.select(*state.routes.columns)
    output.save(
        "routes",
        state.routes.join(route_updates, ROUTE_KEY, "anti").union(route_updates),
    )
    return new_incidents.select(
        "incident_seq",
        *ROUTE_KEY,
        "category_id",
        "prev_incident_id",
        "created_at",
        "title",
        "topic_body",
        "tags",
    )


def upsert_firing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert firing alerts from webhooks into the episodes, and write the result to `alerts`."""
    tables = Tables(spark, data_dir)
    observations = flatten(read_accepted(tables, WEBHOOKS, ParseDepth.DETAILS))
    routed = merges.join_routes(observations, _read_open_routes(tables))
    merged = merges.merge_firing(tables.alerts, routed)
    return JobOutput(spark, output_dir, "upsert_firing").save("alerts", merged)


def apply_resolved_suppressed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply resolutions and silences from webhooks and snapshots, and write the updated `alerts`."""
    tables = Tables(spark, data_dir)
    observations = flatten(
        dedupe_deliveries(
            read_accepted(tables, WEBHOOKS_AND_SNAPSHOTS, ParseDepth.DETAILS)
        )
    )
    routed = merges.join_routes(observations, _read_open_routes(tables))
    output = JobOutput(spark, output_dir, "apply_resolved_suppressed")
    return output.save("alerts", merges.merge_endings(tables.alerts, routed)).select(
        "alert_id",
        "status",
        "description",
        "ends_at",
        "last_suppressed_at",
        "changed_seq",
    )


def mark_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active episodes their source no longer reports, and the snapshot where each went stale."""
    tables = Tables(spark, data_dir)
    header_columns = ["seq", "received_at", "token", "kind", "external_url"]
    snapshots = stage(
        dedupe_deliveries(
            read_accepted(tables, SNAPSHOTS).select(
                *header_columns, "alertname", "alerts"
            )
        )
    )
    # Sort only the headers per source, so the alerts stay partitioned by `seq`.
    counted_snapshots = count_snapshots(
        snapshots.select(*header_columns), snapshots.count()
    )
    running_counts = counted_snapshots.select(
        "seq", "snapshots_before", "snapshots_through"
    )
    observations = flatten(snapshots).join(running_counts, "seq")
    routed = merges.join_routes(observations, _read_open_routes(tables))
    return merges.find_stale(
        tables.alerts, tables.incidents, routed, SweepIndex(counted_snapshots)
    )


def reconcile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected tags for each open incident from its webhooks and episodes."""
    tables = Tables(spark, data_dir)
    webhook_tags = read_accepted(tables, WEBHOOKS).select(*ROUTE_KEY, "tags").distinct()
    return merges.merge_tags(
        tables.incidents.where(IS_OPEN),
        summarise_episodes(tables.alerts),
        webhook_tags.join(_read_open_routes(tables), ROUTE_KEY),
    )


def _read_route_states(tables: Tables) -> DataFrame:
    return merges.with_route_state(decode_routes(tables.store_rows), tables.incidents)


def _read_open_routes(tables: Tables) -> DataFrame:
    return merges.filter_open_incidents(
        decode_routes(tables.store_rows), tables.incidents
    )
