"""Lists of the incidents and episodes that need attention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE, IS_FIRING, IS_OPEN, IS_STALE
from alertloom.functions.times import seconds_between
from alertloom.lifecycle.summaries import episode_id_columns, with_incident_key
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import Timeline, running_sum
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.receivers import decode_receivers, decode_routes
from alertloom.sources.tables import Tables

STATUS_FILTERS = {"firing": IS_FIRING, "stale": IS_STALE, "active": IS_ACTIVE}

# Inactivity period after which an open incident with no active episodes can be closed.
QUIET_SECONDS = 24 * 60 * 60


def list_firing(
    incidents: DataFrame,
    alerts: DataFrame,
    receivers: DataFrame,
    category_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the open incidents in `category_ids` that have a firing episode.

    Defaults to all categories that have a receiver. Closed incidents retain their firing rows, so
    episode status alone doesn't determine what is currently firing.
    """
    if category_ids:
        incidents = incidents.where(F.col("category_id").isin(*category_ids))
    else:
        receiver_categories = receivers.select("category_id").distinct()
        incidents = lookup(incidents, receiver_categories, "category_id", "semi")
    firing_stats = (
        with_incident_key(alerts.where(IS_FIRING))
        .groupBy("incident")
        .agg(*exprs("count(*) AS firing_count", "min(starts_at) AS firing_since"))
    )
    return (
        with_incident_key(incidents.where(IS_OPEN).drop("firing_count"))
        .join(firing_stats, "incident")
        .select(
            "incident.*",
            "category_id",
            "alertname",
            "firing_count",
            "firing_since",
            "bumped_at",
        )
    )


def firing_incidents(
    spark: SparkSession,
    data_dir: str,
    category_ids: Sequence[int] = (),
    state_dir: str | None = None,
) -> DataFrame:
    """List the open incidents that are currently firing."""
    tables = Tables.current(spark, data_dir, state_dir)
    receivers = decode_receivers(tables.store_rows)
    return list_firing(tables.incidents, tables.alerts, receivers, category_ids)


def list_by_category(
    categories: DataFrame,
    incidents: DataFrame,
    alerts: DataFrame,
    receivers: DataFrame,
    status: str | None = "firing",
) -> DataFrame:
    """Return each category's incidents, ranked with the most recently bumped first.

    If `status` is "firing", categories that have a receiver are filtered to open incidents with a
    firing episode. For other categories or statuses, all non-deleted incidents are included.
    """
    receiver_categories = receivers.select(
        "category_id", F.lit(status == "firing").alias("filtered")
    )
    category_filters = categories.join(
        receiver_categories.distinct(), "category_id", "left"
    ).fillna(False, "filtered")
    firing_flags = (
        with_incident_key(alerts.where(IS_FIRING))
        .selectExpr("incident", "true AS firing")
        .distinct()
    )
    visible_incidents = (
        lookup(
            with_incident_key(incidents.where("deleted_at IS NULL")),
            category_filters,
            "category_id",
        )
        .join(firing_flags, "incident", "left")
        .where("NOT filtered OR (firing AND NOT closed)")
        .select("incident", "category_id", "filtered", "bumped_at")
    )
    return add_list_position(visible_incidents).drop("bumped_at")


def add_list_position(incidents: DataFrame) -> DataFrame:
    """Add `list_position`, each incident's rank within its category by `bumped_at` descending.

    Ties go to the newest incident. Incidents created by the feed have no `incident_id` and are
    newer than those that have one.
    """
    tiebreaker_exprs = ", ".join(
        f"~incident.{name}" for name in incidents.select("incident.*").columns
    )
    with_sort_keys = incidents.selectExpr(
        "*",
        "-unix_micros(bumped_at) AS staleness",
        f"struct({tiebreaker_exprs}) AS age",
    )
    return (
        Timeline.of(with_sort_keys, ["category_id"], ["staleness", "age"])
        .scan(list_position=running_sum("1"))
        .rows.selectExpr("incident.*", "* EXCEPT (incident, staleness, age)")
    )


def filter_incident_list(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "firing",
    state_dir: str | None = None,
) -> DataFrame:
    """Build every category's incident list, applying the firing filter by default."""
    tables = Tables.current(spark, data_dir, state_dir)
    receivers = decode_receivers(tables.store_rows)
    return list_by_category(
        tables.categories, tables.incidents, tables.alerts, receivers, status
    )


def list_episodes(
    alerts: DataFrame, incidents: DataFrame, as_of: datetime, selection: str = "active"
) -> DataFrame:
    """Return open incidents' episodes that match `selection`, with their age at `as_of`.

    `selection` must be a key of `STATUS_FILTERS`.
    """
    if selection not in STATUS_FILTERS:
        raise ValueError(
            f"selection must be one of {', '.join(STATUS_FILTERS)}, not {selection!r}"
        )
    return (
        with_incident_key(alerts.where(STATUS_FILTERS[selection]))
        .transform(lookup, with_incident_key(incidents.where(IS_OPEN)), "incident")
        .select(
            *episode_id_columns(alerts),
            "incident.*",
            "alertname",
            "external_url",
            "identifier",
            "status",
            "datacenter",
            seconds_between("starts_at", F.lit(as_of)).alias("age_seconds"),
        )
    )


def with_incident_state(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `incident_state` (deleted, closed or open) to each episode."""
    state_expr = "IF(deleted_at IS NOT NULL, 'deleted', IF(closed, 'closed', 'open'))"
    incident_states = with_incident_key(incidents).selectExpr(
        "incident", f"{state_expr} AS incident_state"
    )
    joined = lookup(
        with_incident_key(alerts), incident_states, "incident", "left"
    ).select("incident.*", "*")
    return joined.select(*alerts.columns, "incident_state")


def active_alerts(
    spark: SparkSession,
    data_dir: str,
    selection: str = "active",
    settings: Settings = DEFAULTS,
    state_dir: str | None = None,
) -> DataFrame:
    """List open incidents' episodes (firing and silenced by default), with their age."""
    tables = Tables.current(spark, data_dir, state_dir)
    return list_episodes(tables.alerts, tables.incidents, settings.as_of, selection)


def list_incidents_needing_review(
    incidents: DataFrame, alerts: DataFrame, routes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the receivers' incidents that need review, each with its first matching `finding`."""
    activity = alerts.groupBy("incident_id").agg(
        *exprs(
            f"count_if({IS_ACTIVE}) AS active",
            f"bool_or({IS_FIRING}) AS firing",
            "max(greatest(starts_at, ends_at)) AS last_alert",
        )
    )
    finding_expr = f"""CASE
        WHEN closed THEN IF(firing, 'closed_while_firing', NULL)
        WHEN routed IS NULL THEN 'unrouted'
        WHEN active IS NULL THEN 'no_episodes'
        WHEN active = 0 AND quiet_for > {QUIET_SECONDS} THEN 'ready_to_close'
    END"""
    return (
        incidents.where("deleted_at IS NULL AND token IS NOT NULL")
        .join(activity, "incident_id", "left")
        .join(
            routes.selectExpr("incident_id", "true AS routed").distinct(),
            "incident_id",
            "left",
        )
        .withColumn("last_activity", F.greatest("created_at", "last_alert"))
        .withColumn("quiet_for", seconds_between("last_activity", F.lit(as_of)))
        .selectExpr(
            "incident_id",
            f"{finding_expr} AS finding",
            "coalesce(active, 0) AS active_count",
            "last_activity",
        )
        .where("finding IS NOT NULL")
    )


def incident_housekeeping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List incidents that are closed while firing, unrouted, empty or ready to close."""
    tables = Tables(spark, data_dir)
    routes = decode_routes(tables.store_rows)
    return list_incidents_needing_review(
        tables.incidents, tables.alerts, routes, settings.as_of
    )
