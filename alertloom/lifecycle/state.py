"""The three state tables that deliveries update, and the reference data used to validate them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions.status import IS_FIRING, ROUTE_KEY
from alertloom.functions.text import render_body, render_title
from alertloom.lifecycle.summaries import with_predecessor
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.receivers import decode_routes, resolve_receiver_categories
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage

INCIDENT_STRUCT = "struct(incident_id, incident_seq) AS incident"

EPISODE_ID = ["alert_id", "opened_seq", "opened_pos"]
ALERT_COLUMNS = [
    *EPISODE_ID,
    "incident_id",
    "incident_seq",
    "external_url",
    "identifier",
    "status",
    "datacenter",
    "description",
    "starts_at",
    "ends_at",
    "generator_url",
    "link_url",
    "link_text",
    "last_suppressed_at",
]
INCIDENT_COLUMNS = [
    "incident_id",
    "incident_seq",
    "prev_incident_id",
    "prev_incident_seq",
    "prev_created_at",
    "token",
    "alertname",
    "category_id",
    "base_title",
    "topic_body",
    "title",
    "body",
    "tags",
    "firing_count",
    "closed",
    "created_at",
    "bumped_at",
    "closed_at",
    "deleted_at",
    "assignee_user_id",
    "assignee_group_id",
]


@dataclass(frozen=True)
class State:
    """Episodes, incidents and routes as of a given position in the feed.

    A route is (token, alertname, incident_id, incident_seq, created_at). It stores its incident's
    creation time so that a successor can link back without reading closed incidents.
    """

    alerts: DataFrame
    incidents: DataFrame
    routes: DataFrame


@dataclass(frozen=True)
class Site:
    """Reference data unaffected by deliveries: receivers, stored routes, assignees and settings."""

    receivers: DataFrame
    routes: DataFrame
    users: DataFrame
    groups: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def of(cls, tables: Tables, settings: Settings = DEFAULTS) -> Site:
        receivers = resolve_receiver_categories(tables.store_rows, tables.categories)
        routes = read_stored_routes(tables)
        return cls(receivers, routes, tables.site_users, tables.site_groups, settings)


def to_state_alerts(alerts: DataFrame) -> DataFrame:
    """Convert the site's episode table to the `State.alerts` schema."""
    return alerts.selectExpr(
        "*",
        "bigint(NULL) AS opened_seq",
        "int(NULL) AS opened_pos",
        "bigint(NULL) AS incident_seq",
    ).select(*ALERT_COLUMNS)


def read_stored_routes(tables: Tables) -> DataFrame:
    """Read the routes from the receiver documents into the `State.routes` schema."""
    linkable = tables.incidents.where("deleted_at IS NULL").select(
        "incident_id", "created_at"
    )
    return (
        decode_routes(tables.store_rows)
        .join(linkable, "incident_id", "left")
        .selectExpr(
            *ROUTE_KEY, "incident_id", "bigint(NULL) AS incident_seq", "created_at"
        )
    )


def stored_state(tables: Tables, settings: Settings = DEFAULTS) -> State:
    """Build the initial state from the site's tables, rendering each incident's title and body."""
    firing = (
        tables.alerts.where(IS_FIRING)
        .groupBy("incident_id")
        .agg(F.expr("count(*) AS firing"))
    )
    firing_count = F.expr("coalesce(firing, 0)")
    null_seq = F.expr("bigint(NULL)")
    body = render_body(
        "topic_body", F.col("prev_incident_id"), "prev_created_at", settings.base_url
    )
    incidents = (
        with_predecessor(tables.incidents)
        .join(firing, "incident_id", "left")
        .withColumns(
            {
                "incident_seq": null_seq,
                "prev_incident_seq": null_seq,
                "firing_count": firing_count,
                "title": render_title("base_title", firing_count),
                "body": body,
            }
        )
    )
    incidents = stage(incidents.select(*INCIDENT_COLUMNS))
    return State(to_state_alerts(tables.alerts), incidents, read_stored_routes(tables))
