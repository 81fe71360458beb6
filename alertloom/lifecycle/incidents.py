"""Create, assign and update rows of the incident table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.text import (
    FIRING_TAG,
    render_body,
    render_title,
    union_tags,
    with_firing_tag,
)
from alertloom.lifecycle.state import INCIDENT_STRUCT, INCIDENT_COLUMNS, Site
from alertloom.settings import Settings
from alertloom.sources.deliveries import FIRING_COUNT

_ASSIGNMENT_OUTCOME_EXPR = """CASE
    WHEN assignee_user_id IS NOT NULL THEN 'user'
    WHEN topic_assignee IS NOT NULL THEN 'unknown_user'
    WHEN assignee_group_id IS NOT NULL THEN 'group'
    WHEN topic_group_assignee IS NOT NULL THEN 'unknown_group'
    ELSE 'none'
END"""


def assign(webhooks: DataFrame, site: Site) -> DataFrame:
    """Add `assignee_user_id`, `assignee_group_id`, the `requested` name and the `outcome`.

    Names are matched case-insensitively, with ties broken by lowest id. The group annotation is
    only used when there is no user annotation, so an unknown user leaves the incident unassigned.
    If assignment is disabled, both annotations are ignored.
    """
    if not site.settings.assign_incidents:
        null_string = F.expr("string(NULL)")
        webhooks = webhooks.withColumns(
            {"topic_assignee": null_string, "topic_group_assignee": null_string}
        )
    users = site.users.groupBy(F.expr("lower(username) AS user_match")).agg(
        F.expr("min(user_id) AS assignee_user_id")
    )
    groups = site.groups.groupBy(F.expr("lower(group_name) AS group_match")).agg(
        F.expr("min(group_id) AS assignee_group_id")
    )
    group_join_condition = (
        "topic_assignee IS NULL AND lower(topic_group_assignee) = group_match"
    )
    return (
        webhooks.join(users, F.expr("lower(topic_assignee) = user_match"), "left")
        .join(groups, F.expr(group_join_condition), "left")
        .selectExpr(
            "* EXCEPT (user_match, group_match)",
            "coalesce(topic_assignee, topic_group_assignee) AS requested",
            f"{_ASSIGNMENT_OUTCOME_EXPR} AS outcome",
        )
    )


def build_new_incidents(opening_webhooks: DataFrame, site: Site) -> DataFrame:
    """Build one incident per opening webhook, linked to the route's `prior` target.

    The initial title counts the webhook's firing alerts, including duplicates, and the initial
    tags come from the envelope. `firing_count` is 0 because no episodes have been written yet.
    """
    reported_firing_count = F.col("announced")
    new_incidents = assign(opening_webhooks, site).selectExpr(
        "*",
        "bigint(NULL) AS incident_id",
        "seq AS incident_seq",
        "prior.incident.incident_id AS prev_incident_id",
        "prior.incident.incident_seq AS prev_incident_seq",
        "prior.created_at AS prev_created_at",
        f"{FIRING_COUNT} AS announced",
        "0L AS firing_count",
        "false AS closed",
        "received_at AS created_at",
        "received_at AS bumped_at",
        "timestamp(NULL) AS closed_at",
        "timestamp(NULL) AS deleted_at",
    )
    return new_incidents.withColumns(
        {
            "title": render_title("base_title", reported_firing_count),
            "body": _render_incident_body(site.settings),
            "tags": union_tags(
                "tags", F.array(F.when(reported_firing_count > 0, FIRING_TAG))
            ),
        }
    ).select(*INCIDENT_COLUMNS)


def update_incidents(
    incidents: DataFrame,
    revisions: DataFrame,
    added_tags: DataFrame,
    bumps: DataFrame,
    closings: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Apply each incident's latest revision, added tags, latest bump and closure, if any."""
    revision_expr = "struct(base_title, topic_body, title, firing_count > 0 AS firing)"
    latest_revisions = revisions.groupBy("incident").agg(
        *exprs(
            "max_by(firing_count, seq) AS now_firing",
            f"max_by({revision_expr}, seq) FILTER (WHERE needs_revision) AS revised",
        )
    )
    tags_by_incident = added_tags.groupBy("incident").agg(
        F.expr("collect_list(tag) AS gained")
    )
    latest_bumps = bumps.groupBy("incident").agg(F.expr("max(bumped_at) AS last_bump"))

    def update_if_revised(name: str, value: Column) -> Column:
        return F.when(F.isnotnull("revised"), value).otherwise(F.col(name))

    text_columns = ("base_title", "topic_body", "title")
    new_tags = with_firing_tag(union_tags("tags", "gained"), F.col("revised.firing"))
    return (
        incidents.selectExpr("*", INCIDENT_STRUCT)
        .join(latest_revisions, "incident", "left")
        .join(tags_by_incident, "incident", "left")
        .join(latest_bumps, "incident", "left")
        .join(
            closings.selectExpr("incident", "closed_at AS close_time"),
            "incident",
            "left",
        )
        .withColumns(
            {
                **{
                    name: update_if_revised(name, F.col(f"revised.{name}"))
                    for name in text_columns
                },
                "tags": update_if_revised("tags", new_tags),
                "firing_count": F.coalesce("now_firing", "firing_count"),
                "bumped_at": F.coalesce("last_bump", "bumped_at"),
                "closed": F.expr("closed OR close_time IS NOT NULL"),
                "closed_at": F.expr(
                    "IF(closed, closed_at, coalesce(close_time, closed_at))"
                ),
            }
        )
        .withColumn("body", _render_incident_body(settings))
        .select(*INCIDENT_COLUMNS)
    )


def _render_incident_body(settings: Settings) -> Column:
    prev_incident_ref = F.coalesce("prev_incident_id", "prev_incident_seq")
    return render_body(
        "topic_body", prev_incident_ref, "prev_created_at", settings.base_url
    )
