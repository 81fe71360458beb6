"""Derive an incident's title, body, tags and bumps from changes to its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.text import FIRING_TAG, render_title
from alertloom.functions.times import MINUTE
from alertloom.lifecycle.state import INCIDENT_STRUCT
from alertloom.operators.leases import grant_leases
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import (
    LONG_MIN,
    Timeline,
    latest,
    previous,
    running_sum,
)

# An incident is bumped up the list only if its last bump is older than this interval.
BUMP_INTERVAL = 5 * MINUTE


def build_revisions(
    changes: DataFrame,
    webhooks: DataFrame,
    incidents: DataFrame,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Enrich each `aggregate_incident_changes` row with the incident's state after that delivery.

    Every row gets `firing_count`. Rows that need a revision also get `base_title`, `topic_body`,
    `title`, the webhook's `tags`, and the `title_changed`, `body_changed` and `firing_tag_changed`
    flags. `incidents` holds each incident's pre-feed or newly opened state.
    """
    heading_expr = "struct(base_title, topic_body) AS heading"
    seed_rows = incidents.selectExpr(
        INCIDENT_STRUCT,
        f"{LONG_MIN} AS seq",
        "firing_count AS firing_delta",
        heading_expr,
        f"""struct(title, coalesce(topic_body, '') AS body,
            array_contains(tags, '{FIRING_TAG}') IS TRUE AS firing) AS shown""",
    )
    enriched_changes = changes.join(
        webhooks.selectExpr("seq", heading_expr, "tags"), "seq", "left"
    )
    events = enriched_changes.unionByName(seed_rows, allowMissingColumns=True)
    rendered = F.struct(
        render_title("heading.base_title", F.col("firing_count")).alias("title"),
        *exprs(
            "coalesce(heading.topic_body, '') AS body", "firing_count > 0 AS firing"
        ),
    )
    timeline = (
        Timeline.of(events, ["incident"], ["seq"], max_rows_per_key)
        .scan(firing_count=running_sum("firing_delta"), heading=latest("heading"))
        .derive(shown=F.coalesce(F.when(F.col("needs_revision"), rendered), "shown"))
        .scan(before=previous("shown"))
    )
    return timeline.rows.where(f"seq > {LONG_MIN}").selectExpr(
        "incident",
        "seq",
        "received_at",
        "episodes_changed",
        "needs_revision",
        "firing_count",
        "heading.*",
        "tags",
        "shown.title",
        "shown.title != before.title AS title_changed",
        "shown.body != before.body AS body_changed",
        "shown.firing != before.firing AS firing_tag_changed",
    )


def gained_tags(
    revisions: DataFrame, episode_writes: DataFrame, stored_episodes: DataFrame | None
) -> DataFrame:
    """Return each (incident, tag) added by revisions, with the `seq` that first added it.

    A revision adds its webhook's tags and the datacenters of all the incident's episodes, tracked
    as an episode count per datacenter. Deltas up to and including the first revision are summed,
    because that revision may overwrite a datacenter before it ever becomes a tag.
    `stored_episodes` holds the episodes from before the feed.
    """
    required_revisions = revisions.where("needs_revision")
    datacenter_deltas = episode_writes.where(
        "NOT old_datacenter <=> new_datacenter"
    ).selectExpr(
        "incident",
        "seq",
        "stack(2, new_datacenter, episodes, old_datacenter, -episodes) AS (tag, episodes)",
    )
    if stored_episodes is not None:
        initial_counts = stored_episodes.groupBy(
            *exprs(INCIDENT_STRUCT, "datacenter AS tag")
        ).agg(*exprs("count(*) AS episodes", f"{LONG_MIN} AS seq"))
        datacenter_deltas = datacenter_deltas.unionByName(initial_counts)
    datacenter_tags = (
        lookup(
            datacenter_deltas,
            required_revisions.groupBy("incident").agg(F.expr("min(seq) AS first_seq")),
            "incident",
        )
        .groupBy("incident", F.expr("greatest(seq, first_seq) AS seq"), "tag")
        .agg(F.expr("sum(episodes) AS episodes"))
        .where("episodes > 0")
        .drop("episodes")
    )
    return (
        required_revisions.selectExpr("incident", "seq", "explode(tags) AS tag")
        .unionByName(datacenter_tags)
        .where(f"tag != '{FIRING_TAG}'")
        .groupBy("incident", "tag")
        .agg(F.expr("min(seq) AS seq"))
    )


def classify(
    revisions: DataFrame, added_tags: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Add `tags_changed` and `kind` to revisions: `revised` if anything changed, else `reload`."""
    existing_tags = incidents.selectExpr(INCIDENT_STRUCT, "explode(tags) AS tag")
    new_tag_flags = (
        added_tags.join(existing_tags, ["incident", "tag"], "anti")
        .selectExpr("incident", "seq", "true AS gains_tag")
        .distinct()
    )
    kind_expr = "IF(title_changed OR body_changed OR tags_changed, 'revised', 'reload')"
    return (
        revisions.where("needs_revision")
        .join(new_tag_flags, ["incident", "seq"], "left")
        .withColumn("tags_changed", F.expr("firing_tag_changed OR gains_tag IS TRUE"))
        .withColumn("kind", F.expr(kind_expr))
    )


def throttle_bumps(
    revisions: DataFrame, incidents: DataFrame, max_rows_per_key: int | None = None
) -> DataFrame:
    """Rate-limit bumps, returning `bumped` and `bumped_at` per title change of a firing incident.

    The interval is measured from the last accepted bump, not from the last attempt.
    """
    attempts = revisions.where("title_changed AND firing_count > 0").select(
        "incident", "seq", "received_at"
    )
    seed_rows = incidents.selectExpr(
        INCIDENT_STRUCT, f"{LONG_MIN} AS seq", "bumped_at AS received_at"
    )
    timeline = Timeline.of(
        attempts.union(seed_rows), ["incident"], ["seq"], max_rows_per_key
    ).derive(
        clock="unix_micros(received_at)",
        claim=f"struct(unix_micros(received_at) + {BUMP_INTERVAL} AS expires, seq, received_at)",
    )
    return (
        grant_leases(timeline)
        .where(f"seq > {LONG_MIN}")
        .selectExpr(
            "incident",
            "seq",
            "received_at",
            "holder.seq = seq AS bumped",
            "holder.received_at AS bumped_at",
        )
    )
