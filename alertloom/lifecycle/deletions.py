"""Cascade the site's deletions to dependent rows in its own tables and in saved state."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.lifecycle.saved import with_bucket, should_repartition
from alertloom.lifecycle.state import EPISODE_ID
from alertloom.operators.bloom import BloomFilter
from alertloom.operators.lookups import lookup
from alertloom.session import together
from alertloom.sources.receivers import decode_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import stage

_ORPHAN_REASON_EXPR = """CASE
    WHEN category_id IS NOT NULL AND category_name IS NULL
        THEN struct('category_gone' AS reason, category_id AS missing_id)
    WHEN assignee_group_id IS NOT NULL AND group_id IS NULL
        THEN struct('group_gone' AS reason, assignee_group_id AS missing_id)
END"""


def find_orphaned_receivers(tables: Tables) -> DataFrame:
    """Return (row_id, token, reason, missing_id) for receivers with a deleted category or group."""
    return (
        decode_receivers(tables.store_rows)
        .join(tables.categories, "category_id", "left")
        .join(tables.site_groups, F.expr("assignee_group_id = group_id"), "left")
        .withColumn("cause", F.expr(_ORPHAN_REASON_EXPR))
        .where("cause IS NOT NULL")
        .select("row_id", "token", "cause.*")
    )


def apply_deletions(draft: DraftVersion, tables: Tables) -> bool:
    """Apply deletions in the site's `tables` to a draft state and return whether anything changed.

    Soft-deleted incidents get a `deleted_at` and keep their episodes and routes. Hard-deleted
    incidents are removed with their episodes, and orphaned receivers with their routes. Incidents
    opened by the feed are exempt from site deletions. Each change is logged in the `removed` table.
    """
    version = draft.so_far
    receivers, deletions = together(
        version.spark,
        lambda: stage(_find_newly_orphaned(version, tables)),
        lambda: stage(_find_deleted_incidents(version, tables.incidents)),
    )
    incidents_changed = not deletions.isEmpty()
    if not incidents_changed and receivers.isEmpty():
        return False
    bloom_filter = BloomFilter.of(deletions, "incident_id")

    def make_rewrite_task(
        name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Callable[[], None]:
        df = version.marked(name)
        candidates, unaffected = bloom_filter.split(df)
        joined = lookup(candidates, deletions, "incident_id", "left")
        updated = transform(
            joined.unionByName(unaffected, allowMissingColumns=True)
        ).select(*df.columns)
        return lambda: draft.rewrite(
            name, with_bucket(updated, version), should_repartition(version)
        )

    def drop_hard_deleted(df: DataFrame) -> DataFrame:
        return df.where("gone IS NOT TRUE")

    def apply_incident_deletions(df: DataFrame) -> DataFrame:
        return drop_hard_deleted(df).withColumn(
            "deleted_at", F.coalesce("deleted_at", "deletion_time")
        )

    def apply_route_deletions(routes: DataFrame) -> DataFrame:
        # Clear the route's `created_at` so the next incident does not link back to a deleted one.
        unlinked = routes.withColumn(
            "created_at", F.expr("IF(gone IS NULL, created_at, NULL)")
        )
        return lookup(unlinked, receivers, "token", "anti")

    write_tasks = [
        make_rewrite_task("routes", apply_route_deletions),
        lambda: draft.append("removed_receivers", receivers.select("token")),
        lambda: draft.append(
            "removed", _build_deletion_log(version, receivers, deletions)
        ),
    ]
    if incidents_changed:
        write_tasks.append(make_rewrite_task("incidents", apply_incident_deletions))
    if not deletions.where("gone").isEmpty():
        write_tasks.append(make_rewrite_task("alerts", drop_hard_deleted))
    together(version.spark, *write_tasks)
    return True


def _find_newly_orphaned(version: Version, tables: Tables) -> DataFrame:
    orphaned = find_orphaned_receivers(tables)
    if "removed_receivers" not in version.tables:
        return orphaned
    return orphaned.join(version.read("removed_receivers"), "token", "anti")


def _find_deleted_incidents(version: Version, incidents: DataFrame) -> DataFrame:
    """Return stored incidents that were hard-deleted (`gone`) or newly soft-deleted.

    Soft-deleted incidents have a `deletion_time`.
    """
    referenced_ids = version.read("alerts").select("incident_id").dropna().distinct()
    stored = version.read("incidents").where("incident_id IS NOT NULL")
    saved = referenced_ids.join(stored, "incident_id", "full")
    current = incidents.selectExpr(
        "incident_id", "deleted_at AS deletion_time", "true AS present"
    )
    return (
        saved.join(current, "incident_id", "left")
        .where("present IS NULL OR (deletion_time IS NOT NULL AND deleted_at IS NULL)")
        .where("present IS NULL OR closed IS NOT NULL")
        .selectExpr("incident_id", "present IS NULL AS gone", "deletion_time")
    )


def _build_deletion_log(
    version: Version, receivers: DataFrame, deletions: DataFrame
) -> DataFrame:
    episodes = lookup(
        version.read("alerts"), deletions.where("gone"), "incident_id", "semi"
    )
    entries = [
        receivers.selectExpr("'receiver' AS entity", "reason", "token"),
        deletions.selectExpr(
            "'incident' AS entity",
            "IF(gone, 'incident_gone', 'deleted') AS reason",
            "incident_id",
        ),
        episodes.selectExpr(
            "'alert' AS entity", "'incident_gone' AS reason", "incident_id", *EPISODE_ID
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), entries
    )
