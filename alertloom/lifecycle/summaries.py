"""Keys, episode aggregates and predecessor lookups used to render an incident's thread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_FIRING
from alertloom.operators.lookups import lookup


def with_incident_key(df: DataFrame) -> DataFrame:
    """Replace the incident key columns with a single `incident` struct.

    The site's tables have only `incident_id`. In saved state, incidents opened by the feed have a
    null `incident_id` and an `incident_seq` instead. Reports key on the struct to support both.
    """
    key_columns = [
        name for name in ("incident_id", "incident_seq") if name in df.columns
    ]
    return df.select(F.struct(*key_columns).alias("incident"), "*").drop(*key_columns)


def episode_id_columns(alerts: DataFrame) -> list[str]:
    """Return the columns that identify an episode, in the site's table or in saved state."""
    return [
        name
        for name in ("alert_id", "opened_seq", "opened_pos")
        if name in alerts.columns
    ]


def episode_sort_key(alerts: DataFrame) -> Column:
    """Return a key that sorts the site's episodes by id, then new episodes in opening order."""
    if "opened_seq" not in alerts.columns:
        return F.col("alert_id")
    return F.struct("opened_seq", "opened_pos", "alert_id")


def summarise_episodes(
    alerts: DataFrame, incident_key: str = "incident_id"
) -> DataFrame:
    """Aggregate all episodes into a `firing_count` and sorted `datacenters` per incident."""
    return alerts.groupBy(incident_key).agg(
        *exprs(
            f"count_if({IS_FIRING}) AS firing_count",
            "sort_array(collect_set(datacenter)) AS datacenters",
        )
    )


def with_predecessor(incidents: DataFrame) -> DataFrame:
    """Add `prev_created_at` for incidents whose predecessor exists and is not deleted."""
    linkable = incidents.where("deleted_at IS NULL").selectExpr(
        "incident_id AS prev_incident_id", "created_at AS prev_created_at"
    )
    # Incidents without a predecessor bypass the join to avoid skew on the null join key.
    successors = incidents.where("prev_incident_id IS NOT NULL")
    return lookup(successors, linkable, "prev_incident_id", "left").unionByName(
        incidents.where("prev_incident_id IS NULL"), allowMissingColumns=True
    )
