"""Snapshot analyses: change detection, delivery gaps and missed webhook notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_FIRING, ROUTE_KEY
from alertloom.functions.times import SECOND
from alertloom.operators.lookups import lookup
from alertloom.operators.quantiles import compute_cumulative_distribution, percentile
from alertloom.operators.timeline import Timeline, previous
from alertloom.sources.deliveries import (
    WEBHOOKS_AND_SNAPSHOTS,
    SNAPSHOTS,
    flatten,
    dedupe_deliveries,
    read_accepted,
)
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage

_SENDER_KEY = ["token", "external_url"]


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return alerts that appeared, vanished or changed status since a sender's previous snapshot."""
    alert_list_expr = (
        "transform(alerts, a -> struct(a.pos, a.alertname, a.identifier, a.status))"
    )
    alert_lists = stage(
        dedupe_deliveries(
            snapshots.selectExpr(*_SENDER_KEY, "seq", f"{alert_list_expr} AS listing")
        )
    )
    # Sort only the headers per sender. The full alert lists stay partitioned by `seq`.
    headers = alert_lists.selectExpr(
        *_SENDER_KEY, "seq", "sha1(to_json(listing)) AS content"
    )
    entries = (
        Timeline.of(headers, _SENDER_KEY, ["seq"], alert_lists.count())
        .scan(prev_seq=previous("seq"), prev_content=previous("content"))
        .rows.where("content != prev_content")
        .selectExpr("*", "stack(2, false, prev_seq, true, seq) AS (is_new, listed_in)")
        .join(alert_lists.selectExpr("seq AS listed_in", "listing"), "listed_in")
        .selectExpr(*_SENDER_KEY, "seq", "prev_seq", "is_new", "inline(listing)")
    )
    change_kind_expr = """CASE
        WHEN old IS NULL THEN 'appeared'
        WHEN new IS NULL THEN 'vanished'
        WHEN NOT old.status <=> new.status THEN 'status_changed'
    END"""
    return (
        entries.groupBy(*_SENDER_KEY, "seq", "prev_seq", "alertname", "identifier")
        .agg(
            *exprs(
                "min(struct(pos, status)) FILTER (WHERE NOT is_new) AS old",
                "min(struct(pos, status)) FILTER (WHERE is_new) AS new",
            )
        )
        .selectExpr(
            "seq",
            "alertname",
            "identifier",
            "prev_seq",
            "external_url",
            f"{change_kind_expr} AS change_kind",
            "old.status AS old_status",
            "new.status AS new_status",
        )
        .where("change_kind IS NOT NULL")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert successive full-state snapshots into a change feed."""
    return diff_snapshots(read_accepted(Tables(spark, data_dir), SNAPSHOTS))


def find_gaps(snapshots: DataFrame, factor: int = 3) -> DataFrame:
    """Return gaps between a sender's snapshots that exceed `factor` times its median gap."""
    arrivals = dedupe_deliveries(snapshots.select(*_SENDER_KEY, "seq", "received_at"))
    gaps = (
        Timeline.of(arrivals, _SENDER_KEY, ["received_at", "seq"])
        .scan(gap_start=previous("received_at"))
        .derive(gap="unix_micros(received_at) - unix_micros(gap_start)")
        .rows
    )
    median_gaps = (
        compute_cumulative_distribution(gaps, _SENDER_KEY, "gap")
        .groupBy(*_SENDER_KEY)
        .agg(percentile(50).alias("usual"))
    )
    return (
        lookup(gaps, median_gaps, _SENDER_KEY)
        .where(f"gap > {factor} * usual")
        .selectExpr(
            "seq",
            *_SENDER_KEY,
            "gap_start",
            "received_at AS gap_end",
            f"gap / {SECOND} AS gap_seconds",
            f"usual / {SECOND} AS usual_seconds",
        )
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a source sent no snapshots, leaving stale alerts undetected."""
    return find_gaps(read_accepted(Tables(spark, data_dir), SNAPSHOTS))


def find_missed_notifications(deliveries: DataFrame) -> DataFrame:
    """Return alert occurrences that are firing in a snapshot but never appear in any webhook.

    `rule_ever_notified` distinguishes a lost message from a rule that never sends webhooks.
    """
    occurrence_key = ["token", "external_url", "alertname", "identifier", "starts_at"]
    observations = (
        flatten(deliveries)
        .where(f"alertname IS NOT NULL AND (kind = 'webhook' OR {IS_FIRING})")
        .selectExpr(
            *occurrence_key,
            "kind",
            "received_at",
            "IF(kind = 'snapshot', seq, NULL) AS snapshot",
        )
    )
    occurrences = stage(
        observations.groupBy(*occurrence_key).agg(
            *exprs(
                "count(DISTINCT snapshot) AS snapshot_count",
                "min(received_at) AS first_seen",
                "max(received_at) AS last_seen",
                "bool_or(kind = 'webhook') AS announced",
            )
        )
    )
    rules_with_webhooks = (
        occurrences.where("announced")
        .selectExpr(*ROUTE_KEY, "true AS notifies")
        .distinct()
    )
    return (
        occurrences.where("NOT announced")
        .transform(lookup, rules_with_webhooks, ROUTE_KEY, "left")
        .select(
            *occurrence_key,
            "snapshot_count",
            "first_seen",
            "last_seen",
            F.expr("notifies IS TRUE AS rule_ever_notified"),
        )
    )


def missed_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are firing in snapshots but have no webhook notification."""
    return find_missed_notifications(
        read_accepted(Tables(spark, data_dir), WEBHOOKS_AND_SNAPSHOTS)
    )
