"""Webhook sender analytics: latency, duplicates, out-of-order delivery and annotation history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_FIRING, ROUTE_KEY
from alertloom.functions.times import SECOND, seconds_between, utc_date
from alertloom.operators.lookups import lookup
from alertloom.operators.quantiles import compute_cumulative_distribution, percentile
from alertloom.operators.timeline import (
    Timeline,
    following,
    previous,
    running_sum,
    total,
)
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.deliveries import (
    WEBHOOKS,
    accepted,
    flatten,
    dedupe_deliveries,
    read_accepted,
    decode_well_formed,
)
from alertloom.sources.receivers import resolve_receiver_categories
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage

# A duplicate body within this many seconds is a retry; after that it is a reminder.
RETRY_SECONDS = 60


def measure_lag(webhooks: DataFrame, feed_start: datetime) -> DataFrame:
    """Summarize the lag from an alert's start to its first firing webhook, per source.

    Alerts that started before `feed_start` are excluded because their first notification predates
    the feed. A negative lag is counted as `early` and suggests the source's clock is ahead.
    """
    occurrences = (
        flatten(webhooks)
        .where(F.expr(IS_FIRING) & (F.col("starts_at") >= feed_start))
        .groupBy("external_url", "route_name", "identifier", "starts_at")
        .agg(F.expr("min(received_at) AS notified_at"))
    )
    lag = "unix_micros(notified_at) - unix_micros(starts_at)"
    return (
        compute_cumulative_distribution(occurrences, ["external_url"], lag)
        .groupBy("external_url")
        .agg(
            *exprs(
                "sum(frequency) AS occurrences",
                "sum(IF(value < 0, frequency, 0)) AS early",
            ),
            (percentile(50) / SECOND).alias("median_seconds"),
            (percentile(95) / SECOND).alias("p95_seconds"),
            (F.max("value") / SECOND).alias("max_seconds"),
        )
    )


def notification_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the lag from an alert's start to its first notification, per source."""
    return measure_lag(
        decode_well_formed(Tables(spark, data_dir).deliveries, WEBHOOKS), settings.as_of
    )


def count_repeats(deliveries: DataFrame, receivers: DataFrame) -> DataFrame:
    """Count accepted webhooks per receiver and day, classified as fresh, retries or reminders.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    hashed = deliveries.selectExpr(
        "*", "unhex(sha2(body, 256)) AS digest", "octet_length(body) AS bytes"
    )
    webhooks = accepted(hashed, receivers, WEBHOOKS)
    deduped = dedupe_deliveries(
        webhooks.select("token", "digest", "seq", "received_at", "bytes")
    )
    return (
        Timeline.of(deduped, ["token", "digest"], ["seq"])
        .scan(twin_at=previous("received_at"))
        .derive(pause=seconds_between("twin_at", "received_at"))
        .rows.groupBy("token", utc_date("received_at").alias("received_date"))
        .agg(
            *exprs(
                "count(*) AS webhooks",
                "count_if(pause IS NULL) AS fresh",
                f"count_if(pause <= {RETRY_SECONDS}) AS retries",
                f"count_if(pause > {RETRY_SECONDS}) AS reminders",
                "sum(IF(pause IS NULL, 0, bytes)) AS repeated_bytes",
            )
        )
    )


def repeated_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each receiver's daily traffic is reminders and retries."""
    tables = Tables(spark, data_dir)
    receivers = resolve_receiver_categories(tables.store_rows, tables.categories)
    return count_repeats(tables.deliveries, receivers)


def find_late_firings(webhooks: DataFrame) -> DataFrame:
    """Return firing observations received after the same occurrence was reported resolved."""
    occurrence_key = [*ROUTE_KEY, "external_url", "identifier", "starts_at"]
    observations = stage(
        flatten(webhooks)
        .groupBy(
            "seq", "received_at", "token", "route_name", "external_url", "identifier"
        )
        .agg(F.expr("min(struct(pos, status, starts_at)) AS first"))
        .selectExpr(
            "* EXCEPT (first, route_name)", "route_name AS alertname", "first.*"
        )
    )
    resolutions = (
        observations.where("status = 'resolved'")
        .groupBy(*occurrence_key)
        .agg(
            *exprs(
                "min(seq) AS resolved_seq", "min_by(received_at, seq) AS resolved_at"
            )
        )
    )
    return (
        observations.where(IS_FIRING)
        .transform(lookup, resolutions, occurrence_key)
        .where("seq > resolved_seq")
        .select(
            "seq",
            "pos",
            *occurrence_key[1:],
            "resolved_seq",
            seconds_between("resolved_at", "received_at").alias("late_seconds"),
        )
    )


def late_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find firing notifications that arrive after the resolution and reopen an alert."""
    return find_late_firings(read_accepted(Tables(spark, data_dir), WEBHOOKS))


def version_annotations(webhooks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each rule's title, body and tag annotations.

    Consecutive webhooks with identical annotations form one version.
    """
    annotations = "struct(topic_title, topic_body, topic_tags) AS annotations"
    deduped = dedupe_deliveries(
        webhooks.selectExpr(*ROUTE_KEY, "seq", "received_at", annotations)
    )
    versions = (
        Timeline.of(deduped, ROUTE_KEY, ["seq"])
        .scan(
            before=previous("annotations"), number=running_sum("1"), webhooks=total("1")
        )
        .where("NOT annotations <=> before")
        .scan(version_no=running_sum("1"), successor=following("struct(seq, number)"))
    )
    return versions.rows.selectExpr(
        *ROUTE_KEY,
        "int(version_no) AS version_no",
        "annotations.*",
        "seq AS from_seq",
        "successor.seq AS to_seq",
        "received_at AS valid_from",
        "coalesce(successor.number, webhooks + 1) - number AS webhook_count",
    )


def rule_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each rule's title, body and tag annotations."""
    return version_annotations(read_accepted(Tables(spark, data_dir), WEBHOOKS))
