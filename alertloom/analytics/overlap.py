"""Alert overlap and concurrency, computed with sweep-line scans instead of range joins."""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE, IS_OPEN, HAS_DURATION
from alertloom.functions.times import DAY, HOUR, SECOND, epoch_micros, utc_date
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import (
    Timeline,
    preceding_max,
    latest,
    previous,
    running_sum,
)
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage


def compute_alerting_time(
    alerts: DataFrame, incidents: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the total duration and count of merged episode intervals per receiver and day.

    Episodes with a known duration end at `ends_at`; active ones in open incidents run to `as_of`.
    """
    period_start = epoch_micros(datetime.combine(settings.first_day, time(), UTC))
    period_end = epoch_micros(datetime.combine(settings.last_day, time(), UTC)) + DAY
    end_expr = f"""CASE
        WHEN {HAS_DURATION} THEN least(unix_micros(ends_at), {period_end})
        WHEN {IS_ACTIVE} AND {IS_OPEN} THEN {period_end}
    END"""
    intervals = (
        alerts.where(f"{HAS_DURATION} OR {IS_ACTIVE}")
        .transform(lookup, incidents.where("token IS NOT NULL"), "incident_id")
        .groupBy(
            "token",
            F.expr(f"greatest(unix_micros(starts_at), {period_start}) AS start"),
        )
        .agg(F.expr(f"max({end_expr}) AS stop"))
        .where("stop > start")
    )
    # Trim the part of each interval that overlaps earlier ones to avoid double counting.
    disjoint_intervals = (
        Timeline.of(intervals, ["token"], ["start"])
        .scan(reach=preceding_max("stop"))
        .derive(detached="(start <= reach) IS NOT TRUE", start="greatest(start, reach)")
        .rows.where("stop > start")
    )
    days_expr = (
        f"explode(sequence(floor(start / {DAY}), floor((stop - 1) / {DAY}))) AS day"
    )
    covered_micros = f"least(stop, (day + 1) * {DAY}) - greatest(start, day * {DAY})"
    return (
        disjoint_intervals.selectExpr("*", days_expr)
        .groupBy("token", F.expr("date_from_unix_date(day) AS alert_date"))
        .agg(
            *exprs(
                f"sum({covered_micros}) / {SECOND} AS alerting_seconds",
                f"count_if(detached OR start <= day * {DAY}) AS stretches",
            )
        )
    )


def daily_alerting_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of each day a receiver had at least one active alert."""
    tables = Tables(spark, data_dir)
    return compute_alerting_time(tables.alerts, tables.incidents, settings)


def compute_daily_peaks(alerts: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it first occurred, per datacenter and day.

    Only resolved episodes are counted, and concurrency is measured at episode start times.
    """
    deltas = (
        alerts.where("status = 'resolved' AND ends_at > starts_at")
        .selectExpr(
            "datacenter", "stack(2, starts_at, 1, ends_at, -1) AS (time, change)"
        )
        .groupBy("datacenter", "time")
        .agg(*exprs("sum(change) AS change", "count_if(change = 1) AS started"))
    )
    return (
        Timeline.of(deltas, ["datacenter"], ["time"])
        .scan(in_progress=running_sum("change"))
        .rows.where("started > 0")
        .groupBy("datacenter", utc_date("time").alias("alert_date"))
        .agg(
            *exprs(
                "sum(started) AS started",
                "max(in_progress) AS peak",
                "min(struct(-in_progress, time)).time AS peak_at",
            )
        )
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each datacenter's daily peak number of concurrent alerts."""
    return compute_daily_peaks(Tables(spark, data_dir).alerts)


def compute_concurrent_activity(
    incidents: DataFrame, alerts: DataFrame, lookback: int = HOUR
) -> DataFrame:
    """Summarize other incidents' alerts in each incident's first datacenter at its creation time.

    The sweep counts all episodes in the datacenter; the incident's own are subtracted afterwards.
    """
    episodes = alerts.where("datacenter IS NOT NULL").selectExpr(
        "alert_id",
        "incident_id",
        "datacenter",
        "unix_micros(starts_at) AS start",
        f"IF({HAS_DURATION}, unix_micros(ends_at), NULL) AS stop",
    )
    creation_events = stage(
        episodes.groupBy("incident_id")
        .agg(F.expr("min_by(datacenter, alert_id) AS datacenter"))
        .join(
            incidents.selectExpr("incident_id", "unix_micros(created_at) AS time"),
            "incident_id",
        )
    )
    episode_events = episodes.selectExpr(
        "datacenter",
        "alert_id AS id",
        "0 AS is_opening",
        f"""stack(3,
            start, int(stop IS NOT NULL), 1, struct(alert_id, incident_id),
            stop, -1, 0, NULL,
            start + {lookback + 1}, 0, -1, NULL) AS (time, running, recent, started)""",
    ).where("time IS NOT NULL")
    probes = creation_events.selectExpr(
        "datacenter", "incident_id AS id", "1 AS is_opening", "time"
    )
    # If the latest alert is the incident's own, use the latest one from a different incident.
    boundary_alert_expr = (
        "IF(started.incident_id != last.incident_id, last.alert_id, NULL)"
    )
    activity_at_creation = (
        Timeline.of(
            episode_events.unionByName(probes, allowMissingColumns=True),
            ["datacenter"],
            ["time", "is_opening", "id"],
        )
        .scan(
            running=running_sum("running"),
            recent=running_sum("recent"),
            last=previous("started"),
        )
        .scan(before_streak=latest(boundary_alert_expr))
        .rows.where("is_opening = 1")
        .withColumnRenamed("id", "incident_id")
    )
    own_counts = (
        lookup(episodes, creation_events, ["incident_id", "datacenter"])
        .groupBy("incident_id")
        .agg(
            *exprs(
                "count_if(start <= time AND stop > time) AS own_running",
                f"count_if(start BETWEEN time - {lookback} AND time) AS own_recent",
            )
        )
    )
    return activity_at_creation.join(own_counts, "incident_id").selectExpr(
        "incident_id",
        "datacenter",
        "coalesce(running, 0) - own_running AS in_progress",
        "coalesce(recent, 0) - own_recent AS started_last_hour",
        "IF(last.incident_id = incident_id, before_streak, last.alert_id) AS preceding_alert_id",
    )


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report other alert activity in the datacenter at the time each incident opened."""
    tables = Tables(spark, data_dir)
    return compute_concurrent_activity(tables.incidents, tables.alerts)
