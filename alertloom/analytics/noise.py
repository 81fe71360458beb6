"""Sources of alert noise: flapping alerts, noisy rules and alert storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.analytics.rules import incident_rules
from alertloom.functions import exprs
from alertloom.functions.status import DURATION_SECONDS, ROUTE_KEY, HAS_DURATION
from alertloom.functions.times import HOUR, MINUTE
from alertloom.operators.lookups import lookup
from alertloom.operators.sessions import sessionize
from alertloom.operators.timeline import Timeline, running_sum
from alertloom.sources.tables import Tables

# An episode that ends within this many seconds is considered self-resolved.
SHORT_LIVED_SECONDS = 600


def find_flapping(
    alerts: DataFrame, incidents: DataFrame, window: int = HOUR, min_starts: int = 3
) -> DataFrame:
    """Find alert series that start at least `min_starts` times in `window`, across incidents."""
    series_key = [*ROUTE_KEY, "external_url", "identifier"]
    episodes = lookup(alerts, incident_rules(incidents), "incident_id")
    # Sliding window count: emit +1 at each start and -1 just after its inclusive window ends.
    window_deltas = (
        episodes.selectExpr(*series_key, "unix_micros(starts_at) AS start")
        .distinct()
        .selectExpr(
            *series_key,
            f"stack(2, start, 1, start + {window + 1}, -1) AS (time, change)",
        )
    )
    peaks = (
        Timeline.of(window_deltas, series_key, ["time", "change"])
        .scan(starts=running_sum("change"))
        .rows.where("change = 1")
        .groupBy(*series_key)
        .agg(
            *exprs(
                "max(struct(starts, -time AS earliness)) AS peak",
                "count(*) AS total_starts",
            )
        )
        .where(f"peak.starts >= {min_starts}")
    )
    incident_counts = episodes.groupBy(*series_key).agg(
        F.expr("count(DISTINCT incident_id) AS incident_count")
    )
    return peaks.join(incident_counts, series_key).selectExpr(
        *series_key,
        "peak.starts AS peak_starts",
        "timestamp_micros(-peak.earliness) AS peak_at",
        "total_starts",
        "incident_count",
    )


def flapping_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that fire repeatedly within an hour."""
    tables = Tables(spark, data_dir)
    return find_flapping(tables.alerts, tables.incidents)


def rank_rules(alerts: DataFrame, incidents: DataFrame, top: int = 5) -> DataFrame:
    """Return each receiver's `top` rules by episode count, with their share of its episodes."""
    per_incident = alerts.groupBy("incident_id").agg(
        *exprs(
            "count(*) AS episodes",
            "count(last_suppressed_at) AS silenced",
            f"count_if({HAS_DURATION} AND {DURATION_SECONDS} <= {SHORT_LIVED_SECONDS}) AS short_lived",
        )
    )
    count_cols = ["episodes", "incident_count", "silenced", "short_lived"]
    per_rule = (
        per_incident.join(incident_rules(incidents), "incident_id")
        .withColumn("incident_count", F.lit(1))
        .groupBy(*ROUTE_KEY)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    totals = per_rule.groupBy("token").agg(F.expr("sum(episodes) AS all_episodes"))
    # Filtering on the rank lets Spark keep only the top rows of each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("token").orderBy(F.desc("episodes"), "alertname")
    )
    return (
        per_rule.withColumn("noise_rank", rank)
        .where(f"noise_rank <= {top}")
        .transform(lookup, totals, "token")
        .selectExpr(
            *ROUTE_KEY,
            "noise_rank",
            *count_cols,
            "episodes / all_episodes AS episode_share",
        )
    )


def noisiest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each receiver's five noisiest rules, and count silenced and short-lived alerts."""
    tables = Tables(spark, data_dir)
    return rank_rules(tables.alerts, tables.incidents)


def find_storms(
    alerts: DataFrame, gap: int = 5 * MINUTE, min_episodes: int = 10
) -> DataFrame:
    """Sessionize each source's alert starts by `gap`, keeping sessions of `min_episodes` or more."""
    return (
        sessionize(alerts, ["external_url"], "starts_at", gap)
        .groupBy("external_url", F.expr("session AS first_start"))
        .agg(
            *exprs(
                "max(starts_at) AS last_start",
                "count(*) AS episodes",
                "count(DISTINCT incident_id) AS incident_count",
                "count(DISTINCT identifier) AS identifier_count",
                "min(IF(starts_at = session, alert_id, NULL)) AS first_alert_id",
            )
        )
        .where(f"episodes >= {min_episodes}")
    )


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms: many alerts starting close together on one source."""
    return find_storms(Tables(spark, data_dir).alerts)
