"""Correlate rules and incidents by the start times of their alerts on each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.analytics.rules import incident_rules
from alertloom.functions import exprs
from alertloom.functions.status import ROUTE_KEY
from alertloom.functions.times import MINUTE, time_bucket
from alertloom.operators.graphs import connected_components, page_rank
from alertloom.operators.lookups import lookup
from alertloom.operators.pairs import tiled_join
from alertloom.operators.sessions import sessionize
from alertloom.operators.timeline import LONG_MAX, LONG_MIN, Timeline, running_sum
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage


def compute_co_occurrences(
    alerts: DataFrame, incidents: DataFrame, width: int = 10 * MINUTE
) -> DataFrame:
    """Return pairs of alert names that start in the same slot at least twice, with their lift.

    A slot is a (source, time bucket) pair. Each name's busiest slot is excluded from the self-join.
    This misses at most one shared slot per pair, which a lookup recovers. As a result, a name that
    occurs once is never paired, and an outage that fires every rule at once generates no pairs.
    """
    alert_names = incidents.select("incident_id", "alertname").dropna()
    slot = F.struct("external_url", time_bucket("starts_at", width).alias("bucket"))
    occurrences = stage(
        alerts.select("incident_id", slot.alias("slot"))
        .distinct()
        .join(alert_names, "incident_id")
        .selectExpr("slot", "alertname AS name")
        .distinct()
    )
    slot_sizes = occurrences.groupBy("slot").agg(F.expr("count(*) AS crowd"))
    name_stats = (
        lookup(occurrences, slot_sizes, "slot")
        .groupBy("name")
        .agg(*exprs("count(*) AS slots", "max(struct(crowd, slot)) AS skipped"))
    )
    join_input = stage(
        lookup(occurrences, name_stats, "name").where("slot != skipped.slot")
    )
    pair_counts = (
        tiled_join(join_input, join_input, ["slot"], "a.name < b.name")
        .groupBy(
            *exprs(
                "a.name AS name_a",
                "b.name AS name_b",
                "a.slots AS slots_a",
                "b.slots AS slots_b",
                "least(a.skipped, b.skipped).slot AS slot",
                "IF(a.skipped < b.skipped, b.name, a.name) AS name",
            )
        )
        .count()
    )
    return (
        lookup(
            pair_counts,
            occurrences.withColumn("also_shared", F.lit(1)),
            ["slot", "name"],
            "left",
        )
        .withColumn("together", F.expr("count + coalesce(also_shared, 0)"))
        .where("together >= 2")
        .selectExpr(
            "name_a",
            "name_b",
            "together",
            "slots_a",
            "slots_b",
            f"double(together) * {slot_sizes.count()} / (double(slots_a) * slots_b) AS lift",
        )
    )


def co_firing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert rules that tend to start together, as candidates for grouping or inhibition."""
    tables = Tables(spark, data_dir)
    return compute_co_occurrences(tables.alerts, tables.incidents)


def group_outages(alerts: DataFrame, gap: int = 5 * MINUTE) -> DataFrame:
    """Group incidents connected by alerts that start at most `gap` apart on the same source.

    All incidents in a session are connected, so each only needs an edge to the session's lowest
    incident id rather than to every other incident.
    """
    session_key = ["external_url", "session"]
    session_incidents = stage(
        sessionize(alerts, ["external_url"], "starts_at", gap)
        .groupBy(*session_key, "incident_id")
        .agg(F.expr("min(starts_at) AS first_start"))
    )
    session_min_ids = session_incidents.groupBy(*session_key).agg(
        F.expr("min(incident_id) AS b")
    )
    edges = lookup(session_incidents, session_min_ids, session_key).selectExpr(
        "incident_id AS a", "b"
    )
    members = (
        session_incidents.groupBy("incident_id")
        .agg(F.expr("min(first_start) AS first_start"))
        .join(connected_components(edges), F.expr("incident_id = node"), "left")
        .withColumn("outage_id", F.coalesce("component", "incident_id"))
    )
    outages = members.groupBy("outage_id").agg(
        *exprs("count(*) AS incident_count", "min(first_start) AS first_start")
    )
    return (
        members.select("incident_id", "outage_id")
        .transform(lookup, outages, "outage_id")
        .select("incident_id", "outage_id", "incident_count", "first_start")
    )


def outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the incidents that belong to one wider outage."""
    return group_outages(Tables(spark, data_dir).alerts)


def build_follow_edges(episodes: DataFrame, within: int = 5 * MINUTE) -> DataFrame:
    """Build rule edges whose `weight` counts `node` episodes starting soon after a `target` one.

    `episodes` has `rule`, `external_url` and `starts_at`. Start times are bucketed by `within`.
    An episode follows a rule if it starts after the rule's first start in the same bucket, or at
    most `within` after the rule's last start in the previous bucket. The join therefore pairs
    rules rather than individual episodes. If all of a rule's episodes in a bucket qualify, the
    bucket total is used directly. Otherwise, running totals give the number of episodes between
    the two bounds, which is subtracted.
    """
    slot_key = ["external_url", "bucket"]
    start_counts = stage(
        episodes.groupBy("rule", "external_url", "starts_at")
        .agg(F.expr("count(*) AS episodes"))
        .withColumns(
            {
                "time": F.unix_micros("starts_at"),
                "bucket": time_bucket("starts_at", within),
            }
        )
        .drop("starts_at")
    )
    bucket_stats = start_counts.groupBy(*slot_key, "rule").agg(
        *exprs("min(time) AS first", "max(time) AS last", "sum(episodes) AS total")
    )
    # In each bucket, episodes that start in (lull_start, lull_end] do not follow the rule.
    uncovered_intervals = (
        bucket_stats.selectExpr(
            "external_url",
            "rule",
            f"""stack(2, bucket, {LONG_MIN}, first, bucket + 1, last + {within}, {LONG_MAX})
                AS (bucket, lull_start, lull_end)""",
        )
        .groupBy(*slot_key, "rule")
        .agg(*exprs("max(lull_start) AS lull_start", "min(lull_end) AS lull_end"))
    )
    join_condition = (
        "a.rule != b.rule AND (a.first <= b.lull_start OR a.last > b.lull_end)"
    )
    pairs = tiled_join(bucket_stats, uncovered_intervals, slot_key, join_condition)
    # If a rule has at most two episodes in a bucket, they are `first` and `last` and need no scan.
    direct_weight_expr = """CASE
        WHEN a.last <= b.lull_start OR a.first > b.lull_end OR b.lull_end <= b.lull_start
            THEN a.total
        WHEN a.total = 2 THEN int(a.first <= b.lull_start) + int(a.last > b.lull_end)
    END"""
    direct_weights = pairs.selectExpr(
        "a.rule AS node", "b.rule AS target", f"{direct_weight_expr} AS weight"
    )
    probes = pairs.where(f"{direct_weight_expr} IS NULL").selectExpr(
        "a.external_url",
        "a.bucket",
        "a.rule",
        "b.rule AS target",
        "1 AS is_probe",
        """stack(2, b.lull_start, 1, a.total, greatest(b.lull_start, b.lull_end), -1, 0L)
            AS (time, sign, total)""",
    )
    start_events = start_counts.selectExpr("*", "0L AS target", "0 AS is_probe")
    scanned_weights = (
        Timeline.of(
            start_events.unionByName(probes, allowMissingColumns=True),
            [*slot_key, "rule"],
            ["time", "is_probe", "target"],
        )
        .scan(so_far=running_sum("coalesce(episodes, 0)"))
        .rows.where("is_probe = 1")
        .selectExpr("rule AS node", "target", "total + sign * so_far AS weight")
    )
    partial_weights = direct_weights.where("weight IS NOT NULL").union(scanned_weights)
    return partial_weights.groupBy("node", "target").agg(
        F.expr("sum(weight) AS weight")
    )


def rank_root_causes(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute each rule's PageRank `score` and number of direct `followers` in the follow graph."""
    rule_incidents = incident_rules(incidents).join(
        alerts.select("incident_id").distinct(), "incident_id"
    )
    # Use the lowest incident id as a compact surrogate key for each rule.
    rules = stage(
        rule_incidents.groupBy(*ROUTE_KEY).agg(F.expr("min(incident_id) AS rule"))
    )
    rule_ids = lookup(incident_rules(incidents), rules, ROUTE_KEY).select(
        "incident_id", "rule"
    )
    edges = stage(build_follow_edges(lookup(alerts, rule_ids, "incident_id")))
    follower_counts = edges.groupBy(F.expr("target AS node")).count()
    nodes = rules.withColumnRenamed("rule", "node")
    return (
        nodes.join(page_rank(nodes, edges), "node")
        .join(follower_counts, "node", "left")
        .selectExpr(*ROUTE_KEY, "score", "coalesce(count, 0) AS followers")
    )


def root_cause_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score alert rules by how often others follow them, directly or through a cascade."""
    tables = Tables(spark, data_dir)
    return rank_root_causes(tables.alerts, tables.incidents)
