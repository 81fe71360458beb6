"""Cluster alert rules with similar behaviour so that they can be tuned together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.analytics.rules import incident_rules
from alertloom.functions import exprs
from alertloom.functions.status import (
    DURATION_SECONDS,
    ROUTE_KEY,
    IS_STALE,
    HAS_DURATION,
)
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput, stage

NUM_CLUSTERS = 5
MIN_TIMED_EPISODES = 5

CLUSTER_FEATURES = {
    "volume": "ln(episodes)",
    "duration": "log1p(mean_seconds)",
    "silencing": "silenced_share",
    "staleness": "stale_share",
}


def profile_rules(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Aggregate behaviour metrics for each rule with enough episodes of known duration."""
    per_incident = alerts.groupBy("incident_id").agg(
        *exprs(
            "count(*) AS episodes",
            f"count_if({HAS_DURATION}) AS timed",
            f"sum({DURATION_SECONDS}) FILTER (WHERE {HAS_DURATION}) AS seconds",
            "count(last_suppressed_at) AS silenced",
            f"count_if({IS_STALE}) AS stale",
        )
    )
    sums = [F.sum(name).alias(name) for name in per_incident.columns[1:]]
    return (
        per_incident.join(incident_rules(incidents), "incident_id")
        .groupBy(*ROUTE_KEY)
        .agg(*sums)
        .where(f"timed >= {MIN_TIMED_EPISODES}")
        .selectExpr(
            *ROUTE_KEY,
            "episodes",
            "seconds / timed AS mean_seconds",
            "silenced / episodes AS silenced_share",
            "stale / episodes AS stale_share",
        )
    )


def assign_clusters(profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add the standardised `CLUSTER_FEATURES` and the `cluster_no` assigned by k-means."""
    points = stage(
        profiles.withColumns(
            {name: F.expr(sql) for name, sql in CLUSTER_FEATURES.items()}
        )
    )
    # Detect constant features with min and max, as rounding can give them a tiny nonzero stddev.
    feature_stats = points.selectExpr(
        *(
            f"IF(min({c}) < max({c}), array(avg({c}), stddev_pop({c})), NULL)"
            for c in CLUSTER_FEATURES
        )
    ).first()
    for name, stats in zip(CLUSTER_FEATURES, feature_stats):
        scaled = (F.col(name) - stats[0]) / stats[1] if stats else F.lit(0.0)
        points = points.withColumn(name, scaled)
    if not any(feature_stats):
        return points.withColumn("cluster_no", F.lit(0))

    points = points.withColumn("features", array_to_vector(F.array(*CLUSTER_FEATURES)))
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=0, tol=0.01, solver="row", predictionCol="cluster_no"
    )
    return kmeans.fit(points).transform(points).drop("features")


def cluster_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster rules by volume, duration, silencing and staleness.

    Writes `rules` and `clusters` (each cluster's size, and its centroid as z-scores).
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir, "cluster_rules")
    rules = output.save(
        "rules", assign_clusters(profile_rules(tables.alerts, tables.incidents))
    )
    centroid = [F.avg(name).alias(name) for name in CLUSTER_FEATURES]
    output.save(
        "clusters",
        rules.groupBy("cluster_no").agg(F.expr("count(*) AS size"), *centroid),
    )
    return rules.drop(*CLUSTER_FEATURES)
