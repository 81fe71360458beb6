"""Profiles of the free-form labels that senders put on alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.lookups import lookup
from alertloom.sources.deliveries import (
    WEBHOOKS_AND_SNAPSHOTS,
    ParseDepth,
    flatten,
    dedupe_deliveries,
    decode_well_formed,
)
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage


def profile_labels(observations: DataFrame) -> DataFrame:
    """Compute observation count, coverage, cardinality and top value per alert name and label."""
    counts = _count_labels(observations, "alertname")
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.expr("struct(alertname) AS name")
    totals = counts.where("label_name IS NULL").select(
        join_key, F.expr("count AS total")
    )
    return (
        counts.where("label_name != 'alertname'")
        .groupBy("alertname", "label_name")
        .agg(
            *exprs(
                "sum(count) AS observations",
                "count(*) AS distinct_values",
                "min(struct(-count, label_value)).label_value AS top_value",
            )
        )
        .select("*", join_key)
        .transform(lookup, totals, "name")
        .selectExpr(
            "alertname",
            "label_name",
            "observations",
            "observations / total AS coverage",
            "distinct_values",
            "top_value",
        )
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rule's labels to detect missing identifiers and high-cardinality labels."""
    return profile_labels(_labelled_observations(Tables(spark, data_dir)))


def find_frequent_labels(observations: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the label values present in at least `min_percent` percent of observations.

    The `estimate` column is an exact count. Partial aggregation combines frequent values before
    the shuffle. A sketch would only avoid shuffling rare ones and require parsing the feed twice.
    """
    counts = _count_labels(observations)
    total = counts.where("label_name IS NULL").select(F.sum("count")).scalar()
    return (
        counts.where("label_name IS NOT NULL")
        .withColumnRenamed("count", "estimate")
        .withColumn("total_observations", total)
        .where(f"estimate * 100 >= total_observations * {min_percent}")
    )


def frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent label values in the alert feed."""
    return find_frequent_labels(_labelled_observations(Tables(spark, data_dir)))


def _labelled_observations(tables: Tables) -> DataFrame:
    return flatten(
        dedupe_deliveries(
            decode_well_formed(
                tables.deliveries, WEBHOOKS_AND_SNAPSHOTS, ParseDepth.LABELS
            )
        )
    )


def _count_labels(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Count each (label_name, label_value). The null `label_name` row counts all observations."""
    non_null_labels = "filter(map_entries(labels), label -> label.value IS NOT NULL)"
    entries_expr = (
        f"inline(array_append({non_null_labels}, NULL)) AS (label_name, label_value)"
    )
    return stage(
        observations.selectExpr(*group_cols, entries_expr)
        .groupBy(*group_cols, "label_name", "label_value")
        .count()
    )
