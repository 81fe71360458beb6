"""Find incidents that affect nearly the same targets, using an exact set-similarity join.

It uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With each set sorted by ascending target frequency, similar sets must
share a target in their prefixes, so very common targets generate few candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.lookups import lookup
from alertloom.operators.pairs import tiled_join
from alertloom.operators.timeline import Timeline, running_sum, total
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage


def find_similar(
    alerts: DataFrame, threshold: Fraction = Fraction(3, 5), min_targets: int = 3
) -> DataFrame:
    """Return incident pairs whose (source, identifier) sets have Jaccard similarity >= `threshold`.

    Identical sets are deduplicated to one `set_id` for the join, then expanded back to incidents.
    """
    targets = stage(
        alerts.where("identifier != ''")
        .selectExpr("incident_id", "xxhash64(external_url, identifier) AS target")
        .distinct()
    )
    incident_sets = stage(_group_equal_sets(targets, min_targets))
    elements = lookup(
        targets, incident_sets.where("incident_id = set_id"), "incident_id"
    )
    left_expanded = stage(
        _similar_sets(elements.select("set_id", "size", "target"), threshold)
        .transform(
            lookup, incident_sets.selectExpr("set_id AS set_a", "incident_id"), "set_a"
        )
        .selectExpr("set_b AS set_id", "incident_id", "shared", "similarity")
    )
    similar_pairs = tiled_join(
        left_expanded, incident_sets, ["set_id"], "true"
    ).selectExpr(
        "least(a.incident_id, b.incident_id)",
        "greatest(a.incident_id, b.incident_id)",
        "a.shared",
        "a.similarity",
    )
    identical_pairs = tiled_join(
        incident_sets, incident_sets, ["set_id"], "a.incident_id < b.incident_id"
    ).selectExpr("a.incident_id", "b.incident_id", "a.size", "1D")
    return similar_pairs.union(identical_pairs).toDF(
        "incident_a", "incident_b", "shared", "similarity"
    )


def similar_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that affect nearly the same targets, so that earlier work can be reused."""
    return find_similar(Tables(spark, data_dir).alerts)


def _group_equal_sets(targets: DataFrame, min_targets: int) -> DataFrame:
    """Return each incident's set `size` and `set_id`, the lowest incident id with the same set."""
    fingerprint_expr = (
        "struct(bit_xor(target), bit_xor(xxhash64(target))) AS fingerprint"
    )
    sets = (
        targets.groupBy("incident_id")
        .agg(*exprs("count(*) AS size", fingerprint_expr))
        .where(f"size >= {min_targets}")
    )
    set_ids = sets.groupBy("size", "fingerprint").agg(
        F.expr("min(incident_id) AS set_id")
    )
    return lookup(sets, set_ids, ["size", "fingerprint"]).drop("fingerprint")


def _similar_sets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (set_a, set_b) of distinct sets that meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: str, size_sum: str) -> str:
        return f"{overlap} * {numerator + denominator} >= ({size_sum}) * {numerator}"

    # Targets unique to one set sort first and cannot match, so they need not be ranked.
    shared_targets = (
        elements.groupBy("target").agg(F.expr("count(*) AS sets")).where("sets > 1")
    )
    ranked = stage(
        Timeline.of(
            lookup(elements, shared_targets, "target"), ["set_id"], ["sets", "target"]
        )
        .scan(rank=running_sum("1"), ranks=total("1"))
        .rows.selectExpr("set_id", "size", "target", "ranks - rank + 1 AS remaining")
    )
    # From their first shared target on, both sets need enough targets to meet the threshold.
    # The smaller set can use a shorter prefix because the other set is at least as large.
    larger_set_prefixes = ranked.where(
        f"remaining * {denominator} >= size * {numerator}"
    )
    smaller_set_prefixes = ranked.where(meets_threshold("remaining", "2 * size"))
    order_filter = "(a.size, a.set_id) > (b.size, b.set_id)"
    position_filter = meets_threshold(
        "least(a.remaining, b.remaining)", "a.size + b.size"
    )
    candidates = (
        tiled_join(
            larger_set_prefixes,
            smaller_set_prefixes,
            ["target"],
            f"{order_filter} AND {position_filter}",
        )
        .selectExpr(
            "a.set_id AS set_a", "b.set_id AS set_b", "a.size + b.size AS sizes"
        )
        .distinct()
    )
    return (
        lookup(candidates, ranked.selectExpr("set_id AS set_a", "target"), "set_a")
        .join(ranked.selectExpr("set_id AS set_b", "target"), ["set_b", "target"])
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.expr("count(*) AS shared"))
        .where(meets_threshold("shared", "sizes"))
        .withColumn("similarity", F.expr("shared / (sizes - shared)"))
    )
