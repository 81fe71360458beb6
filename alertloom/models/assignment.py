"""Predict an incident's on-call group with a decision list, using its most confident feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.models.features import SUBJECT
from alertloom.models.quality import report_quality
from alertloom.operators.lookups import lookup
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput

# The first feature is constant, so otherwise unseen incidents fall back to the most frequent group.
FEATURE_EXPRS = {
    "any": "''",
    "category": "string(category_id)",
    "receiver": "token",
    "subject": SUBJECT,
    "receiver_subject": f"token || ' ' || {SUBJECT}",
    "name": "alertname",
    "title": "base_title",
}
# Pseudocount of incorrect predictions, which lowers the confidence of rare feature values.
CONFIDENCE_SMOOTHING = 5


def fit_assignment_model(assigned: DataFrame) -> DataFrame:
    """Return the most frequently assigned group and its `confidence` for each feature value."""
    return (
        _unpivot_features(assigned)
        .groupBy("clue", "value", "assignee_group_id")
        .count()
        .groupBy("clue", "value")
        .agg(
            *exprs(
                "min(struct(-count, assignee_group_id)).assignee_group_id AS suggested_group_id",
                f"max(count) / (sum(count) + {CONFIDENCE_SMOOTHING}) AS confidence",
            )
        )
    )


def predict_groups(incidents: DataFrame, model: DataFrame) -> DataFrame:
    """Return each incident's actual group and the one predicted by its most confident feature."""
    return (
        _unpivot_features(incidents)
        .transform(lookup, model, ["clue", "value"], "left")
        .groupBy("incident_id", F.expr("assignee_group_id AS actual_group_id"))
        .agg(
            *exprs(
                "max(struct(confidence, suggested_group_id AS id)).id AS suggested_group_id",
                "coalesce(max(confidence), 0) AS confidence",
            )
        )
    )


def suggest_assignee_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on incidents created before `train_until` and suggest a group for each of the rest.

    Groups that no longer exist are never suggested. Writes `model`, `scores` and `quality`
    (accuracy on the incidents that were assigned to a group).
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir, "suggest_assignee_group")
    is_train = F.col("created_at") < settings.train_until
    assigned = tables.incidents.join(
        tables.site_groups, F.expr("assignee_group_id = group_id"), "semi"
    )
    model = output.save("model", fit_assignment_model(assigned.where(is_train)))
    scores = output.save(
        "scores", predict_groups(tables.incidents.where(~is_train), model)
    )
    metrics = scores.where("actual_group_id IS NOT NULL").selectExpr(
        "count(*) AS rows",
        "avg(int(actual_group_id <=> suggested_group_id)) AS accuracy",
    )
    report_quality(output, metrics)
    return scores


def _unpivot_features(incidents: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in FEATURE_EXPRS.items())
    return incidents.selectExpr(
        "incident_id",
        "assignee_group_id",
        f"stack({len(FEATURE_EXPRS)}, {stack_args}) AS (clue, value)",
    ).where("value IS NOT NULL")
