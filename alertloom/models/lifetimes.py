"""Predict the duration of an alert or incident from the features available when it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.analytics.noise import SHORT_LIVED_SECONDS
from alertloom.functions.status import DURATION_SECONDS, ROUTE_KEY, HAS_DURATION
from alertloom.functions.times import seconds_between
from alertloom.models.effects import apply_effects, fit_effects
from alertloom.models.features import RULE_KEY, SYMPTOM
from alertloom.models.quality import compute_roc_auc, report_quality
from alertloom.operators.lookups import lookup
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput

# Alert duration depends on the symptom; an incident's time to close also depends on the team.
ALERT_FEATURES = {"symptom": SYMPTOM, "name": "alertname", "rule": RULE_KEY}
INCIDENT_FEATURES = {"symptom": SYMPTOM, "receiver": "token", "rule": RULE_KEY}


def predict_transient_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the `probability` that an alert clears within ten minutes, so paging can be delayed.

    Trains on episodes of known duration that ended before `train_until` and scores those that
    started at or after it. Writes `model`, `scores` and `quality` (ROC AUC).
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir, "predict_transient_alerts")
    episodes = (
        tables.alerts.where(HAS_DURATION)
        .transform(
            lookup,
            tables.incidents.select("incident_id", *ROUTE_KEY),
            "incident_id",
            "left",
        )
        .withColumn("transient", F.expr(f"{DURATION_SECONDS} <= {SHORT_LIVED_SECONDS}"))
    )
    train_df = episodes.where(F.col("ends_at") < settings.train_until)
    model = output.save(
        "model", fit_effects(train_df, "int(transient)", ALERT_FEATURES, shrinkage=10)
    )

    test_df = episodes.where(F.col("starts_at") >= settings.train_until)
    scores = apply_effects(test_df, model, ALERT_FEATURES).selectExpr(
        "alert_id", "transient", "least(greatest(prediction, 0), 1) AS probability"
    )
    scores = output.save("scores", scores)
    report_quality(output, compute_roc_auc(scores, "transient", "probability"))
    return scores


def predict_time_to_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate how many hours an incident will stay open.

    Trains on incidents closed before `train_until` and scores closed incidents created at or after
    it. Durations span orders of magnitude, so the target is log(1 + hours). Writes `model`, `scores`
    and `quality` (the log-scale mean absolute `error` of the model and of a median baseline).
    """
    output = JobOutput(spark, output_dir, "predict_time_to_close")
    closed = (
        Tables(spark, data_dir)
        .incidents.where("closed AND closed_at >= created_at")
        .withColumn("actual_hours", seconds_between("created_at", "closed_at") / 3600)
    )
    train_df = closed.where(F.col("closed_at") < settings.train_until)
    model = fit_effects(train_df, "log1p(actual_hours)", INCIDENT_FEATURES, shrinkage=3)

    test_df = closed.where(F.col("created_at") >= settings.train_until)
    scores = apply_effects(
        test_df, output.save("model", model), INCIDENT_FEATURES
    ).selectExpr(
        "incident_id",
        "actual_hours",
        "expm1(greatest(prediction, 0)) AS predicted_hours",
    )
    scores = output.save("scores", scores)
    median = train_df.selectExpr("percentile_approx(actual_hours, 0.5)").scalar()
    metrics = scores.withColumn("median_hours", median).selectExpr(
        "count(*) AS rows",
        "avg(abs(log1p(predicted_hours) - log1p(actual_hours))) AS error",
        "avg(abs(log1p(median_hours) - log1p(actual_hours))) AS baseline_error",
    )
    report_quality(output, metrics)
    return scores
