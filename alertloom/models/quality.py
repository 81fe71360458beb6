"""Compute and report evaluation metrics for a model's scored rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.quantiles import compute_cumulative_distribution
from alertloom.sources.workspace import JobOutput

logger = logging.getLogger(__name__)


def report_quality(output: JobOutput, metrics: DataFrame) -> None:
    """Save the single row of `metrics` as the `quality` table alongside the model, and log it."""
    saved = output.save("quality", metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("quality of %s: %s", output.folder, saved.first().asDict())


def compute_roc_auc(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with `rows` and `auc`, the probability that a positive outranks a negative.

    Ties count as 0.5. `auc` is null unless both classes are present.
    """
    ranked = compute_cumulative_distribution(
        scored.withColumn("everything", F.lit(True)),
        ["everything"],
        probability_col,
        f"double(count_if({label_col})) AS positives",
    )
    totals = ranked.agg(
        *exprs(
            "coalesce(sum(frequency), 0) AS rows",
            "sum(positives) AS p",
            "sum(positives * (at_or_below - (frequency - 1) / 2)) AS ranks",
        )
    )
    return totals.selectExpr(
        "rows", "try_divide(ranks - p * (p + 1) / 2, p * (rows - p)) AS auc"
    )
