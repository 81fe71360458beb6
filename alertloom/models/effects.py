"""Regression on categorical features: the global mean plus one regularised effect per feature."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage


def fit_effects(
    train_df: DataFrame, target: str, features: Mapping[str, str], shrinkage: int
) -> DataFrame:
    """Fit a model table of (feature, value, effect). The global mean row has a null feature.

    Order `features` from general to specific, as each is fitted to the residuals of the previous
    ones. `shrinkage` is a pseudocount of zero-residual examples, so rare values are shrunk towards
    the estimate of their broader group and unseen values fall back to it.
    """
    group_stats = stage(
        train_df.groupBy(
            *(F.expr(f"{sql} AS {name}") for name, sql in features.items())
        ).agg(*exprs("count(*) AS examples", f"double(sum({target})) AS residual"))
    )
    mean = group_stats.selectExpr("coalesce(sum(residual) / sum(examples), 0)").first()[
        0
    ]
    model = group_stats.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS feature", "string(NULL) AS value", f"{mean}D AS effect"
    )
    group_stats = group_stats.withColumn(
        "residual", F.expr(f"residual - examples * {mean}D")
    )
    for name in features:
        effects = (
            group_stats.dropna(subset=name)
            .groupBy(name)
            .agg(F.expr(f"sum(residual) / (sum(examples) + {shrinkage}) AS effect"))
        )
        model = model.union(effects.select(F.lit(name), name, "effect"))
        residual = F.expr("residual - examples * coalesce(effect, 0)")
        group_stats = lookup(group_stats, effects, name, "left")
        group_stats = group_stats.withColumn("residual", residual).drop("effect")
    return model


def apply_effects(
    df: DataFrame, model: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Add the model's `prediction`, which is never null."""
    df = df.withColumn(
        "prediction", model.where("feature IS NULL").select("effect").scalar()
    )
    for name, sql in features.items():
        effects = model.where(f"feature = '{name}'").drop("feature")
        df = (
            lookup(df.withColumn("value", F.expr(sql)), effects, "value", "left")
            .withColumn("prediction", F.expr("prediction + coalesce(effect, 0)"))
            .drop("value", "effect")
        )
    return df
