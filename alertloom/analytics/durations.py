"""Alert duration statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import DURATION_SECONDS, IS_STALE, HAS_DURATION
from alertloom.functions.times import SECOND, utc_date
from alertloom.operators.lookups import lookup
from alertloom.operators.quantiles import compute_cumulative_distribution, percentile
from alertloom.sources.tables import Tables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_resolution_times(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute exact duration statistics and episode counts per alert name and month."""
    group_key = ["alertname", "month_start"]
    alerts_with_month = alerts.withColumn(
        "month_start", F.trunc(utc_date("starts_at"), "month")
    )
    episodes = lookup(
        alerts_with_month, incidents.select("incident_id", "alertname"), "incident_id"
    )
    duration_micros = (
        f"IF({HAS_DURATION}, unix_micros(ends_at) - unix_micros(starts_at), NULL)"
    )
    return (
        compute_cumulative_distribution(
            episodes, group_key, duration_micros, f"count_if({IS_STALE}) AS stale"
        )
        .groupBy(*group_key)
        .agg(
            *exprs(
                "sum(frequency) AS episodes",
                "max(population) AS timed",
                "sum(stale) AS stale",
                f"try_divide(sum(value / {SECOND} * frequency), max(population)) AS mean_seconds",
            ),
            (percentile(50) / SECOND).alias("median_seconds"),
            (percentile(90) / SECOND).alias("p90_seconds"),
        )
    )


def time_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long alerts take to resolve, and how many go stale."""
    tables = Tables(spark, data_dir)
    return compute_resolution_times(tables.alerts, tables.incidents)


def estimate_quantiles(
    alerts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 durations per datacenter in one pass, using mergeable sketches."""
    quantiles_expr = f"percentile_approx({DURATION_SECONDS}, array(0.5D, 0.9D, 0.99D), {accuracy}) AS q"
    return (
        alerts.where(HAS_DURATION)
        .groupBy("datacenter")
        .agg(*exprs("count(*) AS timed", quantiles_expr))
        .selectExpr(
            "datacenter",
            "timed",
            "q[0] AS p50_seconds",
            "q[1] AS p90_seconds",
            "q[2] AS p99_seconds",
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail alert durations per datacenter."""
    return estimate_quantiles(Tables(spark, data_dir).alerts)
