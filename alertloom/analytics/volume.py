"""Alert volume metrics by category, datacenter and time period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE, IS_STALE
from alertloom.functions.times import explode_date_range, utc_date, utc_week
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput

# Log2 of the HyperLogLog register count: about 8 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14


def roll_up_volume(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count episodes by category, datacenter and week, with subtotals and a grand total.

    `detail` is the number of dimensions a row is grouped by.
    """
    conditions = {
        "episodes": "true",
        "active": IS_ACTIVE,
        "resolved": "status = 'resolved'",
        "stale": IS_STALE,
    }
    per_incident = (
        alerts.groupBy(
            "incident_id", "datacenter", utc_week("starts_at").alias("week_start")
        )
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in conditions.items()
            )
        )
        .join(incidents.select("incident_id", "category_id"), "incident_id", "left")
    )
    dimensions = ["category_id", "datacenter", "week_start"]
    measures = exprs(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in conditions),
        "count(DISTINCT incident_id) AS incident_count",
    )
    subtotals = per_incident.groupingSets(
        [dimensions[:n] for n in (1, 2, 3)], *dimensions
    ).agg(F.expr("3 - bit_count(grouping_id()) AS detail"), *measures)
    # Unlike a rollup, a global aggregate returns a grand total even when there are no episodes.
    grand_total = per_incident.agg(F.expr("0 AS detail"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "detail", *dimensions, *conditions, "incident_count"
    )


def alert_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alert volume by category, datacenter and week, with subtotals."""
    tables = Tables(spark, data_dir)
    return roll_up_volume(tables.alerts, tables.incidents)


def daily_volume(alerts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count `episodes` per non-null datacenter and day in a date range, zero-filling missing days.

    `first_seen` is the date of the datacenter's first episode, which may be outside the range.
    """
    counts = (
        alerts.where("datacenter IS NOT NULL")
        .groupBy("datacenter", utc_date("starts_at").alias("day"))
        .count()
    )
    in_period = F.when(
        F.col("day").between(first_day, last_day), F.struct("day", "count")
    )
    per_datacenter = counts.groupBy("datacenter").agg(
        F.min("day").alias("first_seen"),
        F.map_from_entries(F.collect_list(in_period)).alias("by_day"),
    )
    return per_datacenter.withColumn(
        "alert_date", explode_date_range(first_day, last_day)
    ).selectExpr(
        "datacenter",
        "first_seen",
        "alert_date",
        "coalesce(by_day[alert_date], 0) AS episodes",
    )


def flag_anomalies(
    alerts: DataFrame,
    first_day: date,
    last_day: date,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_episodes: int = 5,
) -> DataFrame:
    """Flag spikes in each datacenter's daily episode count against a trailing baseline.

    The first `baseline_days` days only seed the baseline and are excluded from the result.
    """
    window = (
        Window.partitionBy("datacenter")
        .orderBy("alert_date")
        .rowsBetween(-baseline_days, -1)
    )
    count = F.col("episodes").cast("decimal(14, 0)")
    # Scaling the z-score test by the number of days avoids rounding from division or square roots.
    return (
        daily_volume(alerts, first_day, last_day)
        .withColumns(
            {
                "sum": F.sum(count).over(window),
                "squares": F.sum(count * count).over(window),
            }
        )
        .where(F.col("alert_date") >= first_day + timedelta(days=baseline_days))
        .selectExpr(
            "*",
            f"{baseline_days} * episodes - sum AS excess",
            f"{baseline_days} * squares - sum * sum AS scatter",
        )
        .selectExpr(
            "datacenter",
            "alert_date",
            "episodes",
            f"double(sum) / {baseline_days} AS baseline_mean",
            f"sqrt(scatter) / {baseline_days} AS baseline_stddev",
            f"""episodes >= {min_episodes} AND excess > 0
                AND excess * excess > {z_threshold**2} * scatter AS anomalous""",
        )
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the days on which a datacenter raised far more alerts than in the four weeks before."""
    return flag_anomalies(
        Tables(spark, data_dir).alerts, settings.first_day, settings.last_day
    )


def sketch_targets(alerts: DataFrame) -> DataFrame:
    """Count episodes and build an HLL sketch of (source, identifier) per datacenter and week."""
    sketch = f"hll_sketch_agg(xxhash64(external_url, identifier), {SKETCH_PRECISION}) AS sketch"
    return alerts.groupBy("datacenter", utc_week("starts_at").alias("week_start")).agg(
        *exprs("count(*) AS episodes", sketch)
    )


def estimate_targets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct targets per datacenter, by week and overall (null `week_start`)."""
    overall = sketches.groupBy("datacenter").agg(
        *exprs("sum(episodes) AS episodes", "hll_union_agg(sketch) AS sketch")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).selectExpr(
        "datacenter", "week_start", "episodes", "hll_sketch_estimate(sketch) AS targets"
    )


def approx_distinct_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct alerting targets per datacenter and save the weekly HLL `sketches`."""
    sketches = sketch_targets(Tables(spark, data_dir).alerts)
    output = JobOutput(spark, output_dir, "approx_distinct_targets")
    return estimate_targets(output.save("sketches", sketches))
