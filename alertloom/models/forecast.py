"""Forecast daily alert volume as a per-datacenter level times a shared weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.analytics.volume import daily_volume
from alertloom.functions.times import utc_date
from alertloom.models.quality import report_quality
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput, stage

HORIZON_DAYS = 14
# Half-life of the exponentially decaying weights used to estimate the level.
HALF_LIFE_DAYS = 56


def forecast_volume(
    alerts: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the daily `forecast` from `start_date` onwards, fitted on all earlier days.

    Also returns the `actual` count and a seasonal naive `baseline` that repeats the last observed
    week. Seasonality is pooled because one datacenter has too few weeks to separate it from noise.
    """
    week_before = F.lit(start_date - timedelta(days=7))
    earliest = alerts.select(
        F.least(utc_date(F.min("starts_at")), week_before)
    ).first()[0]
    date_range = (earliest, start_date + timedelta(days=horizon_days - 1))
    series = stage(
        daily_volume(alerts, *date_range)
        .where(F.col("first_seen") < start_date)
        .withColumns(
            {
                "weekday": F.weekday("alert_date"),
                "age": F.datediff(F.lit(start_date), "alert_date"),
            }
        )
    )
    history = series.where("age > 0 AND alert_date >= first_seen")
    # The 0.5 pseudocount avoids a zero seasonal factor for a weekday with no alerts.
    seasonality = history.groupBy("weekday").agg(
        F.expr("(sum(episodes) + 0.5D) / count(*) AS rhythm")
    )
    levels = (
        history.join(seasonality, "weekday")
        .withColumn("weight", F.expr(f"pow(0.5, age / {HALF_LIFE_DAYS})"))
        .groupBy("datacenter")
        .agg(
            F.expr("sum(weight * episodes) / sum(weight * rhythm) AS level"),
            F.expr("avg(episodes) AS plain_mean"),
        )
    )
    weekday_window = Window.partitionBy("datacenter", "weekday").orderBy("alert_date")
    last_observed = F.last(F.expr("IF(age > 0, episodes, NULL)"), ignorenulls=True)
    return (
        series.withColumn("baseline", last_observed.over(weekday_window))
        .where("age <= 0")
        .join(levels, "datacenter")
        .join(seasonality, "weekday", "left")
        .selectExpr(
            "datacenter",
            "alert_date",
            "episodes AS actual",
            "round(coalesce(level * rhythm, plain_mean), 6) AS forecast",
            "baseline",
        )
    )


def forecast_alert_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast the two weeks before `as_of` as a holdout period, for on-call planning.

    Writes `forecast` and `quality` (the sum of squared errors of the forecast and the baseline).
    To forecast future dates, move `as_of` two weeks ahead.
    """
    output = JobOutput(spark, output_dir, "forecast_alert_volume")
    start_date = settings.last_day - timedelta(days=HORIZON_DAYS - 1)
    forecast = output.save(
        "forecast", forecast_volume(Tables(spark, data_dir).alerts, start_date)
    )
    metrics = forecast.selectExpr(
        "count(*) AS rows",
        "sum(pow(forecast - actual, 2)) AS error",
        "sum(pow(baseline - actual, 2)) AS baseline_error",
    )
    report_quality(output, metrics)
    return forecast.drop("baseline")
