"""Render the title and opening post of each incident's thread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.text import render_body, render_title
from alertloom.lifecycle.summaries import (
    with_incident_key,
    summarise_episodes,
    with_predecessor,
)
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.tables import Tables


def render_titles(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each incident's summary and a title that includes its firing episode count."""
    firing_count = F.expr("coalesce(firing_count, 0)")
    summaries = summarise_episodes(with_incident_key(alerts), "incident")
    base_titles = with_incident_key(incidents).select("incident", "base_title")
    return base_titles.join(summaries, "incident", "left").select(
        "incident.*",
        firing_count.alias("firing_count"),
        F.expr("coalesce(datacenters, array()) AS datacenters"),
        render_title("base_title", firing_count).alias("title"),
    )


def incident_titles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Summarise each incident's episodes and render its title."""
    tables = Tables.current(spark, data_dir, state_dir)
    return render_titles(tables.incidents, tables.alerts)


def render_bodies(incidents: DataFrame, base_url: str) -> DataFrame:
    """Render each incident's opening post, and flag whether it is `linked` to a previous incident."""
    body = render_body(
        "topic_body", F.col("prev_incident_id"), "prev_created_at", base_url
    )
    return with_predecessor(incidents).select(
        "incident_id",
        body.alias("body"),
        F.expr("prev_created_at IS NOT NULL AS linked"),
    )


def incident_bodies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render each incident's opening post, with a dated link to its predecessor."""
    return render_bodies(Tables(spark, data_dir).incidents, settings.base_url)
