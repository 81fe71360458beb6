"""Publish all responder-facing views from the saved feed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertloom.lifecycle.folder import StateStore
from alertloom.lifecycle.summaries import with_incident_key
from alertloom.operators.lookups import lookup
from alertloom.reports.board import build_boards, nest_episodes
from alertloom.reports.lists import list_episodes, list_firing, add_list_position
from alertloom.session import together
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.receivers import decode_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput


def publish_current_views(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish lists, boards and alert pages from saved state.

    Reads the latest complete version in `state_dir` without modifying it. If `state_dir` is
    omitted, the whole feed is first processed into a new state directory. Writes `firing_lists`,
    `boards`, `alert_data` and `active_alerts`, and returns the board sections of each incident in
    `firing_lists`.
    """
    output = JobOutput(spark, output_dir, "publish_current_views")
    if state_dir is None:
        state_dir = output.path("state")
        StateStore(Tables(spark, data_dir), state_dir, settings).advance()
    tables = Tables.current(spark, data_dir, state_dir)
    incidents = tables.incidents
    alerts = tables.alerts
    firing_incidents = with_incident_key(
        list_firing(incidents, alerts, decode_receivers(tables.store_rows))
    )
    firing_with_titles = firing_incidents.join(
        with_incident_key(incidents).select("incident", "title"), "incident"
    )
    firing_lists, boards, *_ = together(
        spark,
        lambda: output.save("firing_lists", add_list_position(firing_with_titles)),
        lambda: output.save("boards", build_boards(alerts)),
        lambda: output.save("alert_data", nest_episodes(alerts)),
        lambda: output.save(
            "active_alerts", list_episodes(alerts, incidents, settings.as_of)
        ),
    )
    return lookup(
        with_incident_key(boards), with_incident_key(firing_lists), "incident"
    ).select(
        "incident.*",
        "category_id",
        "list_position",
        "title",
        "bumped_at",
        "firing_count",
        "status",
        "datacenter",
        "section_no",
        "alert_count",
        "heading_link",
        "collapsed",
    )
