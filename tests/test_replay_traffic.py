"""Tests that a replay does not shuffle or write data that cannot affect its result."""

from dataclasses import replace

import pytest

from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.state import Site, stored_state
from alertloom.operators import timeline
from alertloom.plans import history
from alertloom.plans.processing import rebuild_incidents
from alertloom.sources import workspace
from alertloom.sources.tables import Tables
from tests.compare import assert_same_rows, collect_rows
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


@pytest.fixture
def large_plans(configure, monkeypatch):
    """Force large-feed query plans by disabling auto-broadcast and reporting many input splits."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(Tables, "feed_splits", 10_000)


@pytest.fixture
def copied(configure, monkeypatch):
    """Record the columns of each table that a timeline stages to detect hot keys (over 50 rows)."""
    configure(timeline.SLICE_ROWS_SETTING, "50")
    staged_columns = []
    original_stage = timeline.stage

    def spy_on_stage(df):
        staged_columns.append(df.columns)
        return original_stage(df)

    monkeypatch.setattr(timeline, "stage", spy_on_stage)
    return staged_columns


def run(spark, job, site):
    """Run a job and return its collected rows and I/O metrics."""
    rows = []
    metrics = measure_io(spark, lambda: rows.extend(job(spark, site.write()).collect()))
    return rows, metrics


def test_refresh_metadata_does_not_shuffle_alerts_of_new_incidents(
    spark, site, large_plans
):
    site.incident()
    site.webhook(alert(), topic_title="Full")
    for i in range(100):
        site.webhook(
            alert(description=make_incompressible_text(i, 10_000)), name="Queue"
        )
    rows, metrics = run(spark, history.refresh_metadata, site)
    assert [(row.incident_id, row.title) for row in rows] == [(1, "Full (1 firing)")]
    assert metrics.shuffled < 500_000


def test_filtered_replay_matches_filtering_full_replay_output(spark, unruly_dir):
    tables = Tables(spark, unruly_dir)
    predicate = "coalesce(incident_id, incident_seq) % 2 = 0"
    full_replay = Replay.of(
        tables.deliveries, Site.of(tables), lambda: stored_state(tables)
    )
    expected = collect_rows(full_replay.alerts.where(predicate))
    assert 0 < len(expected) < full_replay.alerts.count()
    assert_same_rows(replace(full_replay, only=predicate).alerts, expected)


def test_observations_are_not_staged_for_many_small_incidents(spark, site, copied):
    for incident_id in range(1, 101):
        site.incident(incident_id, alertname=f"Rule {incident_id}")
        site.episode(incident_id=incident_id)
    site.webhook(alert(status="resolved"), name="Rule 1")
    tables = Tables(spark, site.write())
    replay = Replay.of(tables.deliveries, Site.of(tables), lambda: stored_state(tables))
    assert replay.history.alerts.where("status = 'firing'").count() == 99
    assert copied == []


def test_timeline_scan_shuffles_no_more_than_one_repartition(spark):
    df = spark.range(20_000, numPartitions=1).selectExpr("id AS key", "id AS seq")
    ordered = timeline.Timeline.of(df, ["key"], ["seq"], at_most=1)
    scanned_df = ordered.scan(before=timeline.previous("seq")).rows
    baseline = measure_io(spark, df.repartition("key").collect)
    assert measure_io(spark, scanned_df.collect).shuffled <= baseline.shuffled


def test_rebuild_cleans_up_staged_tables(spark, site, tmp_path, monkeypatch):
    site.webhook(alert(), topic_title="Full")
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    incidents_df = rebuild_incidents(spark, site.write(), str(tmp_path / "out"))
    assert [row.title for row in incidents_df.collect()] == ["Full (1 firing)"]
    assert list((tmp_path / "alertloom").iterdir()) == []


def test_merge_does_not_shuffle_inserted_episodes(spark, site, large_plans):
    site.incident()
    site.episode("changed")
    site.episode("untouched")
    site.webhook(alert("changed", "resolved"))
    for i in range(100):
        site.webhook(
            alert(f"host {i}", description=make_incompressible_text(i, 10_000))
        )
    merged_df = history.merge_alerts(spark, site.write())
    assert measure_io(spark, merged_df.collect).shuffled < 100_000
    assert sorted(row.outcome for row in merged_df.collect()) == ["inserted"] * 100 + [
        "updated"
    ]


def test_revisions_are_not_staged_for_many_low_volume_receivers(spark, site, copied):
    for i in range(100):
        # Synthetic test tokens.
        token = f"{i:064x}"
        site.receivers[token] = {"category_id": 1, "topic_map": {}}
        for host, minute in (("first", 0), ("second", 10)):
            site.webhook(alert(host), minute=minute, token=token, source=f"{i}.example")
    bumps_df = history.throttle_bumps(spark, site.write())
    assert [row.bumped for row in bumps_df.collect()] == [True] * 100
    assert copied == []


def test_alert_transitions_does_not_shuffle_or_write_text_columns(
    spark, site, large_plans
):
    for i in range(100):
        site.webhook(
            alert(
                description=make_incompressible_text(i, 5_000),
                link_url=make_incompressible_text(-i, 5_000),
            )
        )
    site.webhook(alert(status="resolved"))
    rows, metrics = run(spark, history.alert_transitions, site)
    assert sorted((row.seq, row.new_status) for row in rows) == [
        (1, "firing"),
        (101, "resolved"),
    ]
    assert sum(metrics) < 400_000


def test_drop_closed_does_not_write_text_columns(spark, site, large_plans):
    for i in range(100):
        site.webhook(
            alert(description=make_incompressible_text(i, 5_000)),
            topic_body=make_incompressible_text(100 + i, 5_000),
        )
    site.close()
    site.snapshot(alert())
    rows, metrics = run(spark, history.drop_closed, site)
    assert sorted(row.seq for row in rows) == list(range(1, 101))
    assert metrics.written < 200_000


def test_resolved_alert_links_are_not_shuffled_or_written(spark, site, large_plans):
    for i in range(100):
        site.webhook(alert(generator_url="graph"))
        site.webhook(
            alert(status="resolved", generator_url=make_incompressible_text(i, 10_000))
        )
    rows, metrics = run(spark, history.replay_alerts, site)
    assert [(row.status, row.generator_url) for row in rows] == [
        ("resolved", "graph")
    ] * 100
    assert sum(metrics) < 400_000
