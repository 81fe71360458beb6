"""Tests for state maintenance (late deliveries, deletions, receiver changes) and derived views."""

from collections import Counter, defaultdict
from functools import partial

import pytest

from alertloom.lifecycle.folder import StateStore
from alertloom.lifecycle.saved import BUCKETS_SETTING
from alertloom.lifecycle.state import stored_state
from alertloom.plans.history import find_false_stale_alerts
from alertloom.plans.processing import (
    advance_state,
    process_feed,
    repair_state,
    sync_state,
)
from alertloom.reports import board, lists, threads
from alertloom.reports.views import publish_current_views
from alertloom.sources.tables import Tables
from alertloom.sources.versions import Version
from alertloom.streaming.lifecycle import current_site, lifecycle_writer
from tests.compare import assert_same_rows, collect_rows, collect_values
from tests.sequential import SequentialModel, diff_episodes
from tests.sites import OTHER_TOKEN, TOKEN, alert, at
from tests.test_streaming import StreamHarness


def test_late_deliveries_are_deferred_until_repair(spark, unruly_dir, tmp_path):
    state_dir = str(tmp_path)
    late_seqs = range(300, 340)
    log_df = Tables(spark, unruly_dir).read("deliveries")
    on_time_df = log_df.where(~log_df.seq.isin(*late_seqs))
    store = StateStore(Tables(spark, unruly_dir, {"deliveries": on_time_df}), state_dir)
    store.advance(200)
    store.advance()
    unrepaired = advance_state(spark, unruly_dir, state_dir)
    assert collect_values(unrepaired.read("set_aside"), "seq") == list(late_seqs)
    assert advance_state(spark, unruly_dir, state_dir) == unrepaired

    truncated_tables = Tables(
        spark, unruly_dir, {"deliveries": log_df.where("seq > 250")}
    )
    with pytest.raises(LookupError, match="since version 1"):
        StateStore(truncated_tables, state_dir).repair()

    repaired = repair_state(spark, unruly_dir, state_dir)
    expected = SequentialModel(unruly_dir)
    assert [version.number for version in repaired.lineage()] == [4, 1, 0]
    assert_same_rows(repaired.read("alerts"), expected.alerts)
    assert_same_rows(repaired.read("routes").drop("created_at"), expected.route_rows)
    on_time_model = SequentialModel(
        unruly_dir, admit=lambda model, row: row["seq"] not in late_seqs
    )
    assert_same_rows(
        repaired.read("corrections"), diff_episodes(on_time_model, expected)
    )
    assert collect_values(repaired.read("seen"), "seq") == sorted(
        set(collect_values(log_df, "seq"))
    )
    assert not repaired.folders("set_aside")
    assert repair_state(spark, unruly_dir, state_dir) == repaired


def test_process_feed_ingests_late_deliveries_on_next_call(spark, site, tmp_path):
    site.webhook(alert("late"))
    site.webhook(alert("prompt"))
    late_delivery = site.rows["deliveries"].pop(0)
    process_feed(spark, site.write(), str(tmp_path / "state"), runs=1)
    site.rows["deliveries"].append(late_delivery)
    alerts_df = process_feed(spark, site.write(), str(tmp_path / "state"), runs=1)
    assert collect_values(alerts_df, "identifier", "incident_seq") == [
        ("late", 1),
        ("prompt", 1),
    ]


def test_deletions_propagate_to_state_and_persist_after_repair(spark, site, tmp_path):
    state_dir = str(tmp_path / "state")
    site.add("site_groups", group_id=7, group_name="Night shift")
    site.receivers[OTHER_TOKEN]["assignee_group_id"] = 7
    site.incident(1)
    site.incident(2, alertname="Queue")
    site.incident(3, token=OTHER_TOKEN)
    site.episode("frozen")
    site.episode("destroyed", "resolved", incident_id=2)
    site.webhook(alert("late"))
    site.webhook(alert("destroyed too", name="Queue"), name="Queue")
    successor_seq = site.webhook(alert("after"))
    rejected_seq = site.webhook(alert("refused"), token=OTHER_TOKEN)
    late_delivery = site.rows["deliveries"].pop(0)
    for through_seq in (0, 2):
        advance_state(spark, site.write(), state_dir, through_seq)

    site.rows["incidents"][0]["deleted_at"] = at(1)
    del site.rows["incidents"][1], site.rows["site_groups"][0]
    synced = sync_state(spark, site.write(), state_dir)
    assert Counter(collect_values(synced.read("removed"), "entity", "reason")) == {
        ("receiver", "group_gone"): 1,
        ("incident", "deleted"): 1,
        ("incident", "incident_gone"): 1,
        ("alert", "incident_gone"): 2,
    }
    assert (
        collect_values(synced.read("routes"), "token", "created_at")
        == [(TOKEN, None)] * 2
    )
    assert sync_state(spark, site.write(), state_dir) == synced

    def collect_episodes(version):
        alerts_df = lists.with_incident_state(
            version.read("alerts"), version.read("incidents")
        )
        return collect_values(alerts_df, "identifier", "incident_seq", "incident_state")

    resumed = advance_state(spark, site.write(), state_dir)
    assert collect_episodes(resumed) == [
        ("after", successor_seq, "open"),
        ("frozen", None, "deleted"),
    ]
    assert collect_values(resumed.read("quarantine"), "seq", "reason") == [
        (rejected_seq, "unknown_receiver")
    ]

    site.rows["deliveries"].append(late_delivery)
    repaired = repair_state(spark, site.write(), state_dir)
    assert collect_episodes(repaired) == [
        *collect_episodes(resumed),
        ("late", None, "deleted"),
    ]


def test_incremental_run_rewrites_only_affected_buckets(
    spark, site, tmp_path, configure
):
    configure(BUCKETS_SETTING, "4")
    for incident_id in range(1, 21):
        site.incident(incident_id, alertname=f"Rule {incident_id}")
        site.episode(incident_id=incident_id)
    v1 = advance_state(spark, site.write(), str(tmp_path / "state"))
    site.webhook(alert(status="resolved"), name="Rule 3")
    v2 = advance_state(spark, site.write(), str(tmp_path / "state"))
    for table_name in ("alerts", "incidents", "routes"):
        assert len(v1.folders(table_name)) == 4
        assert len(set(v1.folders(table_name)) - set(v2.folders(table_name))) == 1
    assert_same_rows(v2.read("alerts"), SequentialModel(site.write()).alerts)


def test_lifecycle_stream_picks_up_receiver_changes(spark, site, tmp_path):
    site.incident(5, token=OTHER_TOKEN)
    for token in (TOKEN, OTHER_TOKEN) * 2:
        site.webhook(alert("a"), alert("b"), token=token)
    new_receiver = site.receivers.pop(OTHER_TOKEN)
    harness = StreamHarness(spark, data_dir := site.write(), tmp_path)
    writer = partial(
        lifecycle_writer,
        site=partial(current_site, spark, data_dir),
        initial=lambda: stored_state(Tables(spark, data_dir)),
    )
    harness.land([0, 1])
    with harness.following(writer):
        site.receivers = {OTHER_TOKEN: new_receiver}
        site.write()
        harness.land([1, 2, 3])
    version = Version.latest(spark, harness.output)
    assert collect_values(
        version.read("outcomes"), *version.read("outcomes").columns
    ) == [
        (1, "accepted", None, 1, 2),
        (2, "unknown_receiver", None, None, 0),
        (3, "unknown_receiver", None, None, 0),
        (4, "accepted", 5, None, 2),
    ]
    assert collect_values(version.read("routes"), "token", "incident_id") == [
        (OTHER_TOKEN, 5)
    ]


def test_reports_distinguish_new_incidents_by_incident_seq(spark, site, tmp_path):
    site.incident(9, alertname="Old", bumped_at=at())
    site.episode(incident_id=9)
    disk_seq = site.webhook(alert("a"), alert("b"))
    queue_seq = site.webhook(alert("c"), name="Queue")
    site.webhook(alert("d"), name="Old", source="https://later.example")
    data_dir = site.write()
    state_dir = str(tmp_path / "state")
    version = advance_state(spark, data_dir, state_dir)

    def collect_report(job, column):
        report_df = job(spark, data_dir, state_dir=state_dir)
        return collect_values(report_df, "incident_id", "incident_seq", column)

    counts = [(None, disk_seq, 2), (None, queue_seq, 1), (9, None, 2)]
    assert collect_report(lists.firing_incidents, "firing_count") == counts
    assert collect_report(threads.incident_titles, "firing_count") == counts
    assert collect_report(board.incident_board, "alert_count") == counts
    assert collect_report(board.export_alert_data, "episodes") == counts
    assert collect_report(board.incident_board, "heading_link")[-1] == (
        9,
        None,
        "https://one.example",
    )
    assert [row[-1] for row in collect_report(lists.active_alerts, "identifier")] == [
        *"abcd",
        "host",
    ]
    positions = [(None, disk_seq, 2), (None, queue_seq, 1), (9, None, 3)]
    assert collect_report(lists.filter_incident_list, "list_position") == positions
    assert collect_report(publish_current_views, "list_position") == positions
    assert Version.latest(spark, state_dir) == version


def test_published_views_match_sequential_model(spark, data_dir):
    model = SequentialModel(data_dir)
    incidents_by_category = defaultdict(list)
    expected = []
    category_ids = {
        receiver.get("category_id") for receiver in model.receivers.values()
    } - {None}
    for row in model.incident_rows:
        if row["firing_count"] and not row["closed"] and not row["deleted_at"]:
            incidents_by_category[row["category_id"]].append(row)

    def recency_key(row):
        return row["bumped_at"], row["incident_seq"] or 0, row["incident_id"] or 0

    for category_id in category_ids:
        for position, row in enumerate(
            sorted(incidents_by_category[category_id], key=recency_key, reverse=True),
            start=1,
        ):
            sections = defaultdict(list)
            for episode in model.episodes[row["incident_id"], row["incident_seq"]]:
                if episode["status"] in board.HEADINGS:
                    datacenter = (
                        "null"
                        if episode["datacenter"] is None
                        else episode["datacenter"]
                    )
                    sections[episode["status"], datacenter].append(episode)
            for (status, datacenter), episodes in sections.items():
                section = {
                    "status": status,
                    "datacenter": datacenter,
                    "alert_count": len(episodes),
                }
                expected.append(row | section | {"list_position": position})
    views_df = publish_current_views(spark, data_dir)
    assert expected
    assert_same_rows(views_df.drop("section_no", "heading_link", "collapsed"), expected)


def test_false_stale_alerts_match_sequential_model(spark, data_dir):
    false_stale_df = find_false_stale_alerts(spark, data_dir).cache()
    assert collect_rows(false_stale_df)
    assert_same_rows(false_stale_df, SequentialModel(data_dir).comebacks)
