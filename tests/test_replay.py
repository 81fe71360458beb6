"""Set-based jobs must match a reference model that applies deliveries sequentially."""

import pytest

from alertloom.functions.text import union_tags
from alertloom.plans import history, processing
from alertloom.settings import Settings
from alertloom.sources.versions import Version
from tests.compare import assert_same_rows, collect_values
from tests.sequential import SequentialModel, read_table
from tests.sites import alert, random_site

WEBHOOKS_AND_CONTROLS = ("webhook", "control")


def assert_same_tables(read_output, expected):
    assert_same_rows(read_output("alerts"), expected.alerts)
    assert_same_rows(read_output("routes").drop("created_at"), expected.route_rows)
    incidents = read_output("incidents").withColumn("tags", union_tags("tags"))
    unmodelled_cols = (
        "body",
        "prev_created_at",
        "assignee_user_id",
        "assignee_group_id",
    )
    assert_same_rows(incidents.drop(*unmodelled_cols), expected.incident_rows)


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (processing.process_webhooks, {"kinds": WEBHOOKS_AND_CONTROLS}),
        (processing.resync_snapshots, {"kinds": ("snapshot",)}),
    ],
)
def test_single_feed_updates_stored_tables(spark, data_dir, tmp_path, job, model):
    expected = SequentialModel(data_dir, **model)
    assert_same_rows(job(spark, data_dir, str(tmp_path)), expected.alerts)
    assert_same_tables(lambda name: spark.read.parquet(str(tmp_path / name)), expected)


def test_both_feeds_in_incremental_runs(spark, data_dir, tmp_path):
    expected = SequentialModel(data_dir)
    assert_same_rows(
        processing.process_feed(spark, data_dir, str(tmp_path)), expected.alerts
    )
    assert_same_tables(Version.latest(spark, str(tmp_path)).read, expected)


def test_rebuild_from_delivery_log_only(spark, data_dir, tmp_path):
    expected = SequentialModel(data_dir, stored=False)
    rebuilt_df = processing.rebuild_incidents(spark, data_dir, str(tmp_path))
    assert_same_rows(rebuilt_df, expected.incident_rows)
    assert_same_tables(lambda name: spark.read.parquet(str(tmp_path / name)), expected)


def test_list_firing_from_feed(spark, data_dir):
    incidents = SequentialModel(
        data_dir, WEBHOOKS_AND_CONTROLS, stored=False
    ).incident_rows
    firing = [row for row in incidents if row["firing_count"] and not row["closed"]]
    assert firing
    assert_same_rows(history.list_firing_from_feed(spark, data_dir), firing)


def test_alert_transitions(spark, data_dir):
    assert_same_rows(
        history.alert_transitions(spark, data_dir),
        SequentialModel(data_dir).transitions,
    )


def test_find_changed_incidents(spark, data_dir):
    assert_same_rows(
        history.find_changed_incidents(spark, data_dir),
        SequentialModel(data_dir).changes,
    )


def test_classify_revisions(spark, data_dir):
    expected = SequentialModel(data_dir, WEBHOOKS_AND_CONTROLS, stored=False).revisions
    assert_same_rows(history.classify_revisions(spark, data_dir), expected)


def test_throttle_bumps(spark, data_dir):
    expected = SequentialModel(data_dir, WEBHOOKS_AND_CONTROLS, stored=False).bumps
    assert {row["bumped"] for row in expected} == {True, False}
    assert_same_rows(history.throttle_bumps(spark, data_dir), expected)


def test_splitting_hot_keys_preserves_results(spark, tmp_path, tiny_slices):
    data_dir = random_site(tmp_path / "site", seed=2).write()
    version = processing.advance_state(spark, data_dir, str(tmp_path / "state"))
    assert_same_tables(version.read, SequentialModel(data_dir))


def test_drop_closed(spark, data_dir):
    assert_same_rows(
        history.drop_closed(spark, data_dir), SequentialModel(data_dir).reached
    )


def test_merge_alerts(spark, data_dir):
    stored_alerts = {
        row["alert_id"]: row for row in SequentialModel(data_dir, ()).alerts
    }
    expected = [
        row | {"outcome": "updated" if row["alert_id"] in stored_alerts else "inserted"}
        for row in SequentialModel(data_dir).alerts
        if row != stored_alerts.get(row["alert_id"])
    ]
    assert_same_rows(history.merge_alerts(spark, data_dir), expected)


def test_replay_alerts(spark, data_dir):
    expected = SequentialModel(data_dir, WEBHOOKS_AND_CONTROLS, stored=False).alerts
    assert_same_rows(history.replay_alerts(spark, data_dir), expected)


def test_replay_with_snapshots(spark, data_dir):
    received_at_by_seq = {
        row["seq"]: row["received_at"] for row in read_table(data_dir, "deliveries")
    }
    episodes = SequentialModel(data_dir, stored=False).alerts
    expected = [
        row | {"stale_at": received_at_by_seq.get(row["stale_seq"])} for row in episodes
    ]
    assert_same_rows(history.replay_with_snapshots(spark, data_dir), expected)


def test_refreshed_body_links_to_configured_base_url(spark, site):
    site.incident(1, routed=False, closed=True)
    site.incident(2, prev_incident_id=1)
    site.webhook(alert(), topic_body="New text")
    settings = Settings(base_url="https://other.example")
    [body] = collect_values(
        history.refresh_metadata(spark, site.write(), settings), "body"
    )
    assert body.startswith("New text\n\n[Previous alert](https://other.example/t/1) ")


def test_refresh_metadata(spark, data_dir):
    def get_metadata(row):
        return row["title"], row["topic_body"] or "", row["tags"]

    before = {
        row["incident_id"]: get_metadata(row)
        for row in SequentialModel(data_dir, ()).incident_rows
    }
    expected = [
        row
        for row in SequentialModel(data_dir).incident_rows
        if row["incident_id"] in before
        and get_metadata(row) != before[row["incident_id"]]
    ]
    assert expected
    assert_same_rows(history.refresh_metadata(spark, data_dir).drop("body"), expected)
