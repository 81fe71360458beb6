"""Tests that saving and syncing state do not shuffle the history of closed incidents."""

from alertloom.plans.processing import advance_state, sync_state
from alertloom.sources.versions import Version
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


def test_advance_and_sync_do_not_shuffle_closed_incident_history(
    spark, site, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    site.incident(closed=True)
    site.incident(2, routed=False)
    site.episode(incident_id=2)
    for i in range(100):
        site.episode(status="resolved", description=make_incompressible_text(i, 10_000))
    site.webhook(alert())
    state_dir = str(tmp_path / "state")
    assert (
        measure_io(
            spark, lambda: advance_state(spark, site.write(), state_dir)
        ).shuffled
        < 200_000
    )
    site.rows["incidents"].pop()
    assert (
        measure_io(spark, lambda: sync_state(spark, site.write(), state_dir)).shuffled
        < 200_000
    )
    assert Version.latest(spark, state_dir).read("alerts").count() == 101
