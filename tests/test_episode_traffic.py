"""Test that snapshots add no shuffle for episodes they cannot affect."""

from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.state import Site
from alertloom.sources.tables import Tables
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


def test_resolved_episodes_are_shuffled_only_for_routing_and_ordering(
    spark, site, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for i in range(100):
        site.webhook(alert(f"host {i}"))
        site.webhook(
            alert(
                f"host {i}", "resolved", description=make_incompressible_text(i, 10_000)
            )
        )
    site.snapshot(minute=10)
    tables = Tables(spark, site.write())
    replay = Replay.of(tables.deliveries, Site.of(tables))
    assert measure_io(spark, lambda: replay.history).shuffled < 2_700_000
    assert [row.status for row in replay.history.alerts.collect()] == ["resolved"] * 100
