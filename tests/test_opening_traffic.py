"""Opening incidents must shuffle only the deliveries that open one."""

from alertloom.lifecycle.replay import Replay
from alertloom.lifecycle.state import Site
from alertloom.sources.tables import Tables
from tests.sites import alert
from tests.traffic import make_incompressible_text, measure_io


def test_only_opening_webhooks_are_shuffled(spark, site, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for i in range(100):
        site.webhook(alert(), topic_body=make_incompressible_text(i, 10_000))
    tables = Tables(spark, site.write())
    replay = Replay.of(tables.deliveries, Site.of(tables))
    assert replay.routing.openings.count() == 1
    assert measure_io(spark, lambda: replay.unclosed).shuffled < 200_000
    assert [row.topic_body for row in replay.unclosed.collect()] == [
        make_incompressible_text(0, 10_000)
    ]
