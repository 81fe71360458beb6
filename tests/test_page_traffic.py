"""Nesting episodes into pages must take one shuffle, even when another incident is sliced."""

from alertloom.operators.timeline import SLICE_ROWS_SETTING
from alertloom.reports.board import nest_episodes
from alertloom.sources.tables import Tables
from tests.traffic import make_incompressible_text, measure_io


def test_episodes_are_shuffled_once_and_never_staged(spark, site, configure):
    configure(SLICE_ROWS_SETTING, "20")
    for i in range(100):
        site.episode()
        site.episode(incident_id=i + 2, description=make_incompressible_text(i, 10_000))
    alerts = Tables(spark, site.write()).alerts
    io_metrics = measure_io(spark, lambda: nest_episodes(alerts).collect())
    assert io_metrics.shuffled < 1_500_000
    assert io_metrics.written < 100_000
