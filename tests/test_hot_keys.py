"""The amount of data that jobs sort or write must not grow with a single hot source."""

import pytest

from alertloom.analytics.correlation import build_follow_edges
from alertloom.analytics.snapshots import snapshot_changes
from alertloom.operators.timeline import Timeline
from alertloom.plans.steps import mark_stale
from tests.compare import collect_values
from tests.sites import alert


@pytest.fixture
def ordered(monkeypatch):
    """Record the partition keys and input DataFrame of every `Timeline.of` call."""
    calls, original_of = [], Timeline.of

    def record_call(df, keys, *args):
        calls.append((keys, df))
        return original_of(df, keys, *args)

    monkeypatch.setattr(Timeline, "of", record_call)
    return calls


@pytest.mark.parametrize("job", [mark_stale, snapshot_changes])
def test_only_headers_are_sorted_per_source(spark, site, ordered, job):
    site.incident()
    site.episode()
    for i in range(10):
        site.snapshot(*(alert(f"host {n}") for n in range(i, 200)))
    assert job(spark, site.write()).count()
    [by_source_df] = [df for keys, df in ordered if "identifier" not in keys]
    assert by_source_df.count() == 10
    assert "array" not in by_source_df.schema.simpleString()


def test_repeated_alert_storms_sort_episodes_not_pairs(spark, ordered):
    episodes = spark.range(30 * 20).selectExpr(
        "id % 30 AS rule",
        "'source' AS external_url",
        "timestamp_seconds(id DIV 30 * 86400 + id % 30) AS starts_at",
    )
    edges = collect_values(build_follow_edges(episodes), "node", "target", "weight")
    assert edges == [(node, target, 20) for node in range(30) for target in range(node)]
    assert sum(df.count() for _, df in ordered) == episodes.count()
