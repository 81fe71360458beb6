"""Test analytics against brute-force results, error bounds and groups too large to self-join."""

from collections import defaultdict

import pytest

from alertloom.analytics.correlation import compute_co_occurrences, root_cause_rank
from alertloom.analytics.durations import approx_duration_quantiles, estimate_quantiles
from alertloom.analytics.similarity import find_similar
from alertloom.analytics.volume import (
    approx_distinct_targets,
    estimate_targets,
    sketch_targets,
)
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_values
from tests.sequential import reference_page_rank, read_table

RULE_EPISODES = """WITH e AS (
    SELECT *, [token, alertname] AS rule FROM alerts JOIN incidents USING (incident_id)
    WHERE token IS NOT NULL AND alertname IS NOT NULL)"""


def test_root_cause_rank(spark, data_dir):
    edges_sql = f"""{RULE_EPISODES}
        SELECT b.rule AS follower, a.rule AS leader, count(DISTINCT b.alert_id) AS weight
        FROM e a JOIN e b USING (external_url)
        WHERE a.rule != b.rule AND epoch_us(b.starts_at) - epoch_us(a.starts_at) BETWEEN 1 AND 300e6
        GROUP BY ALL"""
    weights = {
        (tuple(edge["follower"]), tuple(edge["leader"])): edge["weight"]
        for edge in run_sql(data_dir, edges_sql).to_pylist()
    }
    rules = run_sql(data_dir, f"{RULE_EPISODES} SELECT DISTINCT rule FROM e")[
        "rule"
    ].to_pylist()
    leaders = [leader for _, leader in weights]
    expected = [
        {
            "token": rule[0],
            "alertname": rule[1],
            "score": score,
            "followers": leaders.count(rule),
        }
        for rule, score in reference_page_rank(list(map(tuple, rules)), weights).items()
    ]
    assert weights
    assert_same_rows(root_cause_rank(spark, data_dir), expected)


def test_similarity_skips_targets_shared_by_all_incidents(spark):
    alerts = spark.range(300_000).selectExpr(
        "id DIV 3 AS incident_id",
        "'source' AS external_url",
        "IF(id % 3 < 2 OR id < 6, 'shared' || id % 3, string(id)) AS identifier",
    )
    assert collect_values(find_similar(alerts), "incident_a", "incident_b") == [(0, 1)]


def test_co_occurrence_skips_windows_where_all_rules_fire(spark):
    incidents = spark.range(100_000).selectExpr(
        "id AS incident_id", "string(id) AS alertname"
    )
    alerts = incidents.selectExpr(
        "incident_id",
        "'source' AS external_url",
        "explode(array(0, greatest(incident_id, 1) * 600)) AS second",
    ).selectExpr("*", "timestamp_seconds(second) AS starts_at")
    pairs = compute_co_occurrences(alerts, incidents)
    assert collect_values(pairs, "name_a", "name_b", "together") == [("0", "1", 2)]


def test_distinct_targets(spark, data_dir):
    query = """
        SELECT datacenter, date_trunc('week', starts_at AT TIME ZONE 'UTC')::DATE AS week_start,
            count(*) AS episodes, count(DISTINCT (external_url, identifier)) AS targets
        FROM alerts GROUP BY GROUPING SETS ((datacenter, week_start), (datacenter))"""
    exact = {
        (r["datacenter"], r["week_start"]): r
        for r in run_sql(data_dir, query).to_pylist()
    }
    estimates = collect_rows(approx_distinct_targets(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["datacenter"], row["week_start"]]
        assert row["episodes"] == expected["episodes"]
        assert abs(row["targets"] - expected["targets"]) <= max(
            2, 0.05 * expected["targets"]
        )


def test_sketches_are_compact_and_mergeable(spark):
    alerts = spark.range(600_000).selectExpr(
        "'east' AS datacenter",
        "'source' AS external_url",
        "string(id % 200000) AS identifier",
        "timestamp_seconds(id DIV 200000 * 7 * 86400) AS starts_at",
    )
    sketches = sketch_targets(alerts)
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 20_000
    estimates = collect_values(estimate_targets(sketches), "targets")
    assert estimates == pytest.approx([200_000] * 4, rel=0.05)


def assert_ranks_within_tolerance(estimates, durations):
    assert {row["datacenter"] for row in estimates} == set(durations)
    for row in estimates:
        values = durations[row["datacenter"]]
        assert row["timed"] == len(values)
        for percentile in (50, 90, 99):
            estimate, quantile = row[f"p{percentile}_seconds"], percentile / 100
            assert (
                sum(v <= estimate for v in values)
                >= (quantile - 0.005) * len(values) - 1
            )
            assert (
                sum(v < estimate for v in values)
                <= (quantile + 0.005) * len(values) + 1
            )


def test_duration_quantiles(spark, data_dir):
    durations = defaultdict(list)
    for row in read_table(data_dir, "alerts"):
        if (
            row["status"] == "resolved"
            and row["ends_at"]
            and row["ends_at"] >= row["starts_at"]
        ):
            durations[row["datacenter"]].append(
                (row["ends_at"] - row["starts_at"]).total_seconds()
            )
    assert_ranks_within_tolerance(
        collect_rows(approx_duration_quantiles(spark, data_dir)), durations
    )


def test_duration_quantiles_on_large_input(spark):
    alerts = spark.range(200_000).selectExpr(
        "string(NULL) AS datacenter",
        "'resolved' AS status",
        "timestamp_seconds(0) AS starts_at",
        "timestamp_seconds(id * id % 1000003) AS ends_at",
    )
    durations = {None: [n * n % 1_000_003 for n in range(200_000)]}
    assert_ranks_within_tolerance(collect_rows(estimate_quantiles(alerts)), durations)
