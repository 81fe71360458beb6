"""Test that episode writes are aggregated into incident changes in a single shuffle."""

from alertloom.lifecycle.changes import aggregate_incident_changes
from alertloom.sources.workspace import stage
from tests.traffic import measure_io


def test_only_stale_transitions_are_joined_to_routes(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    writes = stage(
        spark.range(20_000).selectExpr(
            "struct(bigint(NULL) AS incident_id, id % 10 AS incident_seq) AS incident",
            "xxhash64(id) AS seq",
            "timestamp_seconds(id) AS received_at",
            "'firing' AS old_status",
            "IF(id < 10, 'stale', 'resolved') AS new_status",
            "1L AS episodes",
            "IF(id < 10, 'sender', NULL) AS swept_by",
        )
    )
    routes = writes.dropna().selectExpr(
        "swept_by AS token", "incident", "0L AS until_seq"
    )
    baseline_bytes = measure_io(
        spark, lambda: stage(writes.repartition("seq"))
    ).shuffled
    agg_bytes = measure_io(
        spark, lambda: stage(aggregate_incident_changes(writes, routes))
    ).shuffled
    assert agg_bytes < 1.5 * baseline_bytes
