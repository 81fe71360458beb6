"""Tests that every job with a SQL statement returns the same rows as that statement."""

import pytest

from alertloom.catalog import all_jobs
from alertloom.statements import get_job_statement
from tests.compare import assert_matches_statement

JOBS = {name: job for name, job in all_jobs().items() if get_job_statement(job)}
ORDERED_JOBS = [
    "apply_resolved_suppressed",
    "assignee_workload",
    "daily_alerting_time",
    "filter_incident_list",
    "flapping_alerts",
    "incident_context",
    "mark_stale",
    "migrate_legacy_history",
    "notification_lag",
    "peak_concurrency",
    "repeated_webhooks",
    "replay_incidents",
    "rule_metadata_history",
    "similar_incidents",
    "snapshot_changes",
    "snapshot_gaps",
    "time_to_resolve",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_statement(spark, data_dir, name):
    assert (
        assert_matches_statement(JOBS[name](spark, data_dir), JOBS[name], data_dir) > 0
    )


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_job_matches_sql_statement_with_hot_keys_split(
    spark, unruly_dir, tiny_slices, name
):
    assert_matches_statement(JOBS[name](spark, unruly_dir), JOBS[name], unruly_dir)
