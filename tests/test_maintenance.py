"""Test the output of jobs that write tables."""

import json
import shutil

from alertloom.plans import maintenance, steps
from alertloom.sources.tables import Tables
from tests.compare import collect_rows, collect_values
from tests.sites import SOURCE, alert


def test_migration_quarantines_invalid_records_and_is_idempotent(spark, site, tmp_path):
    record = {
        "status": "firing",
        "external_url": SOURCE,
        "starts_at": "2025-01-01T00:00:00Z",
    }
    invalid_records = [record | {name: None} for name in record]
    site.incident(1)
    site.incident(2, closed=True)
    site.incident(3, closed=True)
    fields = [
        (
            1,
            "alert_history",
            json.dumps({"alerts": [record, record, *invalid_records]}),
        ),
        (1, "alert_history", '{"alerts":['),
        (1, "alert_history", "{}"),
        (2, "alert_history", json.dumps({"alerts": [record]})),
        (
            3,
            "alert_history",
            json.dumps({"alerts": [record | {"id": "a"}] * 2 + [record]}),
        ),
        (3, "alert_history_version", "2"),
    ]
    for field_id, (incident_id, name, value) in enumerate(fields):
        field = {"field_id": field_id, "field_name": name, "field_value": value}
        site.add("incident_fields", incident_id=incident_id, **field)
    data_dir = site.write()
    output_dir = tmp_path / "output"
    reasons = ["no_alerts", "no_source", "no_start", "no_status", "unreadable_history"]

    dry_run = maintenance.import_legacy_history(spark, data_dir)
    assert collect_values(dry_run, "reason") == [None] * 5 + reasons
    for _ in range(2):
        maintenance.migrate_legacy_history(
            spark, data_dir, str(output_dir), first_alert_id=10
        )
        alerts = spark.read.parquet(str(output_dir / "alerts"))
        assert (
            alerts.drop("field_id", "pos").schema
            == Tables(spark, data_dir).alerts.schema
        )
        written = collect_values(alerts, "alert_id", "field_id", "pos", "identifier")
        assert written == [(10, 0, 1, ""), (11, 4, 0, "a"), (12, 4, 1, "a")]
        assert (
            collect_values(spark.read.parquet(str(output_dir / "quarantine")), "reason")
            == reasons
        )


def test_upgrade_writes_current_schema(spark, unruly_dir, tmp_path):
    maintenance.upgrade_legacy_alerts(spark, unruly_dir, str(tmp_path))
    upgraded_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert upgraded_df.schema == Tables(spark, unruly_dir).alerts.schema


def test_cascade_deletes_accounts_for_all_rows_and_is_idempotent(
    spark, unruly_dir, tmp_path
):
    deleted_rows = collect_rows(
        maintenance.cascade_deletes(spark, unruly_dir, str(tmp_path / "output"))
    )
    cleaned_dir = tmp_path / "cleaned"
    shutil.copytree(
        unruly_dir,
        cleaned_dir,
        ignore=shutil.ignore_patterns("alerts.*", "store_rows.*"),
    )
    for table, key in [("alerts", "alert_id"), ("store_rows", "row_id")]:
        shutil.copytree(tmp_path / "output" / table, cleaned_dir / f"{table}.parquet")
        retained_ids = collect_values(Tables(spark, str(cleaned_dir)).read(table), key)
        deleted_ids = [row[key] for row in deleted_rows if row[key] is not None]
        assert deleted_ids
        assert sorted(retained_ids + deleted_ids) == collect_values(
            Tables(spark, unruly_dir).read(table), key
        )
    assert maintenance.cascade_deletes(spark, str(cleaned_dir)).isEmpty()


def test_open_incidents_adds_incidents_and_updates_routes(spark, site, tmp_path):
    site.incident(1, closed=True)
    site.incident(2, alertname="Queue")
    opening_seq = site.webhook(alert())
    site.webhook(alert())
    site.webhook(alert(), name="Queue")
    steps.open_incidents(spark, site.write(), str(tmp_path / "output"))
    incidents = spark.read.parquet(f"{tmp_path}/output/incidents")
    incident_links = collect_values(incidents, "incident_id", "prev_incident_id")
    assert incident_links == [(None, 1), (1, None), (2, None)]
    routes = spark.read.parquet(f"{tmp_path}/output/routes")
    targets = collect_values(routes, "alertname", "incident_id", "incident_seq")
    assert targets == [("Disk", None, opening_seq), ("Queue", 2, None)]
