"""Legacy schema migrations, and data integrity jobs that stand in for database constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertloom.functions import exprs
from alertloom.functions.status import IS_ACTIVE, ALERT_KEY, IS_FIRING
from alertloom.lifecycle.deletions import find_orphaned_receivers
from alertloom.operators.lookups import lookup
from alertloom.operators.timeline import Timeline, running_sum
from alertloom.sources.legacy import (
    backfill_links,
    repair_identifiers,
    unnest_histories,
)
from alertloom.sources.tables import SCHEMAS, Tables
from alertloom.sources.workspace import JobOutput, stage

_LINEAGE_COLUMNS = ["field_id", "pos"]


def import_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the history migration and return every element with its rejection `reason`, if any."""
    tables = Tables(spark, data_dir)
    return unnest_histories(tables.incident_fields, tables.incidents).drop("raw")


def migrate_legacy_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_alert_id: int = 1,
) -> DataFrame:
    """Migrate the JSON histories to a table: unnest them, repair identifiers and backfill links.

    Appends valid rows to `alerts`, using the current schema plus lineage columns (field_id, pos),
    and invalid rows to `quarantine`. Existing rows are skipped. IDs are assigned in lineage order,
    starting at `first_alert_id` or after the highest existing ID, whichever is greater.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir, "migrate_legacy_history")
    elements = stage(unnest_histories(tables.incident_fields, tables.incidents))

    rejected = elements.where("reason IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "incident_id", "reason", "raw"
    )
    output.append(
        "quarantine", rejected.subtract(output.existing("quarantine", rejected))
    )

    repaired = repair_identifiers(elements.where("reason IS NULL"), _LINEAGE_COLUMNS)
    upgraded = _to_current_schema(
        repaired.withColumn("alert_id", F.expr("0L")), *_LINEAGE_COLUMNS
    )
    existing = output.existing("alerts", upgraded)
    last_id = existing.selectExpr(
        f"greatest(max(alert_id), {first_alert_id - 1})"
    ).first()[0]
    new_alerts = upgraded.join(existing, _LINEAGE_COLUMNS, "anti").withColumn(
        "everything", F.lit(0)
    )
    numbered = (
        Timeline.of(new_alerts, ["everything"], _LINEAGE_COLUMNS)
        .scan(number=running_sum("1"))
        .derive(alert_id=f"{last_id} + number")
    )
    saved_alerts = output.append("alerts", numbered.rows.select(*upgraded.columns))
    _require_identifiers(saved_alerts)
    migrated = saved_alerts.drop(
        *_LINEAGE_COLUMNS, "alert_id", "link_text", "last_suppressed_at"
    )
    return saved_alerts.select(*_LINEAGE_COLUMNS, *migrated.columns)


def upgrade_legacy_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the legacy episode table to `alerts` with the current schema, preserving its IDs."""
    repaired = repair_identifiers(Tables(spark, data_dir).legacy_alerts, ["legacy_id"])
    upgraded = _to_current_schema(repaired.withColumnRenamed("legacy_id", "alert_id"))
    saved_alerts = JobOutput(spark, output_dir, "upgrade_legacy_alerts").save(
        "alerts", upgraded
    )
    _require_identifiers(saved_alerts)
    return saved_alerts.selectExpr(
        "alert_id AS legacy_id",
        *ALERT_KEY,
        "status",
        "starts_at",
        "generator_url",
        "link_url",
        "link_text",
    )


def cascade_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orphaned receivers (missing category or group) and episodes (missing incident).

    Writes the cleaned `store_rows` and `alerts`. Also writes and returns the `removed` audit log.
    """
    tables = Tables(spark, data_dir)
    output = JobOutput(spark, output_dir, "cascade_deletes")
    orphaned_receivers = find_orphaned_receivers(tables).selectExpr(
        "'receiver' AS entity",
        "row_id",
        "bigint(NULL) AS alert_id",
        "reason",
        "missing_id",
    )
    # Join on the missing IDs: unlike the existing IDs, they are usually few enough to broadcast.
    referenced_ids = tables.alerts.select("incident_id").distinct()
    missing_ids = stage(referenced_ids.join(tables.incidents, "incident_id", "anti"))
    orphaned_episodes = lookup(
        tables.alerts, missing_ids, "incident_id", "semi"
    ).selectExpr(
        "'alert' AS entity",
        "bigint(NULL) AS row_id",
        "alert_id",
        "'incident_gone' AS reason",
        "incident_id AS missing_id",
    )
    removed = output.save("removed", orphaned_receivers.unionByName(orphaned_episodes))
    removed_receivers = removed.where("entity = 'receiver'")
    output.save(
        "store_rows", tables.store_rows.join(removed_receivers, "row_id", "anti")
    )
    valid_alerts = lookup(tables.alerts, missing_ids, "incident_id", "anti")
    output.save("alerts", valid_alerts.select(*tables.alerts.columns))
    return removed


def audit_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alert keys with more than one active episode. The result is empty for a valid table."""
    return (
        Tables(spark, data_dir)
        .alerts.where(IS_ACTIVE)
        .groupBy(*ALERT_KEY)
        .agg(
            *exprs(
                "count(*) AS active_count",
                f"count_if({IS_FIRING}) AS firing_count",
                "min(alert_id) AS first_alert_id",
                "max(alert_id) AS last_alert_id",
            )
        )
        .where("active_count > 1")
    )


def _to_current_schema(legacy_alerts: DataFrame, *extra_columns: str) -> DataFrame:
    backfilled = backfill_links(legacy_alerts).withColumn(
        "last_suppressed_at", F.expr("timestamp(NULL)")
    )
    return backfilled.select(
        *StructType.fromDDL(SCHEMAS["alerts"]).names, *extra_columns
    )


def _require_identifiers(alerts: DataFrame) -> None:
    if not alerts.where("identifier IS NULL").isEmpty():
        raise ValueError("the written alerts table has rows without an identifier")
