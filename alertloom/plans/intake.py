"""Jobs that parse landed requests and the key-value store into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.functions.status import ROUTE_KEY
from alertloom.functions.times import utc_date
from alertloom.lifecycle.merges import with_route_state
from alertloom.sources.deliveries import (
    WEBHOOKS_AND_SNAPSHOTS,
    FIRING_COUNT,
    LINE_HASH,
    QUARANTINE_COLUMNS,
    SNAPSHOTS,
    SUPPRESSED_COUNT,
    WEBHOOKS,
    ParseDepth,
    flatten,
    decode_and_validate,
    dedupe_deliveries,
    validate_and_dedupe,
    decode_well_formed,
    dedupe_landed_with_bloom_filter,
)
from alertloom.sources.landing import land, read_landed_lines
from alertloom.sources.receivers import (
    decode_receivers,
    decode_routes,
    resolve_receiver_categories,
)
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import JobOutput, scratch, stage


def ingest(
    landed: DataFrame, receivers: DataFrame, output: JobOutput
) -> tuple[DataFrame, DataFrame]:
    """Append new deliveries to `accepted` or `quarantine` in `output`, and return both tables.

    `accepted` is partitioned by `received_date`. Both tables retain the raw body. The job is
    idempotent, so it can be rerun on the same files, even after a partial failure. Previously
    ingested deliveries are filtered out before decoding. Duplicates share a received date, so
    only the partitions in the input's date range are scanned.
    """

    def validate(df: DataFrame) -> DataFrame:
        return decode_and_validate(df, receivers, ParseDepth.KEYS).select(
            *QUARANTINE_COLUMNS,
            F.expr("array_size(alerts) AS alert_count"),
            utc_date("received_at").alias("received_date"),
        )

    def split_by_validity(df: DataFrame) -> dict[str, DataFrame]:
        return {
            "accepted": df.where("reason IS NULL").drop("reason"),
            "quarantine": df.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
        }

    existing = {
        name: output.existing(name, template)
        for name, template in split_by_validity(validate(landed)).items()
    }
    ingested_keys = existing["quarantine"].selectExpr("seq", LINE_HASH)
    if not existing["accepted"].isEmpty():
        received_date = utc_date("received_at")
        date_filter = F.col("received_date").between(
            *landed.select(F.min(received_date), F.max(received_date)).first()
        )
        ingested_keys = ingested_keys.union(
            existing["accepted"].where(date_filter).selectExpr("seq", "NULL")
        )
    new_deliveries = landed.selectExpr(
        "*", f"struct(seq, {LINE_HASH}) AS identity"
    ).join(
        ingested_keys.selectExpr("struct(seq, line) AS identity"), "identity", "anti"
    )
    rows_by_table = split_by_validity(
        dedupe_landed_with_bloom_filter(
            stage(validate(new_deliveries.drop("identity")))
        )
    )
    return (
        output.append("accepted", rows_by_table["accepted"], "received_date"),
        output.append("quarantine", rows_by_table["quarantine"]),
    )


def ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landed_dir: str | None = None,
) -> DataFrame:
    """Ingest the JSON Lines files in `landed_dir`, and return all deliveries ingested so far.

    If `landed_dir` is omitted, the stored delivery log is first exported to JSON Lines as input.
    """
    tables = Tables(spark, data_dir)
    with scratch(spark) as scratch_dir:
        if landed_dir is None:
            landed_dir = f"{scratch_dir}/landed"
            land(tables.deliveries, landed_dir, "json")
        accepted, quarantine = ingest(
            read_landed_lines(spark, landed_dir),
            resolve_receiver_categories(tables.store_rows, tables.categories),
            JobOutput(spark, output_dir, "ingest_deliveries"),
        )
    return accepted.unionByName(quarantine, allowMissingColumns=True).selectExpr(
        "seq", "kind", "token", "reason IS NULL AS accepted", "reason", "alert_count"
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by token, kind and rejection `reason` to identify broken senders.

    Accepted deliveries have a null reason. `last_seq` identifies a recent example to inspect.
    """
    tables = Tables(spark, data_dir)
    receivers = resolve_receiver_categories(tables.store_rows, tables.categories)
    return (
        validate_and_dedupe(tables.deliveries, receivers, ParseDepth.KEYS)
        .groupBy("token", "kind", "reason")
        .agg(
            *exprs(
                "count(*) AS deliveries",
                "min(received_at) AS first_seen",
                "max(received_at) AS last_seen",
                "max(seq) AS last_seq",
            )
        )
    )


def read_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed webhook's envelope: its alert name, base title, body and tags."""
    webhooks = decode_well_formed(Tables(spark, data_dir).deliveries, WEBHOOKS)
    return dedupe_deliveries(
        webhooks.selectExpr(
            "seq",
            "received_at",
            "token",
            "external_url",
            "status",
            "group_key",
            "alertname",
            "size(alerts) AS alert_count",
            "base_title",
            "topic_body",
            "tags",
        )
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts for each well-formed snapshot.

    Empty snapshots are retained because they indicate that nothing is firing.
    """
    snapshots = decode_well_formed(Tables(spark, data_dir).deliveries, SNAPSHOTS)
    counts = snapshots.selectExpr(
        "seq",
        "received_at",
        "token",
        "external_url",
        "size(alerts) AS alert_count",
        f"{FIRING_COUNT} AS firing_count",
        f"{SUPPRESSED_COUNT} AS suppressed_count",
        "alert_count - firing_count - suppressed_count AS other_count",
        "size(array_distinct(array_compact(alerts.alertname))) AS alertname_count",
    )
    return dedupe_deliveries(counts)


def flatten_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten webhooks and snapshots into one normalised row per alert per delivery."""
    deliveries = dedupe_deliveries(
        decode_well_formed(
            Tables(spark, data_dir).deliveries,
            WEBHOOKS_AND_SNAPSHOTS,
            ParseDepth.DETAILS,
        )
    )
    return flatten(deliveries).select(
        "seq",
        "pos",
        "kind",
        "external_url",
        "alertname",
        "datacenter",
        "identifier",
        "status",
        "starts_at",
        "ends_at",
        "description",
        "generator_url",
        "link_url",
        "link_text",
    )


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts within each delivery, keeping the first observation.

    Also reports the number of duplicates dropped and whether the statuses conflict.
    """
    observations = flatten(
        dedupe_deliveries(
            decode_well_formed(
                Tables(spark, data_dir).deliveries, WEBHOOKS_AND_SNAPSHOTS
            )
        )
    )
    return (
        observations.groupBy("seq", "route_name", "identifier")
        .agg(
            *exprs(
                "min(struct(pos, status, starts_at)) AS kept",
                "int(count(*) - 1) AS dropped",
                # Wrap status in a struct so that min and max don't ignore nulls.
                "min(struct(status)) != max(struct(status)) AS conflicting",
            )
        )
        .selectExpr(
            "seq",
            "kept.pos",
            "route_name AS alertname",
            "identifier",
            "kept.status",
            "kept.starts_at",
            "dropped",
            "conflicting",
        )
    )


def read_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receiver with its category, assignee group and route count."""
    tables = Tables(spark, data_dir)
    return (
        decode_receivers(tables.store_rows)
        .join(tables.categories, "category_id", "left")
        .join(tables.site_groups, F.expr("assignee_group_id = group_id"), "left")
        .selectExpr(
            "token",
            "category_id",
            "category_name",
            "assignee_group_id",
            "group_name",
            "created_by",
            "created_at",
            "coalesce(array_size(map_keys(routes)), 0) AS route_count",
        )
    )


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored route with its incident's state and whether a newer incident exists."""
    tables = Tables(spark, data_dir)
    latest_incident_ids = tables.incidents.groupBy(*ROUTE_KEY).agg(
        F.expr("max(incident_id) AS newest_id")
    )
    return (
        with_route_state(decode_routes(tables.store_rows), tables.incidents)
        .join(latest_incident_ids, ROUTE_KEY, "left")
        .selectExpr(
            *ROUTE_KEY,
            "incident_id",
            "route_state",
            "(newest_id > incident_id) IS TRUE AS superseded",
        )
    )
