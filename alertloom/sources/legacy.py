"""Episodes in the two legacy formats: per-incident JSON histories and the original table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions.documents import parse_json_objects
from alertloom.functions.status import ALERT_KEY, IS_OPEN
from alertloom.functions.times import parse_time
from alertloom.operators.lookups import lookup

HISTORY_FIELD = "alert_history"
VERSION_FIELD = "alert_history_version"
# Histories before this version only duplicate the incident's text.
STRUCTURED_VERSION = "2"

_HISTORY_SCHEMA = """alerts array<struct<
    id string, status string, description string, datacenter string, starts_at string,
    ends_at string, external_url string, graph_url string, logs_url string, grafana_url string>>"""

_REJECTION_REASON = """CASE
    WHEN NOT readable THEN 'unreadable_history'
    WHEN pos IS NULL THEN 'no_alerts'
    WHEN status IS NULL THEN 'no_status'
    WHEN external_url IS NULL THEN 'no_source'
    WHEN starts_at IS NULL THEN 'no_start'
END"""


def unnest_histories(incident_fields: DataFrame, incidents: DataFrame) -> DataFrame:
    """Explode histories that are structured or belong to open incidents into one row per element.

    `reason` is null for a valid element. Otherwise `raw` holds the rejected element. If the field
    value is not an object with an array of alerts, `raw` holds the whole value and `pos` is null.
    """
    structured_incidents = (
        incident_fields.where(
            f"field_name = '{VERSION_FIELD}' AND field_value = '{STRUCTURED_VERSION}'"
        )
        .selectExpr("incident_id", "true AS structured")
        .distinct()
    )
    eligible_incidents = incidents.join(
        structured_incidents, "incident_id", "left"
    ).where(f"structured OR {IS_OPEN}")
    histories = lookup(
        incident_fields.where(f"field_name = '{HISTORY_FIELD}'"),
        eligible_incidents,
        "incident_id",
        "semi",
    )
    exploded_df = (
        parse_json_objects(histories, history=("field_value", _HISTORY_SCHEMA))
        .where("NOT array_size(history.alerts) <=> 0")
        .selectExpr(
            "field_id",
            "incident_id",
            "history IS NOT NULL AS readable",
            "IF(history.alerts IS NULL, field_value, NULL) AS raw",
            "history.alerts",
        )
        .selectExpr("* EXCEPT (alerts)", "posexplode_outer(alerts) AS (pos, element)")
        .select("*", "element.*")
    )
    return (
        exploded_df.withColumns(
            {name: parse_time(name) for name in ("starts_at", "ends_at")}
        )
        .withColumn("reason", F.expr(_REJECTION_REASON))
        .withColumn(
            "raw", F.expr("IF(reason IS NULL, NULL, coalesce(raw, to_json(element)))")
        )
        .withColumnRenamed("id", "identifier")
        .drop("readable", "element")
    )


def repair_identifiers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate rows with a null identifier and set their identifier to the empty string.

    For each incident and source, keep only the last such row by `order_by`, or none if the group
    contains a duplicate non-null identifier. Rows with a non-null identifier are always kept.
    """
    group_keys = ["incident_id", "external_url"]
    with_id_df = df.where("identifier IS NOT NULL")
    duplicate_keys = with_id_df.groupBy(*ALERT_KEY).count().where("count > 1")
    latest_null_id_df = (
        df.where("identifier IS NULL")
        .groupBy(*group_keys)
        .agg(F.max_by(F.struct(*df.columns), F.struct(*order_by)).alias("last"))
        .join(duplicate_keys.select(*group_keys).distinct(), group_keys, "anti")
        .select("last.*")
    )
    return with_id_df.unionByName(latest_null_id_df.withColumn("identifier", F.lit("")))


def backfill_links(df: DataFrame) -> DataFrame:
    """Map the three legacy link columns to the current ones, preferring dashboards to logs."""
    return df.selectExpr(
        "* EXCEPT (graph_url, grafana_url, logs_url)",
        "graph_url AS generator_url",
        "coalesce(grafana_url, logs_url) AS link_url",
        "string(NULL) AS link_text",
    )
