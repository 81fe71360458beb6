"""Decoding and validation of landed webhooks, snapshots and controls, for batch and streaming.

Bodies are parsed in the scan stage. Deduplication is deferred to `dedupe_deliveries`, so that its
shuffle carries only the columns a job uses rather than the bodies, and jobs that are unaffected
by duplicates can skip the shuffle entirely. Jobs that keep most of each body use
`dedupe_landed_with_bloom_filter` instead, which shuffles little more than the duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.functions.documents import evaluate_once, parse_json_objects
from alertloom.functions.text import union_tags
from alertloom.functions.times import parse_time
from alertloom.operators.bloom import BloomFilter
from alertloom.operators.lookups import lookup, salted_lookup
from alertloom.sources.receivers import resolve_receiver_categories
from alertloom.sources.tables import Tables
from alertloom.sources.workspace import stage

WEBHOOKS = ("webhook",)
SNAPSHOTS = ("snapshot",)
WEBHOOKS_AND_SNAPSHOTS = ("webhook", "snapshot")
WEBHOOKS_AND_CONTROLS = ("webhook", "control")

# Broadcast the receivers table up to this size to avoid shuffling delivery bodies.
BROADCAST_BYTES = 64 << 20
# Estimated size of a broadcast receiver row, excluding its token.
_RECEIVER_BYTES = 64

QUARANTINE_COLUMNS = ["seq", "received_at", "token", "kind", "reason", "body"]
# Content hash that identifies a corrupt landed line, which has no `seq`.
LINE_HASH = "IF(seq IS NULL, sha2(body, 256), NULL) AS line"
# The validation result reported to the sender of a delivery.
VERDICT = """CASE
    WHEN reason IS NULL THEN 'accepted'
    WHEN reason IN ('bad_token', 'unknown_receiver', 'no_category') THEN reason
    ELSE 'malformed'
END AS verdict"""

# Counts of firing and suppressed observations in a decoded delivery.
FIRING_COUNT = "array_size(filter(alerts.status, state -> state = 'firing'))"
SUPPRESSED_COUNT = "array_size(filter(alerts.status, state -> state = 'suppressed'))"


class ParseDepth(Enum):
    """The JSON fields to parse from each alert in addition to its status and start time.

    An alert's end time, description and links are null unless the depth is `DETAILS`.
    """

    KEYS = "labels struct<alertname string, datacenter string, id string>"
    LABELS = "labels map<string, string>"
    DETAILS = f"""{KEYS}, endsAt string, generatorURL string,
        annotations struct<description string, link_url string, link_text string>"""


_ALERTS_SCHEMA_TEMPLATE = "array<struct<status variant, startsAt string, {}>>"
_BODY_SCHEMAS = {
    "webhook": """
        status string, externalURL string, groupKey string, groupLabels map<string, string>,
        commonLabels struct<alertname string, datacenter string>,
        commonAnnotations struct<topic_title string, topic_body string, topic_tags string,
            topic_assignee string, topic_group_assignee string>,
        alerts {alerts}""",
    "snapshot": "externalURL string, data {alerts}",
    "control": "alertname string, action string",
}

_BASE_TITLE = """coalesce(
    webhook.commonAnnotations.topic_title,
    array_join(transform(map_entries(webhook.groupLabels), e -> e.key || ': ' || e.value), ', '),
    '')"""

_PAYLOAD_ERROR = """CASE
    WHEN kind IS NULL OR kind NOT IN ('webhook', 'snapshot', 'control') THEN 'unknown_kind'
    WHEN NOT readable THEN 'bad_json'
    WHEN kind != 'snapshot' AND alertname IS NULL THEN 'no_alertname'
    WHEN kind = 'control' THEN NULL
    WHEN external_url IS NULL THEN 'no_source'
    WHEN alerts IS NULL THEN 'no_alerts'
    WHEN unlabelled THEN 'no_labels'
    WHEN undated THEN 'no_start'
END"""

_REJECTION_REASON = r"""CASE
    WHEN seq IS NULL THEN 'unreadable_line'
    WHEN token IS NULL OR token NOT RLIKE r'^[0-9a-f]{64}\z' THEN 'bad_token'
    WHEN registered IS NULL THEN 'unknown_receiver'
    WHEN category_id IS NULL THEN 'no_category'
    ELSE defect
END"""


def decode(raw_df: DataFrame, depth: ParseDepth = ParseDepth.DETAILS) -> DataFrame:
    """Parse each body into envelope fields, normalised `alerts` and, if malformed, a `defect`."""
    alerts_type = _ALERTS_SCHEMA_TEMPLATE.format(depth.value)
    parse_specs = {
        kind: (
            F.expr(f"IF(kind = '{kind}', body, NULL)"),
            schema.format(alerts=alerts_type),
        )
        for kind, schema in _BODY_SCHEMAS.items()
    }
    envelopes = parse_json_objects(raw_df, **parse_specs).selectExpr(
        *raw_df.columns,
        "webhook IS NOT NULL OR snapshot IS NOT NULL OR control IS NOT NULL AS readable",
        "coalesce(webhook.externalURL, snapshot.externalURL) AS external_url",
        "coalesce(webhook.commonLabels.alertname, control.alertname) AS alertname",
        "webhook.status",
        "webhook.groupKey AS group_key",
        "webhook.commonLabels.datacenter AS common_datacenter",
        "webhook.commonAnnotations.*",
        f"{_BASE_TITLE} AS base_title",
        "control.action",
        "coalesce(webhook.alerts, snapshot.data) AS sent",
    )
    normalized_df = evaluate_once(
        envelopes,
        alerts=F.transform(
            "sent", lambda alert, pos: _normalize_alert(alert, pos, depth)
        ),
        unlabelled=F.expr("exists(sent, alert -> alert.labels IS NULL)"),
    )
    is_missing_start = F.expr(
        "exists(alerts, a -> a.status <=> 'firing' AND a.starts_at IS NULL)"
    )
    topic_tags = F.expr("split(nullif(trim(TRAILING ',' FROM topic_tags), ''), ',')")
    return (
        normalized_df.withColumn("undated", is_missing_start)
        .withColumns(
            {
                "tags": union_tags(F.array("common_datacenter"), topic_tags),
                "defect": F.expr(_PAYLOAD_ERROR),
            }
        )
        .drop("readable", "common_datacenter", "sent", "unlabelled", "undated")
    )


def _normalize_alert(alert: Column, pos: Column, depth: ParseDepth) -> Column:
    """Convert a raw alert to the column names and types of the episode table."""
    labels, status = alert["labels"], alert["status"]
    # A string value can also start with "{", but its JSON encoding starts with a quote.
    is_object = status.cast("string").startswith("{") & F.to_json(status).startswith(
        "{"
    )
    state = F.when(is_object, F.try_variant_get(status, "$.state", "string")).otherwise(
        status.cast("string")
    )
    fields = {
        "pos": pos,
        "alertname": labels["alertname"],
        "datacenter": labels["datacenter"],
        "identifier": F.coalesce(labels["id"], F.lit("")),
        "status": F.regexp_replace(state, r"^active\z", "firing"),
        "starts_at": parse_time(alert["startsAt"]),
    }
    if depth is ParseDepth.LABELS:
        fields["labels"] = labels
    if depth is ParseDepth.DETAILS:
        annotations = alert["annotations"]
        fields |= {
            "ends_at": F.when(state == "resolved", parse_time(alert["endsAt"])),
            "description": annotations["description"],
            "generator_url": alert["generatorURL"],
            "link_url": annotations["link_url"],
            "link_text": annotations["link_text"],
        }
    else:
        string_fields = ("description", "generator_url", "link_url", "link_text")
        fields["ends_at"] = F.expr("timestamp(NULL)")
        fields |= dict.fromkeys(string_fields, F.expr("string(NULL)"))
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def validate(
    decoded_df: DataFrame, receivers: DataFrame, salted: bool = False
) -> DataFrame:
    """Add the receiver's `category_id` and a rejection `reason`, which is null if accepted.

    `receivers` is the output of `resolve_receiver_categories`. Its size is computed up front, as
    Spark would otherwise shuffle all bodies before finding it small enough to broadcast. Set
    `salted` in stateful streams, where adaptive query execution is disabled, to fall back to a
    salted join when `receivers` is too large to broadcast.
    """
    registered_df = receivers.withColumn("registered", F.lit(True))
    size_bytes = (
        receivers.selectExpr(f"sum(octet_length(token) + {_RECEIVER_BYTES})").first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        joined_df = decoded_df.join(F.broadcast(registered_df), "token", "left")
    elif salted:
        joined_df = salted_lookup(
            decoded_df, registered_df, "token", "left", salt="seq"
        )
    else:
        joined_df = lookup(decoded_df, registered_df, "token", "left")
    return joined_df.withColumn("reason", F.expr(_REJECTION_REASON)).drop(
        "registered", "defect"
    )


def dedupe_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries on `seq`. Rows that share a `seq` are assumed to be identical."""
    return deliveries.dropDuplicates(["seq"])


def dedupe_landed(landed_df: DataFrame) -> DataFrame:
    """Deduplicate landed rows on `seq`, or on a content hash for corrupt lines."""
    return (
        landed_df.selectExpr("*", LINE_HASH)
        .dropDuplicates(["seq", "line"])
        .drop("line")
    )


def dedupe_landed_with_bloom_filter(
    landed_df: DataFrame, ingested_keys: DataFrame | None = None
) -> DataFrame:
    """Like `dedupe_landed`, but scan a batch of wide rows three times to avoid a full shuffle.

    Duplicate keys are found using only `seq`, and a Bloom filter of them lets nearly all other
    rows bypass the shuffle. `ingested_keys` holds the `seq` and `line` of previously ingested
    rows. All rows that match these keys are dropped.
    """
    seqs = (
        landed_df
        if ingested_keys is None
        else landed_df.select("seq").union(ingested_keys.select("seq"))
    )
    duplicate_seqs = stage(seqs.groupBy("seq").count().where("count > 1").select("seq"))
    candidates_df, unique_df = BloomFilter.of(duplicate_seqs, "seq").split(landed_df)
    if ingested_keys is not None:
        candidates_df = (
            candidates_df.selectExpr("*", f"struct(seq, {LINE_HASH}) AS identity")
            .join(
                ingested_keys.selectExpr("struct(seq, line) AS identity"),
                "identity",
                "anti",
            )
            .drop("identity")
        )
    return unique_df.unionByName(dedupe_landed(candidates_df))


def decode_and_validate(
    raw_df: DataFrame, receivers: DataFrame, depth: ParseDepth = ParseDepth.DETAILS
) -> DataFrame:
    """Decode and validate, returning one row per input row even if `receivers` has duplicates."""
    unique_receivers = receivers.groupBy("token").agg(
        F.min("category_id").alias("category_id")
    )
    return validate(decode(raw_df, depth), unique_receivers)


def validate_and_dedupe(
    raw_df: DataFrame, receivers: DataFrame, depth: ParseDepth = ParseDepth.DETAILS
) -> DataFrame:
    """Deduplicate, decode and validate deliveries, keeping the raw body only for rejected rows."""
    validated_df = decode_and_validate(
        dedupe_landed_with_bloom_filter(raw_df), receivers, depth
    )
    return validated_df.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))


def filter_by_kind(raw_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter to `kinds`. The predicate is pushed down, so other bodies are never parsed."""
    return raw_df.where(F.col("kind").isin(*kinds))


def decode_well_formed(
    raw_df: DataFrame, kinds: Sequence[str], depth: ParseDepth = ParseDepth.KEYS
) -> DataFrame:
    """Return decoded, well-formed deliveries of the given kinds, without validating tokens."""
    return (
        decode(filter_by_kind(raw_df, kinds), depth)
        .where("defect IS NULL")
        .drop("body", "defect")
    )


def accepted(
    raw_df: DataFrame,
    receivers: DataFrame,
    kinds: Sequence[str],
    depth: ParseDepth = ParseDepth.KEYS,
) -> DataFrame:
    """Return decoded, well-formed deliveries of the given kinds that have a valid receiver."""
    validated_df = validate(decode(filter_by_kind(raw_df, kinds), depth), receivers)
    return validated_df.where("reason IS NULL").drop("body", "reason")


def read_accepted(
    tables: Tables, kinds: Sequence[str], depth: ParseDepth = ParseDepth.KEYS
) -> DataFrame:
    """Read deliveries and receivers from `tables` and return the accepted deliveries."""
    receivers = resolve_receiver_categories(tables.store_rows, tables.categories)
    return accepted(tables.deliveries, receivers, kinds, depth)


def flatten(deliveries: DataFrame, *carried: str) -> DataFrame:
    """Explode decoded deliveries into one row per alert, keeping sender and `carried` columns.

    `alertname` is the alert's own label. `route_name` is the routing key: the envelope's alert
    name for a webhook, and the alert's own for a snapshot.
    """
    return deliveries.selectExpr(
        "seq",
        "received_at",
        "token",
        "kind",
        "external_url",
        *carried,
        "alertname AS route_name",
        "inline(alerts)",
    ).withColumn("route_name", F.coalesce("route_name", "alertname"))
