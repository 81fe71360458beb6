"""Streaming monitors of the feed. They accept out-of-order deliveries and never drop late data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alertloom.functions import exprs
from alertloom.functions.status import IS_FIRING
from alertloom.functions.times import MINUTE, seconds_between, time_bucket
from alertloom.operators.sessions import merge_intervals
from alertloom.sources.deliveries import (
    WEBHOOKS_AND_SNAPSHOTS,
    FIRING_COUNT,
    SUPPRESSED_COUNT,
    WEBHOOKS,
    flatten,
    dedupe_deliveries,
    validate,
    decode_well_formed,
)
from alertloom.sources.receivers import current_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import JobOutput, stage
from alertloom.streaming.backfill import backfill
from alertloom.streaming.sinks import KeyedTable, versioned_writer

RATES = KeyedTable("rates", ["window_start", "datacenter"])
PAIRS = KeyedTable("pairs", ["external_url", "alertname", "identifier", "starts_at"])
SOURCES = KeyedTable("sources", ["external_url"])
SESSIONS = KeyedTable("runs", ["token", "first_at"])

# A source is silent once it lags the most recently seen source by more than this.
SOURCE_TIMEOUT_SECONDS = 12 * 60 * 60
# A burst is a session of at least MIN_BURST_WEBHOOKS webhooks with gaps of at most BURST_GAP.
MIN_BURST_WEBHOOKS = 5
BURST_GAP = 10 * MINUTE


def rates_writer(raw: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain `RATES`: webhook observations per datacenter, in 1-hour windows with a 15-minute slide."""
    counts = (
        flatten(dedupe_deliveries(decode_well_formed(raw, WEBHOOKS)))
        .groupBy(F.window("received_at", "1 hour", "15 minutes"), "datacenter")
        .agg(
            *exprs(
                "count(*) AS observations",
                f"count_if({IS_FIRING}) AS firing",
                "count_if(status = 'resolved') AS resolved",
            )
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return versioned_writer(counts, output_dir, RATES.upsert, "update")


def stream_alert_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream sliding one-hour counts of firing and resolved notifications per datacenter."""
    output = JobOutput(spark, output_dir, "stream_alert_rates")
    return RATES.read(
        backfill(Tables(spark, data_dir), rates_writer, output, state_partitions)
    )


def pairs_writer(raw: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain `PAIRS`: the first firing and first resolved notification time of each occurrence.

    Unlike a stream-stream join, an aggregation emits notifications that are still unmatched, and
    stores only two timestamps per occurrence regardless of how many repeat notifications arrive.
    """
    pair_state = """CASE
        WHEN fired_at IS NULL THEN 'unannounced'
        WHEN resolved_at IS NULL THEN 'unresolved'
        ELSE 'paired'
    END"""
    pairs = (
        flatten(decode_well_formed(raw, WEBHOOKS))
        .where("status IN ('firing', 'resolved') AND starts_at IS NOT NULL")
        .groupBy(
            "external_url", F.expr("route_name AS alertname"), "identifier", "starts_at"
        )
        .agg(
            *exprs(
                f"min(IF({IS_FIRING}, received_at, NULL)) AS fired_at",
                f"min(IF({IS_FIRING}, NULL, received_at)) AS resolved_at",
            )
        )
        .withColumn("pair_state", F.expr(pair_state))
        .withColumn("open_seconds", seconds_between("fired_at", "resolved_at"))
    )
    return versioned_writer(pairs, output_dir, PAIRS.upsert, "update")


def stream_fire_resolve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the feed and pair firing notifications with their resolutions."""
    output = JobOutput(spark, output_dir, "stream_fire_resolve")
    return PAIRS.read(
        backfill(Tables(spark, data_dir), pairs_writer, output, state_partitions)
    )


def sources_writer(raw: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain `SOURCES`: each source's last-seen time and its latest snapshot by `seq`."""
    snapshot_expr = f"""struct(seq AS snapshot_seq, {FIRING_COUNT} AS firing_count,
        {SUPPRESSED_COUNT} AS suppressed_count)"""
    sources = (
        decode_well_formed(raw, WEBHOOKS_AND_SNAPSHOTS)
        .selectExpr(
            "external_url",
            "received_at",
            f"IF(kind = 'snapshot', {snapshot_expr}, NULL) AS snapshot",
        )
        .groupBy("external_url")
        .agg(*exprs("max(received_at) AS last_heard_at", "max(snapshot) AS snapshot"))
        .select("external_url", "last_heard_at", "snapshot.*")
    )
    return versioned_writer(sources, output_dir, SOURCES.upsert, "update")


def read_sources(version: Version) -> DataFrame:
    """Return the sources with a `silent` flag, computed on read because it depends on other sources."""
    latest_received_at = (
        version.read(SOURCES.name).select(F.max("last_heard_at")).scalar()
    )
    is_silent = (
        seconds_between("last_heard_at", latest_received_at) > SOURCE_TIMEOUT_SECONDS
    )
    return SOURCES.read(version).withColumn("silent", is_silent)


def stream_source_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream a table of every source's latest snapshot, and flag those that have gone silent."""
    output = JobOutput(spark, output_dir, "stream_source_state")
    return read_sources(
        backfill(Tables(spark, data_dir), sources_writer, output, state_partitions)
    )


def bursts_writer(
    raw: DataFrame, output_dir: str, receivers: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Maintain `SESSIONS`: each receiver's webhooks, sessionized with a gap of `BURST_GAP`.

    Spark's session windows require a watermark, which would drop late webhooks, and sort all of a
    hot receiver's rows in one task. Instead, each micro-batch is pre-aggregated into short
    intervals, which are merged with the saved sessions. A session that is merged into another is
    saved as a tombstone with zero webhooks. Each micro-batch is validated against the current
    result of `receivers()`.
    """
    session_aggs = exprs(
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(webhooks) AS webhooks",
        "sum(firing_alerts) AS firing_alerts",
    )

    def write_batch(batch: DataFrame, draft: DraftVersion) -> None:
        bucket = time_bucket("first_at", BURST_GAP).alias("bucket")
        accepted = validate(batch, receivers(), salted=True).where("reason IS NULL")
        intervals = accepted.groupBy("token", bucket).agg(*session_aggs).drop("bucket")
        intervals = stage(intervals, raw.sparkSession)
        saved_sessions = intervals.limit(0)
        if draft.base.number:
            candidates = SESSIONS.read(draft.base, _merge_candidate_filter(intervals))
            saved_sessions = candidates.where("webhooks > 0").join(
                intervals, "token", "semi"
            )
        incoming = intervals.selectExpr("*", "true AS is_new")
        existing = saved_sessions.selectExpr("*", "false AS is_new")
        sessionized = merge_intervals(
            incoming.unionByName(existing), ["token"], BURST_GAP
        )
        merged = sessionized.groupBy("token", "session").agg(
            *session_aggs, F.expr("bool_or(is_new) AS is_new")
        )
        superseded = sessionized.where("NOT is_new AND first_at > session")
        changes = merged.where("is_new").unionByName(
            superseded.withColumn("webhooks", F.expr("0L"))
        )
        SESSIONS.upsert(changes.drop("session", "is_new"), draft)

    webhooks = decode_well_formed(raw, WEBHOOKS).selectExpr(
        "seq",
        "token",
        "string(NULL) AS defect",
        "received_at AS first_at",
        "received_at AS last_at",
        "1 AS webhooks",
        f"{FIRING_COUNT} AS firing_alerts",
    )
    return versioned_writer(dedupe_deliveries(webhooks), output_dir, write_batch)


def _merge_candidate_filter(intervals: DataFrame) -> Column:
    """Build a predicate for sessions that may merge with `intervals`, so the scan skips old files."""
    min_micros, max_micros = intervals.selectExpr(
        f"unix_micros(min(first_at)) - {BURST_GAP}",
        f"unix_micros(max(last_at)) + {BURST_GAP}",
    ).first()
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(micros).cast("bigint"))
        for micros in (min_micros, max_micros)
    )
    return (F.col("last_at") >= lower_bound) & (F.col("first_at") <= upper_bound)


def read_bursts(version: Version) -> DataFrame:
    """Return the sessions with enough webhooks to count as bursts, including ongoing ones."""
    return (
        SESSIONS.read(version)
        .where(f"webhooks >= {MIN_BURST_WEBHOOKS}")
        .withColumnsRenamed({"first_at": "burst_start", "last_at": "burst_end"})
    )


def stream_webhook_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the feed and detect notification bursts per receiver."""
    writer_factory = partial(
        bursts_writer, receivers=partial(current_receivers, spark, data_dir)
    )
    output = JobOutput(spark, output_dir, "stream_webhook_bursts")
    return read_bursts(
        backfill(Tables(spark, data_dir), writer_factory, output, state_partitions)
    )
