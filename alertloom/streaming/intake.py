"""Streaming decoding and validation of deliveries."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alertloom.operators.bloom import BloomFilter
from alertloom.sources.deliveries import (
    FIRING_COUNT,
    LINE_HASH,
    QUARANTINE_COLUMNS,
    VERDICT,
    decode,
    dedupe_landed,
    validate,
    dedupe_landed_with_bloom_filter,
)
from alertloom.sources.receivers import current_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import JobOutput, stage
from alertloom.streaming.backfill import backfill
from alertloom.streaming.sinks import has_state, versioned_writer


def deliveries_writer(
    raw: DataFrame, output_dir: str, receivers: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Append each delivery once: decoded to `accepted`, or with its raw body to `quarantine`.

    Each micro-batch is validated against the current result of `receivers()`. Out-of-order and
    late deliveries are supported. Deduplication looks up keys in the two output tables, because
    using Spark's state store would shuffle every body.
    """

    def write_batch(batch: DataFrame, draft: DraftVersion) -> None:
        new_deliveries = dedupe_landed_with_bloom_filter(
            batch, _read_ingested_keys(batch, draft.base)
        )
        validated = validate(decode(new_deliveries), receivers(), salted=True)
        staged = stage(
            validated.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))
        )
        draft.append("accepted", staged.where("reason IS NULL").drop("reason", "body"))
        rejected = staged.where("reason IS NOT NULL")
        draft.append("quarantine", rejected.selectExpr(*QUARANTINE_COLUMNS, VERDICT))

    # Spark can only resume a stateful checkpoint with the operator that wrote it.
    stream = dedupe_landed(raw) if has_state(raw.sparkSession, output_dir) else raw
    return versioned_writer(stream, output_dir, write_batch)


def read_verdicts(version: Version) -> DataFrame:
    """Return the verdict for every ingested delivery, with alert counts for the accepted ones."""
    accepted = version.read("accepted").selectExpr(
        "seq",
        "kind",
        "'accepted' AS verdict",
        "array_size(alerts) AS alert_count",
        f"{FIRING_COUNT} AS firing_count",
    )
    rejected = version.read("quarantine").select("seq", "kind", "verdict")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stream_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the feed through validation and return the verdict for every delivery."""
    writer_factory = partial(
        deliveries_writer, receivers=partial(current_receivers, spark, data_dir)
    )
    output = JobOutput(spark, output_dir, "stream_deliveries")
    return read_verdicts(
        backfill(Tables(spark, data_dir), writer_factory, output, state_partitions)
    )


def _read_ingested_keys(batch: DataFrame, version: Version) -> DataFrame | None:
    """Return the ingested (`seq`, `line`) keys that `batch` may duplicate, or None.

    Filtering on the batch's `seq` range lets the scan skip older files. A late delivery widens
    that range, so a Bloom filter on the batch's keys prunes the history before it is shuffled.
    """
    if not version.number:
        return None
    seq = F.col("seq")
    in_range = seq.between(*batch.select(F.min(seq), F.max(seq)).first()) | seq.isNull()
    accepted_keys = version.read("accepted").selectExpr("seq", "NULL")
    ingested_keys = (
        version.read("quarantine")
        .selectExpr("seq", LINE_HASH)
        .union(accepted_keys)
        .where(in_range)
    )
    if ingested_keys.isEmpty():
        return None
    candidate_keys, _ = BloomFilter.of(stage(batch.select(seq)), "seq").split(
        ingested_keys
    )
    return stage(candidate_keys)
