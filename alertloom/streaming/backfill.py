"""Backfill a streaming job from a stored delivery log."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from alertloom.operators.timeline import LONG_MAX, LONG_MIN
from alertloom.sources.files import HadoopFileSystem
from alertloom.sources.landing import land, stream_landed
from alertloom.sources.tables import Tables
from alertloom.sources.versions import Version
from alertloom.sources.workspace import JobOutput
from alertloom.streaming.sinks import start

DEFAULT_WAVES = 3


def backfill(
    tables: Tables,
    writer_factory: Callable[[DataFrame, str], DataStreamWriter],
    output: JobOutput,
    state_partitions: int | None = None,
    num_waves: int = DEFAULT_WAVES,
) -> Version:
    """Land and stream the deliveries missing from `inbox`, in waves of ascending `seq` ranges.

    The query stops after each wave and restarts from its checkpoint for the next, like a scheduled
    `availableNow` job. Rerunning a backfill resumes after an interruption and ingests any new log
    records. A live query can then continue from the same directories.
    """
    spark = tables.spark
    deliveries = tables.deliveries
    boundaries = tables.seq_cuts(num_waves)
    for min_seq, max_seq in zip(
        [LONG_MIN, *(boundary + 1 for boundary in boundaries)], [*boundaries, LONG_MAX]
    ):
        land_wave(deliveries, f"seq BETWEEN {min_seq} AND {max_seq}", output)
        writer = writer_factory(
            stream_landed(spark, output.path("inbox")), output.folder
        )
        start(
            spark, writer.trigger(availableNow=True), state_partitions
        ).awaitTermination()
    return Version.latest(spark, output.folder)


def land_wave(deliveries: DataFrame, seq_filter: str, output: JobOutput) -> None:
    """Atomically add deliveries matching `seq_filter` to `inbox`, skipping those already landed."""
    spark = deliveries.sparkSession
    fs = HadoopFileSystem(spark, output.folder)
    inbox = output.path("inbox")
    wave_name = f"wave-{uuid4().hex}"
    wave = deliveries.where(seq_filter)
    staging_dir = output.path(wave_name)
    inbox_exists = fs.exists(inbox)
    seq_reader = spark.read.schema("seq bigint").option("recursiveFileLookup", True)
    # The anti join may shuffle the bodies, so only run it if part of the range has already landed.
    if (
        inbox_exists
        and not (landed := seq_reader.parquet(inbox).where(seq_filter)).isEmpty()
    ):
        wave = wave.join(landed, "seq", "anti")
    land(wave, staging_dir)
    # Land the first wave even if it is empty, so that the stream creates its output tables.
    if inbox_exists and seq_reader.parquet(staging_dir).isEmpty():
        fs.remove(staging_dir)
    else:
        fs.move(staging_dir, f"{inbox}/{wave_name}")
