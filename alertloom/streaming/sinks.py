"""Exactly-once sinks that commit each micro-batch as one version of the output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alertloom.sources.files import HadoopFileSystem
from alertloom.sources.versions import DraftVersion, Version
from alertloom.sources.workspace import scratch

# A keyed table is compacted once its changes span this many directories.
COMPACTION_THRESHOLD = 16

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with the given number of state partitions, which its checkpoint then pins.

    Defaults to the session's shuffle partition count if set, otherwise to the default parallelism.
    Spark takes the count from the shuffle partitions setting, which a query copies at startup.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        state_partitions
        or original_partitions
        or spark.sparkContext.defaultParallelism,
    )
    try:
        return writer.start()
    finally:
        if original_partitions is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def versioned_writer(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, DraftVersion], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `write_batch` per micro-batch and publishes its output atomically.

    Each version records its batch ID. If the job fails between publishing and Spark's own commit,
    the retried batch is detected and is not written twice.
    """
    spark = stream.sparkSession

    def write_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        version = Version.latest(spark, output_dir)
        last_batch_id = version.marks.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {output_dir} is older than the tables beside it"
            )
        if batch_id == last_batch_id:
            # Stateful operators only save their state if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        draft = DraftVersion(version)
        with scratch(spark):
            write_batch(batch, draft)
        draft.mark(batch_id=batch_id)
        draft.publish()

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(write_batch_idempotently)
    )


def has_state(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the checkpoint of a `versioned_writer` was created by a stateful query."""
    return HadoopFileSystem(spark, output_dir).exists(f"{output_dir}/checkpoint/state")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Micro-batches write only changed rows."""

    name: str
    keys: Sequence[str]
    compact_after: int = COMPACTION_THRESHOLD

    def upsert(self, changes: DataFrame, draft: DraftVersion) -> None:
        version = draft.so_far
        versioned_changes = changes.withColumn("version", F.lit(version.number))
        if len(version.folders(self.name)) < self.compact_after:
            draft.append(self.name, versioned_changes)
        else:
            draft.replace(
                self.name,
                self._newest(version.read(self.name).unionByName(versioned_changes)),
            )

    def read(self, version: Version, predicate: Column | str = "true") -> DataFrame:
        """Return the latest row for each key.

        `predicate` is pushed down to the file scan, before deduplication, so once it matches a
        key it must also match every later version of that key.
        """
        return self._newest(version.read(self.name).where(predicate)).drop("version")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.drop(*self.keys).columns), "version").alias(
            "newest"
        )
        return (
            df.groupBy(*self.keys)
            .agg(latest)
            .select("*", "newest.*")
            .select(*df.columns)
        )
