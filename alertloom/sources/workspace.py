"""Staging and output tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from alertloom.sources.files import HadoopFileSystem

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="alertloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/alertloom/{label}-{uuid4().hex}"


def choose_codec(rows: DataFrame) -> str:
    """Choose a table's Parquet codec. A slower codec is worthwhile for text, not ids or hashes."""
    return "zstd" if any("string" in dtype for _, dtype in rows.dtypes) else "snappy"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, failing if `path` already exists."""
    rows.write.parquet(path, compression=choose_codec(rows))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for all tables staged within the block, and delete it on exit.

    Use for work that ends by saving its results, so long-running applications do not leak files.
    """
    folder = new_scratch_path(spark, "scratch")
    reset_token = _SCRATCH_DIR.set(folder)
    try:
        yield folder
    finally:
        _SCRATCH_DIR.reset(reset_token)
        HadoopFileSystem(spark, folder).remove(folder)


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialise `rows` as Parquet and truncate the lineage, for reuse by several steps.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics. The table is deleted when the enclosing `scratch` block ends, or on exit if
    there is none. It is read back by `reader`, which defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    return _write_staged(rows, spark, _SCRATCH_DIR.get())


def stage_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `build` and delete any intermediate tables that it staged."""
    scope = _SCRATCH_DIR.get()
    with scratch(spark):
        return _write_staged(build(), spark, scope)


def _write_staged(rows: DataFrame, spark: SparkSession, scope: str | None) -> DataFrame:
    path = f"{scope}/{uuid4().hex}" if scope else new_scratch_path(spark, "stage")
    # Dictionary encoding costs more time than it saves here, and causes table sizes to be underestimated.
    writer = rows.write.option("parquet.enable.dictionary", "false")
    writer.parquet(path, compression=choose_codec(rows))
    if not scope:
        HadoopFileSystem(spark, path).remove_on_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


class JobOutput:
    """A job's output tables, written to `folder` or by default to a new scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self.folder = folder or new_scratch_path(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        return save(rows, self.path(name))

    def existing(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table with the schema of `template_df`, or return no rows if it does not exist."""
        spark = template_df.sparkSession
        path = self.path(name)
        if not HadoopFileSystem(spark, path).exists(path):
            return template_df.limit(0)
        return spark.read.schema(template_df.schema).parquet(path)

    def append(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Append `rows` to a table and return the full table."""
        writer = rows.write.mode("append").partitionBy(*partition_by)
        writer.parquet(self.path(name), compression=choose_codec(rows))
        return self.existing(name, rows)
