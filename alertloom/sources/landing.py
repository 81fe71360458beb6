"""Readers and writers for the landing zone, where the upstream endpoint stores deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from alertloom.sources.tables import SCHEMAS

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Bodies compress so well that a small file can be slow to parse. Cap its rows to keep tasks short.
FILE_ROWS = 20_000


def land(deliveries: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write a stored delivery log to a new folder as compressed Parquet or JSON Lines files."""
    codec = "gzip" if file_format == "json" else "zstd"
    writer = deliveries.write.format(file_format)
    writer = writer.options(compression=codec, maxRecordsPerFile=FILE_ROWS)
    writer.options(timestampFormat=_TIME_FORMAT, timeZone="UTC").save(folder)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files under `folder`. Corrupt lines are kept in `body` with a null `seq`."""
    return _read_lines(spark.read.option("recursiveFileLookup", True), folder)


def stream_landed(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files under `folder`, oldest first, up to `max_files` per micro-batch.

    Corrupt lines are kept in `body` with a null `seq` and `kind`, so they never fail the stream.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_format == "json":
        return _read_lines(reader, folder).withColumn(
            "kind", F.expr("IF(seq IS NULL, NULL, kind)")
        )
    return reader.schema(SCHEMAS["deliveries"]).format(file_format).load(folder)


def _read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    schema = f"{SCHEMAS['deliveries']}, line string"
    return reader.json(
        folder, schema=schema, columnNameOfCorruptRecord="line"
    ).selectExpr(
        "IF(line IS NULL AND received_at IS NOT NULL, seq, NULL) AS seq",
        "received_at",
        "token",
        "kind",
        "coalesce(line, body) AS body",
    )
