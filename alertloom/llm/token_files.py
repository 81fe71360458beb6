"""Store a tokenized corpus as Parquet list columns, laid out for selective reads.

Each folder holds two tables. `tokens` has one row per document, sorted by `doc_id` across files:
`shard`, `doc_id`, `offset` (the token offset within the shard), `n_tokens` and `ids`. `shards` has
one row per file, with `first_token`, the number of tokens in all preceding files. Row groups and
pages are small and indexed, so reads by `doc_id` or token position decode little extra data, and
metadata-only reads never scan `ids`.

Edge cases: a null or empty text is encoded as just the end token. Null document IDs sort first.
Rows with duplicate IDs are all written, ordered by text hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.llm.byte_bpe import to_id_arrays
from alertloom.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    sanitized_text,
    read_table,
    broadcast_model,
    split_batches,
    vocabulary_file,
)
from alertloom.llm.encoder import Encoder
from alertloom.sources.workspace import JobOutput

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

_TOKENS_SCHEMA = (
    "shard int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_token bigint, shard_tokens bigint, documents bigint"
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class StorageLayout:
    """Parquet options for `ids`. Dictionary encoding suits text; delta suits IDs close in value."""

    delta: bool = False
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            # The Parquet v2 writer falls back to delta encoding when the dictionary is disabled.
            "parquet.writer.version": "v2" if self.delta else "v1",
            "parquet.enable.dictionary": not self.delta,
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 32,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files. In read results, `start` is the row's global token offset."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: Encoder,
        end_id: int = END_ID,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenFiles:
        """Sort the documents, then encode and write each once. `shards` is written last."""
        files = cls(docs.sparkSession, folder)
        get_encoder = broadcast_model(files.spark, encoder)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in split_batches(batches, _BATCH_BYTES):
                ids, offsets = get_encoder().encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                columns = {
                    "shard": batch["shard"],
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
                yield pa.record_batch(columns)
                tokens_written += len(ids)

        (
            with_doc_key(docs)
            .orderBy(*DOC_KEY)
            .select(F.spark_partition_id().alias("shard"), "doc_id", sanitized_text())
            .mapInArrow(encode_shard, _TOKENS_SCHEMA)
            .write.options(**layout.options())
            .parquet(f"{folder}/tokens")
        )
        # This unpartitioned window holds only one row per file.
        cumulative_tokens = F.sum("shard_tokens").over(Window.orderBy("shard"))
        (
            files._tokens.groupBy("shard")
            .agg(
                F.sum("n_tokens").alias("shard_tokens"), F.count("*").alias("documents")
            )
            .withColumn("first_token", cumulative_tokens - F.col("shard_tokens"))
            .write.parquet(f"{folder}/shards")
        )
        return files

    def documents(self) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids`. Filters and projections are pushed down."""
        return self._positioned(self._tokens)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Read the tokens at positions [`start`, `stop`), as one slice per document."""
        shards = self._shards.where(
            f"first_token < {stop} AND first_token + shard_tokens > {start}"
        )
        bounds = F.struct("shard", "first_token")
        first, last = shards.select(F.min(bounds), F.max(bounds)).first()
        if first is None or start >= stop:
            return self.documents().limit(0)
        # Look up the first document's offset from metadata so pages can be skipped at both ends.
        start_filter = (
            f"shard = {first.shard} AND offset <= {max(start - first.first_token, 0)}"
        )
        start_offset = (
            self._tokens.where(start_filter).select(F.max("offset")).first()[0]
        )
        stop_offset = stop - last.first_token
        tokens_df = self._tokens.where(
            f"""(shard > {first.shard} OR shard = {first.shard} AND offset >= {start_offset})
            AND (shard < {last.shard} OR shard = {last.shard} AND offset < {stop_offset})"""
        )
        return (
            self._positioned(tokens_df)
            .withColumn("skip", F.expr(f"greatest({start} - start, 0)"))
            .withColumn("n_tokens", F.expr(f"least(n_tokens, {stop} - start) - skip"))
            .selectExpr(
                "doc_id",
                "start + skip AS start",
                "n_tokens",
                "slice(ids, int(skip) + 1, int(n_tokens)) AS ids",
            )
        )

    def _positioned(self, tokens_df: DataFrame) -> DataFrame:
        # Broadcast `shards` (one small row per shuffle partition) to avoid shuffling the token IDs.
        joined_df = tokens_df.join(
            F.broadcast(self._shards.select("shard", "first_token")), "shard"
        )
        return joined_df.selectExpr(
            "doc_id", "first_token + offset AS start", "n_tokens", "ids"
        )

    @property
    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    @property
    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")


def write_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, and read back each one's position and checksum."""
    encoder = Encoder.load(vocabulary_file(TOKENIZER_FILE, tokenizer_dir), by_word=True)
    folder = JobOutput(spark, output_dir, "token_files").folder
    files = TokenFiles.write(read_table(spark, data_dir, "documents"), folder, encoder)

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(list(map(zlib.crc32, to_id_arrays(id_lists))), pa.int64())

    return files.documents().withColumn("ids_crc32", checksum("ids")).drop("ids")
