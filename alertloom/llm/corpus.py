"""Shared operator utilities for reading tables, keying documents and passing text to NumPy.

A document table has `doc_id` and `text` columns. Both are nullable and ids need not be unique, so
documents are keyed by (`doc_id`, `text_hash`). Rows with the same key are the same document.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertloom.llm.bloom import BloomFilter

DOC_KEY = ("doc_id", "text_hash")
# Small enough for the arrays derived from one batch of texts to fit in the CPU cache.
BATCH_BYTES = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` of `num_folds` stable folds. Null ids match none."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_doc_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the document key, `text` and any `extra_columns`."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text", *extra_columns
    )


def join_to_docs(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join `annotations` to `docs` on the document key, returning `doc`, `row` and the annotations.

    The columns of `docs` are nested in the `row` struct to avoid name collisions.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.struct("*").alias("row"),
    )
    return keyed_docs.join(
        annotations.withColumn("doc", F.struct(*DOC_KEY)).drop(*DOC_KEY), "doc", how
    )


def join_to_docs_sparse(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Run a left or anti `join_to_docs` with staged `annotations` that cover only some documents.

    A Bloom filter on their ids lets most unmatched rows skip the shuffle, at the cost of a second
    scan of `docs`. The annotations grow with the corpus and are never broadcast.
    """
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    probed = BloomFilter.of(annotations, "doc_id").probe(keyed_docs)
    joined = join_to_docs(
        probed.where("possible").select("row.*"), annotations.hint("shuffle_hash"), how
    )
    unmatched = probed.where("NOT possible").select("row")
    return joined.drop("doc").unionByName(unmatched, allowMissingColumns=True)


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in `excluded`, preserving all columns."""
    return join_to_docs(docs, excluded.select(*DOC_KEY), "anti").select("row.*")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `batch_bytes` of `text`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
        _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[Any]],
    output_ddl: str,
    carry: Sequence[str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to the document texts without a shuffle, passing `carry` columns through.

    `batch_fn` takes a batch of complete texts and returns one array per column in `output_ddl`.
    """
    input_df = docs.select(*carry, sanitized_text())
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(output_ddl).fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch["text"])], schema=arrow_schema
            )

    return input_df.mapInArrow(process_partition, schema)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a function that rebuilds it in a task."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)
