"""Represent documents as sets of word shingles and find the shingles shared between sets.

Shingles and whole sets are identified by 64-bit hashes. Most shingles in a corpus belong to only
one set, but determining that requires shuffling all of them once. They are packed into arrays for
the shuffle, at about ten bytes each, and only shared shingles are expanded back into rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.llm.corpus import (
    BATCH_BYTES,
    DOC_KEY,
    with_doc_key,
    map_texts,
    sanitized_text,
    split_batches,
)
from alertloom.llm.words import HashSequences, hash_ngrams, mix64, counts_to_offsets

# Number of (shingle, set) pairs a task holds in memory, on either side of the shuffle.
_PAIRS_IN_MEMORY = 1 << 20
# Sample one in this many pairs to detect hot shingles, which are too frequent for a single task.
SAMPLE_EVERY = 1024
_COMMON_SAMPLES = 8
# Caps the broadcast size. Hot shingles beyond this limit are counted like rare ones.
_MAX_COMMON_SHINGLES = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> tuple[HashSequences, np.ndarray]:
    """Return each text's distinct shingles and a set key that is equal for identical sets."""
    words = HashSequences.between_spaces(pc.ascii_lower(texts))
    ngrams = words.runs(width)
    is_short = (words.counts > 0) & (words.counts < width)
    short_text_hashes = [
        hash_ngrams(words[i], len(words[i]))[0] for i in np.flatnonzero(is_short)
    ]
    shingles = HashSequences(
        np.insert(
            ngrams.hashes,
            ngrams.offsets[:-1][is_short],
            np.array(short_text_hashes, np.uint64),
        ),
        counts_to_offsets(ngrams.counts + is_short),
    )
    distinct_mask = np.ones(len(shingles.hashes), bool)
    distinct_mask[shingles.repeats()[1]] = False
    sets = shingles.where(distinct_mask)
    return sets, np.diff(np.insert(np.cumsum(sets.hashes), 0, 0)[sets.offsets])


def describe_sets(
    docs: DataFrame, width: int, sample_every: int = SAMPLE_EVERY
) -> DataFrame:
    """Return each row's document key, `set_key`, `n_shingles` and a small shingle `sample`."""

    def describe_batch(texts: pa.Array) -> list:
        sets, keys = shingle_sets(texts, width)
        is_sampled = (
            mix64(sets.hashes + np.repeat(keys, sets.counts))
            <= (2**64 - 1) // sample_every
        )
        return [keys.view(np.int64), sets.counts, sets.where(is_sampled).to_arrow()]

    schema = "set_key bigint, n_shingles bigint, sample array<bigint>"
    return map_texts(with_doc_key(docs), describe_batch, schema, carry=DOC_KEY)


def find_shared_shingles(docs: DataFrame, sets_df: DataFrame, width: int) -> DataFrame:
    """Return a (set_key, shingle, frequency) row for each shingle a set shares with another.

    `sets_df` has one `describe_sets` row per distinct set. `frequency` is the number of sets that
    contain the shingle. To avoid skew, hot shingles are salted across all buckets and their
    frequency is estimated from the sample.
    """
    spark = docs.sparkSession
    n_pairs = sets_df.select(F.sum("n_shingles")).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, n_pairs // _PAIRS_IN_MEMORY)
    hot_shingles = spark.sparkContext.broadcast(
        sets_df.select(F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .count()
        .where(f"count >= {_COMMON_SAMPLES}")
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )

    def bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, keys in _iter_pair_chunks(batches, width):
            yield _pack_buckets(shingles, keys, n_buckets, hot_shingles.value)

    def count_shared_shingles(bucket_rows: pa.Table) -> pa.Table:
        return _filter_shared_shingles(bucket_rows, hot_shingles.value)

    return (
        docs.select(sanitized_text())
        .mapInArrow(
            bucket_pairs,
            "bucket bigint, shingles array<bigint>, set_keys array<bigint>",
        )
        .groupBy("bucket")
        .applyInArrow(
            count_shared_shingles, "set_key bigint, shingle bigint, frequency bigint"
        )
    )


def _iter_pair_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of parallel (shingles, set keys) arrays, deduplicating sets within the task."""
    seen_keys: set[int] = set()
    buffer: list[np.ndarray] = []
    for batch in split_batches(batches, BATCH_BYTES):
        sets, keys = shingle_sets(batch["text"], width)
        is_new = np.zeros(len(keys), bool)
        for i, key in enumerate(keys.tolist()):
            is_new[i] = key not in seen_keys
            seen_keys.add(key)
        shingles = sets.hashes[np.repeat(is_new, sets.counts)]
        buffer.append(np.stack([shingles, np.repeat(keys, sets.counts * is_new)]))
        if sum(pairs.shape[1] for pairs in buffer) >= _PAIRS_IN_MEMORY:
            yield tuple(np.hstack(buffer))
            buffer = []
    if buffer:
        yield tuple(np.hstack(buffer))


def _pack_buckets(
    shingles: np.ndarray, keys: np.ndarray, n_buckets: int, hot_shingles: pa.Table
) -> pa.RecordBatch:
    """Pack pairs into one row per hash bucket, salting hot shingles with their set key."""
    salted = shingles + keys * (
        _lookup_sample_counts(shingles.view(np.int64), hot_shingles) > 0
    )
    bucket_ids = (salted % n_buckets).astype(np.min_scalar_type(n_buckets))
    # A stable sort keeps each set's pairs adjacent, so the repeated set key compresses well.
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, counts = np.unique(bucket_ids[order], return_counts=True)
    list_cols = [
        pa.ListArray.from_arrays(
            counts_to_offsets(counts), values[order].view(np.int64)
        )
        for values in (shingles, keys)
    ]
    return pa.record_batch(
        [unique_ids.astype(np.int64), *list_cols], ["bucket", "shingles", "set_keys"]
    )


def _filter_shared_shingles(bucket_rows: pa.Table, hot_shingles: pa.Table) -> pa.Table:
    """Count the sets per shingle in one bucket and drop shingles that occur in only one set."""
    shingles = pc.list_flatten(bucket_rows["shingles"]).to_numpy()
    keys = pc.list_flatten(bucket_rows["set_keys"]).to_numpy()
    order = np.argsort(shingles)
    # The first pass drops most pairs. The second deduplicates sets emitted by multiple tasks.
    order = order[_compute_frequencies(shingles[order], hot_shingles) > 1]
    order = order[np.lexsort((keys[order], shingles[order]))]
    shingles, keys = shingles[order], keys[order]
    distinct_mask = np.ones(len(order), bool)
    distinct_mask[1:] = (np.diff(shingles) != 0) | (np.diff(keys) != 0)
    shingles = shingles[distinct_mask]
    keys = keys[distinct_mask]
    frequencies = _compute_frequencies(shingles, hot_shingles)
    pairs = pa.table({"set_key": keys, "shingle": shingles, "frequency": frequencies})
    return pairs.filter(frequencies > 1)


def _compute_frequencies(shingles: np.ndarray, hot_shingles: pa.Table) -> np.ndarray:
    """Return the frequency of each of the sorted `shingles`, using sample estimates if hot."""
    counts = np.diff(
        np.flatnonzero(np.diff(shingles)) + 1, prepend=0, append=len(shingles)
    )
    sample_counts = _lookup_sample_counts(shingles, hot_shingles)
    return np.where(
        sample_counts > 0, sample_counts * SAMPLE_EVERY, np.repeat(counts, counts)
    )


def _lookup_sample_counts(shingles: np.ndarray, hot_shingles: pa.Table) -> np.ndarray:
    """Return each shingle's sample count from `hot_shingles`, or zero if it is absent."""
    indices = pc.index_in(shingles, hot_shingles["shingle"].combine_chunks())
    return hot_shingles["count"].combine_chunks().take(indices).fill_null(0).to_numpy()
