"""Stratified sampling of labelled documents within a byte budget, for model training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.llm.corpus import DOC_KEY, with_doc_key, sanitized_text
from alertloom.sources.workspace import scratch, stage

MAX_LABELS = 1024
# Fixed per-row overhead, so that the byte budget also bounds the row count.
_ROW_BYTES = 64


def with_sampling_cost(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each row's document key, its sampling `cost` in bytes, and `extra_cols`."""
    cost = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    return with_doc_key(docs, *extra_cols).select(
        *DOC_KEY, cost.alias("cost"), *extra_cols
    )


def sample_by_label(
    docs: DataFrame, labelled_df: DataFrame, bytes_per_label: int, total_bytes: int
) -> DataFrame:
    """Sample whole texts from `docs`, up to `bytes_per_label` per label and `total_bytes` overall.

    `labelled_df` is the `with_sampling_cost` output for the candidate documents, plus a `label`.
    The result has `text_hash`, `label`, `text` and `weight`, the number of texts each row
    represents. Sampling is hash-based, so it does not depend on partitioning. Duplicate texts are
    sampled once, and a text larger than its label's budget is never sampled. Only sampled texts
    are shuffled.
    """
    spark = docs.sparkSession
    with scratch(spark):
        deduped_df = stage(
            labelled_df.where(f"label IS NOT NULL AND cost <= {bytes_per_label}")
            .groupBy("label", "text_hash", "cost")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        samples = _sample_keys(deduped_df, bytes_per_label, total_bytes)
    schema = deduped_df.withColumn("weight", F.lit(1.0)).schema
    keys_df = spark.createDataFrame(
        pa.concat_tables(samples) if samples else [], schema
    )
    lookup_df = F.broadcast(
        keys_df.select(F.struct(*DOC_KEY).alias("doc"), "label", "weight")
    )
    sampled_df = with_doc_key(docs).join(lookup_df, F.struct(*DOC_KEY) == F.col("doc"))
    return sampled_df.select(
        "text_hash", "label", sanitized_text(), "weight"
    ).distinct()


def _sample_keys(
    keys_df: DataFrame, bytes_per_label: int, total_bytes: int
) -> list[pa.Table]:
    """Downsample each label to about twice its budget, then collect and trim the keys to fit."""
    totals = (
        keys_df.groupBy("label").agg(F.sum("cost"), F.count("*")).head(MAX_LABELS + 1)
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if not totals:
        return []
    budget = min(bytes_per_label, total_bytes // len(totals))
    fractions = F.map_from_arrays(
        F.lit([label for label, _, _ in totals]),
        F.lit([2 * budget / cost + 8 / count for _, cost, count in totals]),
    )
    unit_hash = F.pmod("text_hash", F.lit(2**40)) / 2**40
    sampled_df = keys_df.where(
        (unit_hash < fractions[F.col("label")]) & (F.col("cost") <= budget)
    )
    candidates = sampled_df.toArrow().sort_by("text_hash")
    samples = []
    for label, _, count in totals:
        label_keys = candidates.filter(pc.field("label") == label)
        if sample_size := int(
            np.searchsorted(np.cumsum(label_keys["cost"]), budget, "right")
        ):
            weights = pa.array(np.full(sample_size, count / sample_size))
            samples.append(
                label_keys.slice(0, sample_size).append_column("weight", weights)
            )
    return samples
