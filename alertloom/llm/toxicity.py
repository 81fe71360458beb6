"""Score documents for toxicity with a CNN classifier and filter them with per-language thresholds.

The classifier (`text_cnn`) is trained on a size-limited sample and uses only the text. Scores are
not comparable across languages, so each language gets the threshold that maximises F1 over all of
its labelled documents.

Edge cases: every input row produces one output row. Null or empty text is scored as having no
words. A null language is treated as a separate language. Null labels are ignored, and conflicting
labels resolve to 1. With no labels, all scores are low and nothing is rejected.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.llm.corpus import (
    BATCH_BYTES,
    DOC_KEY,
    in_fold,
    with_doc_key,
    map_texts,
    read_table,
    broadcast_model,
    split_batches,
    exclude_docs,
)
from alertloom.llm.sampling import with_sampling_cost, sample_by_label
from alertloom.llm.text_cnn import TextCnn, TrainingConfig, train
from alertloom.llm.words import HashSequences
from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage

# Maximum bytes of text sampled for each of the two labels.
SAMPLE_BYTES = 8 << 20
# Each word is preceded by its stem so that the network generalises to unseen inflections.
STEM_BYTES = 5
DEFAULT_THRESHOLD = 0.5
# A language uses the default threshold unless it has at least this many documents per label.
MIN_EXAMPLES = 20
_THRESHOLD_STEPS = 100


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train on `labels` (doc_id, toxic), using at most `sample_bytes` of whole texts per label.

    Training runs in an executor task, which has more memory available than the driver.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])
        batches = split_batches(sample.to_batches(), BATCH_BYTES)
        hashed_batches = (
            HashSequences.folded(batch["text"], STEM_BYTES) for batch in batches
        )
        sequences = [hashed[i] for hashed in hashed_batches for i in range(len(hashed))]
        model = train(
            sequences, sample["label"].to_numpy(), sample["weight"].to_numpy(), config
        )
        return pa.table({"fields": [pickle.dumps(vars(model))]})

    labelled = with_sampling_cost(docs).join(_deduplicate_labels(labels), "doc_id")
    sampled = sample_by_label(docs, labelled, sample_bytes, 2 * sample_bytes)
    if model_row := sampled.groupBy().applyInArrow(fit, "fields binary").first():
        return TextCnn(**pickle.loads(model_row.fields))
    return train([], np.empty(0), np.empty(0), config)


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return each document's key, `lang` and toxicity `score`, computed on the full text."""
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list:
        return [get_model().score(HashSequences.folded(texts, STEM_BYTES))]

    return map_texts(
        with_doc_key(docs, "lang"),
        score_batch,
        "score double",
        carry=(*DOC_KEY, "lang"),
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return the `threshold` that maximises F1 per `lang`; ties go to the one nearest the default."""
    histogram = (
        scored.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    )
    candidates = (
        histogram.withColumn(
            "trial", F.expr(f"explode(sequence(1, {_THRESHOLD_STEPS - 1}))")
        )
        .groupBy("lang", F.expr(f"trial / {_THRESHOLD_STEPS} AS threshold"))
        .agg(
            F.expr("sum(IF(step >= trial, toxic, 0)) AS caught"),
            F.expr("sum(IF(step >= trial, texts, 0)) AS rejected"),
            F.expr("sum(toxic) AS toxic"),
            F.expr("sum(texts - toxic) AS clean"),
        )
        .where(f"least(toxic, clean) >= {max(min_examples, 1)}")
    )
    f1_window = Window.partitionBy("lang").orderBy(
        F.expr("2 * caught / (rejected + toxic)").desc(),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    )
    ranked = candidates.withColumn("rank", F.row_number().over(f1_window))
    return ranked.where("rank = 1").select("lang", "threshold")


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each document's key, `score`, per-language `threshold` and `rejected` flag."""
    scored = stage(
        score_documents(docs, fit_classifier(docs, labels, sample_bytes, config))
    )
    thresholds = calibrate_thresholds(scored, labels).select(
        F.struct("lang").alias("language"), "threshold"
    )
    keyed_scores = scored.withColumn("language", F.struct("lang"))
    return (
        lookup(keyed_scores, stage(thresholds), "language", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .selectExpr(*DOC_KEY, "score", "threshold", "score >= threshold AS rejected")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `classify_toxicity` rejects."""
    return exclude_docs(docs, classify_toxicity(docs, labels).where("rejected"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.where("toxic IS NOT NULL")
    return non_null_labels.groupBy("doc_id").agg(
        F.expr("max(int(int(toxic) > 0)) AS label")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth are `held_out` from training for evaluation."""
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return classify_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
