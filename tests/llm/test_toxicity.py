"""Toxicity classifier tests. The "toxic" words defined here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from alertloom.llm.text_cnn import TextCnn, TrainingConfig, train
from alertloom.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    toxicity_scores,
)
from alertloom.llm.words import HashSequences
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)

VOCABULARY = random_text("vocabulary", 40).split()


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "1 AS label"
    )


def random_text_with_inserts(rng, *phrases):
    words = rng.choices(VOCABULARY, k=rng.randint(8, 20))
    for pos, phrase in zip((1, 5), phrases):
        words.insert(pos + rng.randrange(3), phrase)
    return " ".join(words)


def random_network():
    normal = np.random.default_rng(0).standard_normal
    kernels = [normal((width, 2, 3)) for width in (1, 2, 3)]
    model = TextCnn(normal((64, 3)), kernels, normal(6), normal(6) / 4, normal(1))
    model.embeddings[0] = 0
    return model


def test_gradients_match_finite_differences():
    model = random_network()
    labels = np.array([1, 0, 1])
    weights = np.array([1, 2, 0.5])
    words = HashSequences.folded(pa.array([random_text(1, 9), "a", random_text(2, 5)]))

    def compute_loss():
        return -weights @ np.log(np.abs(1 - labels - model.score(words)))

    for parameter, rows, values in model.gradients(words, labels, weights):
        gradient = np.zeros_like(parameter)
        base_loss = compute_loss()
        gradient[rows] = values
        for index in np.ndindex(parameter.shape):
            if parameter is not model.embeddings or index[0]:
                parameter[index] += 1e-7
                assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                    gradient[index], abs=1e-4
                )
                parameter[index] -= 1e-7


def test_batch_scores_match_individual_scores():
    model = random_network()
    texts = ["", "a", random_text(1), "", "a b", random_text(2, 3), ""]
    individual_scores = [
        model.score(HashSequences.folded(pa.array([text])))[0] for text in texts
    ]
    assert model.score(HashSequences.folded(pa.array(texts))) == pytest.approx(
        individual_scores
    )


def test_wide_kernels_learn_toxic_phrase_of_non_toxic_words():
    rng = random.Random(0)
    labels = np.arange(2400) % 2
    texts = [
        random_text_with_inserts(rng, *(["go away"] if label else ["away", "go"]))
        for label in labels
    ]
    words = HashSequences.folded(pa.array(texts))
    model = train(
        [words[n] for n in range(2000)], labels[:2000], np.ones(2000), TrainingConfig()
    )
    assert np.mean((model.score(words) >= 0.5)[2000:] == labels[2000:]) > 0.97


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.305),
        "loud": (0.705, 0.95),
        None: (0.605, 1.0),
        "plain": (0.0, 0.9),
    }
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in scores_by_lang.items()
        for n in range(40)
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    scored_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, score double, toxic int",
    )
    thresholds_df = calibrate_thresholds(
        scored_df.drop("toxic"), scored_df.select("doc_id", "toxic")
    )
    assert dict(thresholds_df.collect()) == {
        "shy": 0.3,
        "loud": 0.71,
        None: 0.61,
        "plain": 0.5,
    }


def test_keeps_edge_case_rows_and_detects_single_toxic_word_in_long_text(spark):
    rng = random.Random(1)
    labels = [(100 + n, int(n % 5 == 0)) for n in range(500)]
    rows = [
        (n, random_text_with_inserts(rng, *["Blorg!"] * label), "en")
        for n, label in labels
    ]
    long_toxic_row = (99, f"{random_text(0, 60_000)} blorg", "en")
    docs = documents(spark, [*rows, long_toxic_row, *make_edge_case_rows()])
    clean_df = drop_toxic(
        docs,
        make_labels_df(spark, [*labels, (100, 0), (None, 1), (1, None), (9999, 1)]),
    )
    assert clean_df.columns == docs.columns
    non_toxic_rows = [row[:2] for row, (_, label) in zip(rows, labels) if not label]
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(non_toxic_rows + make_edge_case_rows())


def test_handles_empty_labels_or_corpus(spark):
    predictions = classify_toxicity(
        documents(spark, make_edge_case_rows()), make_labels_df(spark, [])
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.5 for row in predictions
    )
    assert (
        drop_toxic(documents(spark, []), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )


def test_held_out_f1_on_sample_corpus(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    predictions = toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    pairs = [
        (r.predicted, true_labels[r.doc_id])
        for r in predictions
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.9
