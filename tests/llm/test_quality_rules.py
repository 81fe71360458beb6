"""Quality rule tests. The low-quality texts defined here are synthetic."""

import random
import string
from collections import Counter

import numpy as np
import zstandard

from alertloom.llm.quality_rules import (
    PROSE_BANDS,
    QualityThresholds,
    document_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    words_of,
)


def compute_base_metrics_brute_force(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a\n", "A ", "é#\n", "\n", " \r\n", "  "]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    actual = evaluate_quality(documents(spark, rows)).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        compute_base_metrics_brute_force(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_compression_bands_reject_at_document_and_chunk_level(spark, corpus_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(corpus_dir, "labels")
        if row["quality"]
    }
    texts = (
        row["text"]
        for row in read_sample_rows(corpus_dir)
        if row["doc_id"] in high_quality_ids
    )
    prose = next(text for text in texts if len(text) > 6000)[:6000]
    noise = random_text(
        0, 500, string.ascii_letters + string.digits + string.punctuation
    )
    repetitive_text = " ".join(f"identifier-of-the-row-number-{n}" for n in range(150))
    expected = {
        prose: None,
        prose[:150]: None,
        "too few words": "few_words",
        prose[:300] * 3: "repeated_phrases",
        repetitive_text: "repetitive",
        noise: "incompressible",
        prose + repetitive_text: "repetitive_chunks",
        prose + noise: "incompressible_chunks",
    }
    actual = (
        evaluate_quality(documents(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in actual] == [
        (r, r is None) for r in expected.values()
    ]
    compressed = zstandard.ZstdCompressor(3, write_content_size=False).compress(
        prose.encode()
    )
    assert actual[0].ratio == len(compressed) / len(prose.encode())


def test_thresholds_depend_on_text_length():
    assert QualityThresholds().side(
        np.array([10, 300, 10**7]), np.full(3, 0.6)
    ).tolist() == [0, 0, 1]
    assert QualityThresholds().side(
        np.array([10, 300, 10**7]), np.full(3, 0.3)
    ).tolist() == [-1, -1, 0]


def test_learned_bands_fit_corpus_and_are_robust_to_duplicates(spark):
    rng = random.Random(0)
    normal_texts = [random_text(n, int(2 ** rng.uniform(7, 10))) for n in range(400)]
    junk = " ".join(f"{word}###" for word in random_text("junk", 300).split())
    near_duplicates = [f"{random_text('near', 400)} {n}" for n in range(500)]
    texts = [
        f"{random_text('start', 700)} {junk}",
        *[junk] * 500,
        *normal_texts,
        *near_duplicates,
    ]
    docs = documents(spark, list(enumerate(texts)))
    mixed_row, *other_rows = sorted(evaluate_quality(docs).collect())
    assert not mixed_row.kept and 0 < mixed_row.repetitive_chunks < mixed_row.n_chunks
    assert {row.reason for row in other_rows[:500]} == {"repetitive"}
    assert sum(row.kept for row in other_rows[500:900]) >= 0.98 * len(normal_texts)
    assert (
        evaluate_quality(docs, QualityThresholds(PROSE_BANDS))
        .where("doc_id = 1")
        .first()
        .kept
    )


def test_learned_bands_agree_with_unseen_labels(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    actual = document_quality(spark, data_dir).where("NOT base_failed").collect()
    low_quality_kept, high_quality_kept = (
        [row.kept for row in actual if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert sum(low_quality_kept) <= 0.5 * len(low_quality_kept)
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)


def test_handles_empty_corpus(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_and_keeps_high_quality_documents(
    spark, corpus_dir
):
    actual = document_quality(spark, corpus_dir).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        compute_base_metrics_brute_force(row["doc_id"], row["text"])
        for row in read_sample_rows(corpus_dir)
    )
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(corpus_dir, "labels")
        if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in actual
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
