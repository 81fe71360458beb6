"""Decontamination tests. The benchmark items defined here are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from alertloom.llm.decontamination import (
    MatchCriteria,
    contaminated_documents,
    build_continuation_items,
    drop_contaminated,
    find_matches,
)
from alertloom.llm.wand import InvertedIndex
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def make_items_df(spark, rows):
    items_df = spark.createDataFrame(
        rows, "item_id bigint, question string, answer string"
    )
    return items_df.selectExpr("*", "1 AS terms", "1 AS item")


def terms_of(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("block", [1, 4, 64])
def test_index_search_matches_exhaustive_scoring(block):
    rng = np.random.default_rng(block)
    weights = rng.random((30, 300)) ** 4 * (rng.random((30, 300)) < rng.random((30, 1)))
    weights[:, 0] = 0.01
    terms, entries = weights.nonzero()
    index = InvertedIndex.of(
        terms.astype(np.uint64), entries, weights[terms, entries], block
    )
    for threshold in rng.random(60) * 3:
        query = rng.choice(30, rng.integers(12), replace=False)
        expected = {
            n: s for n, s in enumerate(weights[query].sum(axis=0)) if s >= threshold
        }
        assert dict(index.search(query, threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [10**6, 200])
def test_retrieval_matches_brute_force_bm25(spark, shard_words):
    rng, stride = random.Random(0), 16

    def make_text(max_words):
        return " ".join(rng.choices("abcde", k=rng.randint(3, max_words)))

    questions = [make_text(stride + 2) for _ in range(40)]
    texts = [make_text(90) for _ in range(60)]
    term_freqs = [Counter(terms_of(question)) for question in questions]
    doc_freqs = Counter(term for item_freqs in term_freqs for term in item_freqs)
    avg_length = sum(item_freqs.total() for item_freqs in term_freqs) / len(term_freqs)
    expected = {}
    for item_id, item_freqs in enumerate(term_freqs):
        weights = {
            term: math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * item_freqs.total() / avg_length)))
            for term, tf in item_freqs.items()
        }
        for doc_id, terms in enumerate(map(terms_of, texts)):
            passages = (
                set(terms[start : start + 2 * stride])
                for start in range(0, len(terms), stride)
            )
            max_score = max(
                sum(weights.get(term, 0) for term in passage) for passage in passages
            )
            if (score := max_score / sum(weights.values())) >= 0.31:
                expected[doc_id, item_id] = score

    items_df = make_items_df(
        spark, [(n, question, None) for n, question in enumerate(questions)]
    )
    docs = documents(spark, list(enumerate(texts)))
    matches = find_matches(
        docs, items_df, MatchCriteria(stride, 0.31), shard_words
    ).collect()
    assert {(row.doc_id, row.item_id): row.score for row in matches} == pytest.approx(
        expected
    )


def test_question_and_answer_are_verified_separately(spark):
    question = random_text("q", 24)
    answer = random_text("a", 14)
    essay = random_text("essay", 400)
    short_question = "What is six times seven, my friend?"
    items = [(1, question, answer), (2, short_question, "42"), (3, essay, "")]
    texts = {
        "both": f"{random_text(1, 60_000)} {question.upper().replace(' ', ', ')}\nAnswer: {answer}.",
        "question": f"{question} {random_text(2, 400)} {answer.split()[0]}",
        "short with answer": "So what is six times seven my friend? It is 42.",
        "short without": "So what is six times seven my friend? Nobody knows.",
        "essay": f"{random_text(3, 77)} {essay} {random_text(4)}",
        "a few words": f"{random_text(5)} {' '.join(question.split()[:6])}",
        "shuffled": " ".join(sorted(f"{question} {answer}".split())),
    }
    docs = documents(spark, list(enumerate(texts.values())))
    matches = (
        find_matches(docs, make_items_df(spark, items))
        .drop("text_hash", "score")
        .collect()
    )
    assert {list(texts)[row.doc_id]: row[1:] for row in matches} == {
        "both": (1, 1, 1, True),
        "question": (1, 1, 0, True),
        "short with answer": (2, 1, 1, True),
        "short without": (2, 1, 0, False),
        "essay": (3, 1, None, True),
    }


def test_contiguous_excerpt_is_flagged_regardless_of_item_coverage(spark):
    items = [random_text("short", 27).split(), random_text("long", 300).split()]
    excerpts = [(0, 8, 19), (1, 0, 119)]
    excerpts += [
        (1, start, length) for length in (12, 13) for start in range(301 - length)
    ]
    texts = [
        " ".join(
            [
                random_text(n, n % 150),
                *items[item_id][start : start + length],
                random_text(f"end {n}", 5),
            ]
        )
        for n, (item_id, start, length) in enumerate(excerpts)
    ]
    rows = list(enumerate(map(" ".join, items)))
    benchmark_df = build_continuation_items(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )
    matches = find_matches(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.item_id) for row in matches if row.leaked
    ) == to_sorted_tuples(
        (n, item_id) for n, (item_id, _, length) in enumerate(excerpts) if length >= 13
    )
    assert all(row.score > 0 for row in matches)


def test_handles_edge_case_rows_and_items(spark):
    item_rows = [
        (None, random_text(1)),
        (1, random_text(2)),
        (1, random_text(2)),
        (1, "one"),
        (2, None),
        (3, ""),
    ]
    items_df = build_continuation_items(
        spark.createDataFrame(item_rows, "item_id bigint, text string")
    )
    docs = documents(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(
        row
        for row in make_edge_case_rows()
        if row[1] not in (random_text(1), random_text(2))
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, []), make_items_df(spark, [(1, random_text(1), "")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, random_text(1))]), make_items_df(spark, [])
        ).count()
        == 1
    )


def test_flags_sample_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        set(terms_of(row["text"])) for row in read_sample_rows(corpus_dir, "benchmark")
    ]
    terms_by_doc = {
        row["doc_id"]: set(terms_of(row["text"]))
        for row in read_sample_rows(corpus_dir)
    }
    actual = contaminated_documents(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(terms_by_doc)
    for row in actual:
        max_coverage = max(
            len(item & terms_by_doc[row.doc_id]) / len(item) for item in items
        )
        assert max_coverage > 0.25 if row.contaminated else max_coverage < 0.7
    assert any(row.contaminated for row in actual)
