import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from alertloom.llm.corpus import map_texts, exclude_docs
from alertloom.llm.sampling import with_sampling_cost, sample_by_label
from alertloom.llm.words import HashSequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    words_of,
)

TEXTS = st.lists(
    st.text("ab \n\té\x00", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    min_size=1,
)


def assert_hashes_one_to_one(hashed, expected):
    """Assert that equal values have equal hashes and distinct values do not collide."""
    assert hashed.counts.tolist() == list(map(len, expected))
    values = [value for sequence in expected for value in sequence]
    assert (
        len(set(zip(hashed.hashes, values)))
        == len(set(values))
        == len(set(hashed.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_uniquely_identify_words_and_ngrams(texts, width):
    words = HashSequences.between_spaces(pa.array(texts))
    expected = list(map(words_of, texts))
    assert_hashes_one_to_one(words, expected)
    ngrams = [
        list(zip(*(doc_words[offset:] for offset in range(width))))
        for doc_words in expected
    ]
    assert_hashes_one_to_one(words.runs(width), ngrams)


def test_normalization_ignores_case_and_punctuation():
    texts = ["«Été»—ÉTÉ, été! 4x4", "", "it's_IT S"]
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert_hashes_one_to_one(HashSequences.folded(pa.array(texts)), expected)


def test_inflected_forms_share_stem_hash():
    words = HashSequences.folded(pa.array(["Walking, walked", "walk"]), stem_bytes=4)
    assert_hashes_one_to_one(
        words, [["walk-", "walking", "walk-", "walked"], ["walk-", "walk"]]
    )


def test_invalid_utf8_does_not_fail_task(spark):
    # The text intentionally contains an invalid UTF-8 byte (0xFF).
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF2062' AS string) AS text")
    word_counts_df = map_texts(
        docs, lambda texts: [HashSequences.folded(texts).counts], "words bigint"
    )
    assert to_sorted_tuples(word_counts_df.collect()) == [(1, 2)]


def test_exclude_docs_matches_on_id_and_text_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows(10))
    excluded_df = with_sampling_cost(
        docs.where(f"doc_id IS NULL OR text IS NULL OR text = '{random_text(2)}'")
    )
    filtered_df = exclude_docs(docs, excluded_df)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(
        row
        for row in make_edge_case_rows(10)
        if None not in row and row[1] != random_text(2)
    )


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    rows = [(n, random_text(n, 20), "common") for n in range(400)]
    rows += [
        (400, "a", "rare"),
        (401, "a", "rare"),
        (402, "x" * 5000, "rare"),
        (403, "b", None),
    ]

    def collect_sample(num_partitions):
        docs = documents(spark, rows, num_partitions)
        labelled_df = with_sampling_cost(docs, "lang").withColumnRenamed(
            "lang", "label"
        )
        return sorted(
            sample_by_label(docs, labelled_df, 9000, total_bytes=8000).collect()
        )

    sample = collect_sample(2)
    common_rows = [row for row in sample if row["label"] == "common"]
    assert 1500 < sum(len(row["text"]) for row in common_rows) <= 4000
    assert round(sum(row["weight"] for row in common_rows)) == 400
    assert [row["text"] for row in sample if row not in common_rows] == ["a"]
    assert sample == collect_sample(5)
