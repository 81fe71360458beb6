import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from alertloom.llm.language_id import (
    BLOCK_BYTES,
    LanguageModel,
    identify_languages,
    fit_language_model,
    predict_languages,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)

ALPHABETS = {
    "aa": "aeklmnst",
    "bb": "aeklopqr",
    "ru": "абвгдежз",
    "ja": "日本語の文です",
}


def count_phrases_brute_force(text, reference):
    count = 0
    for start in range(0, len(text), BLOCK_BYTES):
        remaining = text[start : start + BLOCK_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in reference:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@settings(deadline=None)
@given(
    st.text("abc", min_size=1),
    st.lists(st.text("abcd"), min_size=1),
    st.integers(1, 200),
)
def test_phrase_counts_match_brute_force(reference, texts, repeats):
    texts = [text.encode() for text in (*texts, texts[0] * repeats)]
    actual = LanguageModel.of({"x": reference.encode()}).phrases(texts)[:, 0]
    assert actual.tolist() == [
        count_phrases_brute_force(text, reference.encode()) for text in texts
    ]


def test_predicts_from_full_text_despite_class_imbalance(spark):
    doc_counts = {"aa": 200, "bb": 5, "ru": 5, "ja": 5}
    rows = [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    model = fit_language_model(
        documents(spark, [*rows, *make_edge_case_rows(), (1, None, "none")])
    )
    assert model.names == sorted(ALPHABETS)

    expected = {
        random_text("new", 30, letters).upper(): lang
        for lang, letters in ALPHABETS.items()
    }
    expected[
        random_text(1, 2000, ALPHABETS["aa"]) + random_text(2, 40_000, ALPHABETS["bb"])
    ] = "bb"
    expected |= dict.fromkeys([None, "", " \n", "12 ² 😀 ́ ..."], "und")
    predictions = identify_languages(
        documents(spark, list(enumerate(expected))), model
    ).collect()
    assert [row.lang_pred for row in sorted(predictions)] == list(expected.values())
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )

    edge_case_predictions = identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert to_sorted_tuples(
        row[:1] for row in edge_case_predictions
    ) == to_sorted_tuples(row[:1] for row in make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in edge_case_predictions)


def test_reference_sizes_match_configured_limits(spark):
    rows = [
        (n, random_text(n, 200, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]

    def get_reference_sizes(**limits):
        model = fit_language_model(documents(spark, rows), **limits)
        return [round(2**bits) - 256 for bits in model.bits]

    assert get_reference_sizes() == [32 << 10] * 2
    assert get_reference_sizes(reference_bytes=50_000) == [50_000] * 2
    assert get_reference_sizes(total_reference_bytes=2000) == [1000] * 2


def test_ties_are_broken_alphabetically(spark):
    model = LanguageModel.of({"b": b"same ", "a": b"same "})
    assert identify_languages(documents(spark, [(1, "same")]), model).first()[1:3] == (
        "a",
        0.5,
    )


def test_handles_empty_corpus(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "a")]), model).collect()
    ) == [(1, "und", 0, None)]


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(corpus_dir)}
    predictions = predict_languages(spark, corpus_dir).collect()
    assert to_sorted_tuples(row[:2] for row in predictions) == to_sorted_tuples(
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in true_labels
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
