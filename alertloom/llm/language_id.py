"""Language identification by cross-parsing entropy.

Each language has a *reference* built from labelled text, and a suffix automaton over it. A text
parses into fewer, longer phrases against the reference for its own language. Cross entropy is
estimated as the phrase count times the bits needed to locate a phrase in the reference, divided by
the text length in bytes. The language with the lowest estimate is predicted.

Texts are normalised to lowercase letters, with each run of other characters collapsed to a space.
The full text is parsed in blocks of `BLOCK_BYTES`, so parsing is vectorised across texts of any
length.

Edge cases: every input row produces an output row. Texts that are null or have no letters get
`und` with score 0, as do all texts if the model has no languages. Ties go to the language that
sorts first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from alertloom.llm.corpus import in_fold, map_texts, read_table, broadcast_model
from alertloom.llm.sampling import with_sampling_cost, sample_by_label
from alertloom.llm.suffix_automaton import PADDING, count_phrases, parsing_table
from alertloom.llm.words import fold, is_letter, counts_to_offsets, text_bytes

UNDETERMINED = "und"
BLOCK_BYTES = 512
# Training sample size limits, per language and in total.
SAMPLE_BYTES = 1 << 20
TOTAL_SAMPLE_BYTES = 32 << 20
# Reference size limits, per language and in total. The references' parsing tables are broadcast.
REFERENCE_BYTES = 32 << 10
TOTAL_REFERENCE_BYTES = 1 << 20
_EXCERPT_BYTES = 128
_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Parsing table and per-phrase cost in `bits` for each language in `names`."""

    names: list[str]
    tables: list[tuple[bytes, np.ndarray]]
    bits: list[float]

    @classmethod
    def of(cls, references: Mapping[str, bytes]) -> LanguageModel:
        languages = sorted(lang for lang, reference in references.items() if reference)
        return cls(
            languages,
            [parsing_table(references[lang]) for lang in languages],
            # A phrase costs at least one byte to encode, however short the reference is.
            [float(np.log2(len(references[lang]) + 256)) for lang in languages],
        )

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return the phrase count for each text (rows) and language (columns)."""
        block_counts = [-(-len(text) // BLOCK_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * BLOCK_BYTES, bytes([PADDING]))
            for text, count in zip(texts, block_counts)
        )
        byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        cumulative_counts = [
            counts_to_offsets(count_phrases(byte_matrix, *table))
            for table in self.tables
        ]
        return np.diff(
            np.array(cumulative_counts)[:, counts_to_offsets(block_counts)]
        ).T

    def identify(self, texts: pa.Array) -> list:
        """Return each text's predicted language, score, and cross entropy in bits per byte."""
        if not self.names:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        letters = extract_letters(texts)
        lengths = np.maximum(list(map(len, letters)), 1)
        bits = self.phrases(letters) * self.bits
        min_bits = bits.min(axis=1)
        # Random variation in cost grows with the square root of the text length.
        odds = np.exp2((min_bits[:, None] - bits) / np.sqrt(lengths)[:, None])
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(
                has_letters,
                np.array(self.names, object)[bits.argmin(axis=1)],
                UNDETERMINED,
            ),
            has_letters / odds.sum(axis=1),
            pa.array(min_bits / lengths, mask=~has_letters),
        ]


def extract_letters(texts: pa.Array) -> list[bytes]:
    """Return each text's letters in lowercase, with a single space after each run of letters."""
    data, offsets = text_bytes(fold(texts))
    letter_mask = is_letter(data)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    cleaned = np.maximum(data * letter_mask, ord(" "))
    return [
        cleaned[start:stop][keep_mask[start:stop]].tobytes()
        for start, stop in pairwise(offsets)
    ]


def fit_language_model(
    docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    total_bytes: int = TOTAL_SAMPLE_BYTES,
    reference_bytes: int = REFERENCE_BYTES,
    total_reference_bytes: int = TOTAL_REFERENCE_BYTES,
) -> LanguageModel:
    """Fit a language identification model on the rows that have a `lang` label.

    Samples at most `sample_bytes` per language and `total_bytes` overall. The model uses only a
    reference for each language, built from excerpts across its sample and limited to
    `reference_bytes` per language and `total_reference_bytes` overall.
    """
    labelled = with_sampling_cost(docs, "lang").withColumnRenamed("lang", "label")
    sample = sample_by_label(docs, labelled, sample_bytes, total_bytes).toArrow()
    languages = sample["label"].unique().to_pylist()
    max_bytes = min(reference_bytes, total_reference_bytes // max(len(languages), 1))
    texts_by_lang = {
        lang: sample.filter(pc.field("label") == lang)["text"] for lang in languages
    }
    return LanguageModel.of(
        {
            lang: _build_reference(extract_letters(texts.combine_chunks()), max_bytes)
            for lang, texts in texts_by_lang.items()
        }
    )


def _build_reference(texts: Iterable[bytes], max_bytes: int) -> bytes:
    """Select excerpts from `texts` round-robin, so no long or mislabelled text dominates."""
    ranked = set()
    for text in texts:
        excerpts = {
            text[start : start + _EXCERPT_BYTES]
            for start in range(0, len(text), _EXCERPT_BYTES)
        }
        shuffled = sorted(
            (xxhash.xxh3_64_intdigest(excerpt), excerpt) for excerpt in excerpts
        )
        ranked.update(enumerate(shuffled))
    return b"".join(excerpt for _, (_, excerpt) in sorted(ranked))[:max_bytes]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `bits_per_byte` for each row."""
    get_model = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_texts(
        docs,
        lambda texts: get_model().identify(texts),
        schema,
        batch_bytes=_BATCH_BYTES,
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
