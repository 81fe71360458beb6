"""Filter out repetitive and incompressible documents by their zstandard compression ratio.

The *ratio* is compressed size divided by uncompressed size. Longer prose compresses better, so the
band of acceptable ratios depends on length. The whole text must fall within its band, as must most
of its fixed-size chunks, which catch localized junk that the document-level ratio would hide.

Two base rules run first, rejecting texts with too few words or too many repeated phrases.

Bands are fitted on all texts that pass the base rules, most of which must be prose. Each band
extends a number of robust standard deviations around the median ratio of a length class. Evaluate
scripts that compress very differently in separate runs, or the rarer one will look like junk.

Edge cases: every input row produces an output row. A null or empty text has no words and a null
ratio, and is rejected.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.corpus import DOC_KEY, with_doc_key, map_texts, read_table
from alertloom.llm.words import HashSequences, counts_to_offsets
from alertloom.sources.workspace import stage

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5
_WHITE_SPACE = b" \t\n\v\f\r"
_CLASSES_PER_DOUBLING = 2
# Histogram bins per unit of ratio. Binning keeps the histogram from growing with the corpus.
_RATIO_STEPS = 1024
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Default (text bytes, min ratio, max ratio) bands that cover any kind of prose. Used as a fallback
# for lengths where the corpus has too few texts to fit a band.
PROSE_BANDS = (
    (64, 0.55, 1.25),
    (256, 0.38, 0.90),
    (1024, 0.28, 0.70),
    (4096, 0.22, 0.62),
    (16384, 0.18, 0.58),
    (65536, 0.15, 0.56),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base rules and compression ratio checks.

    Bounds are interpolated between the lengths in `bands` and held constant outside that range.
    If `bands` is not set, it is fitted on length classes with at least `min_class_texts` distinct
    texts. Fitted bands extend further above the median because prose ratios are right-skewed.
    Chunks use `chunk_band` (lower, upper), either given or fitted, and fall back to `bands`.
    """

    bands: tuple[tuple[float, float, float], ...] | None = None
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 25
    min_words: int = 10
    max_repeat_percent: int = 20
    chunk_band: tuple[float, float] | None = None
    spreads_below: float = 3
    spreads_above: float = 6
    min_class_texts: int = 30

    def side(self, sizes: np.ndarray | int, ratios: np.ndarray) -> np.ndarray:
        """Return -1 for each ratio below the band for its size, 1 if above, and 0 otherwise."""
        lengths, *bounds = np.array(self.bands or PROSE_BANDS).T
        log_sizes = np.log(np.maximum(sizes, 1))
        lower, upper = (
            np.interp(log_sizes, np.log(lengths), bound) for bound in bounds
        )
        return (ratios > upper).astype(np.int32) - (ratios < lower)

    def chunk_side(self, ratios: np.ndarray) -> np.ndarray:
        """Return -1 for each chunk ratio below the chunk band, 1 if above, and 0 otherwise."""
        bands = (
            ((self.chunk_bytes, *self.chunk_band),) if self.chunk_band else self.bands
        )
        return replace(self, bands=bands).side(self.chunk_bytes, ratios)


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `base_failed`, `kept` and rejection `reason`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    occurrences of `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by 5-grams that occur more than once.
    """
    metrics_df = map_texts(
        with_doc_key(docs),
        lambda texts: [
            *_compute_base_metrics(texts),
            *_compute_compression_metrics(texts, thresholds),
        ],
        """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, n_bytes bigint, ratio double, chunk_ratios array<double>""",
        carry=DOC_KEY,
    )
    base_reason = f"""CASE
        WHEN n_words < {thresholds.min_words} THEN 'few_words'
        WHEN 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words THEN 'repeated_phrases'
        END"""
    metrics_df = metrics_df.withColumn("base_reason", F.expr(base_reason))
    if thresholds.bands is None:
        metrics_df = stage(metrics_df)
        thresholds = _fit_bands(metrics_df.where("base_reason IS NULL"), thresholds)
    reason = f"""CASE
        WHEN base_reason IS NOT NULL THEN base_reason
        WHEN side < 0 THEN 'repetitive'
        WHEN side > 0 THEN 'incompressible'
        WHEN 100 * (repetitive_chunks + incompressible_chunks)
            <= {thresholds.max_odd_chunk_percent} * n_chunks THEN NULL
        WHEN repetitive_chunks >= incompressible_chunks THEN 'repetitive_chunks'
        ELSE 'incompressible_chunks' END"""
    evaluated_df = _compare_to_bands(metrics_df, thresholds).withColumn(
        "reason", F.expr(reason)
    )
    return evaluated_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_reason IS NOT NULL AS base_failed",
        "reason IS NULL AS kept",
        "reason",
        "ratio",
        "n_chunks",
        "repetitive_chunks",
        "incompressible_chunks",
    )


def _compute_base_metrics(texts: pa.Array) -> list:
    """Compute word, character, symbol, duplicate line and repeated word counts for each text."""
    words = HashSequences.between_spaces(texts)
    starts = words.run_starts(PHRASE_WORDS)[
        np.concatenate(words.runs(PHRASE_WORDS).repeats())
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[:, None] + np.arange(PHRASE_WORDS)] = True

    n_spaces, n_symbols, n_dup_lines = np.zeros((3, len(texts)), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
        n_dup_lines[i] = len(lines) - len(set(lines))
        n_spaces[i] = len(text) - len(text.translate(None, _WHITE_SPACE))
        n_symbols[i] = len(text) - len(text.translate(None, SYMBOLS))
    word_chars = pc.utf8_length(texts).to_numpy() - n_spaces
    return [
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        words.where(is_repeated).counts,
    ]


def _compute_compression_metrics(
    texts: pa.Array, thresholds: QualityThresholds
) -> list:
    """Compute each text's size in bytes, compression ratio and per-chunk ratios."""
    compress = zstandard.ZstdCompressor(
        thresholds.level, write_content_size=False
    ).compress
    chunk_bytes = thresholds.chunk_bytes
    compressed_sizes = []
    compressed_chunk_sizes = []
    chunk_counts = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        # Align the last chunk to the end so all chunks are equal in size. Short texts have none.
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
        )
        compressed_sizes.append(len(compress(text)))
        compressed_chunk_sizes += [
            len(compress(text[i : i + chunk_bytes])) for i in starts
        ]
        chunk_counts.append(len(starts))
    sizes = pc.binary_length(texts).to_numpy()
    ratios = np.array(compressed_sizes) / np.maximum(sizes, 1)
    chunk_ratios = pa.ListArray.from_arrays(
        counts_to_offsets(chunk_counts), np.array(compressed_chunk_sizes) / chunk_bytes
    )
    return [sizes.astype(np.int64), pa.array(ratios, mask=sizes == 0), chunk_ratios]


def _fit_bands(
    passed_df: DataFrame, thresholds: QualityThresholds
) -> QualityThresholds:
    """Return `thresholds` with bands fitted on `passed_df` wherever there are enough texts."""
    text_stats, chunk_stats = _compute_length_class_stats(
        passed_df, thresholds.min_class_texts
    )
    z_bounds = np.array([-thresholds.spreads_below, thresholds.spreads_above])
    # Near-duplicates can dominate a single length class, so take medians across classes.
    if chunk_stats and not thresholds.chunk_band:
        _, median, spread = np.median(chunk_stats, axis=0)
        thresholds = replace(
            thresholds, chunk_band=tuple((median + z_bounds * spread).tolist())
        )
    if not text_stats:
        return thresholds
    lengths, medians, spreads = np.array(text_stats).T
    spreads = np.maximum(spreads, _running_median(spreads, "reflect"))
    lower, upper = _running_median(medians, "edge") + z_bounds[:, None] * spreads
    bands = list(zip(lengths.tolist(), lower.tolist(), upper.tolist()))

    # Outside the fitted lengths, extrapolate the lower bound parallel to the default one.
    default_lengths, default_lower, _ = np.array(PROSE_BANDS).T
    deltas = lower - np.interp(np.log(lengths), np.log(default_lengths), default_lower)
    for length, low, high in PROSE_BANDS:
        if not lengths[0] <= length <= lengths[-1]:
            nearest = 0 if length < lengths[0] else -1
            bands.append(
                (length, low + deltas.item(nearest), max(high, upper.item(nearest)))
            )
    return replace(thresholds, bands=tuple(sorted(bands)))


def _compute_length_class_stats(
    passed_df: DataFrame, min_texts: int
) -> tuple[list, list]:
    """Compute (length, median, spread) per length class, for whole texts and for chunks.

    Duplicate texts are counted once. Classes with fewer than `min_texts` texts are skipped.
    """
    histogram = (
        passed_df.where("ratio IS NOT NULL")
        .selectExpr(
            "text_hash",
            f"int(round({_CLASSES_PER_DOUBLING} * log2(n_bytes))) AS class",
            f"transform(array(ratio) || chunk_ratios, r -> int(rint(r * {_RATIO_STEPS}))) AS steps",
        )
        .distinct()
        .selectExpr("class", "posexplode(steps) AS (place, step)")
        .groupBy("class", F.expr("place > 0 AS chunk"), "step")
        .count()
    )
    class_histograms = defaultdict(lambda: ([], []))
    for length_class, is_chunk, ratio_bin, count in sorted(histogram.collect()):
        class_histograms[length_class][is_chunk].append((ratio_bin, count))
    text_stats, chunk_stats = [], []
    for length_class, (text_histogram, chunk_histogram) in class_histograms.items():
        if sum(count for _, count in text_histogram) >= min_texts:
            length = 2 ** (length_class / _CLASSES_PER_DOUBLING)
            text_stats.append((length, *_median_and_spread(text_histogram)))
            if sum(count for _, count in chunk_histogram) >= max(min_texts, 1):
                chunk_stats.append((length, *_median_and_spread(chunk_histogram)))
    return text_stats, chunk_stats


def _median_and_spread(histogram: list[tuple[int, int]]) -> tuple[float, float]:
    """Return the median ratio and a robust standard deviation estimated from the IQR."""
    bins, counts = np.array(histogram).T
    q1, median, q3 = np.quantile(
        bins, [0.25, 0.5, 0.75], weights=counts, method="inverted_cdf"
    )
    return median / _RATIO_STEPS, max(q3 - q1, 1) / _NORMAL_IQR / _RATIO_STEPS


def _running_median(values: np.ndarray, pad_mode: str) -> np.ndarray:
    """Return the running median over a centered window of three values."""
    padded = np.pad(values, 1, pad_mode)
    return np.median([padded[:-2], values, padded[2:]], axis=0)


def _compare_to_bands(
    metrics_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Add each text's band `side` (-1, 0 or 1) and total, below- and above-band chunk counts."""
    field_names = ["side", "n_chunks", "repetitive_chunks", "incompressible_chunks"]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in field_names))
    def classify_ratios(
        sizes: pa.Array, ratios: pa.Array, chunk_ratios: pa.Array
    ) -> pa.Array:
        text_sides = thresholds.side(
            sizes.to_numpy(), ratios.to_numpy(zero_copy_only=False)
        )
        n_chunks = pc.list_value_length(chunk_ratios).to_numpy()
        chunk_sides = thresholds.chunk_side(chunk_ratios.flatten().to_numpy())
        n_below, n_above = (
            np.diff(counts_to_offsets(chunk_sides == side)[counts_to_offsets(n_chunks)])
            for side in (-1, 1)
        )
        columns = [
            column.astype(np.int64)
            for column in (text_sides, n_chunks, n_below, n_above)
        ]
        return pa.StructArray.from_arrays(columns, field_names)

    compared_df = metrics_df.withColumn(
        "sides", classify_ratios("n_bytes", "ratio", "chunk_ratios")
    )
    return compared_df.select(*metrics_df.columns, "sides.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repetition and compression metrics for every document, and whether it is kept."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))
