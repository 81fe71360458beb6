"""Detect benchmark contamination in training documents using BM25 retrieval and verification.

Benchmark items are indexed, and every passage of every document is run as a query. Terms are word
trigrams, ignoring case and punctuation; unigrams occur in too many items for upper-bound pruning
to work. BM25 weights are normalised to sum to 1 per index entry, so one threshold suits both short
and long items. Passages overlap by 50%, and longer items are indexed in chunks that fit within the
overlap, so each chunk of a leaked item is fully contained in some passage.

Each candidate item is verified against the context around the passage, with question and answer
checked separately. A part's *overlap* is the fraction of its words covered by trigrams that also
occur in the context.

An *excerpt* is a fixed-length word n-gram of an item and may span question and answer. A single
matching excerpt counts as a leak. Excerpts have their own index because their BM25 score may fall
below the threshold.

Edge cases: a null text, question or answer is treated as empty. Items with fewer than three words
never match. Identical items are deduplicated; distinct items may have duplicate or null ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    map_texts,
    read_table,
    broadcast_model,
    exclude_docs,
)
from alertloom.llm.wand import InvertedIndex
from alertloom.llm.words import HashSequences, hash_ngrams, counts_to_offsets
from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage_and_clean_up, stage

TERM_WORDS = 3
# Target number of item words per broadcast shard. Each shard costs one pass over the corpus.
SHARD_WORDS = 1_000_000

_MATCH_SCHEMA = """struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double,
    leaked: boolean>"""


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for candidate retrieval and leak verification.

    A passage spans 2 * `stride` terms and retrieves entries scoring at least `min_score`. An item
    is flagged as leaked if all of its parts reach `min_overlap`, if the parts that do have at least
    `min_words` matched words in total, or if the document contains `excerpt_words` consecutive
    words of the item.
    """

    stride: int = 64
    min_score: float = 0.3
    min_overlap: float = 0.6
    min_words: int = 10
    excerpt_words: int = 13


def build_continuation_items(benchmark: DataFrame) -> DataFrame:
    """Split each text into a question (first two thirds of the words) and an answer (the rest)."""
    return benchmark.selectExpr("item_id", r"split(text, r'\s+') AS words").selectExpr(
        "item_id",
        "array_join(slice(words, 1, int(size(words) * 2 / 3)), ' ') AS question",
        "array_join(slice(words, int(size(words) * 2 / 3) + 1, size(words)), ' ') AS answer",
    )


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Retrieve and verify candidate `items` (item_id, question, answer) for each document.

    Each row has the document key, `item_id`, the best passage `score`, `question_overlap` and
    `answer_overlap` (null for a part with no words), and the `leaked` flag. The index is broadcast
    in shards of about `shard_words` words, so document text is never shuffled.
    """

    def compute_matches() -> DataFrame:
        tokenized = stage(_tokenize_items(items))
        total_words = (
            tokenized.selectExpr("sum(size(question) + size(answer))").first()[0] or 1
        )
        n_shards = -(-total_words // shard_words)
        indexed = stage(
            tokenized.drop("terms").join(
                _compute_bm25_postings(tokenized, criteria.stride), "item"
            )
        )
        shard_matches = [
            stage(
                _scan_shard(
                    docs,
                    indexed.where(f"pmod(item, {n_shards}) = {shard}").toArrow(),
                    criteria,
                )
            )
            for shard in range(n_shards)
        ]
        return reduce(DataFrame.union, shard_matches).distinct()

    return stage_and_clean_up(docs.sparkSession, compute_matches)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of `docs` that contain no leaked benchmark item."""
    return exclude_docs(docs, find_matches(docs, items, criteria).where("leaked"))


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return each distinct `item` with its `question` and `answer` word hashes and its `terms`."""

    @F.arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        return HashSequences.folded(texts).to_arrow()

    @F.arrow_udf("array<bigint>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return HashSequences.folded(texts).runs(TERM_WORDS).to_arrow()

    question, answer = (
        F.make_valid_utf8(F.concat_ws("", part)) for part in ("question", "answer")
    )
    return (
        items.select(
            F.col("item_id").cast("bigint"),
            hash_words(question).alias("question"),
            hash_words(answer).alias("answer"),
            hash_terms(F.concat_ws(" ", question, answer)).alias("terms"),
        )
        .distinct()
        .withColumn(
            "item", F.xxhash64("item_id", F.size("question"), "question", "answer")
        )
    )


def _compute_bm25_postings(
    tokenized: DataFrame, stride: int, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute `postings` (piece, term, weight) per `item`, using BM25 over all item chunks."""
    chunk_size = f"int(ceil(size(terms) / ceil(size(terms) / {stride})))"
    chunks_expr = (
        "transform(sequence(1, size(terms), size), first -> slice(terms, first, size))"
    )
    chunks = (
        tokenized.where("size(terms) > 0")
        .selectExpr("item", "terms", f"{chunk_size} AS size")
        .selectExpr("item", f"posexplode({chunks_expr}) AS (piece, terms)")
    )
    n_chunks, mean_length = chunks.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()
    term_freqs = (
        chunks.selectExpr(
            "item", "piece", "size(terms) AS length", "explode(terms) AS term"
        )
        .groupBy("item", "piece", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    tf, df = F.col("tf"), F.col("df")
    idf = F.log1p((n_chunks - df + 0.5) / (df + 0.5))
    weight = (
        idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("length") / mean_length))
    )
    return (
        lookup(term_freqs, doc_freqs, "term")
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("piece", "term", weight.alias("weight"))).alias(
                "postings"
            )
        )
    )


def _build_index(shard: pa.Table) -> tuple[InvertedIndex, np.ndarray]:
    """Build an inverted index of a shard's chunks and a mapping from chunk to item row."""
    postings = shard["postings"].combine_chunks()
    chunk_ids, terms, weights = (
        values.to_numpy() for values in postings.flatten().flatten()
    )
    rows = pc.list_parent_indices(postings).to_numpy()
    _, first_indices, entries = np.unique(
        rows << 32 | chunk_ids, return_index=True, return_inverse=True
    )
    norm_weights = weights / np.bincount(entries, weights)[entries]
    return (
        InvertedIndex.of(terms.view(np.uint64), entries, norm_weights),
        rows[first_indices],
    )


def _build_excerpt_index(
    shard: pa.Table, item_rows: np.ndarray, criteria: MatchCriteria
) -> InvertedIndex:
    """Build an inverted index from each excerpt in a shard to the chunks where it starts."""
    parts = [shard[part].combine_chunks() for part in ("question", "answer")]
    rows = np.concatenate([pc.list_parent_indices(part).to_numpy() for part in parts])
    hashes = np.concatenate([part.flatten().to_numpy() for part in parts]).view(
        np.uint64
    )
    words = HashSequences(
        hashes[np.argsort(rows, kind="stable")], counts_to_offsets(np.bincount(rows))
    )
    excerpts = words.runs(criteria.excerpt_words)
    rows = excerpts.owners
    n_chunks = np.bincount(item_rows)[rows]
    chunk_sizes = -(-(words.counts[rows] - TERM_WORDS + 1) // n_chunks)
    chunk_ids = np.minimum(
        (np.arange(len(rows)) - excerpts.offsets[rows]) // chunk_sizes, n_chunks - 1
    )
    entries = np.searchsorted(item_rows, rows) + chunk_ids
    return InvertedIndex.of(excerpts.hashes, entries, np.ones(len(entries), np.int8))


def _scan_shard(docs: DataFrame, shard: pa.Table, criteria: MatchCriteria) -> DataFrame:
    """Match all documents against one shard of items in a single pass."""
    spark = docs.sparkSession
    index, chunk_to_row = _build_index(shard)
    get_index = broadcast_model(spark, index)
    get_excerpt_index = broadcast_model(
        spark, _build_excerpt_index(shard, chunk_to_row, criteria)
    )
    broadcast_items = spark.sparkContext.broadcast(
        (shard.drop_columns("postings"), chunk_to_row)
    )

    def match_batch(texts: pa.Array) -> list:
        (items, item_rows), words = broadcast_items.value, HashSequences.folded(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        candidates = chain(
            _retrieve(words, get_index(), criteria),
            _retrieve_excerpts(words, get_excerpt_index(), get_index(), criteria),
        )
        for text_idx, start, entry, score in candidates:
            row = item_rows[entry]
            parts = [
                items[part][row].values.to_numpy() for part in ("question", "answer")
            ]
            item_length = sum(map(len, parts))
            context = words[text_idx][
                max(start - item_length, 0) : start + 2 * criteria.stride + item_length
            ]
            result = _verify_match(parts, context, criteria)
            best_score, best_result = best_matches[text_idx].get(row, (score, result))
            best_matches[text_idx][row] = max(best_score, score), max(
                best_result, result
            )
        matches = [
            [
                (items["item_id"][row].as_py(), score, *overlaps, leaked)
                for row, (score, (leaked, _, *overlaps)) in doc_matches.items()
            ]
            for doc_matches in best_matches
        ]
        return [matches]

    scanned = map_texts(
        with_doc_key(docs),
        match_batch,
        f"matches array<{_MATCH_SCHEMA}>",
        carry=DOC_KEY,
    )
    return scanned.selectExpr(*DOC_KEY, "inline(matches)")


def _retrieve(
    words: HashSequences, index: InvertedIndex, criteria: MatchCriteria
) -> Iterator[tuple[int, int, int, float]]:
    """Query the index with every passage, yielding (text index, passage start, entry, score).

    WAND first checks whether the maximum weights of a query's terms can reach the threshold. That
    check is vectorised across all passages and prunes nearly every query.
    """
    terms = words.runs(TERM_WORDS)
    stride = criteria.stride
    positions, term_ids = index.look_up(terms.hashes)
    text_indices = np.searchsorted(terms.offsets, positions, "right") - 1
    # Skip passages with no indexed terms in their first half: the next passage covers their hits.
    half_keys = text_indices << 32 | (positions - terms.offsets[text_indices]) // stride
    passages, starts = np.unique(half_keys, return_index=True)
    stops = np.searchsorted(half_keys, passages + 2)
    cumulative_bounds = np.insert(np.cumsum(index.tops[term_ids]), 0, 0)
    is_candidate = (
        cumulative_bounds[stops] - cumulative_bounds[starts]
        >= criteria.min_score - 1e-6
    )
    for passage, start, stop in zip(
        passages[is_candidate].tolist(), starts[is_candidate], stops[is_candidate]
    ):
        text_idx, passage_idx = divmod(passage, 1 << 32)
        for entry, score in index.search(
            set(term_ids[start:stop].tolist()), criteria.min_score
        ):
            yield text_idx, passage_idx * stride, entry, score


def _retrieve_excerpts(
    words: HashSequences,
    excerpt_index: InvertedIndex,
    index: InvertedIndex,
    criteria: MatchCriteria,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield candidates for passages with an excerpt starting in their first half.

    Results have the same format as `_retrieve`, but no score threshold is applied.
    """
    ngrams = words.runs(criteria.excerpt_words)
    stride = criteria.stride
    positions, excerpt_ids = excerpt_index.look_up(ngrams.hashes)
    text_indices = np.searchsorted(ngrams.offsets, positions, "right") - 1
    starts = (positions - ngrams.offsets[text_indices]) // stride * stride
    candidates = {
        (text_idx, start, entry)
        for text_idx, start, excerpt_id in zip(
            text_indices.tolist(), starts.tolist(), excerpt_ids.tolist()
        )
        for entry in excerpt_index.entries_of(excerpt_id).tolist()
    }
    for text_idx, start, entry in sorted(candidates):
        passage = words[text_idx][start : start + 2 * stride + TERM_WORDS - 1]
        _, term_ids = index.look_up(hash_ngrams(passage, TERM_WORDS))
        yield text_idx, start, entry, index.score(set(term_ids.tolist()), entry)


def _verify_match(
    parts: list[np.ndarray], context: np.ndarray, criteria: MatchCriteria
) -> tuple:
    """Return whether the item leaked, its matched word count, and each part's overlap."""
    match_counts = [
        _count_matched_words(part.view(np.uint64), context) for part in parts
    ]
    passed = [
        count >= criteria.min_overlap * len(part)
        for count, part in zip(match_counts, parts)
    ]
    leaked = (
        all(passed)
        or sum(n for n, ok in zip(match_counts, passed) if ok) >= criteria.min_words
    )
    leaked = leaked or _shares_ngram(
        np.concatenate(parts), context, criteria.excerpt_words
    )
    overlaps = [
        count / len(part) if len(part) else None
        for count, part in zip(match_counts, parts)
    ]
    return leaked, sum(match_counts), *overlaps


def _shares_ngram(item: np.ndarray, context: np.ndarray, width: int) -> bool:
    """Return whether `item` and `context` share an n-gram of `width` words."""
    context_ngrams = set(hash_ngrams(context, width).tolist())
    return not context_ngrams.isdisjoint(
        hash_ngrams(item.view(np.uint64), width).tolist()
    )


def _count_matched_words(part: np.ndarray, context: np.ndarray) -> int:
    """Count the words of `part` covered by an n-gram that also occurs in `context`."""
    if not len(part):
        return 0
    width = min(TERM_WORDS, len(part))
    context_ngrams = set(hash_ngrams(context, width).tolist())
    hits = [ngram in context_ngrams for ngram in hash_ngrams(part, width).tolist()]
    return int(np.count_nonzero(np.convolve(hits, np.ones(width))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with a contamination flag and its highest-scoring leaked item."""
    docs = read_table(spark, data_dir, "documents")
    items = build_continuation_items(read_table(spark, data_dir, "benchmark"))
    match_details = F.struct("score", "item_id", "question_overlap", "answer_overlap")
    leaks = (
        find_matches(docs, items)
        .where("leaked")
        .groupBy(F.struct("doc_id").alias("doc"))
        .agg(F.count("*").alias("n_items"), F.max(match_details).alias("best"))
    )
    return (
        docs.select(F.struct("doc_id").alias("doc"))
        .join(leaks, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.*",
        )
    )
