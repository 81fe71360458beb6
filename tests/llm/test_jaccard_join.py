import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from alertloom.llm.count_tree import Points, count_vectors
from alertloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicates,
)
from alertloom.llm.shingles import describe_sets, find_shared_shingles, shingle_sets
from alertloom.sources.workspace import stage
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.traffic import make_incompressible_text, measure_io

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def extract_shingles(text, width=5):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def cluster_brute_force(rows, width=5, threshold_percent=75):
    sets = [extract_shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    neighbors = [
        {
            other
            for other, overlap in Counter(
                n for shingle in shingles for n in inverted_index[shingle]
            ).items()
            if other != row_index
            and 100 * overlap
            >= threshold_percent * (len(shingles) + len(sets[other]) - overlap)
        }
        for row_index, shingles in enumerate(sets)
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[n] for n in frontier)) - visited
        member_ids = [rows[n][0] for n in visited if rows[n][0] is not None]
        yield doc_id, len(sets[row_index]), min(member_ids, default=None), len(
            neighbors[row_index]
        )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [random_text(rng.random(), 1)]
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a skewed corpus: a third are borderline near-duplicates, and many share one passage."""
    rng = random.Random(0)
    passage = random_text("passage", 30)
    texts = [
        apply_random_edits(random_text("hot", 90), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    texts += [f"{passage} {random_text(n, rng.randint(1, 12))}" for n in range(200)]
    texts += [random_text("exact")] * 40 + [random_text("chain", 60)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, tile_points", [(5, 75, 512), (5, 75, 8), (2, 90, 100)]
)
def test_skewed_groups_match_brute_force(spark, width, percent, tile_points):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_join(documents(spark, rows), width, percent, tile_points)
    assert to_sorted_tuples(
        result_df.select(*RESULT_COLUMNS).collect()
    ) == to_sorted_tuples(cluster_brute_force(rows, width, percent))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_text("edge", 8).split()
    rows = make_edge_case_rows() + [
        (60, "ONE"),
        (61, "one two three"),
        (62, ""),
        (63, random_text(1)),
    ]
    rows += [(64, " ".join(words)), (65, " ".join(words[:7])), (66, "É"), (67, "é")]
    rows += [(68, random_text("long", 55_000))]
    actual = jaccard_join(documents(spark, rows)).select(*RESULT_COLUMNS).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(cluster_brute_force(rows))
    assert {(65, 3, 64, 1), (62, 0, 62, 0), (67, 1, 67, 0)} <= set(
        to_sorted_tuples(actual)
    )


def test_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark, [*make_edge_case_rows(20), (70, random_text(2) + " more"), (71, None)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples({*make_edge_case_rows(20), (71, None)})


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_skew_handling_for_frequent_shingles_preserves_all_sets(spark):
    docs = documents(spark, make_near_duplicate_corpus())
    exact_rows, sampled_rows = (
        find_shared_shingles(
            docs, describe_sets(docs, 5, sample_interval).dropDuplicates(["set_key"]), 5
        ).collect()
        for sample_interval in (2**40, 1)
    )
    assert to_sorted_tuples(row[:2] for row in exact_rows) == to_sorted_tuples(
        row[:2] for row in sampled_rows
    )
    assert (
        max(row.frequency for row in sampled_rows)
        > max(row.frequency for row in exact_rows)
        == 200
    )
    assert len({row[1:] for row in sampled_rows}) == len(
        {row.shingle for row in sampled_rows}
    )


def test_tree_prunes_unrelated_sets_and_keeps_similar_pairs():
    texts = [random_text(n, 20 + n) for n in range(300)] + [random_text(7, 28)]
    sets, _ = shingle_sets(pa.array(texts), 5)
    points = Points(sets, count_vectors(sets), sets.counts)
    tree = points.tree(np.arange(len(texts)))
    assert [
        (point, *candidates) for point, candidates in points.candidates(tree, tree, 75)
    ] == [(7, 300)]


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(corpus_dir)]
    result_df = near_duplicates(spark, corpus_dir).select(*RESULT_COLUMNS)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        cluster_brute_force(rows)
    )


def test_join_yields_one_batch_of_matches_per_point():
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_text("hot", 90), rng.randint(1, 3), rng)
        for _ in range(200)
    ]
    sets, _ = shingle_sets(pa.array(texts), 5)
    points = Points(sets, count_vectors(sets), sets.counts)
    tree = points.tree(np.arange(len(texts)))
    matches = list(points.join(tree, tree, 75))
    assert len(matches) == len({point for point, _ in matches})
    degrees = Counter(
        node
        for point, neighbors in matches
        for other in neighbors
        for node in (point, other)
    )
    expected = cluster_brute_force(list(enumerate(texts)))
    assert degrees == {doc_id: n_links for doc_id, _, _, n_links in expected if n_links}


def test_texts_without_near_duplicates_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(doc_id, make_incompressible_text(doc_id, 10_000)) for doc_id in range(100)]
    deduped_df = drop_near_duplicates(
        stage(documents(spark, [*rows, rows[1], (100, rows[0][1])]))
    )
    assert measure_io(spark, deduped_df.collect).shuffled < 200_000
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows)
