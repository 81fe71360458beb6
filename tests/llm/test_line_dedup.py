import random
from collections import Counter, defaultdict
from itertools import takewhile

import pytest

from alertloom.llm.line_dedup import (
    dedup_lines,
    delete_runs,
    drop_repeated_lines,
    find_repeated_runs,
)
from alertloom.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    has_no_python_udfs,
    read_sample_rows,
    words_of,
)


def common_prefix_length(left, right):
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def dedupe_lines_brute_force(texts, min_chars, min_lines=1, min_copies=20):
    """Deduplicate lines by comparing the runs starting at each line and its earlier occurrences."""
    seen_suffixes, deduped = defaultdict(set), {}
    line_counts = Counter(line for text in texts.values() for line in text.split("\n"))
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if words_of(line)]
        nonblank_lines, deleted = tuple(lines[n] for n in line_numbers), set()
        for pos, line in enumerate(nonblank_lines):
            length = max(
                (
                    common_prefix_length(nonblank_lines[pos:], suffix)
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            run = nonblank_lines[pos : pos + length]
            if len("\n".join(run)) < min_chars:
                length = len(
                    list(
                        takewhile(
                            lambda run_line: line_counts[run_line] >= min_copies, run
                        )
                    )
                )
            if length >= min_lines:
                deleted.update(
                    range(line_numbers[pos], line_numbers[pos + length - 1] + 1)
                )
            seen_suffixes[line].add(nonblank_lines[pos:])
        deduped[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
    return deduped


def test_suffix_order_and_intervals_match_brute_force(spark):
    rng = random.Random(0)
    base = rng.choices(range(3), k=70)
    sequences = [
        rng.choices(range(2), k=length) for length in (1, 2, 3, 4, 5, 16, 17, 40)
    ]
    sequences += [
        base[:64],
        base,
        [0] * 65,
        [0] * 64,
        base[3:67],
        base,
        base[:16],
        [0, 1] * 20,
    ]
    for _ in range(8):
        sequences.append([*base[: rng.randrange(70)], 5, *base[rng.randrange(70) :]])
    rows, suffixes = [], []
    for sequence in sequences:
        start = len(rows)
        rows += [
            (start + n, s, start, start + len(sequence)) for n, s in enumerate(sequence)
        ]
        suffixes += [tuple(sequence[n:]) for n in range(len(sequence))]
    symbols_df = spark.createDataFrame(
        rows, "at long, symbol long, start long, stop long"
    )
    suffix_array = SuffixArray.of(symbols_df)

    ranked = sorted(
        {(row.rank, suffixes[row.at]) for row in suffix_array.suffixes.collect()}
    )
    assert [suffix for _, suffix in ranked] == sorted(set(suffixes))
    assert len(dict(ranked)) == len(ranked)

    intervals = suffix_array.deepest_intervals().collect()
    expected_lcps = (
        (
            pos,
            max(
                (common_prefix_length(suffix, other) for other in suffixes[:pos]),
                default=0,
            ),
        )
        for pos, suffix in enumerate(suffixes)
    )
    assert sorted((row.at, row.lcp) for row in intervals) == [
        pair for pair in expected_lcps if pair[1]
    ]
    for pos, source, lcp in intervals:
        assert (
            source < pos
            and common_prefix_length(suffixes[pos], suffixes[source]) == lcp
        )


@pytest.mark.parametrize(
    "min_chars, min_lines, min_copies",
    [(12, 1, 10**6), (0, 4, 10**6), (20, 1, 90), (20, 2, 90)],
)
def test_heavily_duplicated_corpus_matches_brute_force(
    spark, min_chars, min_lines, min_copies
):
    rng = random.Random(min_lines)
    line_pool = ["a", "bb", "ccc", "a ", "", " \r", "a longer line é😀", "dd"]
    texts = {
        n: "\n".join(rng.choices(line_pool, k=rng.randrange(1, 16))) for n in range(60)
    }
    texts |= {n: texts[7] for n in range(60, 90)}
    docs = documents(spark, list(texts.items()))
    deduped_df = delete_runs(
        docs, find_repeated_runs(docs, min_chars, min_lines, min_copies)
    )
    assert has_no_python_udfs(deduped_df)
    expected = dedupe_lines_brute_force(texts, min_chars, min_lines, min_copies)
    assert dict(deduped_df.select("row.doc_id", "text").collect()) == expected != texts


def test_repeated_run_is_reported_once_at_full_length_with_source(spark):
    passage = [random_text(n, 4) for n in range(8)]
    first_text = "\n".join(["intro", *passage, "the end"])
    second_text = "\n".join(
        ["other", "start", *passage[:3], "", *passage[3:], "outro", "the end"]
    )
    runs_df = find_repeated_runs(
        documents(spark, [(9, second_text), (4, first_text)])
    ).drop("text_hash")
    assert [row.asDict() for row in runs_df.collect()] == [
        {
            "doc_id": 9,
            "first_line": 2,
            "last_line": 10,
            "n_lines": 8,
            "n_chars": len("\n".join(passage)),
            "source_doc_id": 4,
            "source_line": 1,
        }
    ]


def test_removes_frequent_short_footer_and_keeps_rare_duplicates(spark):
    footer = "All rights reserved."
    bodies = {n: random_text(n) + "\nThank you." * (n < 19) for n in range(20)}
    duplicate_rows = [(99, f"Well.\n{random_text(99)}\nWell.")] * 20
    rows = [(n, f"{body}\n{footer}") for n, body in bodies.items()]
    deduped_df = drop_repeated_lines(documents(spark, rows + duplicate_rows)).select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(deduped_df.collect()) == to_sorted_tuples(
        [*(bodies | dict(rows[:1])).items(), *duplicate_rows]
    )


def test_keeps_edge_case_rows_and_drops_documents_emptied_by_dedup(spark):
    many_lines = "\n".join(map(str, range(50_000)))
    rows = [
        *make_edge_case_rows(),
        (60, random_text(1)),
        (61, f"{many_lines}\n{random_text(3)}\n"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [*make_edge_case_rows(), (61, f"{many_lines}\n")]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "runs").collect()
    ) == to_sorted_tuples((*row, "extra") for row in expected)


def test_handles_empty_corpus(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(corpus_dir)}
    actual = dedup_lines(spark, corpus_dir).collect()
    assert {row.doc_id: row.text for row in actual} == dedupe_lines_brute_force(
        texts, 100
    )
    assert all(
        row.removed_chars == len(texts[row.doc_id]) - len(row.text) for row in actual
    )
    assert all((row.n_runs > 0) == (row.removed_chars > 0) for row in actual)
