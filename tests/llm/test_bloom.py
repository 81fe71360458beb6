from functools import partial

import pytest

from alertloom.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from alertloom.llm.corpus import (
    DOC_KEY,
    join_to_docs,
    join_to_docs_sparse,
    with_doc_key,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
    has_no_python_udfs,
)


def test_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "id % 10 = 0 AS added"
    )
    candidates = (
        BloomFilter.of(keys.where("added"), "key").probe(keys).where("possible")
    )
    counts = dict(candidates.groupBy("added").count().collect())
    assert counts[True] == 2_000 and counts.get(False, 0) < 100


@pytest.mark.parametrize("max_bytes", [MAX_FILTER_BYTES, 64])
@pytest.mark.parametrize("how", ["left", "anti"])
def test_sparse_join_is_exact_regardless_of_filter_size(
    spark, monkeypatch, how, max_bytes
):
    monkeypatch.setattr(BloomFilter, "of", partial(BloomFilter.of, max_bytes=max_bytes))
    docs = documents(
        spark,
        [*make_edge_case_rows(20), *((n, random_text(n, 2)) for n in range(100, 700))],
    )
    flagged_keys = (
        with_doc_key(docs)
        .where(f"doc_id IS NULL OR doc_id % 3 = 1 OR text = '{random_text(2)}'")
        .selectExpr(*DOC_KEY, "true AS found")
        .distinct()
    )
    joined = join_to_docs_sparse(docs, flagged_keys, how)
    assert has_no_python_udfs(joined)
    assert to_sorted_tuples(joined.collect()) == to_sorted_tuples(
        join_to_docs(docs, flagged_keys, how).drop("doc").collect()
    )
