"""URL filter tests. The URLs and blocklists are synthetic."""

import pytest
from pyspark.sql import functions as F

from alertloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    Rule,
    canonical,
    classify_urls,
)
from tests.llm.corpora import to_sorted_tuples, has_no_python_udfs


def make_pages_df(spark, urls):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    return pages_df.selectExpr(
        "*", "1 AS host", "1 AS block", "1 AS canonical", "1 AS listed"
    )


def numbered(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id AS page_id", "concat('http://a.test/', id) AS url"
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.A.test:443/Path/?b=2&utm_source=x&a=1#top": "a.test/Path?a=1&b=2",
        "http://a.test./?ref=x&&": "a.test",
        "http://a.test:8080#?a=1": "a.test:8080",
        "http://É.test/p?referrer=1": "É.test/p?referrer=1",
        "a.test/p": None,
        None: None,
    }
    result_df = make_pages_df(spark, expected).select("url", canonical(F.col("url")))
    assert dict(result_df.collect()) == expected


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        Rule(ALLOW, "com", "/"),
        Rule(BLOCK, "b.com", "/en/"),
        Rule(ALLOW, "a.b.com", "/en/"),
    ]
    rules += [Rule(ALLOW, "x.net", "/"), Rule(BLOCK, "net", "/ab")]
    long_path = "/" + "p" * 500_000
    expected = {
        "http://B.com/en/1?x#y": ("b.com", "/en/1", "b.com/en/", BLOCK),
        "http://c.a.b.com/en/": ("c.a.b.com", "/en/", "a.b.com/en/", ALLOW),
        "http://ab.com/en/": ("ab.com", "/en/", "com/", ALLOW),
        "http://b.com/EN/": ("b.com", "/EN/", "com/", ALLOW),
        "http://b.com?/en/": ("b.com", "", None, ALLOW),
        "http://x.net/ab": ("x.net", "/ab", "net/ab", BLOCK),
        "http://listed.com/": ("listed.com", "/", "com/", ALLOW),
        "https://www.listed.org/a/#b": ("www.listed.org", "/a/", None, BLOCK),
        "http://listed.org/a\nb": ("listed.org", "/a\nb", None, ALLOW),
        "/go?to=ftp://É.org/://x": ("É.org", "/://x", None, ALLOW),
        f"http://long.org{long_path}": ("long.org", long_path, None, BLOCK),
        **dict.fromkeys(["b.com/en/", "", None], ("", "", None, ALLOW)),
    }
    blocklist_urls = [
        "http://listed.com",
        *["http://listed.org/a"] * 2,
        f"ftp://long.org{long_path}",
    ]
    blocklist = Blocklist.of(make_pages_df(spark, [*blocklist_urls, None, ""]))
    classified_df = classify_urls(make_pages_df(spark, expected), blocklist, rules)
    assert has_no_python_udfs(classified_df)
    assert [row[1:5] for row in classified_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "max_bytes, fewest, most", [(1 << 20, 2000, 2060), (64, 20_000, 20_000)]
)
def test_join_removes_bloom_filter_false_positives(spark, max_bytes, fewest, most):
    blocklist = Blocklist.of(numbered(spark, 0, 20_000, 10), max_bytes=max_bytes)
    pages_df = numbered(spark, 20_000)
    probed_df = blocklist.probe(
        pages_df.select(canonical(F.col("url")).alias("canonical"))
    )
    assert fewest <= probed_df.where("possible").count() <= most
    assert blocklist.bloom.blocks.count() * 64 <= max_bytes
    assert dict(
        classify_urls(pages_df, blocklist).select("page_id", "listed").collect()
    ) == {page_id: page_id % 10 == 0 for page_id in range(20_000)}


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    pages_df = make_pages_df(spark, ["http://a.test"] * 2).withColumn(
        "page_id", F.lit(None).cast("bigint")
    )
    empty_df = make_pages_df(spark, [])
    for blocklist_df, verdict in [(pages_df, BLOCK), (empty_df, ALLOW)]:
        classified_df = classify_urls(pages_df, Blocklist.of(blocklist_df)).select(
            "page_id", "verdict"
        )
        assert to_sorted_tuples(classified_df.collect()) == [(None, verdict)] * 2
    assert classify_urls(empty_df, Blocklist.of(pages_df)).collect() == []
