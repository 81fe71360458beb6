"""Classify URLs using host and path rules and a blocklist of arbitrary size.

The blocklist is summarised in a blocked Bloom filter: all bits for a URL are in one block, so each
probe is a single lookup. The filter is size-limited and broadcast. Only candidate matches go on to
an exact hash join with the blocklist, which removes false positives. An overloaded filter makes
that join larger but does not affect correctness. Everything runs in the JVM.

Edge cases: every input row produces one output row. A URL that is null or lacks `://` has an empty
host and path and no canonical form, and is allowed. Such blocklist entries are ignored, as are
duplicates.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.llm.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, BloomFilter
from alertloom.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


@dataclass(frozen=True)
class Rule:
    """An allow or block `verdict` for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the authority between the first `://` and the path, lowercasing ASCII letters."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical(url: Column) -> Column:
    """Normalise a URL to its canonical form.

    Strips the scheme, user info, `www.`, default port, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", F.concat(host, path), query))


@dataclass(frozen=True)
class Blocklist:
    """The deduplicated canonical `urls` and their `bloom` filter."""

    urls: DataFrame
    bloom: BloomFilter

    @classmethod
    def of(
        cls,
        blocked_urls: DataFrame,
        bits_per_url: int = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> Blocklist:
        """Build a blocklist from the `url` column, with a Bloom filter of at most `max_bytes`."""
        urls = stage(
            blocked_urls.select(canonical(F.col("url")).alias("canonical"))
            .distinct()
            .dropna()
        )
        return cls(urls, BloomFilter.of(urls, "canonical", bits_per_url, max_bytes))

    def probe(self, df: DataFrame) -> DataFrame:
        """Add `possible`: true for every blocklisted `canonical` URL and some false positives."""
        is_candidate = F.expr("possible AND canonical IS NOT NULL")
        return self.bloom.probe(df).withColumn("possible", is_candidate)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the exact membership flag `listed`. Only Bloom filter hits are shuffled."""
        probed = self.probe(df)
        blocked_urls = self.urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
        candidates = probed.where("possible").join(blocked_urls, "canonical", "left")
        non_candidates = probed.where("NOT possible")
        combined = non_candidates.unionByName(candidates, allowMissingColumns=True)
        return combined.fillna({"listed": False}).drop("possible")


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `listed` and `canonical` per (page_id, url) row.

    The longest matching rule applies, and block takes precedence over allow at equal length.
    If no rule matches, a URL is blocked only if it is on the blocklist.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical(url).alias("canonical"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return (
        blocklist.mark(parsed)
        .withColumn("fit", F.coalesce(*map(_match_rule, sorted_rules), no_match))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fit.name AS rule",
            f"coalesce(fit.verdict, IF(listed, '{BLOCK}', '{ALLOW}')) AS verdict",
            "listed",
            "canonical",
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _match_rule(rule: Rule) -> Column:
    host = F.col("host")
    host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
    rule_struct = F.struct(
        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
