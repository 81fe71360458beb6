"""Build a generalized suffix array and its LCP intervals with DataFrame operations.

The input sequences are concatenated. Each row holds one `symbol` at position `at` of a sequence
that occupies the positions [`start`, `stop`). A suffix never extends past its own sequence.

Ranks are computed by sorting distinct keys and intervals by aggregation, so a symbol or sequence
that dominates the input does not skew a single task. Windows are partitioned by sequence.
Sort-merge joins are used even for small tables, because broadcasts would accumulate in the
application's memory across passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage

# Each pass quadruples the sorted prefix length by ranking four blocks from the previous pass.
_BLOCKS = ("block0", "block1", "block2", "block3")
# Sentinel for the rank of a block past its sequence's end, and the root interval's first position.
_NONE = -1


@dataclass(frozen=True)
class SuffixArray:
    """The sorted `suffixes` (at, stop, rank, first) and the intermediate ranks of each pass.

    Ranks follow suffix order but are not consecutive. Equal suffixes share a rank, and `first` is
    their lowest position. `levels` maps each block width to the ranks of the blocks that follow
    every position, for sequences at least that long.
    """

    suffixes: DataFrame
    levels: dict[int, DataFrame]

    @classmethod
    def of(cls, symbols: DataFrame) -> SuffixArray:
        """Build the suffix array by prefix doubling. Symbols must be non-negative.

        A sequence is dropped once the sorted prefixes cover it, so later passes process less data.
        Each suffix is ordered by its ranks from all passes up to the one that covered it.
        """
        max_length = symbols.selectExpr("max(stop - start)").first()[0] or 1
        ranked = symbols.selectExpr(
            "at", "start", "stop", "symbol AS rank", "array(symbol) AS ranks"
        )
        covered = [ranked.where("stop - at = 1")]
        levels, width = {}, 1
        while width <= max_length:
            ranked = levels[width] = stage(_lengthen_prefixes(ranked, width))
            prev_width, width = width, width * len(_BLOCKS)
            covered.append(
                ranked.where(f"stop - at > {prev_width} AND stop - at <= {width}")
            )
        suffixes = reduce(
            DataFrame.union, (df.select("at", "stop", "ranks") for df in covered)
        )
        return cls(stage(_rank(suffixes, "ranks").drop("ranks")), levels)

    def deepest_intervals(self) -> DataFrame:
        """Return the deepest LCP interval that each suffix `at` shares with an earlier suffix.

        An LCP interval is a range of the array whose suffixes share `lcp` symbols, identified here
        by its lowest position, `source`. `lcp` is therefore the length of the longest substring at
        `at` that also starts earlier. Suffixes whose first symbol has not occurred yet are omitted.

        A duplicate suffix is resolved by its rank, with the first occurrence as `source`. All
        others start in the root interval and descend from the widest blocks to the narrowest.
        """
        distinct = self.suffixes.where("at = first").selectExpr(
            "at", "stop", f"{_NONE}L AS source", "0L AS lcp"
        )
        assignments = distinct.limit(0)
        for width, level in reversed(self.levels.items()):
            new_rows = distinct.where(
                f"stop - at BETWEEN {width} AND {width * len(_BLOCKS) - 1}"
            )
            assignments = stage(_descend(assignments.union(new_rows), level, width))
        duplicates = self.suffixes.where("at > first").selectExpr(
            "at", "first", "stop - at"
        )
        return (
            assignments.where("lcp > 0").select("at", "source", "lcp").union(duplicates)
        )


def _rank(df: DataFrame, *keys: str) -> DataFrame:
    """Add a `rank` that increases in key order, and the `first` position of each key."""
    distinct_keys = df.groupBy(*keys).agg(F.min("at").alias("first")).orderBy(*keys)
    ranks = distinct_keys.withColumn("rank", F.monotonically_increasing_id())
    return lookup(df, ranks.hint("merge"), keys)


def _lengthen_prefixes(ranked: DataFrame, width: int) -> DataFrame:
    """Rank prefixes of `4 * width` symbols using the ranks of prefixes of `width` symbols."""
    sequence_window = Window.partitionBy("start").orderBy("at")
    blocks = [
        F.lead("rank", i * width, _NONE).over(sequence_window).alias(name)
        for i, name in enumerate(_BLOCKS)
    ]
    df = ranked.where(f"stop - start >= {width}").select(
        "at", "start", "stop", "ranks", *blocks
    )
    return (
        _rank(df, *_BLOCKS)
        .withColumn("ranks", F.expr("ranks || array(rank)"))
        .drop("first")
    )


def _descend(assignments: DataFrame, level: DataFrame, width: int) -> DataFrame:
    """Move each suffix to a deeper interval by matching up to three blocks of an earlier suffix.

    An interval's first suffix stays in an ancestor interval, so it is added back for comparison.
    Suffixes that descended further are not needed: their interval's first suffix represents them.
    """
    candidates = assignments.where(f"at + lcp + {width} <= stop").select(
        "at", "source", "lcp"
    )
    sources = (
        candidates.where("lcp > 0")
        .selectExpr("source AS at", "source", "lcp")
        .distinct()
    )
    # Each step identifies the sub-interval one, two or three blocks deeper.
    steps_expr = f"""stack(3,
        {width}L, block0, {_NONE}L, {_NONE}L,
        {2 * width}L, block0, block1, {_NONE}L,
        {3 * width}L, block0, block1, block2) AS (gain, block0, block1, block2)"""
    interval_keys = ["source", "lcp", "gain", "block0", "block1", "block2"]
    members = (
        candidates.union(sources)
        .withColumn("ahead", F.expr("at + lcp"))
        .join(level.withColumnRenamed("at", "ahead").hint("merge"), "ahead")
        .where("start <= at")
        .selectExpr("at", "stop", "source", "lcp", steps_expr)
        .where("at + lcp + gain <= stop")
    )
    first_positions = members.groupBy(*interval_keys).agg(F.min("at").alias("first"))
    matches = lookup(members, first_positions.hint("merge"), interval_keys).where(
        "first < at"
    )
    return (
        assignments.union(matches.selectExpr("at", "stop", "first", "lcp + gain"))
        .groupBy("at", "stop")
        .agg(F.max_by("source", "lcp").alias("source"), F.max("lcp").alias("lcp"))
    )
