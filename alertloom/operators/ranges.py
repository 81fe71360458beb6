"""Range queries over a keyed sequence of numbers, implemented with equi-joins.

A range join would pair each query with every entry in its range. Instead, each key's entries
are packed into pages of bounded size, their maxima into pages of the next level, and so on.
A query reads at most two pages per level, and four levels hold 68 billion entries.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions import exprs
from alertloom.operators.lookups import lookup

MAX_PAGE_SIZE = 512


class RangeMaxIndex:
    """A range-maximum index on `value` over `entries`, which have a 0-based `rank` per key.

    `longest` is an upper bound on the number of entries per key. Queries are rows that have the
    `key` column; their range bounds and thresholds are SQL expressions over those rows.
    """

    def __init__(
        self,
        entries: DataFrame,
        key: str,
        value: str,
        longest: int,
        max_page_size: int = MAX_PAGE_SIZE,
    ) -> None:
        # Minimise depth first, then page size: a level costs joins, a page entry only a comparison.
        depth = next(levels for levels in count(1) if max_page_size**levels >= longest)
        page_size = next(size for size in count(1) if size**depth >= longest)
        self._key = key
        self._page_size = page_size
        self._levels: list[DataFrame] = []
        level_df = entries.selectExpr(key, "rank", f"{value} AS value")
        for _ in range(depth):
            pages = level_df.groupBy(key, F.expr(f"rank DIV {page_size} AS _page")).agg(
                *exprs(
                    "sort_array(collect_list(struct(rank, value))).value AS _values",
                    "max(value) AS highest",
                )
            )
            self._levels.append(pages.drop("highest"))
            level_df = pages.selectExpr(key, "_page AS rank", "highest AS value")

    def highest(
        self, queries: DataFrame, start: str, stop: str, name: str
    ) -> DataFrame:
        """Add column `name` with the maximum over ranks [`start`, `stop`), or null if empty."""
        size = self._page_size
        queries = queries.withColumn(name, F.expr("bigint(NULL)"))
        for level in range(len(self._levels)):
            width = size**level
            # The entries of this level that are fully contained in the range.
            first = f"(({start} + {width - 1}) DIV {width})"
            last = f"(({stop}) DIV {width} - 1)"
            offset = f"greatest({first} - _page * {size}, 0)"
            length = (
                f"greatest(least({last} - _page * {size} + 1, {size}) - {offset}, 0)"
            )
            result_expr = (
                f"greatest({name}, array_max(slice(_values, {offset} + 1, {length})))"
            )
            is_top = level == len(self._levels) - 1
            for entry in [first] if is_top else [first, last]:
                queries = self._consult(
                    queries, level, f"{entry} DIV {size}", name, result_expr
                )
        return queries

    def first_above(
        self, queries: DataFrame, start: str, threshold: str, name: str
    ) -> DataFrame:
        """Add column `name` with the first rank from `start` whose value exceeds `threshold`.

        If there is none, the rank lies past the key's last entry. The search ascends the levels,
        skipping ever wider ranges with no match, then descends into the first range that has one.
        """
        size = self._page_size
        queries = queries.withColumn(name, F.expr(f"bigint({start})"))
        ascending_levels = list(range(len(self._levels)))
        for level in ascending_levels + ascending_levels[-2::-1]:
            width = size**level
            entry = f"({name} DIV {width})"
            remaining = f"slice(_values, {entry} % {size} + 1, {size})"
            # The first two checks are cheap, so few queries fall through to the linear scan.
            match_offset = f"""CASE
                WHEN get(_values, {entry} % {size}) > {threshold} THEN 0
                WHEN array_max({remaining}) > {threshold}
                    THEN array_position(transform({remaining}, v -> v > {threshold}), true) - 1
            END"""
            match_or_next_page = (
                f"coalesce({entry} + {match_offset}, (_page + 1) * {size})"
            )
            result_expr = f"greatest({name}, {match_or_next_page} * {width})"
            queries = self._consult(
                queries, level, f"{entry} DIV {size}", name, result_expr
            )
        return queries

    def _consult(
        self,
        queries: DataFrame,
        level: int,
        page_expr: str,
        name: str,
        result_expr: str,
    ) -> DataFrame:
        paged = queries.withColumn("_page", F.expr(page_expr))
        joined = lookup(paged, self._levels[level], [self._key, "_page"], "left")
        return joined.withColumn(name, F.expr(result_expr)).select(*queries.columns)
