"""A blocked Bloom filter stored as a table of bounded size, built and probed in the JVM.

All bits of a key lie in one block, so a probe is a single lookup in a broadcast table. There are
no false negatives. Exceeding the filter's capacity only raises the false positive rate.
Null is treated like any other key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.sources.workspace import stage

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20

# A block is a cache line of eight 64-bit words, and a key sets one bit in each.
_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_BLOCK_BYTES = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `n_blocks` blocks on column `key`. `blocks` stores the non-empty ones."""

    key: str
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a filter of at most `max_bytes` from the `key` column. Reads `df` twice."""
        n_blocks = max(
            min(df.count() * bits_per_key // 8, max_bytes) // _BLOCK_BYTES, 1
        )
        blocks = df.groupBy(_block_index(key, n_blocks)).agg(
            *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        )
        return cls(key, stage(blocks), n_blocks)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a `possible` column that is true for inserted keys and for false positives."""
        is_set = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(self.key).items()
        ]
        return (
            df.select("*", _block_index(self.key, self.n_blocks))
            .join(F.broadcast(self.blocks), "block", "left")
            .select(
                *df.columns,
                F.coalesce(reduce(and_, is_set), F.lit(False)).alias("possible"),
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        probed = self.probe(df)
        candidates = probed.where("possible")
        non_matches = probed.where("NOT possible")
        return candidates.drop("possible"), non_matches.drop("possible")


def _block_index(key: str, n_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64(1, {key}), {n_blocks}) AS block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each chosen by six bits of a second hash of `key`."""
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(2, {key}), {6 * i}) & 63))"
        )
        for i, word in enumerate(_WORD_COLUMNS)
    }
