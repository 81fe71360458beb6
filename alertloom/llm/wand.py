"""An inverted index with block maxima, searched by block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import numpy as np

from alertloom.llm.words import counts_to_offsets

BLOCK_POSTINGS = 32
_EXHAUSTED = 2**62


@dataclass(frozen=True)
class InvertedIndex:
    """An index storing the postings (`entries`, `weights`) of term i at `starts[i]:starts[i + 1]`.

    `terms` holds sorted hashes. `tops` holds each term's maximum weight. `block_tops` holds the
    maximum weight of every `block` postings, starting at `block_starts[i]` for term i. `present`
    is a bitmap that filters out most unindexed hashes without a binary search.
    """

    terms: np.ndarray
    present: np.ndarray
    starts: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    tops: np.ndarray
    block: int
    block_starts: np.ndarray
    block_tops: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ) -> InvertedIndex:
        """Build an index from postings in any order."""
        order = np.lexsort((entries, terms))
        entries, weights = entries[order], weights[order]
        terms, counts = np.unique(terms, return_counts=True)
        bitmap = np.zeros(32 << len(terms).bit_length(), bool)
        bitmap[terms & np.uint64(len(bitmap) - 1)] = True
        starts = counts_to_offsets(counts)
        local_offsets = np.arange(len(entries)) - np.repeat(starts[:-1], counts)
        return cls(
            terms=terms,
            present=bitmap,
            starts=starts,
            entries=entries,
            weights=weights,
            tops=np.maximum.reduceat(weights, starts[:-1]),
            block=block_size,
            block_starts=counts_to_offsets(-(-counts // block_size)),
            block_tops=np.maximum.reduceat(
                weights, np.flatnonzero(local_offsets % block_size == 0)
            ),
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term IDs of the `hashes` found in the index."""
        slots = hashes.view(np.int64) & (len(self.present) - 1)
        positions = np.flatnonzero(self.present[slots])
        term_ids = np.minimum(
            np.searchsorted(self.terms, hashes[positions]), len(self.terms) - 1
        )
        found = self.terms[term_ids] == hashes[positions]
        return positions[found], term_ids[found]

    def entries_of(self, term: int) -> np.ndarray:
        return self.entries[self.starts[term] : self.starts[term + 1]]

    def score(self, terms: Iterable[int], entry: int) -> float:
        """Sum one entry's weights over `terms`, which must be distinct."""
        cursors = [_Cursor(self, term) for term in terms]
        for cursor in cursors:
            cursor.advance(entry)
        return sum((cursor.weight for cursor in cursors if cursor.entry == entry), 0.0)

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (entry, score) where the total weight over distinct `terms` reaches `threshold`."""
        cursors = [_Cursor(self, term) for term in terms]
        while cursors := sorted(
            (cursor for cursor in cursors if cursor.entry < _EXHAUSTED),
            key=attrgetter("entry"),
        ):
            # Entries before the pivot cannot reach the threshold, even at maximum term weights.
            pivot_index = bisect_left(
                list(accumulate(cursor.top for cursor in cursors)), threshold
            )
            if pivot_index == len(cursors):
                return
            pivot = target = cursors[pivot_index].entry
            leading = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in leading)
            )
            if sum(block_maxima) < threshold:
                # No entry can qualify until a block ends or the next cursor's entry is reached.
                target = min(
                    min(block_ends) + 1,
                    *(c.entry for c in cursors[len(leading) :]),
                    _EXHAUSTED,
                )
            elif cursors[0].entry == pivot:
                if (score := sum(cursor.weight for cursor in leading)) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in leading:
                cursor.advance(target)


class _Cursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: InvertedIndex, term: int) -> None:
        self.index = index
        self.term = term
        self.top = index.tops.item(term)
        self.start = index.starts.item(term)
        self.stop = index.starts.item(term + 1)
        self.at, self.entry = self.start, index.entries.item(self.start)

    @property
    def weight(self) -> float:
        return self.index.weights.item(self.at)

    def advance(self, target: int) -> None:
        self.at = self._find(target)
        self.entry = (
            self.index.entries.item(self.at) if self.at < self.stop else _EXHAUSTED
        )

    def block_of(self, target: int) -> tuple[float, int]:
        """Return the maximum weight and last entry of the block that would contain `target`."""
        index, position = self.index, self._find(target)
        if position == self.stop:
            return 0.0, _EXHAUSTED
        block_index = (position - self.start) // index.block
        last_position = min(self.start + (block_index + 1) * index.block, self.stop) - 1
        max_weight = index.block_tops.item(index.block_starts[self.term] + block_index)
        return max_weight, index.entries.item(last_position)

    def _find(self, target: int) -> int:
        return bisect_left(self.index.entries, target, self.at, self.stop)
