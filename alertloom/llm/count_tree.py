"""An R-tree over count vectors, and a task-local Jaccard similarity join of two such trees.

Each set's tokens are hashed into groups, and the per-group counts form the set's point. The sum of
the element-wise minima of two points is an upper bound on the overlap of their sets. The same sum
over the upper corners of two bounding boxes bounds the overlap of any pair of sets inside them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from alertloom.llm.words import HashSequences

GROUPS = 64
_LEAF_POINTS = 64
_FANOUT = 4


def count_vectors(sets: HashSequences) -> np.ndarray:
    """Count each set's tokens per hash group."""
    flat_indices = sets.owners * GROUPS + (sets.hashes % GROUPS).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=len(sets) * GROUPS)
        .astype(np.int32)
        .reshape(-1, GROUPS)
    )


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Return whether Jaccard similarity is at least `threshold_pct`. Accepts arrays or Columns."""
    return overlap * 100 >= (size + other_size - overlap) * threshold_pct


@dataclass(frozen=True)
class Node:
    """An R-tree node: its `points`, their bounding box's upper `corner` and minimum set size."""

    points: np.ndarray
    corner: np.ndarray
    smallest: int
    children: list[Node]


@dataclass(frozen=True)
class Points:
    """Sets stored as `tokens` and count `vectors`. `sizes` includes tokens known to have no match."""

    tokens: HashSequences
    vectors: np.ndarray
    sizes: np.ndarray

    def tree(self, points: np.ndarray) -> Node:
        """Bulk-load an R-tree top-down, splitting each bounding box on its widest dimension."""
        vectors, children = self.vectors[points], []
        if len(points) > _LEAF_POINTS:
            sorted_points = points[
                np.argsort(vectors[:, np.ptp(vectors, axis=0).argmax()])
            ]
            num_children = min(_FANOUT, -(-len(points) // _LEAF_POINTS))
            children = [
                self.tree(chunk)
                for chunk in np.array_split(sorted_points, num_children)
            ]
        return Node(
            points, vectors.max(axis=0), int(self.sizes[points].min()), children
        )

    def candidates(
        self, left: Node, right: Node, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each point in `left` at most once, with its higher-indexed candidates in `right`."""
        if not _may_be_similar(left, right, threshold_pct):
            return
        if left.children:
            for child in left.children:
                yield from self.candidates(child, right, threshold_pct)
        elif leaves := list(_find_candidate_leaves(left, right, threshold_pct)):
            candidate_mask = np.hstack(
                [self._open_pairs(left.points, leaf, threshold_pct) for leaf in leaves]
            )
            others = np.concatenate(leaves)
            for row in np.flatnonzero(candidate_mask.any(axis=1)):
                yield left.points[row], others[candidate_mask[row]]

    def join(
        self, left: Node, right: Node, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Filter `candidates` to the pairs whose exact Jaccard similarity meets the threshold."""
        count_overlaps = self._overlap_counter()
        for point, others in self.candidates(left, right, threshold_pct):
            overlaps = count_overlaps(point, others)
            yield point, others[
                meets_jaccard_threshold(
                    overlaps, self.sizes[point], self.sizes[others], threshold_pct
                )
            ]

    def _open_pairs(
        self, points: np.ndarray, others: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        left_points = points[:, None]
        minima = np.minimum(self.vectors[left_points], self.vectors[others])
        upper_bounds = minima.sum(axis=2, dtype=minima.dtype).astype(np.int64)
        return meets_jaccard_threshold(
            upper_bounds, self.sizes[left_points], self.sizes[others], threshold_pct
        ) & (left_points < others)

    def _overlap_counter(self) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that counts the tokens a point shares with each of several others.

        Near-duplicates have a small combined vocabulary, so they are compared as bitsets, 64
        tokens at a time. Falls back to token lookups if the bitsets would be larger than the sets.
        """
        _, token_ids, frequencies = np.unique(
            self.tokens.hashes, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        num_words = np.count_nonzero(is_shared) // 64 + 1
        if num_words * len(self.tokens) <= len(token_ids):
            shared_mask = is_shared[token_ids]
            word, bit = np.divmod(
                (np.cumsum(is_shared) - 1)[token_ids[shared_mask]], 64
            )
            bitsets = np.zeros((len(self.tokens), num_words), np.uint64)
            np.bitwise_or.at(
                bitsets,
                (self.tokens.owners[shared_mask], word),
                1 << bit.astype(np.uint64),
            )
            return lambda point, others: np.bitwise_count(
                bitsets[others] & bitsets[point]
            ).sum(1, int)

        sets = np.split(token_ids, self.tokens.offsets[1:-1])
        counts = self.tokens.counts
        membership = np.zeros(len(frequencies), np.int32)

        def count_by_lookup(point: int, others: np.ndarray) -> np.ndarray:
            membership[sets[point]] = 1
            matches = membership[
                np.concatenate([sets[other] for other in others.tolist()])
            ]
            membership[sets[point]] = 0
            return np.add.reduceat(matches, np.cumsum(counts[others]) - counts[others])

        return count_by_lookup


def _may_be_similar(left: Node, right: Node, threshold_pct: int) -> bool:
    upper_bound = np.minimum(left.corner, right.corner).sum()
    return meets_jaccard_threshold(
        upper_bound, left.smallest, right.smallest, threshold_pct
    )


def _find_candidate_leaves(
    leaf: Node, tree: Node, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield the points of each leaf in `tree` that may contain a set similar to one in `leaf`."""
    if not _may_be_similar(leaf, tree, threshold_pct):
        return
    if not tree.children:
        yield tree.points
    for child in tree.children:
        yield from _find_candidate_leaves(leaf, child, threshold_pct)
