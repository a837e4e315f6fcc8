"""Exact set similarity search within a single task, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its per-bucket counts. The overlap of
two sets is at most the sum of their element-wise minima. This bound also holds for the upper corner
of a bounding box, so entire subtrees can be pruned (Zhang et al., "An efficient framework for exact
set similarity search using tree structure indexes", 2017).
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stackwarden.llm.batches import lengths_to_offsets
from stackwarden.llm.words import TokenSets

FANOUT = 16
MAX_GROUPS = 1_024


class _Level(NamedTuple):
    """One R-tree level. The children of node `i` start at `i * FANOUT` in the level below."""

    upper_corners: np.ndarray
    least_sizes: np.ndarray
    remaining: np.ndarray


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return (100 + percent) * overlap >= percent * summed_sizes


class CountTree:
    """A bulk-loaded R-tree that supports point removal."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = _compute_bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._places = np.argsort(self._order)
        self._levels = [
            _Level(points[self._order], sizes[self._order], np.ones(len(points), int))
        ]
        while len((child_level := self._levels[-1]).remaining) > FANOUT:
            starts = np.arange(0, len(child_level.remaining), FANOUT)
            reductions = zip((np.maximum, np.minimum, np.add), child_level)
            self._levels.append(
                _Level(*(op.reduceat(values, starts) for op, values in reductions))
            )

    def remove(self, point_id: int) -> None:
        """Exclude a point from later searches, which also skip any nodes left empty."""
        for height, level in enumerate(self._levels):
            level.remaining[self._places[point_id] // FANOUT**height] -= 1

    def candidates(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return the ids of remaining points whose similarity upper bound meets the threshold."""
        nodes = np.zeros(1, int)
        for upper_corners, min_sizes, remaining in reversed(self._levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(remaining)]
            nodes = nodes[remaining[nodes] > 0]
            max_overlaps = np.minimum(upper_corners[nodes], point).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(max_overlaps, size + min_sizes[nodes], percent)
            ]
        return self._order[nodes]


class _SimilarityIndex:
    """Set index that finds candidates in an R-tree and verifies them by exact token overlap."""

    def __init__(self, sets: TokenSets, percent: int) -> None:
        self._sizes = sets.sizes
        self._shared = _drop_singleton_tokens(sets)
        self._percent = percent
        self._points = _build_count_vectors(self._shared)
        self.tree = CountTree(self._points, self._sizes)

    def links(self, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and Jaccard similarities of remaining sets that match the query set."""
        candidates = self.tree.candidates(
            self._points[query_id], self._sizes[query_id], self._percent
        )
        overlaps = _count_overlaps(self._shared, query_id, candidates)
        summed_sizes = self._sizes[query_id] + self._sizes[candidates]
        is_match = meets_jaccard_threshold(overlaps, summed_sizes, self._percent)
        return candidates[is_match], (overlaps / (summed_sizes - overlaps))[is_match]


def find_all_edges(
    sets: TokenSets, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower index, higher index and Jaccard similarity of every matching pair."""
    index, edges = _SimilarityIndex(sets, percent), []
    for query_id in range(len(sets.sizes)):
        index.tree.remove(query_id)
        neighbors, similarities = index.links(query_id)
        edges.append((np.full(len(neighbors), query_id), neighbors, similarities))
    return tuple(map(np.concatenate, zip(*edges)))


def find_spanning_edges(
    sets: TokenSets, labels: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form the same connected components as the full similarity graph.

    Sets with the same label are already connected. Each set is removed from the tree once reached,
    so a cluster of near-duplicates takes one search instead of an all-pairs comparison.
    """
    index = _SimilarityIndex(sets, percent)
    ids_by_label = defaultdict(list)
    for set_id, label in enumerate(labels.tolist()):
        ids_by_label[label].append(set_id)

    def pop_component(label: int) -> list[int]:
        for set_id in ids_by_label[label]:
            index.tree.remove(set_id)
        return ids_by_label.pop(label)

    while len(ids_by_label) > 1:
        root = next(iter(ids_by_label))
        frontier = pop_component(root)
        while frontier and ids_by_label:
            neighbors, _ = index.links(frontier.pop())
            for label in set(labels[neighbors].tolist()):
                yield root, label
                frontier += pop_component(label)


def _drop_singleton_tokens(sets: TokenSets) -> TokenSets:
    """Drop tokens that occur in only one set, since they add no overlap and loosen the bound."""
    _, codes, token_counts = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    return sets.where(token_counts[codes] > 1)


def _build_count_vectors(sets: TokenSets) -> np.ndarray:
    n_sets = len(sets.sizes)
    n_buckets = min(len(sets.tokens) // n_sets + 1, MAX_GROUPS)
    cells = sets.owners * n_buckets + sets.tokens % n_buckets
    return (
        np.bincount(cells, minlength=n_sets * n_buckets)
        .astype(np.int32)
        .reshape(n_sets, n_buckets)
    )


def _count_overlaps(
    sets: TokenSets, query_id: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of the query set with each candidate."""
    query_tokens = sets.tokens[sets.bounds[query_id] : sets.bounds[query_id + 1]]
    sizes = sets.bounds[candidates + 1] - sets.bounds[candidates]
    offsets = lengths_to_offsets(sizes)
    shifts = np.repeat(sets.bounds[candidates] - offsets[:-1], sizes)
    candidate_tokens = sets.tokens[np.arange(offsets[-1]) + shifts]
    is_shared = (
        query_tokens.take(np.searchsorted(query_tokens, candidate_tokens), mode="clip")
        == candidate_tokens
    )
    return np.diff(lengths_to_offsets(is_shared)[offsets])


def _compute_bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Bisect points along their widest axis, at node boundaries, until each part fits one node."""
    if len(indices) <= FANOUT:
        return indices
    split_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    split_at = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _compute_bulk_load_order(points, part)
            for part in np.split(indices, [split_at])
        ]
    )
