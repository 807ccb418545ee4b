"""Set similarity search using a prefix tree of ordered sets.

Sets with a common prefix share a path, so a probe's overlap with that path is computed once for all
of them. A subtree is pruned as soon as the remainder of the probe, or of the subtree's longest set,
cannot raise the overlap to the threshold. The whole subtree is accepted once the overlap reaches
the threshold.
"""

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from rxtract.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_sorted,
    concat_ranges,
)

_MAX_MEMBERSHIP_BYTES = 32 << 20


@dataclass(frozen=True)
class Sets:
    """A batch of sets with cardinalities ``sizes``, storing only the elements that can be shared.

    Set ``i`` has ``lengths[i]`` ``tokens`` in ascending order. A token's entry in ``weights`` is
    the number of elements it represents.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        token_idx = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return Sets(
            self.tokens[token_idx],
            self.lengths[indices],
            self.sizes[indices],
            self.weights,
        )


@dataclass
class _Node:
    """A trie node for the ``sets`` whose paths include ``edge``; the first ``ending`` end here."""

    edge: np.ndarray
    sets: np.ndarray
    ending: int
    most_remaining: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie over at least one set."""

    def __init__(self, sets: Sets):
        self._sets = sets
        self._alphabet = np.unique(sets.tokens)
        self._root = _build_trie(sets)

    def similar(self, probes: Sets, threshold_percent: int) -> np.ndarray:
        """Return a set-by-probe mask of Jaccard similarities of at least ``threshold_percent``."""
        batch_size = max(_MAX_MEMBERSHIP_BYTES // (len(self._alphabet) + 1), 1)
        batches = np.split(
            np.arange(len(probes)), range(batch_size, len(probes), batch_size)
        )
        return np.hstack(
            [self._traverse(probes.take(batch), threshold_percent) for batch in batches]
        )

    def _traverse(self, probes: Sets, threshold_percent: int) -> np.ndarray:
        sizes = self._sets.sizes
        weights = self._sets.weights
        probe_idx = lengths_to_parent_indices(probes.lengths)
        membership = np.zeros((len(self._alphabet) + 1, len(probes)), bool)
        membership[lookup_sorted(self._alphabet, probes.tokens), probe_idx] = True
        keys = probe_idx * len(weights) + probes.tokens
        weight_before = lengths_to_offsets(weights[probes.tokens])
        weight_at_end = weight_before[np.cumsum(probes.lengths)]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= threshold_percent * (
                probes.sizes[active] + size - overlap
            )

        matches = np.zeros((len(sizes), len(probes)), bool)
        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            edge_membership = membership[np.searchsorted(self._alphabet, node.edge)]
            overlap = (
                overlap + _weighted_sums(edge_membership, weights[node.edge])[active]
            )
            if node.ending:
                terminal_sets = node.sets[: node.ending, None]
                matches[terminal_sets, active] = meets_threshold(
                    overlap, active, sizes[terminal_sets]
                )
            if not node.children:
                continue

            accepted = meets_threshold(overlap, active, sizes[node.sets].max())
            matches[node.sets[:, None], active[accepted]] = True
            edge_end_keys = active * len(weights) + node.edge.max(initial=-1)
            remaining = (
                weight_at_end[active]
                - weight_before[np.searchsorted(keys, edge_end_keys, "right")]
            )
            upper_bound = overlap + np.minimum(remaining, node.most_remaining)
            undecided = ~accepted & meets_threshold(
                upper_bound, active, sizes[node.sets].min()
            )
            if undecided.any():
                stack += [
                    (child, active[undecided], overlap[undecided])
                    for child in node.children
                ]
        return matches


def _weighted_sums(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the true rows' weights per column. Optimised for long edges, where most weights are 1."""
    is_weighted = weights > 1
    return (
        mask.sum(axis=0, dtype=np.int32)
        + (weights[is_weighted] - 1) @ mask[is_weighted]
    )


def _build_trie(sets: Sets) -> _Node:
    """Build the trie and return its root.

    With paths sorted lexicographically, each subtree is a contiguous range that branches where
    adjacent paths have the shortest common prefix.
    """
    paths = np.split(sets.tokens, np.cumsum(sets.lengths)[:-1])
    order = np.array(
        sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    )
    lcp = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)],
        np.int64,
    )
    path_weights = np.array([sets.weights[path].sum() for path in paths])

    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        subtree_sets, path = order[low:high], paths[order[low]]
        depth = lcp[low : high - 1].min(initial=len(path))
        num_terminal = int((sets.lengths[subtree_sets] == depth).sum())
        max_remaining = (
            path_weights[subtree_sets].max() - sets.weights[path[:depth]].sum()
        )
        siblings.append(
            node := _Node(path[start:depth], subtree_sets, num_terminal, max_remaining)
        )
        if (child_start := low + num_terminal) < high:
            split_points = (
                child_start + 1 + np.flatnonzero(lcp[child_start : high - 1] == depth)
            )
            stack += [
                (node.children, a, b, depth)
                for a, b in pairwise([child_start, *split_points, high])
            ]
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return np.flatnonzero(left[:min_length] != right[:min_length]).min(
        initial=min_length
    )
