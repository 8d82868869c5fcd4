"""A hierarchical index of fingerprints in Gray code order, following Tang et al. (EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node stores the bits common
to all fingerprints in its subtree, excluding those already stored by an ancestor. A search
accumulates the Hamming distance along its path and prunes a subtree once that exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemark.llm.arrays import lengths_to_offsets, run_start_mask

GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

_FANOUT = 4
_SEARCH_BATCH_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in GRAY_SHIFTS:
        codes = codes ^ codes >> shift
    return codes


class _TreeLevel(NamedTuple):
    """One tree level, where node ``i`` stores the bits of ``pattern[i]`` selected by ``mask[i]``.

    The node's leaves start at ``first_leaf[i]``, and its children are nodes
    ``children[i]:children[i + 1]`` of the level below.
    """

    pattern: np.ndarray
    mask: np.ndarray
    first_leaf: np.ndarray
    children: np.ndarray | None


class GrayIndex:
    """An index with one tree per group of fingerprints. Trees are built and searched together."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        fingerprints = fingerprints.view(np.uint64)
        self._order = np.lexsort((gray_rank(fingerprints), groups))
        self._leaves = fingerprints[self._order]
        self._trees = np.cumsum(run_start_mask(groups[self._order])) - 1
        self._levels: list[_TreeLevel] = []

        and_bits = or_bits = self._leaves
        first_leaf = np.arange(len(and_bits))
        children = None
        while not (is_tree_start := run_start_mask(self._trees[first_leaf])).all():
            position = (
                np.arange(len(first_leaf))
                - np.flatnonzero(is_tree_start)[self._trees[first_leaf]]
            )
            starts = np.flatnonzero(position % _FANOUT == 0)
            bounds = np.append(starts, len(first_leaf))
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            mask = ~(and_bits ^ or_bits) & np.repeat(
                parent_and ^ parent_or, np.diff(bounds)
            )
            self._levels.append(_TreeLevel(and_bits, mask, first_leaf, children))
            and_bits = parent_and
            or_bits = parent_or
            first_leaf = first_leaf[starts]
            children = bounds
        self._levels.append(
            _TreeLevel(and_bits, ~(and_bits ^ or_bits), first_leaf, children)
        )

    def near_pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs of same-group fingerprints at most ``radius`` bits apart."""
        leaves = np.arange(len(self._leaves))
        distances = np.zeros(len(leaves), np.uint8)
        return self._descend(
            len(self._levels) - 1, leaves, self._trees, distances, radius
        )

    def _descend(
        self,
        height: int,
        leaves: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        radius: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each node's subtree for its query leaf, given the ``distances`` accumulated."""
        level = self._levels[height]
        diff_bits = (self._leaves[leaves] ^ level.pattern[nodes]) & level.mask[nodes]
        distances = distances + np.bitwise_count(diff_bits)
        # Compare each leaf only with earlier leaves, so that each pair is emitted once.
        candidates = np.flatnonzero(
            (distances <= radius) & (level.first_leaf[nodes] < leaves)
        )
        if level.children is None:
            yield self._order[leaves[candidates]], self._order[nodes[candidates]]
            return
        for start in range(0, len(candidates), _SEARCH_BATCH_SIZE):
            batch = candidates[start : start + _SEARCH_BATCH_SIZE]
            first_child = level.children[nodes[batch]]
            child_counts = level.children[nodes[batch] + 1] - first_child
            parent_idx = np.repeat(batch, child_counts)
            child_nodes = np.repeat(
                first_child - lengths_to_offsets(child_counts)[:-1], child_counts
            ) + np.arange(len(parent_idx))
            yield from self._descend(
                height - 1,
                leaves[parent_idx],
                child_nodes,
                distances[parent_idx],
                radius,
            )
