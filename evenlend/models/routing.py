"""Vectorized decision tree traversal."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A path ID grows by one bit per level. Once there are this many possible paths, those in use are reindexed.
MAX_PATHS = 2**16


class DecisionPaths(NamedTuple):
    """Each record's bit-encoded path ID, and the end node of each possible path."""

    paths: np.ndarray
    ends: np.ndarray

    @classmethod
    def at(cls, root: int, n_records: int) -> DecisionPaths:
        return cls(np.zeros(n_records, np.uint8), np.array([root]))

    def turned(self, children: np.ndarray, right_mask: np.ndarray) -> DecisionPaths:
        """Advance the paths by one level. ``right_mask`` is a packed bitmask of the records that go right."""
        paths, ends = self
        if len(ends) >= MAX_PATHS:
            ends, paths = np.unique(ends[paths], return_inverse=True)
        paths = paths.astype(np.min_scalar_type(2 * len(ends) - 1))
        paths += paths
        paths += np.unpackbits(right_mask, count=len(paths))
        return DecisionPaths(paths, children.take(ends, axis=0).ravel())

    def of(self, indices: np.ndarray) -> DecisionPaths:
        """Return the paths of the records at ``indices``."""
        return DecisionPaths(self.paths.take(indices, mode="wrap"), self.ends)

    def look_up(self, node_values: np.ndarray) -> np.ndarray:
        """Return the value of each record's end node."""
        return node_values[self.ends].take(self.paths, mode="wrap")


def traverse_tree(
    split_masks: np.ndarray,
    n_records: int,
    split_ids: np.ndarray,
    children: np.ndarray,
    root: int = 0,
) -> DecisionPaths:
    """Traverse a tree breadth-first from its root. A leaf is encoded as its own child.

    Row ``split_ids[node]`` of ``split_masks`` marks the records that the node would send right, in
    ``np.packbits`` format. Trees share split conditions, and bitmasks are cheap to intersect.
    """
    paths = DecisionPaths.at(root, n_records)
    node_masks = np.full((1, split_masks.shape[1]), 255, np.uint8)
    split_nodes = paths.ends[children[paths.ends, 0] != root]
    while len(split_nodes):
        right_masks = split_masks.take(split_ids[split_nodes], axis=0)
        right_masks &= node_masks
        paths = paths.turned(children, np.bitwise_or.reduce(right_masks))
        child_nodes = children.take(split_nodes, axis=0).T
        is_split = children[child_nodes, 0] != child_nodes
        # Keep masks only for split nodes. Leaves make up half of the tree and their masks are never read.
        if len(split_nodes := child_nodes[is_split]):
            node_masks ^= right_masks
            node_masks = np.concatenate([node_masks, right_masks])
            if len(split_nodes) < len(node_masks):
                node_masks = node_masks[is_split.ravel()]
    return paths
