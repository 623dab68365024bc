"""Tree ensembles as flat node arrays: scoring, exact Shapley values and serialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from evenlend.models.matrices import sigmoid
from evenlend.models.routing import traverse_tree
from evenlend.models.shapley import answer_patterns, leaf_shapley_values
from evenlend.runtime import fetch_bounded
from evenlend.sources.tables import SCHEMAS, to_ddl

LEAF = "leaf"

# An ensemble is sent to every executor, at about 60 bytes per node.
MAX_NODES = 2_000_000

# Records are scored in batches small enough for the masks of all split conditions to fit in this many bits.
MAX_SPLIT_MASK_BITS = 2**29

# Shapley values are computed on subtrees with at most this many splits.
MAX_SUBTREE_SPLITS = 10


class _Path(NamedTuple):
    """A path to a node. Per feature slot, ``reach`` holds the cover ratio and ``strayed`` the off-path record mask."""

    node: int
    reach: dict[int, float]
    strayed: dict[int, np.ndarray]


@dataclass(frozen=True)
class TreeEnsemble:
    """Binary trees whose leaf values sum to log-odds. Every array has one element per node.

    A value below ``threshold`` goes to ``children[node, 0]`` and any other to ``children[node, 1]``. A leaf is encoded
    as its own child. ``cover`` counts the training rows that reached a node.
    """

    features: tuple[str, ...]
    tree_no: np.ndarray
    depth: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    table_name = "tree_nodes"

    @property
    def is_leaf(self) -> np.ndarray:
        return self.children[:, 0] == np.arange(len(self.children))

    @property
    def base_value(self) -> float:
        """The mean margin of the training rows. Adding a record's contributions gives that record's margin."""
        _, tree_idx = np.unique(self.tree_no, return_inverse=True)
        leaf_cover = self.cover * self.is_leaf
        return float(
            (
                np.bincount(tree_idx, self.value * leaf_cover)
                / np.bincount(tree_idx, leaf_cover)
            ).sum()
        )

    def _comparable(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a NaN-free feature matrix and the row that each node reads.

        If ``x`` contains NaN, two copies are stacked: one filled with -inf and one with +inf.
        """
        if not (missing := np.isnan(x)).any():
            return x, self.slot
        stacked = np.vstack(
            [np.where(missing, -np.inf, x), np.where(missing, np.inf, x)]
        )
        return stacked, self.slot + len(x) * ~self.missing_left

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Sum the leaf values for each record. Split conditions shared by several nodes are evaluated once."""
        values, feature_rows = self._comparable(x)
        threshold_ids, thresholds = pd.factorize(
            self.threshold, use_na_sentinel=False, size_hint=1_024
        )
        split_ids, split_keys = pd.factorize(
            threshold_ids * len(values) + feature_rows, size_hint=1_024
        )
        splits = list(
            zip(
                (split_keys % len(values)).tolist(),
                thresholds[split_keys // len(values)].tolist(),
            )
        )
        roots = np.flatnonzero(self.depth == 0)

        def sum_leaf_values(batch: np.ndarray) -> np.ndarray:
            split_masks = np.array(
                [np.packbits(batch[row] >= threshold) for row, threshold in splits]
            )
            tree_paths = (
                traverse_tree(
                    split_masks, batch.shape[1], split_ids, self.children, root
                )
                for root in roots
            )
            return sum(paths.look_up(self.value) for paths in tree_paths)

        n_batches = len(splits) * x.shape[1] // MAX_SPLIT_MASK_BITS + 1
        return np.concatenate(
            [
                sum_leaf_values(batch)
                for batch in np.array_split(values, n_batches, axis=1)
            ]
        )

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values. A split on an absent feature takes the cover-weighted mean of its children.

        In a deep tree nearly every record has a unique pattern of split outcomes, but a small subtree and the path to
        it have only a few distinct patterns. Each subtree is therefore explained once per pattern.
        """
        (values, feature_rows), shap_values = self._comparable(x), np.zeros(x.shape)

        @lru_cache(MAX_SPLIT_MASK_BITS // (8 * x.shape[1] + 1))
        def evaluate_split(row: int, threshold: float) -> np.ndarray:
            return values[row] >= threshold

        def goes_right(node: int) -> np.ndarray:
            return evaluate_split(feature_rows[node], self.threshold[node])

        is_split = ~self.is_leaf
        n_splits = np.zeros(len(self.slot), int)
        for depth in range(self.depth.max(), -1, -1):
            level_nodes = np.flatnonzero(is_split & (self.depth == depth))
            n_splits[level_nodes] = 1 + n_splits[self.children[level_nodes]].sum(axis=1)
        is_small_subtree = n_splits <= MAX_SUBTREE_SPLITS
        for root in np.flatnonzero(is_split & (self.depth == 0)):
            for subtree in self._descend(
                _Path(root, {}, {}), goes_right, is_small_subtree.__getitem__
            ):
                pattern_ids, shap_by_slot = self._explain_twig(subtree, goes_right)
                for slot, shap_by_pattern in shap_by_slot.items():
                    shap_values[slot] += shap_by_pattern.take(pattern_ids, mode="wrap")
        return shap_values

    def _descend(
        self,
        start: _Path,
        goes_right: Callable[[int], np.ndarray],
        should_stop: Callable[[int], bool],
    ) -> Iterator[_Path]:
        """Traverse depth-first from ``start``, yielding the path to each branch's first ``should_stop`` node."""
        stack = [start]
        while stack:
            node, cover_ratios, off_path = path = stack.pop()
            if should_stop(node):
                yield path
                continue
            slot = int(self.slot[node])
            right_mask = goes_right(node)
            for child, sibling_mask in zip(
                self.children[node].tolist(), (right_mask, ~right_mask)
            ):
                cover_ratio = (
                    cover_ratios.get(slot, 1.0) * self.cover[child] / self.cover[node]
                )
                off_path_mask = (
                    off_path[slot] | sibling_mask if slot in off_path else sibling_mask
                )
                stack.append(
                    _Path(
                        child,
                        cover_ratios | {slot: cover_ratio},
                        off_path | {slot: off_path_mask},
                    )
                )

    def _explain_twig(
        self, subtree: _Path, goes_right: Callable[[int], np.ndarray]
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return each record's pattern ID and the subtree's per-pattern Shapley values, keyed by slot."""
        masks, stack = {}, [subtree.node]
        while stack:
            if (children := self.children[node := stack.pop()].tolist())[0] != node:
                masks[node] = goes_right(node)
                stack += children
        pattern_ids, sample_idx = answer_patterns(
            [*subtree.strayed.values(), *masks.values()]
        )
        start = subtree._replace(
            strayed={slot: mask[sample_idx] for slot, mask in subtree.strayed.items()}
        )
        leaves = list(
            self._descend(
                start,
                lambda node: masks[node][sample_idx],
                lambda node: node not in masks,
            )
        )
        slots = sorted({slot for leaf in leaves for slot in leaf.reach})
        empty_mask = np.zeros(len(sample_idx), bool)
        shap_values = leaf_shapley_values(
            self.value[[leaf.node for leaf in leaves]],
            np.array(
                [[leaf.reach.get(slot, 1.0) for slot in slots] for leaf in leaves]
            ),
            np.array(
                [
                    [leaf.strayed.get(slot, empty_mask) for slot in slots]
                    for leaf in leaves
                ]
            ),
            max(len(leaf.reach) for leaf in leaves),
        )
        return pattern_ids, dict(zip(slots, shap_values))

    def table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "node_id": np.arange(len(self.slot)),
            "tree_no": self.tree_no,
            "node_depth": self.depth,
            "is_leaf": self.is_leaf,
            "feature": pa.array([*self.features, LEAF]).take(
                np.where(self.is_leaf, len(self.features), self.slot)
            ),
            "threshold": self.threshold,
            "missing_left": self.missing_left,
            "left_id": self.children[:, 0],
            "right_id": self.children[:, 1],
            "leaf_value": self.value,
            "cover": self.cover,
        }
        return spark.createDataFrame(
            pa.table(columns), to_ddl(SCHEMAS[self.table_name])
        )

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, features: Sequence[str] | None = None
    ) -> TreeEnsemble:
        """Load an ensemble from a table of nodes. ``features`` defaults to those used in splits, sorted by name."""
        table = fetch_bounded(nodes_df, MAX_NODES, "tree nodes").sort_by("node_id")
        columns = {name: table[name].to_numpy() for name in table.column_names}
        features = tuple(
            features or sorted(set(columns["feature"][~columns["is_leaf"]]))
        )
        slots = {name: slot for slot, name in enumerate(features)}
        return cls(
            features,
            tree_no=columns["tree_no"],
            depth=columns["node_depth"],
            slot=np.array(
                [
                    0 if leaf else slots[name]
                    for name, leaf in zip(columns["feature"], columns["is_leaf"])
                ]
            ),
            threshold=columns["threshold"],
            missing_left=columns["missing_left"],
            children=np.searchsorted(
                columns["node_id"],
                np.column_stack([columns["left_id"], columns["right_id"]]),
            ),
            value=columns["leaf_value"],
            cover=columns["cover"],
        )


class Forest(TreeEnsemble):
    """An ensemble whose leaf values sum directly to a probability. Contributions are also on the probability scale."""

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.margin(x).clip(0.0, 1.0)
