"""DOM node features: tag, attribute tokens, depth, subtree text density, sibling statistics and position relative to
page landmarks. All features are language-independent."""

from __future__ import annotations

import numpy as np
import pandas as pd

from evenlend.llm.pages.dom import (
    BOILERPLATE,
    CONTENT,
    HEADER,
    HIDDEN,
    MARKED,
    NodeKind,
    Nodes,
)

Features = dict[str, np.ndarray]

# Minimum length for text outside a paragraph tag to count as an article's lead paragraph.
MIN_LEAD_CHARS = 80


def node_features(nodes: Nodes) -> np.ndarray:
    """Return the feature matrix, of shape ``(n_features, n_nodes)``."""
    tree = _TreeIndex(nodes)
    features = (
        tree.own()
        | tree.density()
        | tree.siblings()
        | tree.surroundings()
        | tree.landmarks()
    )
    return np.array(list(features.values()), np.float32)


def contains_main_content(nodes: Nodes) -> np.ndarray:
    """Return the training labels: whether each node, or any of its ancestors or descendants, has ``data-main``."""
    tree = _TreeIndex(nodes)
    return tree.subtree_sums(tree.lies_in(nodes.cues & MARKED > 0)) > 0


class _TreeIndex:
    """Vectorized aggregations and lookups over the DOM nodes of a batch of pages."""

    def __init__(self, nodes: Nodes) -> None:
        self.nodes = nodes
        self.index = np.arange(len(nodes.parent))
        self.is_root = nodes.depth == 0
        self.root = np.flatnonzero(self.is_root)[nodes.page]
        # Wrapper nesting varies widely between sites, so only ancestors with multiple children count toward depth.
        branch_nodes = np.flatnonzero(nodes.n_children > 1)
        n_closed = np.searchsorted(
            np.sort(nodes.end[branch_nodes]), self.index, "right"
        )
        self.depth = np.searchsorted(branch_nodes, self.index) - n_closed
        self.own_chars = np.fromiter(map(len, nodes.text), np.int64)
        self.chars = self.subtree_sums(self.own_chars)
        self.prose = self.subtree_sums(self.own_chars - nodes.link_chars)
        self.link_density = 1 - self.prose / np.maximum(self.chars, 1)
        self.page_share = self.prose / np.maximum(self.prose[self.root], 1)

        is_aside = (nodes.cues & (BOILERPLATE | HIDDEN) > 0) | np.isin(
            nodes.kind, (NodeKind.MARGIN, NodeKind.FORM)
        )
        is_header = (nodes.cues & HEADER > 0) | (nodes.kind == NodeKind.HEADER)
        is_h1 = nodes.kind == NodeKind.HEADLINE
        self.headline = self.best_of_page(
            is_h1 * (4 - 2 * self.link_density - self.lies_in(is_header | is_aside))
        )
        # A wrapper around the whole article is not boilerplate, regardless of its class or id.
        is_wrapper = (
            self.contains(self.index, self.headline) | (self.page_share > 0.95)
        ) & (nodes.kind != NodeKind.MARGIN)
        self.is_aside = is_aside & ~is_wrapper
        self.is_header = is_header
        self.in_aside = self.lies_in(self.is_aside | (is_header & ~is_wrapper))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.nodes.end] - prefix_sums[:-1]

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.nodes.parent, values * ~self.is_root, len(self.index))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        ancestor = np.where(mask, self.index, self.nodes.parent)
        while (ancestor != (next_ancestor := ancestor[ancestor])).any():
            ancestor = next_ancestor
        return ancestor

    def lies_in(self, mask: np.ndarray) -> np.ndarray:
        return mask[self.nearest(mask)]

    def contains(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < self.nodes.end[outer])

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page. Ties go to the first."""
        roots = np.flatnonzero(self.is_root)
        max_indices = np.flatnonzero(
            scores == np.maximum.reduceat(scores, roots)[self.nodes.page]
        )
        return max_indices[np.searchsorted(max_indices, self.root)]

    def own(self) -> Features:
        nodes = self.nodes
        cues = {"content": CONTENT, "boilerplate": BOILERPLATE, "header": HEADER}
        return (
            {f"is_{kind.name}": nodes.kind == kind for kind in NodeKind}
            | {f"has_{name}_token": nodes.cues & cue > 0 for name, cue in cues.items()}
            | {"own_chars": self.own_chars}
        )

    def density(self) -> Features:
        n_nodes = self.nodes.end - self.index
        n_blocks = self.subtree_sums(self.own_chars > 0)
        return {
            "chars": self.chars,
            "n_blocks": n_blocks,
            "chars_per_node": self.prose / n_nodes,
            "page_share": self.page_share,
            "link_density": self.link_density,
            "aside_share": self.subtree_sums(self.own_chars * self.in_aside)
            / np.maximum(self.chars, 1),
            "parent_page_share": self.page_share[self.nodes.parent],
            "parent_link_density": self.link_density[self.nodes.parent],
        }

    def siblings(self) -> Features:
        parent, end = self.nodes.parent, self.nodes.end
        group_id, _ = pd.factorize(
            parent * len(parent) + pd.factorize(self.nodes.signature)[0]
        )
        group_size = np.bincount(group_id)[group_id]
        parent_prose = np.maximum(self.prose[parent], 1)
        next_sibling = np.where(end < end[parent], end, self.index)
        return {
            "n_siblings": self.nodes.n_children[parent],
            "n_alike": group_size,
            "parent_n_alike": group_size[parent],
            "sibling_share": self.prose / parent_prose,
            "alike_share": np.bincount(group_id, self.prose)[group_id] / parent_prose,
            "sibling_paragraphs": self.child_sums(
                self.nodes.kind == NodeKind.PARAGRAPH
            )[parent],
            "next_link_density": self.link_density[next_sibling],
        }

    def surroundings(self) -> Features:
        kind = self.nodes.kind
        region_masks = {
            "article": kind == NodeKind.ARTICLE,
            "content": (kind == NodeKind.MAIN) | (self.nodes.cues & CONTENT > 0),
            "aside": self.is_aside,
            "header": self.is_header,
        }
        features = {"in_aside": self.in_aside}
        for name, mask in region_masks.items():
            region = self.nearest(mask)
            features[f"{name}_page_share"] = np.where(
                mask[region], self.page_share[region], -1
            )
            features[f"{name}_has_headline"] = mask[region] & self.contains(
                region, self.headline
            )
        return features

    def landmarks(self) -> Features:
        """Compute position features relative to page landmarks. The *lead* is the first body text after the headline,
        the *story* is their lowest common ancestor, and the *core* is the element whose children have the most text.
        """
        nodes = self.nodes
        content_chars = (self.own_chars - self.nodes.link_chars) * ~self.in_aside
        is_paragraph_like = (nodes.kind == NodeKind.PARAGRAPH) | (
            content_chars >= MIN_LEAD_CHARS
        )
        is_candidate = (
            (self.index > self.headline)
            & (2 * content_chars > self.own_chars)
            & ~self.lies_in(self.is_header)
        )
        lead = self.best_of_page(is_candidate * (1 + is_paragraph_like))
        landmark_nodes = {
            "headline": self.headline,
            "body": nodes.parent[lead],
            "story": self.nearest(self.contains(self.index, self.headline))[lead],
            "core": self.best_of_page(self.child_sums(content_chars)),
        }
        features = {
            "has_headline": ~self.is_root[self.headline],
            "like_lead": nodes.signature == nodes.signature[lead],
        }
        features["depth"] = self.depth - self.depth[lead]
        container = self.nearest(np.isin(nodes.kind, (NodeKind.BOX, NodeKind.ARTICLE)))
        for name, landmark in landmark_nodes.items():
            is_inside = self.contains(landmark, self.index)
            features[f"in_line_with_{name}"] = is_inside | self.contains(
                self.index, landmark
            )
            features[f"after_{name}"] = self.index >= nodes.end[landmark]
            features[f"boxed_in_{name}"] = np.where(
                is_inside,
                np.maximum(self.depth[container] - self.depth[landmark], 0),
                -1,
            )
        return features
