"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from evenlend.llm.frames import salted_join
from evenlend.runtime import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The iteration count is logarithmic in component size, and no task has to hold a node's full adjacency list.
    """
    node, root = col("node"), col("root")
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = materialize(directed_edges.where(node != root).distinct())
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        with_min_root = salted_join(
            edges,
            _min_root_per_node(edges).withColumnRenamed("node", "root"),
            "root",
            "node",
            "left",
        )
        edges = materialize(
            with_min_root.select(node, coalesce("smallest", root).alias("root"))
        )
        # Small star: connect each node and its smaller neighbours to the smallest of those neighbours.
        joined = salted_join(edges, _min_root_per_node(edges), "node", "root")
        relinked_node = when(root == col("smallest"), node).otherwise(root)
        edges = materialize(
            joined.select(
                relinked_node.alias("node"), col("smallest").alias("root")
            ).distinct()
        )
    return edges


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph held in one task's memory."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees.where((col("has_root") == 1) & (col("degree") > 1)).count() == 0
