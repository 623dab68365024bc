"""Main-content extraction using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main content. Independent decisions could select a paragraph
but drop its container, so each page is decoded jointly, under the constraint that selecting a node selects its parent.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, lit, udf, when, xxhash64

from evenlend.llm.pages.dom import Nodes, parse_pages
from evenlend.llm.pages.features import contains_main_content, node_features
from evenlend.llm.pages.layouts import composed_page
from evenlend.llm.ragged import lengths_to_offsets
from evenlend.llm.tasks import Columns, flat_map_texts, map_texts
from evenlend.models.matrices import as_column
from evenlend.runtime import fetch_bounded, materialize, resolve_output_dir, spread
from evenlend.settings import SEED

MAX_TREE_NODES = 1_000_000
HTML_SLICE_BYTES = 2**20
TRAINING_TASKS = 4


class Tree(NamedTuple):
    """A decision tree as per-node arrays. Values <= ``threshold`` go to the left child. A leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        columns = np.arange(x.shape[1])
        node = np.zeros(x.shape[1], np.int64)
        while (self.children[node, 0] != node).any():
            node = self.children.take(
                2 * node + (x[self.feature[node], columns] > self.threshold[node])
            )
        return self.log_odds[node]


@dataclass(frozen=True)
class Extractor:
    """Main-content extractor. Parsing and inference run in the same task, so DOM nodes never become Spark rows."""

    trees: list[Tree]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Extractor:
        """Load the Spark ML model saved by ``fit_extractor``."""
        weights = spark.read.parquet(f"{model_dir}/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        is_leaf = col("leftChild") < 0
        child_cols = ["leftChild", "rightChild"]
        nodes_df = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .join(weights, "treeID")
            .select(
                "treeID",
                "id",
                greatest("split.featureIndex", lit(0)).alias("feature"),
                get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
                *(
                    when(is_leaf, col("id")).otherwise(col(name)).alias(name)
                    for name in child_cols
                ),
                (2 * col("weight") * col("prediction")).alias("log_odds"),
            )
        )
        nodes = (
            fetch_bounded(nodes_df, MAX_TREE_NODES, "tree nodes")
            .to_pandas()
            .sort_values("id")
        )
        fields = ("feature", "threshold", child_cols, "log_odds")
        return cls(
            [
                Tree(*(tree[field].to_numpy().copy() for field in fields))
                for _, tree in nodes.groupby("treeID")
            ]
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``pages`` with ``html`` replaced by the extracted ``text``, overwriting any existing ``text`` column.

        Selected blocks are joined by spaces in document order. The text is empty if the HTML is null or has no content.
        """
        passthrough_cols = [
            pages[f"`{name}`"] for name in pages.columns if name != "html"
        ]
        return map_texts(
            spread(pages),
            passthrough_cols,
            "html",
            lambda html: [self.texts(html)],
            "text string",
            HTML_SLICE_BYTES,
        )

    def texts(self, pages: pa.Array) -> pa.Array:
        nodes = parse_pages(pages.to_pylist())
        x = node_features(nodes)
        blocks = pa.array(nodes.text, pa.string())
        # Single-child wrappers repeat their child's text. Zero their scores so nested wrappers can't outweigh it.
        log_odds = sum(tree.predict(x) for tree in self.trees) * (nodes.n_children != 1)
        selected = decode(nodes, log_odds) & (pc.binary_length(blocks).to_numpy() > 0)
        offsets = lengths_to_offsets(
            np.bincount(nodes.page[selected], minlength=len(pages))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, blocks.filter(selected)), " "
        )


def decode(nodes: Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, given that a selected node's parent must be selected."""
    by_depth = np.argsort(nodes.depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(nodes.depth[by_depth])) + 1)[1:]
    gain = log_odds.astype(float)
    for level in reversed(levels):
        np.add.at(gain, nodes.parent[level], np.maximum(gain[level], 0))
    selected = gain > 0
    for level in levels:
        selected[level] &= selected[nodes.parent[level]]
    return selected


def generate_training_pages(spark: SparkSession, n_pages: int = 1_200) -> DataFrame:
    """Generate synthetic training ``html`` in varied layouts. Add hand-labeled pages to adapt the model to a crawl."""
    page_udf = udf(composed_page, "string", useArrow=True)
    return spark.range(n_pages, numPartitions=TRAINING_TASKS).select(
        page_udf("id").alias("html")
    )


def fit_extractor(
    labeled_pages: DataFrame,
    model_dir: str | None = None,
    n_trees: int = 30,
    max_depth: int = 6,
    max_pages: int = 20_000,
) -> Extractor:
    """Train on ``html`` whose main content is labeled with ``data-main``, and save the model to ``model_dir``.

    Inputs with more than ``max_pages`` pages are randomly downsampled to that size.
    """

    def featurize_pages(pages: pa.Array) -> tuple[np.ndarray, Columns]:
        nodes = parse_pages(pages.to_pylist())
        return nodes.page, (
            as_column(node_features(nodes)),
            contains_main_content(nodes).astype(float),
        )

    spark = labeled_pages.sparkSession
    sample_key = xxhash64("html")
    sample = (
        labeled_pages.select("html")
        .orderBy(sample_key)
        .limit(max_pages)
        .repartition(TRAINING_TASKS)
    )
    train_df = materialize(
        flat_map_texts(
            sample, [], "html", featurize_pages, "x array<float>, label double"
        )
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=10,
        seed=SEED,
    )
    model_dir = resolve_output_dir(spark, "page_extractor", model_dir)
    classifier.fit(
        train_df.select(array_to_vector("x").alias("features"), "label")
    ).save(model_dir)
    return Extractor.load(spark, model_dir)
