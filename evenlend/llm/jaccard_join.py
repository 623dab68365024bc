"""Exact Jaccard self-join on word shingles, using prefix, length, positional and suffix filtering (Xiao et al. 2008).

Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size yields a single
shingle of all its words. A text with no words has an empty shingle set and no matches.

Identical sets are deduplicated into one *node*. Nodes are assigned to *blocks* of bounded size (the ``home`` column),
with near-duplicates usually in the same block. Spark joins on prefix shingles to find the blocks in which each node
has candidates. Every node pair belongs to one *tile*, the pair of their blocks, and is filtered and verified once by
that tile's task. A cluster of duplicates or near-duplicates is therefore distributed over many tiles, and its pairs
are only materialized as rows on request.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from evenlend.llm.components import find_component_roots, find_local_roots
from evenlend.llm.frames import hash_bucket, salted_join, store
from evenlend.llm.parcels import assign_partitions
from evenlend.llm.ragged import Ragged
from evenlend.llm.shingle_sets import Similarity, build_shingle_sets

# Target number of shingles per block. Each set counts as at least ``MIN_NODE_WEIGHT`` shingles.
HOME_WEIGHT = 2**17
MIN_NODE_WEIGHT = 2**8

SUFFIX_BUCKETS = 64
PAIR_BATCH_SIZE = 4096


def find_jaccard_clusters(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Two rows match if their similarity is at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the
    row's connected component, including its own. Rows with duplicate or null ids are treated like any other, but
    ``component_id`` is null only if every id in the component is null. ``doc_id`` may be of any orderable type.
    """
    similarity = _build_similarity(n_words, threshold)
    doc_sets = build_shingle_sets(docs, similarity)
    nodes = _build_nodes(doc_sets)
    summaries = _summarize_links(nodes, similarity)

    sets_with_roots = store(
        nodes.join(
            find_component_roots(summaries.select("node", "root")), "node", "left"
        )
        .join(summaries.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .select(
            "set_id",
            "first_doc",
            coalesce("root", "node").alias("root"),
            (col("n_copies") - 1 + coalesce("n", lit(0))).alias("n_links"),
        ),
        "rooted_sets",
    )
    component_ids = sets_with_roots.groupBy("root").agg(
        F.min("first_doc").alias("component_id")
    )
    set_components = salted_join(
        sets_with_roots, component_ids, "root", spread_by="set_id"
    )
    return salted_join(
        doc_sets, set_components, "set_id", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def find_jaccard_pairs(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each matching pair of distinct sets once: ``doc_id``, the larger ``other_id`` and ``jaccard`` similarity.

    Documents with identical sets are represented by their smallest id.
    """
    similarity = _build_similarity(n_words, threshold)
    nodes = _build_nodes(build_shingle_sets(docs, similarity))

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = verify_candidate_pairs(similarity, tile)
        first_doc = tile["first_doc"]
        return pa.table(
            {
                "doc_id": first_doc.take(left),
                "other_id": first_doc.take(right),
                "jaccard": jaccard,
            }
        )

    id_type = nodes.schema["first_doc"].dataType.simpleString()
    schema = f"doc_id {id_type}, other_id {id_type}, jaccard double"
    pairs = _group_candidates_by_tile(nodes, similarity).applyInArrow(
        find_tile_pairs, schema
    )
    id_cols = ("doc_id", "other_id")
    return pairs.select(
        least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id"), "jaccard"
    )


def _build_similarity(n_words: int, threshold: float) -> Similarity:
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return Similarity(n_words, Fraction(threshold).limit_denominator(10**6))


def _build_nodes(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate sets and assign each to a block by the MinHash of its rarer half, splitting oversized blocks."""
    distinct_sets = (
        doc_sets.where(col("set_id").isNotNull())
        .groupBy("set_id", col("n_shingles").alias("size"))
        .agg(
            count("*").alias("n_copies"),
            F.min("doc_id").alias("first_doc"),
            F.max("shared").alias("shared"),
        )
        .withColumn(
            "min_hash",
            array_min(F.slice("shared", 1, ceil(F.size("shared") / 2).cast("int"))),
        )
    )
    weight = F.sum(greatest("size", lit(MIN_NODE_WEIGHT)))
    block_counts = distinct_sets.groupBy("min_hash").agg(
        ceil(weight / HOME_WEIGHT).alias("n_homes")
    )
    block_id = xxhash64("min_hash", hash_bucket(col("n_homes"), lit("home"), "set_id"))
    joined_df = salted_join(distinct_sets, block_counts, "min_hash", spread_by="set_id")
    return store(
        joined_df.withColumns(
            {"home": block_id, "node": monotonically_increasing_id()}
        ),
        "distinct_sets",
    )


def _group_candidates_by_tile(nodes: DataFrame, similarity: Similarity) -> GroupedData:
    """Group nodes by the tiles in which they may have a match.

    Matching sets share a prefix shingle, and their overlap is bounded by the shingles remaining in either set
    (``rest``) from the first such shingle on. Each node's prefix is tested against a block's best-case bounds for
    each shingle.
    """
    size = col("size")
    n_remaining = col("rest")
    n_shared = F.size("shared").cast("long")
    prefix = F.filter(
        "shared", lambda _, position: similarity.may_link(n_shared - position, size)
    )
    postings = (
        nodes.select(
            "node", "home", size, n_shared.alias("n_shared"), prefix.alias("prefix")
        )
        .select(
            "node",
            "home",
            size,
            "n_shared",
            posexplode("prefix").alias("position", "shingle"),
        )
        .select(
            "node",
            "home",
            size,
            "shingle",
            (col("n_shared") - col("position")).alias("rest"),
        )
    )
    block_bounds = postings.groupBy("shingle", col("home").alias("other_home")).agg(
        F.min(size).alias("min_size"),
        F.max(n_remaining).alias("max_rest"),
        count("*").alias("n_nodes"),
    )
    min_size = col("min_size")
    max_remaining = col("max_rest")
    block_cols = ("home", "other_home")
    tile_assignments = (
        salted_join(postings, block_bounds, "shingle", spread_by="node")
        .where((col("home") != col("other_home")) | (col("n_nodes") > 1))
        .where(
            similarity.may_link(size, min_size)
            & similarity.may_link(max_remaining, size)
        )
        .where(similarity.links(least(n_remaining, max_remaining), size + min_size))
        .select(
            "node", least(*block_cols).alias("low"), greatest(*block_cols).alias("high")
        )
        .distinct()
    )
    node_attributes = nodes.select(
        "node", "home", "size", "n_copies", "first_doc", "shared"
    )
    return tile_assignments.join(node_attributes, "node").groupBy("low", "high")


def _summarize_links(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """For each tile and matched node, return the smallest reachable node and the number of matching documents."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, _ = verify_candidate_pairs(similarity, tile)
        node_ids = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_matches = np.bincount(
            np.append(left, right), n_copies[np.append(right, left)], len(tile)
        ).astype(np.int64)
        return pa.table(
            {
                "node": node_ids,
                "root": node_ids[find_local_roots(len(tile), left, right)],
                "n": n_matches,
            }
        ).filter(n_matches > 0)

    return store(
        _group_candidates_by_tile(nodes, similarity).applyInArrow(
            summarize_tile, "node long, root long, n long"
        ),
        "tile_summaries",
    )


def verify_candidate_pairs(
    similarity: Similarity, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each matching pair that belongs to the tile."""
    sizes = tile["size"].to_numpy()
    block_ids = tile["home"].to_numpy()
    sets = Ragged.of_lists(tile["shared"].combine_chunks())
    set_idx = sets.owners()
    in_prefix = similarity.may_link(
        sets.lengths[set_idx] - sets.positions(), sizes[set_idx]
    )
    prefixes = sets.where(in_prefix)
    suffixes = sets.where(~in_prefix)

    prefix_matrix = np.unpackbits(
        _build_bitsets(prefixes).view(np.uint8), axis=1
    ).astype(np.float32)
    prefix_overlap = (prefix_matrix @ prefix_matrix.T).astype(np.int64)
    in_tile = (block_ids[:, None] != block_ids) | (tile["low"][0] == tile["high"][0])
    candidates = np.argwhere(np.triu(in_tile & (prefix_overlap > 0), 1))

    suffix_lengths = suffixes.lengths
    histograms = _count_shingles_by_bucket(sets)
    bitsets = _build_bitsets(sets)
    suffix_histograms = _count_shingles_by_bucket(suffixes)

    def verify_batch(pairs: np.ndarray) -> np.ndarray:
        def prune_pairs(overlap_bound: np.ndarray) -> np.ndarray:
            return pairs[:, similarity.links(overlap_bound, sizes[pairs].sum(axis=0))]

        # Length filter.
        pairs = prune_pairs(sizes[pairs].min(axis=0))
        # Positional filter: any further overlap must be in the suffix of the set whose prefix ends first.
        pairs = prune_pairs(prefix_overlap[*pairs] + suffix_lengths[pairs].max(axis=0))
        # Suffix filter: within each hash range, that suffix's overlap is bounded by the other set's shingle count.
        pairs = prune_pairs(
            prefix_overlap[*pairs]
            + np.minimum(suffix_histograms[pairs], histograms[pairs[::-1]])
            .sum(axis=2)
            .max(axis=0)
        )
        overlap = np.bitwise_count(bitsets[pairs[0]] & bitsets[pairs[1]]).sum(
            axis=1, dtype=np.int64
        )
        return np.vstack([pairs, overlap])[
            :, similarity.links(overlap, sizes[pairs].sum(axis=0))
        ]

    batches = np.array_split(
        candidates.T, len(candidates) // PAIR_BATCH_SIZE + 1, axis=1
    )
    left, right, overlap = np.hstack([verify_batch(batch) for batch in batches])
    return left, right, overlap / (sizes[left] + sizes[right] - overlap)


def _build_bitsets(sets: Ragged) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per shingle that occurs in at least two sets."""
    shingle_ids, _ = pd.factorize(sets.values)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(sets.lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        sets.owners()[shared_mask] * bitsets.shape[1] + bit_idx // 64,
        1 << (bit_idx % 64).view(np.uint64),
    )
    return bitsets


def _count_shingles_by_bucket(sets: Ragged) -> np.ndarray:
    """Count each set's shingles in equal-width hash ranges."""
    flat_idx = sets.owners() * SUFFIX_BUCKETS + assign_partitions(
        sets.values.view(np.uint64), SUFFIX_BUCKETS
    )
    return (
        np.bincount(flat_idx, minlength=len(sets.lengths) * SUFFIX_BUCKETS)
        .reshape(-1, SUFFIX_BUCKETS)
        .astype(np.int32)
    )
