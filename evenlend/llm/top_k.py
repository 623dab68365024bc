"""Exact top-k search by inner product, using the threshold algorithm (Fagin, Lotem and Naor 2003).

Candidates are partitioned into blocks, and each task builds one sorted list per dimension for its block. A query scans
all lists in parallel and scores each vector on first access. The values at the current depth give an upper bound on
the score of any unseen vector, and the scan stops once that bound falls below the k-th best score. Spark merges the
per-block results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
)

from evenlend.llm.frames import hash_bucket, choose_num_partitions, store
from evenlend.llm.ragged import Ragged
from evenlend.operators.ordering import get_top_k_per_group

# Target number of vector components per candidate or query block.
BLOCK_COMPONENTS = 2**20


def quantized_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the greatest vector.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = F.max(transform(components, lambda x: floor(x * scale))).alias("vector")
    valid_df = embeddings.where(is_finite & col("vec_id").isNotNull())
    return store(
        valid_df.groupBy(col("vec_id").cast("long")).agg(vector), "quantized_vectors"
    )


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantized_vectors``. Candidates with the query's id are excluded,
    and ties are broken by ascending id. Shorter vectors are zero-padded. A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def count_components(vectors: DataFrame) -> int:
        return vectors.agg(F.sum(size("vector") + 1)).first()[0] or 1

    def bucket_and_replicate(
        vectors: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        replicas = explode(
            sequence(lit(0).cast("long"), lit(n_blocks[replica_col] - 1))
        ).alias(replica_col)
        return vectors.select(
            "vec_id",
            "vector",
            hash_bucket(n_blocks[bucket_col], "vec_id").alias(bucket_col),
            replicas,
        )

    n_blocks = {
        "query_block": math.ceil(count_components(queries) / BLOCK_COMPONENTS),
        "block": choose_num_partitions(
            candidates.sparkSession, count_components(candidates), BLOCK_COMPONENTS
        ),
    }
    block_results_df = (
        bucket_and_replicate(queries, "query_block", "block")
        .groupBy(*n_blocks)
        .cogroup(
            bucket_and_replicate(candidates, "block", "query_block").groupBy(*n_blocks)
        )
        .applyInArrow(
            lambda query_block, block: _search_block(query_block, block, k),
            "query_id long, vec_id long, score long",
        )
    )
    top_k_df = get_top_k_per_group(
        block_results_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A block of vectors, with row indices sorted in ascending and descending order for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of vectors visited."""
        dimensions = np.arange(len(query))
        direction = (query > 0).astype(int)
        seen = self._ids == own_id
        ids = scores = np.zeros(0, np.int64)
        depth = 0
        while not seen.all():
            # The step size grows with depth, so a deep scan needs few iterations and overshoots by at most 50%.
            scanned_rows = self._lists[
                direction, dimensions, depth : depth + k + depth // 2
            ]
            depth += scanned_rows.shape[1]
            seen_before = seen.copy()
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen & ~seen_before)
            ids, scores = _select_top_k(
                np.append(ids, self._ids[new_rows]),
                np.append(scores, self._vectors[new_rows] @ query),
                k,
            )
            # Use a strict comparison: an unseen vector that equals the k-th score could still win the tie-break.
            if (
                len(ids) == k
                and self._vectors[scanned_rows[:, -1], dimensions] @ query < scores[-1]
            ):
                break
        return ids, scores, int(seen.sum())


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_threshold = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_threshold]
        scores = scores[meets_threshold]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vectors = Ragged.of_lists(
        pa.concat_arrays(
            [table["vector"].combine_chunks() for table in (queries, block)]
        )
    )
    matrix = np.zeros((len(vectors.lengths), vectors.lengths.max(initial=1)), np.int64)
    matrix[vectors.owners(), vectors.positions()] = vectors.values
    query_matrix, block_matrix = np.split(matrix, [len(queries)])
    if (
        np.dot(
            *(
                np.abs(x.astype(float)).max(axis=0, initial=0)
                for x in (query_matrix, block_matrix)
            )
        )
        >= 2**63
    ):
        query_matrix, block_matrix = query_matrix.astype(object), block_matrix.astype(
            object
        )

    index = SortedLists(block["vec_id"].to_numpy(), block_matrix)
    query_results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(queries["vec_id"].to_pylist(), query_matrix):
        ids, scores, _ = index.search(query, k, query_id)
        query_results.append(np.array([np.full(len(ids), query_id), ids, scores]))
    results = np.hstack(query_results)
    if np.abs(results[-1]).max(initial=0) >= 2**63:
        raise OverflowError(
            "an inner product exceeds 64 bits; quantize with a smaller scale"
        )
    return pa.table(list(results.astype(np.int64)), ["query_id", "vec_id", "score"])
