import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from evenlend.llm import queries, queries_sql, top_k
from tests.llm.support import run_corpus_sql, table

VECTOR_STRATEGY = st.lists(st.integers(-3, 3), min_size=3, max_size=3)


def search(spark, rows, k):
    vectors_df = top_k.quantized_vectors(
        table(spark, rows, "vec_id long, embedding array<double>"), scale=2
    )
    return sorted(top_k.top_k_inner_products(vectors_df, vectors_df, k).collect())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(VECTOR_STRATEGY, min_size=1, max_size=60),
    VECTOR_STRATEGY,
    st.integers(1, 5),
)
def test_sorted_list_search_matches_full_scan_with_ties(vectors, query, k):
    ids = np.arange(len(vectors))[::-1]
    neighbor_ids, scores, _ = top_k.SortedLists(ids, np.array(vectors)).search(
        np.array(query), k, own_id=2
    )
    expected = sorted(
        (-np.dot(vector, query), vec_id)
        for vec_id, vector in zip(ids, vectors)
        if vec_id != 2
    )[:k]
    assert list(zip(-scores, neighbor_ids)) == expected


def test_sorted_list_search_terminates_early():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (50_000, 3))
    _, scores, n_scanned = top_k.SortedLists(np.arange(50_000), vectors).search(
        np.array([5, -3, 2]), 10, own_id=-1
    )
    assert (
        scores.tolist() == sorted(vectors @ [5, -3, 2], reverse=True)[:10]
        and n_scanned < 15_000
    )


def test_handles_edge_case_rows_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 40)
    valid_rows = [
        *enumerate(np.random.default_rng(2).uniform(-1, 1, (30, 3)).tolist()),
        (30, [0.7]),
        (31, []),
    ]
    invalid_rows = [
        (40, None),
        (41, [1.0, None, 1.0]),
        (42, [math.nan] * 3),
        (43, [-math.inf, 0, 0]),
        (None, [9.0] * 3),
    ]
    vectors = {
        vec_id: [math.floor(2 * x) for x in embedding]
        for vec_id, embedding in valid_rows
    }
    expected = []
    for query_id, query in vectors.items():
        ranking = sorted(
            (-sum(map(int.__mul__, query, vectors[vec_id])), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:4], 1)
        ]
    assert search(spark, valid_rows + invalid_rows + valid_rows[:3], k=4) == expected


def test_fewer_candidates_than_k(spark):
    assert search(spark, [], k=3) == []
    assert search(spark, [(1, [1.0]), (2, [-0.2])], k=3) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]


def test_scores_never_overflow_silently(spark):
    assert search(spark, [(1, [1e12]), (2, [0.5])], k=1) == [
        (1, 1, 2, 2 * 10**12),
        (2, 1, 1, 2 * 10**12),
    ]
    with pytest.raises(PythonException, match="64 bits"):
        search(spark, [(1, [1e12]), (2, [1e12])], k=1)


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, queries_sql.NEAREST_EMBEDDINGS)
    assert sorted(queries.nearest_embeddings(spark, data_dir).collect()) == sorted(
        expected
    )
