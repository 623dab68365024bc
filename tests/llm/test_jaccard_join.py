import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from evenlend.llm import jaccard_join, queries, queries_sql
from evenlend.llm.components import find_component_roots, find_local_roots
from evenlend.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
    sorted_rows,
)


def make_shingles(text, n_words):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words, 0) + 1)
    } - {()}


def find_similar_pairs_brute_force(sets, threshold):
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def find_connected_components(n_nodes, edges):
    components = {node: {node} for node in range(n_nodes)}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def generate_near_duplicates(seed):
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [prose(seed + i, length) for i, length in enumerate([4, 12, 40, 150])]
    while len(texts) < 220:
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = prose(
                rng.random(), rng.randrange(3)
            ).split()
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "n_words, threshold, home_weight", [(3, 0.9, 2**17), (5, 0.8, 2_000)]
)
def test_clusters_match_brute_force(
    spark, monkeypatch, n_words, threshold, home_weight
):
    monkeypatch.setattr(jaccard_join, "HOME_WEIGHT", home_weight)
    long_text = prose(-1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        long_text,
        f"{long_text} more",
        *generate_near_duplicates(n_words),
        *["a b c d e f"] * 90,
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (5, "same id, other text"),
        (None, "one"),
        (None, "no id"),
    ]

    shingle_sets = [make_shingles(text, n_words) for _, text in rows]
    edges = find_similar_pairs_brute_force(shingle_sets, threshold)
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(rows)).tolist()
    expected = [
        (
            rows[node][0],
            len(shingle_sets[node]),
            min({rows[member][0] for member in component} - {None}, default=None),
            degrees[node],
        )
        for node, component in find_connected_components(len(rows), edges).items()
    ]
    actual_df = jaccard_join.find_jaccard_clusters(
        create_documents_df(spark, rows), n_words, threshold
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize("n_words, threshold", [(1, 0.5), (2, 0.75)])
def test_every_pair_is_reported_once(spark, monkeypatch, n_words, threshold):
    monkeypatch.setattr(jaccard_join, "HOME_WEIGHT", 5_000)
    texts = generate_near_duplicates(7)
    shingle_sets = [make_shingles(text, n_words) for text in texts]
    similar_pairs = find_similar_pairs_brute_force(
        [
            shingles if shingle_sets.index(shingles) == i else set()
            for i, shingles in enumerate(shingle_sets)
        ],
        threshold,
    )
    assert threshold in similar_pairs.values()
    actual_df = jaccard_join.find_jaccard_pairs(
        create_documents_df(spark, enumerate(texts)), n_words, threshold
    )
    assert sorted(actual_df.collect()) == [
        (*pair, float(similarity)) for pair, similarity in similar_pairs.items()
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        jaccard_join.find_jaccard_clusters(create_documents_df(spark, [])).collect()
        == []
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = np.random.default_rng(1).permutation(90).tolist()
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:80]),
        (nodes[85], nodes[85]),
    ]
    roots = [
        min(component) for component in find_connected_components(90, edges).values()
    ]
    assert find_local_roots(90, *np.array(edges).T).tolist() == roots
    actual = find_component_roots(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_near_duplicate_classes_match_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, queries_sql.NEAR_DUPLICATE_CLASSES)
    assert sorted(queries.near_duplicate_classes(spark, data_dir).collect()) == sorted(
        expected
    )
